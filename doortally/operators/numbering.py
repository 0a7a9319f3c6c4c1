"""Global row numbering that avoids sorting the whole table in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, spark_partition_id

from doortally.functions.numbers import array_literal
from doortally.workspace import checkpoint

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def range_partition_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows, adding zero-based ``section`` and ``row_in_section`` columns.

    ``section`` is the shuffle partition ID. Spark resamples the range boundaries on each evaluation,
    so the result is checkpointed to keep the partitions stable across later uses and retries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_in_partition = monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    return checkpoint(
        sorted_df.withColumns(
            {"section": spark_partition_id(), "row_in_section": row_in_partition}
        )
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive global row number, starting at 1, as the first column."""
    partitioned_df = range_partition_rows(df, order_by)
    # Safe to collect: there is one count per shuffle partition, regardless of the table size.
    partition_sizes = dict(partitioned_df.groupBy("section").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset = array_literal(offsets, "bigint")[col("section")]
    return partitioned_df.select(
        (offset + col("row_in_section")).alias(output_col), *df.columns
    )


def number_lines(lines_df: DataFrame, output_col: str) -> DataFrame:
    """Number the rows of a file scan from 1, ordered by file path and then by position in the file."""
    position_cols = {
        "_file": col("_metadata.file_path"),
        "_split": col("_metadata.file_block_start"),
        "_row": monotonically_increasing_id(),
    }
    return number_rows(
        lines_df.withColumns(position_cols), list(position_cols), output_col
    ).drop(*position_cols)
