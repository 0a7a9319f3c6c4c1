"""Global ordering helpers that use only built-in functions and avoid moving all rows to a single partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, get, lit, spark_partition_id, when

from doortally.functions.numbers import array_literal
from doortally.llm.runtime import store


def add_prefix_sums(
    df: DataFrame, order_by: Sequence[str], value_cols: Mapping[str, Column]
) -> DataFrame:
    """Add a column per entry in ``value_cols`` with the exclusive prefix sum of that integer expression.

    Rows are range-partitioned and then materialized, because Spark resamples the range boundaries on each
    evaluation. One row of totals per partition is collected to the driver.
    """
    partitioned_df = store(
        df.repartitionByRange(*order_by).withColumn("section", spark_partition_id())
    )
    totals_df = partitioned_df.groupBy("section").agg(
        *(F.sum(value).alias(name) for name, value in value_cols.items())
    )
    totals_by_partition = {row.section: row for row in totals_df.collect()}
    running_window = (
        Window.partitionBy("section")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def build_prefix_sum(name: str, value: Column) -> Column:
        totals = (
            totals_by_partition[n][name] if n in totals_by_partition else 0
            for n in range(max(totals_by_partition, default=0))
        )
        partition_offset = array_literal(accumulate(totals, initial=0), "bigint")[
            col("section")
        ]
        return partition_offset + F.sum(value).over(running_window) - value

    return partitioned_df.withColumns(
        {name: build_prefix_sum(name, value) for name, value in value_cols.items()}
    ).drop("section")


def count_at_most(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the elements of ``sorted_values`` (ascending) that are at most ``value``, using binary search."""
    sorted_array = array_literal(sorted_values, "bigint")
    steps = array_literal(
        [1 << bit for bit in reversed(range(len(sorted_values).bit_length()))], "int"
    )
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(sorted_array, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )
