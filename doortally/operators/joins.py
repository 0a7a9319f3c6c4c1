"""Skew-resistant joins to a lookup table with one row per join key.

Spark only handles join skew automatically under some session settings, so these joins salt hot keys explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when, xxhash64

from doortally.workspace import get_shuffle_partitions


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold, so a join needs no shuffle."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    is_hot_key: Column | None,
    salt_cols: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, spreading the rows of hot keys across partitions by a hash of ``salt_cols``.

    ``is_hot_key`` is a predicate on the join keys, e.g. from :func:`doortally.operators.ordered.detect_hot_groups`.
    Only the lookup rows for hot keys are replicated, once per shuffle partition.
    """
    if is_hot_key is None:
        return df.join(lookup_df, list(keys), how)
    num_salts = when(is_hot_key, get_shuffle_partitions(df.sparkSession)).otherwise(1)
    # Align the join key types, since equal values only hash equally when their types match.
    lookup_df = lookup_df.withColumns(
        {key: col(key).try_cast(df.schema[key].dataType) for key in keys}
    )
    return (
        df.withColumn("_salt", pmod(xxhash64(*salt_cols), num_salts).cast("int"))
        .join(
            lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1))),
            [*keys, "_salt"],
            how,
        )
        .drop("_salt")
    )
