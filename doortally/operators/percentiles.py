"""Percentiles for groups of any size: exact from a histogram, or approximate from a quantile sketch."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    when,
)

from doortally.functions.numbers import floor_to_multiple
from doortally.operators.ordered import preceding_rows_window
from doortally.workspace import checkpoint


def exact_percentiles(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    band_width: int,
) -> DataFrame:
    """Compute one column per entry in ``quantiles``: each group's value interpolated at position ``quantile * (n - 1)``.

    ``histogram_df`` has a ``count`` per group and integer ``value_col``. Spark's built-in ``percentile`` holds
    all of a group's values in one task's memory. This instead counts them in buckets of ``band_width`` and
    sorts only the few buckets that contain a target rank.
    """
    bucket_keys = [*keys, "band"]
    bucketed_df = histogram_df.withColumn(
        "band", floor_to_multiple(col(value_col), band_width)
    )
    count = col("count")
    count_below = col("below")
    positions = {
        name: quantile * (col("total") - 1) for name, quantile in quantiles.items()
    }

    def contains_rank(rank: Column) -> Column:
        return (count_below <= rank) & (rank < count_below + count)

    rank_conditions = [
        contains_rank(to_rank(position))
        for position in positions.values()
        for to_rank in (floor, ceil)
    ]
    target_buckets_df = (
        bucketed_df.groupBy(bucket_keys)
        .agg(F.sum(count).alias("count"))
        .withColumns(
            {
                "below": coalesce(
                    F.sum(count).over(preceding_rows_window(keys, ["band"])), lit(0)
                ),
                "total": F.sum(count).over(Window.partitionBy(*keys)),
            }
        )
        .filter(array_contains(array(*rank_conditions), True))
        .drop("count")
    )
    count_below_in_bucket = coalesce(
        F.sum(count).over(preceding_rows_window(bucket_keys, [value_col])), lit(0)
    )
    ranked_df = bucketed_df.join(target_buckets_df, bucket_keys).withColumn(
        "below", count_below + count_below_in_bucket
    )

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(when(contains_rank(to_rank(position)), col(value_col)))
            for to_rank in (floor, ceil)
        )
        return lower + (upper - lower) * F.max(position - floor(position))

    return ranked_df.groupBy(*keys).agg(
        *(interpolate(position).alias(name) for name, position in positions.items())
    )


def build_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count each value per group. The result is checkpointed because :func:`exact_percentiles` reads it twice."""
    return checkpoint(df.groupBy(*keys, value_col).count())


def approx_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    points: Sequence[int],
    denominator: int,
    rank_error: float,
) -> DataFrame:
    """Return one row per group and ``point``, with the exact ``count`` and the approximate ``point / denominator`` quantile.

    The estimate's rank is off by at most ``rank_error`` times the group's row count. Sketches are merged
    across tasks and grow only logarithmically with the group size.
    """
    approx_quantiles = percentile_approx(
        value_col, [point / denominator for point in points], round(1 / rank_error)
    )
    group_stats_df = df.groupBy(*keys).agg(
        F.count(value_col).alias("count"),
        F.min(value_col).alias("least"),
        F.max(value_col).alias("most"),
        approx_quantiles.alias("estimates"),
    )
    estimates_df = group_stats_df.select(
        "*",
        inline(arrays_zip(lit(list(points)), "estimates")).alias("point", "estimate"),
    )
    # The sketch uses doubles, so rounding can push a very large value outside the group's min/max range.
    clamped_estimate = least(greatest("estimate", "least"), "most")
    return estimates_df.select(
        *keys, "point", "count", clamped_estimate.alias(value_col)
    )
