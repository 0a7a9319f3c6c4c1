"""Skew-tolerant ordered computations per group, such as running totals.

A window function sorts a whole group in one task. That is the cheapest plan for regular groups, but a
bottleneck when one camera produces a third of a feed. :func:`apply_with_skew_handling` therefore measures
the group sizes first and runs the same computation with one of two strategies:

* Regular groups are shuffled once by key, with a partition count that scales with the row count. Every
  later step is a window or aggregation that needs no further shuffle.
* Hot groups are range-partitioned, with the partition ID in ``section``. Windows run within the partitions
  in parallel, and a small second window carries one aggregate from each partition to the next.

Computations are independent of the strategy: they get a :class:`Timeline` from :class:`Groups` and operate on it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from doortally.functions.numbers import integer_divide
from doortally.operators.numbering import range_partition_rows
from doortally.workspace import checkpoint, get_shuffle_partitions

# Groups above this row count are split across tasks. This is the break-even point of the two strategies on eight cores.
HOT_GROUP_SETTING = "spark.doortally.hotGroupRows"
HOT_GROUP_ROWS = 1_000_000

# Target rows per task for regular groups. Spark would size tasks by compressed bytes, but a row that takes
# a dozen bytes in the shuffle takes hundreds in each downstream sort and aggregation.
TASK_ROWS_SETTING = "spark.doortally.taskRows"
TASK_ROWS = 200_000


def _get_hot_group_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_GROUP_SETTING, str(HOT_GROUP_ROWS)))


def detect_hot_groups(
    rows: DataFrame, keys: Sequence[str], weight: Column | str | None = None
) -> Column | None:
    """Return a predicate matching rows in hot groups, or None if there are none. Runs one aggregation over the keys.

    The number of hot groups is capped at twice the shuffle partition count, since any group outside the largest
    ones is under half an average partition. Groups are identified by hash, because a collision would only
    treat a regular group as hot. For pre-aggregated input, ``weight`` is the number of rows each row represents.
    """
    return _measure_group_skew(rows, keys, weight)[0]


def _measure_group_skew(
    rows: DataFrame, keys: Sequence[str], weight: Column | str | None = None
) -> tuple[Column | None, int]:
    """Return the :func:`detect_hot_groups` predicate and the total row count of the remaining groups."""
    spark = rows.sparkSession
    key_hash = xxhash64(*keys)
    row_count = col("count")
    group_size = count("*") if weight is None else F.sum(weight)
    group_sizes_df = rows.groupBy(key_hash.alias("code")).agg(group_size.alias("count"))
    large_groups = collect_list(
        when(row_count > _get_hot_group_threshold(spark), struct(row_count, "code"))
    )
    largest_groups = F.slice(
        sort_array(large_groups, asc=False), 1, 2 * get_shuffle_partitions(spark)
    )
    hot_groups, total_rows = group_sizes_df.agg(
        largest_groups, zeroifnull(F.sum(row_count))
    ).first()
    return (
        key_hash.isin([group.code for group in hot_groups]) if hot_groups else None
    ), total_rows - sum(group["count"] for group in hot_groups)


def _repartition_by_group(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by key, using ``row_count`` to bound the task size and balance the load across cores."""
    spark = rows.sparkSession
    num_tasks = row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))
    num_cores = spark.sparkContext.defaultParallelism
    return (
        rows.repartition(ceil(num_tasks / num_cores) * num_cores, *keys)
        if num_tasks > 1
        else rows.repartition(*keys)
    )


def apply_with_skew_handling(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, "Groups"], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to the regular groups and the hot groups separately, and union the results."""
    is_hot, regular_row_count = _measure_group_skew(rows, keys)
    if is_hot is None:
        return transform(
            _repartition_by_group(rows, keys, regular_row_count), Groups(tuple(keys))
        )
    regular_df = transform(
        _repartition_by_group(rows.filter(~is_hot), keys, regular_row_count),
        Groups(tuple(keys)),
    )
    return regular_df.unionByName(
        transform(rows.filter(is_hot), HotGroups(tuple(keys)))
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Add group-level aggregates to every row of the group."""
    is_hot = detect_hot_groups(rows, keys)
    window_totals = {
        name: total.over(Window.partitionBy(*keys)) for name, total in totals.items()
    }
    if is_hot is None:
        return rows.withColumns(window_totals)
    # There are few hot groups, so broadcast their totals to avoid shuffling their rows.
    hot_totals_df = (
        rows.filter(is_hot)
        .groupBy(*keys)
        .agg(*(total.alias(name) for name, total in totals.items()))
    )
    return (
        rows.filter(~is_hot)
        .withColumns(window_totals)
        .unionByName(rows.filter(is_hot).join(broadcast(hot_totals_df), list(keys)))
    )


def preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over all preceding rows in the group, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class Timeline:
    """Grouped ``rows`` sorted by ``order``, which must have no ties. Keyword arguments to methods name the output columns."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_backwards: bool = False

    def backwards(self) -> Self:
        """Reverse the sort order, so that the ``*_before`` and ``previous`` methods look ahead."""
        return replace(self, is_backwards=not self.is_backwards)

    def regrouped(self, keys: Sequence[str]) -> Self:
        """Change the grouping keys, keeping the order. The new keys may only split groups into contiguous ranges."""
        return replace(self, keys=tuple(keys))

    def then(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a transformation that filters rows or adds columns."""
        return replace(self, rows=transform(self.rows))

    def sums_before(self, **values: Column) -> Self:
        """Add running sums that exclude the current row; 0 for the first row of a group."""
        window = preceding_rows_window(self.keys, self._sorted(*self.order))
        return self._adding(
            {
                name: coalesce(F.sum(value).over(window), lit(0))
                for name, value in values.items()
            }
        )

    def maxima_before(self, **values: Column) -> Self:
        """Add running maxima that exclude the current row; null for the first row of a group."""
        window = preceding_rows_window(self.keys, self._sorted(*self.order))
        return self._adding(
            {name: F.max(value).over(window) for name, value in values.items()}
        )

    def previous(self, **values: Column) -> Self:
        """Add values lagged by one row; null for the first row of a group."""
        window = Window.partitionBy(*self.keys).orderBy(*self._sorted(*self.order))
        return self._adding(
            {name: lag(value).over(window) for name, value in values.items()}
        )

    def _sorted(self, *columns: str) -> list[Column]:
        return [desc(name) if self.is_backwards else asc(name) for name in columns]

    def _adding(self, columns: dict[str, Column]) -> Self:
        return replace(self, rows=self.rows.withColumns(columns))


class _SectionedTimeline(Timeline):
    """A range-partitioned timeline, evaluated at two levels: rows within a partition and partitions within a group."""

    def sums_before(self, **values: Column) -> Self:
        return self._in_two_levels(
            Timeline.sums_before,
            values,
            F.sum,
            lambda local, carry: local + zeroifnull(carry),
        )

    def maxima_before(self, **values: Column) -> Self:
        return self._in_two_levels(Timeline.maxima_before, values, F.max, greatest)

    def previous(self, **values: Column) -> Self:
        last_by = min_by if self.is_backwards else max_by
        # Wrap values in a struct to distinguish a null previous value from a missing previous row.
        wrapped_values = {
            name: struct(value.alias("value")) for name, value in values.items()
        }
        return self._in_two_levels(
            Timeline.previous,
            wrapped_values,
            lambda value: last_by(value, "row_in_section"),
            lambda local, carry: coalesce(local, carry).value,
        )

    def _in_two_levels(
        self,
        window_op: Callable[..., Timeline],
        values: dict[str, Column],
        aggregate: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Self:
        """Apply ``window_op`` within each partition and across the partition aggregates, then ``combine`` the results."""
        partition_keys = (*self.keys, "section")
        local_df = window_op(
            Timeline(self.rows, partition_keys, ("row_in_section",), self.is_backwards),
            **values,
        ).rows

        partition_aggs_df = self.rows.groupBy(*partition_keys).agg(
            *(aggregate(value).alias(name) for name, value in values.items())
        )
        partition_timeline = Timeline(
            partition_aggs_df, self.keys, ("section",), self.is_backwards
        ).previous(_continues=lit(True))
        carry_df = window_op(
            partition_timeline, **{f"_{name}": col(name) for name in values}
        ).rows
        # Safe to broadcast: at most one group spans each boundary, so there are fewer rows than partitions.
        carry_df = broadcast(
            checkpoint(carry_df.filter("_continues").drop("_continues", *values))
        )

        joined_df = local_df.join(carry_df, list(partition_keys), "left")
        combined_df = joined_df.withColumns(
            {name: combine(col(name), col(f"_{name}")) for name in values}
        )
        return replace(self, rows=combined_df.drop(*(f"_{name}" for name in values)))


@dataclass(frozen=True)
class Groups:
    """Strategy for groups that each fit in one task and are already partitioned by key. Keys must not be null."""

    keys: tuple[str, ...]

    def finer(self, *keys: str) -> Self:
        return replace(self, keys=(*self.keys, *keys))

    def shared(self, rows: DataFrame) -> DataFrame:
        """Prepare a DataFrame for reuse. This is a no-op, since all consumers read the same shuffle output."""
        return rows

    def timeline(self, rows: DataFrame, *order_by: str) -> Timeline:
        return Timeline(rows, self.keys, order_by)

    def unfold(self, ranges_df: DataFrame, output_col: str) -> DataFrame:
        """Explode each range ``after + 1 .. after + size`` into one row per number.

        Equal numbers within a group get the same ``block``, and adding it to the grouping keys needs no extra shuffle.
        """
        numbers = explode(sequence(col("after") + 1, col("after") + col("size")))
        return (
            ranges_df.filter(col("size") > 0)
            .withColumn(output_col, numbers)
            .withColumn("block", lit(0))
        )


class HotGroups(Groups):
    """Strategy for skewed groups that must be split across many tasks."""

    def shared(self, rows: DataFrame) -> DataFrame:
        return checkpoint(rows)

    def timeline(self, rows: DataFrame, *order_by: str) -> Timeline:
        partitioned_df = range_partition_rows(rows, [*self.keys, *order_by])
        # A group that was hot in the raw data can be tiny by now, e.g. if all of its rows were duplicates.
        timeline_cls = (
            _SectionedTimeline
            if partitioned_df.rdd.getNumPartitions() > 1
            else Timeline
        )
        return timeline_cls(partitioned_df, self.keys, order_by)

    def unfold(self, ranges_df: DataFrame, output_col: str) -> DataFrame:
        """Split the ranges into blocks and repartition first, so that even a range of billions is exploded in parallel."""
        block_size = _get_hot_group_threshold(ranges_df.sparkSession)
        first = col("after") + 1
        last = col("after") + col("size")
        block_start = col("block") * block_size
        numbers = sequence(
            greatest(first, block_start), least(last, block_start + (block_size - 1))
        )
        return (
            ranges_df.filter(col("size") > 0)
            .withColumn(
                "block",
                explode(
                    sequence(
                        integer_divide(first, block_size),
                        integer_divide(last, block_size),
                    )
                ),
            )
            .repartition(
                get_shuffle_partitions(ranges_df.sparkSession), *self.keys, "block"
            )
            .withColumn(output_col, explode(numbers))
        )
