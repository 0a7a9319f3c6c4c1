"""Partition ordered, indivisible groups of rows into contiguous shards, minimizing the size of the largest shard.

All row-level processing uses built-in DataFrame functions.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, greatest, lit, struct

from doortally.functions.numbers import array_literal, integer_divide
from doortally.llm.columns import unpack_row_struct, pack_row_struct
from doortally.llm.ordering import count_at_most, add_prefix_sums
from doortally.llm.runtime import store

# Number of ranges to also refine on each side of an unresolved cut point, since refinement will move the cut.
_NEIGHBOURS = 4


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    group: Column,
    order: Sequence[Column | str],
    num_buckets: int = 1 << 15,
) -> DataFrame:
    """Add a 0-based ``shard`` and ``slot`` (position within the shard), keeping each ``group`` in a single shard.

    Groups are sorted by key, and rows within a group by ``order``. The largest shard is minimal over all contiguous
    partitionings. A group larger than the capacity the other groups need gets its own shard, and the remaining
    shards stay balanced. Each search iteration collects about ``num_buckets`` rows to the driver, regardless of the
    number of groups; this setting never affects the size of the largest shard.

    Null keys form one group. Sizes that are null or below 1 count as 1. If there are fewer groups than shards, the
    trailing shards are empty. Duplicate rows each get their own slot.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    sized_df = df.select(
        pack_row_struct(df),
        greatest(size.cast("long"), lit(1)).alias("size"),
        group.alias("group"),
        struct(*order).alias("place"),
    )
    offsets_df = store(
        add_prefix_sums(
            sized_df, ["group", "place"], {"start": col("size"), "number": lit(1)}
        )
    )
    edges_df = store(
        offsets_df.groupBy("group")
        .agg(F.max(col("start") + col("size")).alias("edge"))
        .select("edge")
    )

    offsets_df = offsets_df.withColumn(
        "shard",
        count_at_most(
            find_minimax_cuts(edges_df, num_shards, num_buckets), col("start")
        ),
    )
    first_row_by_shard = dict(
        offsets_df.groupBy("shard").agg(F.min("number")).collect()
    )
    first_row_number = array_literal(
        (first_row_by_shard.get(shard, 0) for shard in range(num_shards)), "bigint"
    )[col("shard")]
    return unpack_row_struct(
        offsets_df, {"shard": col("shard"), "slot": col("number") - first_row_number}
    )


def write_shards(assigned_df: DataFrame, folder: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order gives slot order."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def find_minimax_cuts(
    edges_df: DataFrame, num_shards: int, num_buckets: int
) -> list[int]:
    """Return the start offset of each shard after the first, given each group's cumulative end offset as ``edge``.

    The minimum capacity is found by binary search with a greedy feasibility check. The check runs on a summary of
    the edges, which can only overestimate feasibility, so the cuts are optimal once they all fall on actual edges.
    """
    summary = EdgeSummary(edges_df, num_buckets)
    while True:
        capacity = bisect_left(
            range(summary.total),
            True,
            key=lambda capacity: _is_capacity_feasible(summary, capacity, num_shards),
        )
        summary.doubtful.clear()
        cuts = _find_balanced_cuts(summary, capacity, num_shards)
        if not summary.doubtful:
            return cuts
        summary.refine()


class EdgeRange(NamedTuple):
    """A run of consecutive edges, summarized by its ``first`` and ``last`` offsets and its count (``edges``)."""

    first: int
    last: int
    edges: int


class EdgeSummary:
    """Driver-side summary of a table of edges (group boundaries), stored as ranges that are refined on demand.

    A lookup inside an unresolved range treats the position as an edge and records the range in ``doubtful``.
    """

    def __init__(self, edges_df: DataFrame, num_buckets: int):
        self._edges, self._detail = edges_df, num_buckets
        full_range = EdgeRange(
            *edges_df.agg(F.min("edge"), F.max("edge"), count("*")).first()
        )
        self._stretches = (
            [EdgeRange(0, 0, 1), full_range]
            if full_range.edges
            else [EdgeRange(0, 0, 1)]
        )
        self.total = self._stretches[-1].last
        self.doubtful: set[EdgeRange] = set()

    def at_or_before(self, position: int) -> int:
        position = max(position, 0)
        edge_range = self._stretches[
            bisect_right(self._stretches, position, key=attrgetter("first")) - 1
        ]
        return (
            edge_range.last
            if position >= edge_range.last
            else self._inside(edge_range, position, edge_range.first)
        )

    def at_or_after(self, position: int) -> int:
        position = min(position, self.total)
        edge_range = self._stretches[
            bisect_left(self._stretches, position, key=attrgetter("last"))
        ]
        return (
            edge_range.first
            if position <= edge_range.first
            else self._inside(edge_range, position, edge_range.last)
        )

    def _inside(self, edge_range: EdgeRange, position: int, known_edge: int) -> int:
        if edge_range.edges <= 2 or position == known_edge:
            return known_edge
        self.doubtful.add(edge_range)
        return position

    def refine(self) -> None:
        """Split the ranges in ``doubtful`` and their neighbours into finer buckets, using a single aggregation."""
        coarse_ranges = [
            edge_range for edge_range in self._stretches if edge_range.edges > 2
        ]
        unresolved_indices = (
            bisect_left(coarse_ranges, edge_range) for edge_range in self.doubtful
        )
        ranges_to_split = sorted(
            {
                neighbour
                for i in unresolved_indices
                for neighbour in coarse_ranges[
                    max(i - _NEIGHBOURS, 0) : i + _NEIGHBOURS + 1
                ]
            }
        )
        first_edges, last_edges, _ = zip(*ranges_to_split, strict=True)
        first_edge, last_edge = (
            get(array_literal(bounds, "bigint"), col("stretch"))
            for bounds in (first_edges, last_edges)
        )
        bucket_width = (
            integer_divide(
                last_edge - first_edge, max(self._detail // len(ranges_to_split), 4)
            )
            + 1
        )
        buckets_df = (
            self._edges.withColumn(
                "stretch", count_at_most(first_edges, col("edge")) - 1
            )
            .filter(col("edge") <= last_edge)
            .groupBy("stretch", integer_divide(col("edge") - first_edge, bucket_width))
            .agg(F.min("edge"), F.max("edge"), count("*"))
        )
        self._stretches = sorted(
            {*self._stretches} - {*ranges_to_split}
            | {EdgeRange(*row[2:]) for row in buckets_df.collect()}
        )


def _find_furthest_end(summary: EdgeSummary, start: int, capacity: int) -> int:
    """Return the end offset of a greedily filled shard. It takes at least one group, even one over ``capacity``."""
    end = summary.at_or_before(start + capacity)
    return end if end > start else summary.at_or_after(start + 1)


def _find_earliest_start(summary: EdgeSummary, end: int, capacity: int) -> int:
    start = summary.at_or_after(end - capacity)
    return start if start < end else summary.at_or_before(end - 1)


def _is_capacity_feasible(summary: EdgeSummary, capacity: int, num_shards: int) -> bool:
    end = 0
    for _ in range(num_shards):
        end = _find_furthest_end(summary, end, capacity)
    return end == summary.total


def _find_balanced_cuts(
    summary: EdgeSummary, capacity: int, num_shards: int
) -> list[int]:
    """Return cut points that respect ``capacity``, each as close as possible to an even split of the remaining size.

    Greedily filling every shard to capacity would leave the trailing shards underfilled.
    """
    earliest_starts = [summary.total]
    for _ in range(num_shards - 1):
        earliest_starts.append(
            _find_earliest_start(summary, earliest_starts[-1], capacity)
        )
    cuts = [0]
    for remaining_shards in range(num_shards, 1, -1):
        start = cuts[-1]
        target = start + max((summary.total - start) // remaining_shards, 1)
        lower = summary.at_or_before(target)
        upper = summary.at_or_after(target)
        nearest = lower if lower > start and target - lower <= upper - target else upper
        cuts.append(
            min(
                max(nearest, earliest_starts[remaining_shards - 1]),
                _find_furthest_end(summary, start, capacity),
            )
        )
    return cuts[1:]
