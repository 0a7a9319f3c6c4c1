"""Link tracks within a camera session: stitch fragments of one person's track, and group people into parties.

Neither operation compares tracks pairwise, so cost doesn't grow quadratically when many tracks appear at once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from doortally.functions.clock import SECOND, wall_time
from doortally.functions.numbers import floor_to_multiple
from doortally.operators.graph import connected_components, find_roots
from doortally.operators.ordered import (
    Groups,
    apply_with_skew_handling,
    with_group_totals,
)
from doortally.operators.tracks import track_spans
from doortally.schemas import SESSION_KEYS, TRACK_KEYS
from doortally.workspace import checkpoint

# Maximum time for the tracker to reacquire a person it has lost.
MAX_STITCH_GAP = 2 * SECOND

# (start, end) offsets from a grid cell to half of its neighbours; the other half are covered by symmetry.
_NEIGHBOUR_OFFSETS = [(0, 1), (1, -1), (1, 0), (1, 1)]


def stitch_tracks(frames: DataFrame, max_gap: int = MAX_STITCH_GAP) -> DataFrame:
    """Chain tracks where the tracker lost a person and reacquired them under a new object id.

    A track's candidate successor is the first to start after it ends, and its candidate predecessor is the
    last to end before it starts, within ``max_gap`` and with ties broken by smallest id. Only mutual matches
    are linked. In the session's ordered start and end events, that is an end directly followed by a start.
    """
    chained_spans = chain_spans(track_spans(frames), col("object_id"), max_gap)
    agg_exprs = {
        "chain_length": F.max("position"),
        "chain_start": F.min("start"),
        "chain_end": F.max("end"),
    }
    chains = with_group_totals(
        checkpoint(chained_spans), [*SESSION_KEYS, "chain_id"], **agg_exprs
    )
    duration = (col("chain_end") - col("chain_start")).alias("chain_duration_us")
    return chains.select(*TRACK_KEYS, "chain_id", "position", "chain_length", duration)


def chain_spans(
    spans: DataFrame, span_id: Column, max_gap: int = MAX_STITCH_GAP
) -> DataFrame:
    """Add ``chain_id`` and ``position``, as in :func:`stitch_tracks`, to any spans identified by ``span_id``."""

    def find_links(df: DataFrame, sessions: Groups) -> DataFrame:
        boundaries = (
            df.select(
                *SESSION_KEYS,
                "node",
                posexplode(array("start", "end")).alias("is_end", "at")
            )
            .groupBy(*SESSION_KEYS, "at", col("is_end").cast("boolean").alias("is_end"))
            .agg(F.min("node").alias("node"))
        )
        end_event = when(col("is_end"), struct("at", "node"))
        timeline = sessions.timeline(boundaries, "at", "is_end").previous(
            ended=end_event
        )
        linked_df = timeline.rows.filter(
            ~col("is_end") & (col("at") - col("ended.at") <= max_gap)
        )
        return linked_df.select(
            *SESSION_KEYS, "node", col("ended.node").alias("parent")
        )

    spans = checkpoint(spans.withColumn("node", span_id))
    return spans.join(
        find_roots(
            apply_with_skew_handling(spans, SESSION_KEYS, find_links), SESSION_KEYS
        ),
        [*SESSION_KEYS, "node"],
        "left",
    ).withColumns(
        {
            "chain_id": coalesce("root", "node"),
            "position": coalesce("depth", lit(0)) + 1,
        }
    )


def find_parties(
    frames: DataFrame, start_gap: int = 3 * SECOND, end_gap: int = 10 * SECOND
) -> DataFrame:
    """Transitively group tracks that start within ``start_gap`` and end within ``end_gap`` of each other.

    Tracks are bucketed into a (start, end) grid with cells of that size, so all tracks in a cell share a party
    and only neighbouring cells can be linked. Parties are the connected components of the cells.
    """
    cell = struct(
        floor_to_multiple(col("start"), start_gap).alias("start"),
        floor_to_multiple(col("end"), end_gap).alias("end"),
    )
    spans = checkpoint(track_spans(frames).withColumn("node", cell))
    components = connected_components(
        _find_linked_cells(spans, start_gap, end_gap), SESSION_KEYS
    )

    members = spans.join(components, [*SESSION_KEYS, "node"], "left").withColumn(
        "party", coalesce("component", "node")
    )
    agg_exprs = {
        "party_id": F.min("object_id"),
        "party_size": count("*"),
        "first_start": F.min("start"),
    }
    parties = with_group_totals(
        checkpoint(members.select(*TRACK_KEYS, "party", "start")),
        [*SESSION_KEYS, "party"],
        **agg_exprs
    )
    return parties.select(
        *TRACK_KEYS,
        "party_id",
        "party_size",
        wall_time("first_start").alias("party_start")
    )


def _find_linked_cells(spans: DataFrame, start_gap: int, end_gap: int) -> DataFrame:
    """Return the pairs of neighbouring cells, ``node`` and ``other``, connected by at least one pair of tracks.

    Runs a sweep line over the start times of each cell pair. Tracks in ``other`` are shifted earlier by
    ``start_gap``, so those preceding a track in ``node`` are exactly those that start close enough to it.
    The running minimum and maximum of their end times show whether any also ends within ``end_gap``.
    """
    end_ranges = spans.groupBy(*SESSION_KEYS, "node", "start").agg(
        F.min("end").alias("first_end"), F.max("end").alias("last_end")
    )
    cell = col("node")

    def shift_cell(start_offset: int, end_offset: int) -> Column:
        return struct(
            (cell.start + start_offset * start_gap).alias("start"),
            (cell.end + end_offset * end_gap).alias("end"),
        )

    def build_cell_pair(node: Column, other: Column, is_in_node: bool) -> Column:
        return struct(
            node.alias("node"), other.alias("other"), lit(is_in_node).alias("in_node")
        )

    cell_pairs = [
        build_cell_pair(cell, shift_cell(x, y), True) for x, y in _NEIGHBOUR_OFFSETS
    ]
    cell_pairs += [
        build_cell_pair(shift_cell(-x, -y), cell, False) for x, y in _NEIGHBOUR_OFFSETS
    ]
    sweep_df = end_ranges.select(
        *SESSION_KEYS, "start", "first_end", "last_end", inline(array(*cell_pairs))
    )

    in_node = col("in_node")
    sweep_position = col("start") - when(in_node, 0).otherwise(start_gap)
    sweep_window = Window.partitionBy(*SESSION_KEYS, "node", "other").orderBy(
        sweep_position
    )
    within_upper_bound = (
        F.min(when(~in_node, col("first_end"))).over(sweep_window)
        <= col("last_end") + end_gap
    )
    within_lower_bound = (
        F.max(when(~in_node, col("last_end"))).over(sweep_window)
        >= col("first_end") - end_gap
    )
    linked_df = sweep_df.withColumn(
        "linked", in_node & within_upper_bound & within_lower_bound
    ).filter("linked")
    return linked_df.select(*SESSION_KEYS, "node", "other")
