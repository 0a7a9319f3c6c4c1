"""One-to-one pairing of anonymous entries and exits, to measure dwell time.

No policy iterates over a queue or a stack. Instead, :func:`~doortally.operators.crossings.compute_running_counts`
is used to number each entry and each exit that has an open entry, and rows with equal numbers are matched:

* FIFO: the n-th entry is paired with the n-th matched exit;
* LIFO: an entry that raises occupancy to n is paired with the next exit that drops it below n.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    struct,
    when,
)

from doortally.functions.clock import DEFAULT_TZ, micros_between
from doortally.operators.crossings import (
    count_crossings_by_timestamp,
    compute_running_counts,
    get_pairable_crossings,
    with_min_future_occupancy,
)
from doortally.operators.ordered import Groups, apply_with_skew_handling
from doortally.schemas import CAMERA_DAY_KEYS

# Crossings are paired per camera, local date and gender, unless the policy pools genders.
PAIRING_KEYS = [*CAMERA_DAY_KEYS, "gender"]

# Maps each group's per-timestamp crossing counts (``steps``) to stays.
PairingPolicy = Callable[[DataFrame, Groups], DataFrame]


def pair_crossings(
    crossings: DataFrame, keys: Sequence[str], policy: PairingPolicy
) -> DataFrame:
    """Apply a pairing policy to the output of ``split_crossings``, grouped by ``keys``."""
    projected_df = crossings.select(*keys, "time", "is_entry")
    return apply_with_skew_handling(
        projected_df,
        keys,
        lambda df, groups: policy(count_crossings_by_timestamp(df, keys), groups),
    )


def pair_fifo(
    crossings: DataFrame, tz: str = DEFAULT_TZ, keys: Sequence[str] = PAIRING_KEYS
) -> DataFrame:
    """Pair each entry, in time order, with the earliest unmatched exit that is strictly later."""
    return pair_crossings(
        get_pairable_crossings(crossings, tz), keys, fifo_stays
    ).filter(isnotnull("time_out"))


def pair_lifo(
    crossings: DataFrame, tz: str = DEFAULT_TZ, keys: Sequence[str] = PAIRING_KEYS
) -> DataFrame:
    """Pair each exit with the most recent open entry. Unmatched entries have a null ``time_out``."""
    return pair_crossings(get_pairable_crossings(crossings, tz), keys, lifo_stays)


def pair_lifo_complete(
    crossings: DataFrame, tz: str = DEFAULT_TZ, keys: Sequence[str] = PAIRING_KEYS
) -> DataFrame:
    """Like :func:`pair_lifo`, but drop open entries and number the remaining pairs consecutively."""
    return pair_crossings(
        get_pairable_crossings(crossings, tz),
        keys,
        partial(lifo_stays, keep_open=False),
    )


def pair_latest_entry(
    crossings: DataFrame, tz: str = DEFAULT_TZ, keys: Sequence[str] = PAIRING_KEYS
) -> DataFrame:
    """Pair each exit with the immediately preceding entry, discarding older open entries."""
    runs_df = pair_crossings(get_pairable_crossings(crossings, tz), keys, entry_runs)
    return _select_stay_columns(
        runs_df.withColumnRenamed("latest_entry", "time_in"), keys
    )


def pair_earliest_entry(
    crossings: DataFrame, tz: str = DEFAULT_TZ, keys: Sequence[str] = PAIRING_KEYS
) -> DataFrame:
    """Pair each exit with the first entry since the previous exit."""
    runs_df = pair_crossings(get_pairable_crossings(crossings, tz), keys, entry_runs)
    return _select_stay_columns(
        runs_df.withColumnRenamed("earliest_entry", "time_in"), keys
    )


def pair_fifo_pooled(
    crossings: DataFrame, tz: str = DEFAULT_TZ, keys: Sequence[str] = CAMERA_DAY_KEYS
) -> DataFrame:
    """Pair crossings in FIFO order regardless of gender. Exits are deduplicated by timestamp, keeping the smallest id."""

    def pair_across_genders(df: DataFrame, groups: Groups) -> DataFrame:
        is_entry = col("is_entry")
        steps = (
            df.groupBy(
                *keys, "time", "is_entry", when(is_entry, col("id")).alias("entry_id")
            )
            .agg(
                min_by("gender", "id").alias("gender"),
                count_if(is_entry).alias("entries"),
            )
            .withColumn("exits", (~is_entry).cast("long"))
        )
        running_counts_df = compute_running_counts(
            groups.timeline(steps, "time", "is_entry", "entry_id")
        ).rows
        return match_by_queue_position(
            _add_queue_positions(running_counts_df.drop("is_entry")),
            groups,
            ["time", "gender"],
        )

    pairs_df = apply_with_skew_handling(
        get_pairable_crossings(crossings, tz), keys, pair_across_genders
    ).filter(isnotnull("time_out"))
    return pairs_df.select(
        *keys, "time_in", "time_out", "gender_in", "gender_out", dwell_us()
    )


def unmatched_crossings(
    crossings: DataFrame, tz: str = DEFAULT_TZ, keys: Sequence[str] = PAIRING_KEYS
) -> DataFrame:
    """Return the crossings that :func:`pair_fifo` leaves unmatched, as ``open_entry`` or ``orphan_exit``. Ties are broken by id."""

    def find_unmatched(df: DataFrame, groups: Groups) -> DataFrame:
        timeline = groups.timeline(
            count_crossings_by_timestamp(df, [*keys, "is_entry", "id"]),
            "time",
            "is_entry",
            "id",
        )
        running_counts_df = (
            compute_running_counts(timeline)
            .backwards()
            .sums_before(matched_ahead=col("matched"))
            .rows
        )
        # Entries are matched in order, so an entry is open if its position exceeds the group's total match count.
        excess_entries = (
            col("entries_before")
            + col("entries")
            - col("matched_before")
            - col("matched_ahead")
        )
        open_entries = least("entries", excess_entries)
        orphan_exits = col("exits") - col("matched")
        unmatched_count = when(col("is_entry"), open_entries).otherwise(orphan_exits)
        kind = when(col("is_entry"), "open_entry").otherwise("orphan_exit")
        exploded_df = groups.finer("id").unfold(
            running_counts_df.withColumns({"after": lit(0), "size": unmatched_count}),
            "copy",
        )
        return exploded_df.select(
            *keys, "id", col("time").alias("activity_date"), kind.alias("kind")
        )

    return apply_with_skew_handling(
        get_pairable_crossings(crossings, tz), keys, find_unmatched
    )


def fifo_stays(steps: DataFrame, groups: Groups) -> DataFrame:
    """FIFO pairing policy: return one row per entry, with a null ``time_out`` if it has no matching exit."""
    pairs_df = match_by_queue_position(
        _add_queue_positions(
            compute_running_counts(groups.timeline(steps, "time")).rows
        ),
        groups,
        ["time"],
    )
    return _select_stay_columns(
        pairs_df.withColumnRenamed("place", "pair_no"), groups.keys
    )


def lifo_stays(steps: DataFrame, groups: Groups, keep_open: bool = True) -> DataFrame:
    """LIFO pairing policy: return one row per entry, numbered by entry time and then by exit time."""
    occupancy_after_exits = (
        col("entries_before") - col("matched_before") - col("matched")
    )
    # Among simultaneous entries, the top of the stack exits first, so it gets the lowest pair number.
    # The number of earlier entries that never exit equals the minimum occupancy from this point on.
    pair_no_offset = col("entries_before") - (
        lit(0) if keep_open else col("lowest_ahead")
    )
    running_counts = compute_running_counts(groups.timeline(steps, "time"))
    ranges_df = (
        running_counts.rows if keep_open else with_min_future_occupancy(running_counts)
    ).select(
        *groups.keys,
        "time",
        (pair_no_offset + occupancy_after_exits + col("entries") + 1).alias(
            "number_plus_level"
        ),
        _explode_queue_ranges(occupancy_after_exits, occupancy_after_exits),
    )
    # Entries and exits alternate at each stack level, so an entry's exit is the next row.
    level_timeline = groups.finer("level").timeline(
        groups.unfold(ranges_df, "level"), "time", "is_entry"
    )
    entries_df = (
        level_timeline.backwards()
        .previous(time_out=col("time"))
        .rows.filter("is_entry")
    )
    stays_df = entries_df.withColumns(
        {"pair_no": col("number_plus_level") - col("level"), "time_in": col("time")}
    )
    return _select_stay_columns(
        stays_df if keep_open else stays_df.filter(isnotnull("time_out")), groups.keys
    )


def entry_runs(steps: DataFrame, groups: Groups) -> DataFrame:
    """Pairing policy: match each run of consecutive entries with the exit that ends it.

    Output columns: the keys, ``pair_no``, ``earliest_entry``, ``latest_entry`` and ``time_out``.
    """
    time = col("time")
    has_entries = col("entries") > 0
    has_exits = col("exits") > 0
    in_run = isnotnull("latest_entry")
    ends_run = has_exits & in_run
    starts_run = has_entries & (has_exits | ~in_run)
    runs = (
        groups.timeline(steps, "time")
        .previous(latest_entry=when(has_entries, time))
        .maxima_before(earliest_entry=when(starts_run, time))
        .then(lambda df: df.filter(ends_run))
        .sums_before(runs_before=lit(1))
    )
    pair_no = (col("runs_before") + 1).alias("pair_no")
    return runs.rows.select(
        *groups.keys, pair_no, "earliest_entry", "latest_entry", time.alias("time_out")
    )


def match_by_queue_position(
    ranges_df: DataFrame, groups: Groups, columns: Sequence[str]
) -> DataFrame:
    """Match the entry and the exit that share a queue position (``place``) within a group.

    ``ranges_df`` has ``is_entry`` and the position range ``after + 1 .. after + size``. Each of ``columns``
    is returned twice, as ``<name>_in`` and ``<name>_out``.
    """
    positions_df = groups.unfold(ranges_df, "place")
    return (
        positions_df.groupBy(*groups.keys, "block", "place")
        .agg(*entry_exit_aggregates(columns))
        .drop("block")
    )


def entry_exit_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return aggregates that pivot a stay's entry and exit rows into ``<name>_in`` and ``<name>_out`` columns."""
    is_entry = col("is_entry")
    return [
        F.max(when(condition, col(name))).alias(f"{name}_{suffix}")
        for name in columns
        for condition, suffix in [(is_entry, "in"), (~is_entry, "out")]
    ]


def dwell_us() -> Column:
    return micros_between("time_in", "time_out").alias("dwell_us")


def _add_queue_positions(running_counts_df: DataFrame) -> DataFrame:
    return running_counts_df.select(
        "*", _explode_queue_ranges(col("entries_before"), col("matched_before"))
    )


def _explode_queue_ranges(entry_offset: Column, exit_offset: Column) -> Column:
    def build_range(is_entry: bool, offset: Column, size_col: str) -> Column:
        return struct(
            lit(is_entry).alias("is_entry"),
            offset.alias("after"),
            col(size_col).alias("size"),
        )

    return inline(
        array(
            build_range(True, entry_offset, "entries"),
            build_range(False, exit_offset, "matched"),
        )
    )


def _select_stay_columns(pairs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return pairs_df.select(*keys, "pair_no", "time_in", "time_out", dwell_us())
