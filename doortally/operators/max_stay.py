"""FIFO pairing of entries and exits, in which an unmatched entry expires after a maximum stay.

Number a group's entries in order, and let ``dequeued`` count those that have been paired or have
timed out. A step with n exits first skips the timed-out entries and then dequeues up to n more:

    dequeued = min(max(dequeued, timed_out) + n, arrived)

A group that fits in one task evaluates this recurrence sequentially in a single pass. A hot group must
be split across tasks. In terms of ``surplus``, which is ``dequeued`` minus cumulative exits, each step
is a clamp between ``low`` and ``high`` bounds that depend only on running counts. Within a period no
longer than the maximum stay, no entry can both arrive and time out, so no ``low`` exceeds an earlier
``high`` and consecutive clamps compose into one: the running maximum of ``low`` and the running minimum
of ``high``. Only the periods themselves must be processed sequentially.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from doortally.functions.clock import DEFAULT_TZ, HOUR, bucket_start, add_micros
from doortally.functions.nulls import all_not_null
from doortally.operators.crossings import (
    count_crossings_by_timestamp,
    get_pairable_crossings,
)
from doortally.operators.ordered import (
    Groups,
    HotGroups,
    Timeline,
    apply_with_skew_handling,
)
from doortally.operators.pairing import dwell_us, match_by_queue_position
from doortally.schemas import ZONE_KEYS

_CHUNK = 128


def pair_zone_max_stay(
    crossings: DataFrame, tz: str = DEFAULT_TZ, max_stay: int = 2 * HOUR
) -> DataFrame:
    """Pair crossings into stays of at most ``max_stay`` microseconds per zone and gender, across cameras and dates."""
    events = get_pairable_crossings(crossings, tz).withColumnRenamed(
        "device_id", "device"
    )
    return pair_within_max_stay(events, [*ZONE_KEYS, "gender"], "device", max_stay)


def pair_within_max_stay(
    events: DataFrame, keys: Sequence[str], label: str, max_stay: Column | int
) -> DataFrame:
    """Pair each entry with its group's first unmatched exit that follows within ``max_stay`` microseconds.

    ``events`` must have the keys, ``time``, ``is_entry`` and a ``label`` column, which breaks ties between
    simultaneous events and is returned for both the entry and the exit. ``max_stay`` may depend on the keys.
    """

    def pair_groups(df: DataFrame, groups: Groups) -> DataFrame:
        pair_fn = (
            _pair_in_sections if isinstance(groups, HotGroups) else _pair_in_one_pass
        )
        pairs = pair_fn(df, groups, label, max_stay)
        return pairs.select(
            *keys,
            "pair_no",
            f"{label}_in",
            "time_in",
            f"{label}_out",
            "time_out",
            dwell_us(),
        )

    return apply_with_skew_handling(
        events.filter(all_not_null(*keys, "time", "is_entry")), keys, pair_groups
    )


def _pair_in_one_pass(
    events: DataFrame, groups: Groups, label: str, max_stay: Column | int
) -> DataFrame:
    keys = list(groups.keys)

    def match_fifo(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in ("is_entry", "time", "is_labelled", label)]
        )
        times = group["time"].to_numpy()
        deadlines = group["deadline"].to_numpy()
        num_exits = np.count_nonzero(~group["is_entry"].to_numpy())
        timed_out, arrived = (
            np.searchsorted(timestamps[num_exits:], times[:num_exits]).tolist()
            for timestamps in (deadlines, times)
        )
        pairs, dequeued = [], 0
        for exit_idx, (low, high) in enumerate(zip(timed_out, arrived)):
            if (dequeued := max(dequeued, low)) < high:
                pairs.append((num_exits + dequeued, exit_idx))
                dequeued += 1
        entry_rows, exit_rows = (
            group.take(indices) for indices in np.array(pairs, int).reshape(-1, 2).T
        )
        return pa.table(
            {name: entry_rows[name] for name in keys}
            | {"pair_no": np.arange(1, len(pairs) + 1)}
            | {f"{label}_in": entry_rows[label], "time_in": entry_rows["time"]}
            | {f"{label}_out": exit_rows[label], "time_out": exit_rows["time"]}
        )

    input_df = events.select(
        *keys,
        "is_entry",
        label,
        isnotnull(label).alias("is_labelled"),
        unix_micros("time").alias("time"),
        unix_micros(add_micros("time", max_stay)).alias("deadline"),
    )
    pair_cols = [
        col(name).alias(f"{name}_{direction}")
        for direction in ("in", "out")
        for name in (label, "time")
    ]
    schema = input_df.select(
        *keys, lit(0).cast("long").alias("pair_no"), *pair_cols
    ).schema
    pairs = input_df.groupBy(keys).applyInArrow(match_fifo, schema.toNullable())
    return pairs.withColumns(
        {name: timestamp_micros(name) for name in ("time_in", "time_out")}
    )


def _pair_in_sections(
    events: DataFrame, groups: Groups, label: str, max_stay: Column | int
) -> DataFrame:
    positions = _add_queue_positions(
        _compute_clamp_bounds(
            count_crossings_by_timestamp(events, [*groups.keys, "is_entry", label]),
            groups,
            label,
            max_stay,
        )
    )
    ranges = positions.sums_before(
        pairs_before=when(~col("is_entry"), col("size"))
    ).rows
    skipped = col("after") - col("pairs_before")
    pairs = match_by_queue_position(
        ranges.withColumn("skipped", skipped), groups, ["time", label, "skipped"]
    )
    return pairs.filter(isnotnull("time_out")).withColumn(
        "pair_no", col("place") - col("skipped_out")
    )


def _compute_clamp_bounds(
    steps: DataFrame, groups: Groups, label: str, max_stay: Column | int
) -> Timeline:
    """Add ``period`` and running counts to every step, and the ``low`` and ``high`` bounds to exit steps."""
    is_deadline = col("is_deadline")
    is_exit = ~col("is_entry")
    entries = col("entries")
    deadline_flags = when(is_exit, lit([False])).otherwise(lit([False, True]))
    with_deadlines = steps.withColumn(
        "is_deadline", explode(deadline_flags)
    ).withColumn(
        "time", when(is_deadline, add_micros("time", max_stay)).otherwise(col("time"))
    )
    running_counts = groups.timeline(
        with_deadlines, "time", "is_entry", label, "is_deadline"
    ).sums_before(
        arrived=when(~is_deadline, entries),
        timed_out=when(is_deadline, entries),
        exits_before=col("exits"),
    )
    bound_cols = {
        "period": bucket_start("time", max_stay),
        "low": when(is_exit, col("timed_out") - col("exits_before")),
        "high": when(is_exit, col("arrived") - col("exits_before") - col("exits")),
    }
    return running_counts.then(
        lambda df: df.filter(~is_deadline).withColumns(bound_cols)
    )


def _add_queue_positions(bounds: Timeline) -> Timeline:
    """Add the range of queue positions, ``after + 1 .. after + size``, that each step enqueues or dequeues."""
    is_entry = col("is_entry")
    arrived = col("arrived")
    surplus = _clamp(
        col("opening_surplus"), col("low_before"), -col("minus_high_before")
    )
    dequeued = greatest(surplus, "low") + col("exits_before")
    position_cols = {
        "after": when(is_entry, arrived).otherwise(dequeued),
        "size": when(is_entry, col("entries")).otherwise(
            least("exits", arrived - dequeued)
        ),
    }
    period_keys = [*bounds.keys, "period"]
    opening_surplus_df = _compute_opening_surplus(bounds.rows, bounds.keys)
    return (
        bounds.regrouped(period_keys)
        .maxima_before(low_before=col("low"), minus_high_before=-col("high"))
        .then(
            lambda df: df.join(opening_surplus_df, period_keys, "left").withColumns(
                position_cols
            )
        )
        .regrouped(bounds.keys)
    )


def _compute_opening_surplus(bounds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the surplus at the start of each period, or null for the first period.

    A period whose ``low`` reaches its own ``high`` or the previous period's resets the state, as happens
    after any gap of at least the maximum stay. Each reset starts a new run (``spell``). Only the per-period
    summaries within a run are folded together, so their number depends on elapsed time, not event volume.
    """
    period_window = Window.partitionBy(*keys).orderBy("period")
    period_runs = (
        bounds.groupBy(*keys, "period")
        .agg(F.max("low").alias("low"), F.min("high").alias("high"))
        .filter(isnotnull("low"))
        .withColumn(
            "forgets", col("low") >= least("high", lag("high").over(period_window))
        )
        .withColumn("spell", count_if("forgets").over(period_window))
        .groupBy(*keys, "spell")
        .agg(sort_array(collect_list(struct("period", "low", "high"))).alias("periods"))
    )

    def apply_period(surplus: Column, period: Column) -> Column:
        return _clamp(surplus, period.low, period.high)

    def apply_chunk(surplus: Column, chunk: Column) -> Column:
        return aggregate(chunk, surplus, apply_period)

    # Collecting a fold's intermediate states is quadratic in array length, so scan across chunks and then within each.
    chunk_starts = sequence(lit(1), size("periods"), lit(_CHUNK))
    chunks = transform(chunk_starts, lambda start: F.slice("periods", start, _CHUNK))
    return (
        period_runs.select(
            *keys, _explode_with_fold_state(chunks, lit(None).cast("long"), apply_chunk)
        )
        .select(
            *keys, _explode_with_fold_state(col("item"), col("state"), apply_period)
        )
        .select(
            *keys,
            "item.period",
            apply_period(col("state"), col("item")).alias("closing"),
        )
        .select(
            *keys, "period", lag("closing").over(period_window).alias("opening_surplus")
        )
    )


def _explode_with_fold_state(
    items: Column, initial_state: Column, fold_fn: Callable[[Column, Column], Column]
) -> Column:
    """Explode an array into rows of each ``item`` and the fold ``state`` before it (an exclusive scan)."""
    states = aggregate(
        items,
        array(initial_state),
        lambda acc, item: array_append(acc, fold_fn(element_at(acc, -1), item)),
    )
    return inline(arrays_zip(items, F.slice(states, 1, size(items)))).alias(
        "item", "state"
    )


def _clamp(value: Column, low: Column, high: Column) -> Column:
    return least(greatest(value, low), high)
