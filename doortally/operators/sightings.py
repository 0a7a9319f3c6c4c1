"""Match entries to the faces that a zone's near cameras detect just afterwards, without a range join to frames."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from doortally.functions.clock import SECOND
from doortally.functions.numbers import floor_to_multiple
from doortally.operators.sets import union_all
from doortally.schemas import TRACK_KEYS, ZONE_KEYS

# A sighting matches an entry if it occurs between 0 and this many microseconds after it, inclusive.
MAX_SIGHTING_DELAY = 5 * SECOND

CELL_KEYS = [*ZONE_KEYS, "cell"]


def assign_entry_cells(entries_df: DataFrame) -> DataFrame:
    """Assign each entry to a time bucket (``cell``) of width ``MAX_SIGHTING_DELAY``, based on its ``activity_date``."""
    return entries_df.withColumn(
        "cell", floor_to_multiple(unix_micros("activity_date"), MAX_SIGHTING_DELAY)
    )


def explode_sighting_cells(sightings_df: DataFrame) -> DataFrame:
    """Explode each sighting into the two time buckets whose entries it can match: that of ``sighted_at`` and the previous one."""
    cell_start = floor_to_multiple(unix_micros("sighted_at"), MAX_SIGHTING_DELAY)
    return sightings_df.withColumn(
        "cell", explode(array(cell_start, cell_start - MAX_SIGHTING_DELAY))
    )


def match_sightings(entries_df: DataFrame, sightings_df: DataFrame) -> DataFrame:
    """Add to each entry the distinct count of matching ``tracks`` and the delay to the first sighting (``first_delay_us``).

    Both inputs must already have a ``cell`` time bucket. A track matches a cell's entries up to its last frame
    in that cell, and again from ``MAX_SIGHTING_DELAY`` before its first frame in the next. These boundaries
    become +1/-1 events, and each entry's track count is the cell's running sum at the entry's timestamp.
    """
    event_time = col("at")
    cell_start = col("cell")
    frames_df = sightings_df.select(
        *TRACK_KEYS, "cell", unix_micros("sighted_at").alias("at")
    )
    in_cell = event_time < cell_start + MAX_SIGHTING_DELAY
    track_bounds_df = frames_df.groupBy(*TRACK_KEYS, "cell").agg(
        coalesce(F.max(when(in_cell, event_time)) + 1, cell_start).alias("leaves"),
        coalesce(
            F.min(when(~in_cell, event_time)) - MAX_SIGHTING_DELAY,
            cell_start + MAX_SIGHTING_DELAY,
        ).alias("returns"),
    )

    def build_delta(timestamp: Column, delta: int) -> Column:
        return struct(timestamp.alias("at"), lit(delta).alias("change"))

    deltas = array(
        build_delta(cell_start, 1),
        build_delta(col("leaves"), -1),
        build_delta(greatest("leaves", "returns"), 1),
    )
    entries_df = entries_df.withColumn("at", unix_micros("activity_date"))
    events_df = union_all(
        track_bounds_df.select(*CELL_KEYS, inline(deltas)),
        frames_df.select(*CELL_KEYS, event_time, event_time.alias("frame_at")),
        entries_df.select(*CELL_KEYS, event_time, lit(True).alias("has_entry")),
    )
    events_by_time_df = events_df.groupBy(*CELL_KEYS, "at").agg(
        F.sum("change").alias("change"),
        F.min("frame_at").alias("frame_at"),
        F.max("has_entry").alias("has_entry"),
    )
    cell_window = Window.partitionBy(CELL_KEYS)
    delay = F.min("frame_at").over(cell_window.orderBy(event_time.desc())) - event_time
    metrics_df = events_by_time_df.withColumns(
        {
            "tracks": coalesce(
                F.sum("change").over(cell_window.orderBy(event_time)), lit(0)
            ),
            "first_delay_us": when(delay <= MAX_SIGHTING_DELAY, delay),
        }
    )
    entry_metrics_df = metrics_df.filter("has_entry").select(
        *CELL_KEYS, "at", "tracks", "first_delay_us"
    )
    return entries_df.join(entry_metrics_df, [*CELL_KEYS, "at"]).drop("at")
