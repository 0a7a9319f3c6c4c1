"""Zone occupancy and footfall over time, computed from crossings and tracks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    map_from_entries,
    max_by,
    min_by,
    posexplode,
    sequence,
    struct,
    try_element_at,
    weekday,
    when,
)

from doortally.functions.clock import (
    DEFAULT_TZ,
    FIVE_MINUTES,
    bucket_start,
    add_micros,
    wall_time,
)
from doortally.operators.crossings import (
    count_crossings_by_timestamp,
    count_hourly_entries,
    compute_running_counts,
    zone_crossings,
)
from doortally.operators.detections import get_timestamped_detections
from doortally.operators.ordered import Groups, apply_with_skew_handling
from doortally.operators.tracks import track_spans
from doortally.schemas import TRACK_KEYS, ZONE_KEYS, ZONE_DAY_KEYS
from doortally.workspace import checkpoint

# Sliding window duration. The slide interval is five minutes.
WINDOW_LENGTH = 3 * FIVE_MINUTES


def zone_occupancy(crossings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Compute occupancy per zone and five-minute bucket. The count resets to 0 each date and is never negative."""
    return occupancy_by_bucket(zone_crossings(crossings, tz)).drop("date")


def occupancy_by_bucket(crossings: DataFrame) -> DataFrame:
    """Compute :func:`zone_occupancy` from the output of ``zone_crossings``, keeping the ``date`` column."""
    occupancy_before = col("entries_before") - col("matched_before")
    occupancy_after_first_exit = when(col("matched") > 0, occupancy_before - 1)
    occupancy_after = occupancy_before - col("matched") + col("entries")

    def aggregate_buckets(df: DataFrame, zone_days: Groups) -> DataFrame:
        running_counts = compute_running_counts(
            zone_days.timeline(
                count_crossings_by_timestamp(df.distinct(), ZONE_DAY_KEYS), "time"
            )
        ).rows
        return running_counts.groupBy(
            *ZONE_DAY_KEYS, bucket_start("time").alias("bucket_start")
        ).agg(
            F.sum("entries").alias("entries"),
            F.sum("exits").alias("exits"),
            F.sum(col("exits") - col("matched")).alias("ignored_exits"),
            F.max(greatest(occupancy_after_first_exit, occupancy_after)).alias("peak"),
            max_by(occupancy_after, "time").alias("closing"),
        )

    return apply_with_skew_handling(crossings, ZONE_DAY_KEYS, aggregate_buckets)


def explode_sliding_windows(crossings: DataFrame) -> DataFrame:
    """Explode ``zone_crossings`` output to one row per crossing and sliding window, adding ``window_start``."""
    starts = [
        add_micros(bucket_start("time"), -offset)
        for offset in range(0, WINDOW_LENGTH, FIVE_MINUTES)
    ]
    return crossings.withColumn("window_start", explode(array(starts)))


def sliding_footfall(windowed_crossings: DataFrame) -> DataFrame:
    """Count entries and exits per zone and window from :func:`explode_sliding_windows`, deduplicated by id."""
    is_entry = col("is_entry")
    window_end = add_micros("window_start", WINDOW_LENGTH).alias("window_end")
    return (
        windowed_crossings.select(*ZONE_KEYS, "window_start", "id", is_entry)
        .distinct()
        .groupBy(*ZONE_KEYS, "window_start")
        .agg(
            window_end,
            count_if(is_entry).alias("entries"),
            count_if(~is_entry).alias("exits"),
        )
    )


def weekday_hour_profile(crossings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Aggregate entries per zone, weekday (Monday is 1) and hour, over the dates on which the zone had entries."""
    open_days = (
        count_hourly_entries(crossings, tz)
        .groupBy(ZONE_DAY_KEYS)
        .agg(map_from_entries(collect_list(struct("hour", "entries"))).alias("by_hour"))
    )
    entries = coalesce(try_element_at("by_hour", "hour"), lit(0))
    return (
        open_days.withColumn("hour", explode(sequence(lit(0), lit(23))))
        .groupBy(*ZONE_KEYS, (weekday("date") + 1).alias("weekday"), "hour")
        .agg(
            count("*").cast("int").alias("open_days"),
            F.sum(entries).alias("entries"),
            avg(entries).alias("mean_entries"),
            F.max(entries).alias("max_entries"),
        )
    )


def concurrent_tracks(detections: DataFrame) -> DataFrame:
    """Return the peak number of concurrent far-camera tracks per zone and date, and when it was first reached."""
    is_end = col("is_end") == 1
    active_tracks = col("still_there") + col("starts")

    def compute_peaks(spans: DataFrame, zone_days: Groups) -> DataFrame:
        deltas = (
            spans.select(
                *ZONE_DAY_KEYS, posexplode(array("start", "end")).alias("is_end", "at")
            )
            .groupBy(*ZONE_DAY_KEYS, "at")
            .agg(count_if(~is_end).alias("starts"), count_if(is_end).alias("ends"))
        )
        running_counts = (
            zone_days.timeline(deltas, "at")
            .sums_before(still_there=col("starts") - col("ends"))
            .rows
        )
        return running_counts.groupBy(ZONE_DAY_KEYS).agg(
            F.sum("starts").alias("tracks"),
            F.max(active_tracks).alias("peak"),
            wall_time(min_by("at", struct(-active_tracks, "at"))).alias("peak_at"),
        )

    frames = get_timestamped_detections(detections, "far").withColumn(
        "date", col("seen_at").cast("date")
    )
    spans = track_spans(frames, ["date", *TRACK_KEYS]).select(
        *ZONE_DAY_KEYS, "start", "end"
    )
    return apply_with_skew_handling(checkpoint(spans), ZONE_DAY_KEYS, compute_peaks)
