"""Per-camera health reports: invalid counter readings, outages, clock skew and feed reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    median,
    sequence,
    struct,
    unix_date,
    when,
)

from doortally.functions.clock import (
    DEFAULT_TZ,
    HOUR,
    bucket_start,
    instant_at_local_hour,
    local_date,
    micros_between,
)
from doortally.functions.labels import format_utc_offset
from doortally.functions.nulls import all_not_null
from doortally.functions.timetext import parse_offset_micros, parse_instant
from doortally.operators.counters import get_far_readings
from doortally.operators.detections import get_timestamped_detections
from doortally.operators.ordered import (
    Groups,
    preceding_rows_window,
    apply_with_skew_handling,
)
from doortally.operators.sets import union_all
from doortally.periods import OPENING_HOUR
from doortally.reports.traffic import camera_day_visitors
from doortally.schemas import (
    CAMERA_KEYS,
    CAMERA_DAY_KEYS,
    COUNTER_COLUMNS,
    MEASURES,
    TRACK_KEYS,
)


def counter_faults(line_counts: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Return one row per reading and violated rule: ``missing``, ``negative``, ``split_exceeds_total`` or ``fell``."""
    readings = get_far_readings(line_counts, tz)
    columns = ["id", "fault", *CAMERA_KEYS, "recording_time"]

    def split_exceeds_total(measure: str) -> Column:
        total, female, male = (
            col(f"{prefix}_{measure}").cast("long")
            for prefix in ("visitor", "female", "male")
        )
        return (least(total, female, male) >= 0) & (female + male > total)

    rules = {
        "missing": ~all_not_null(*COUNTER_COLUMNS),
        "negative": least(*COUNTER_COLUMNS) < 0,
        "split_exceeds_total": greatest(*map(split_exceeds_total, MEASURES)),
    }
    faults = explode(
        array(*(when(is_violated, fault) for fault, is_violated in rules.items()))
    )
    row_level_faults = (
        readings.withColumn("fault", faults)
        .filter(isnotnull("fault"))
        .select(columns)
        .distinct()
    )
    return row_level_faults.unionByName(
        apply_with_skew_handling(
            readings.filter(col("visitor_in") >= 0),
            CAMERA_DAY_KEYS,
            _find_counter_decreases,
        )
    )


def _find_counter_decreases(readings: DataFrame, days: Groups) -> DataFrame:
    """Return readings whose entry counter is lower than that of the previous reading.

    Readings with the same timestamp are ordered by count, so only the first of them can be a decrease.
    """
    counts_by_timestamp = readings.groupBy(*CAMERA_DAY_KEYS, "recording_time").agg(
        F.min(struct("visitor_in", "id")).alias("first"),
        F.max("visitor_in").alias("highest"),
    )
    with_previous = (
        days.timeline(counts_by_timestamp, "recording_time")
        .previous(previous=col("highest"))
        .rows
    )
    decreases = with_previous.filter(col("first.visitor_in") < col("previous"))
    return decreases.select(
        "first.id", lit("fell").alias("fault"), *CAMERA_KEYS, "recording_time"
    )


def camera_outages(
    line_counts: DataFrame, tz: str = DEFAULT_TZ, gap_threshold_us: int = 2 * HOUR
) -> DataFrame:
    """Return business-hour gaps in readings longer than ``gap_threshold_us``, from each camera's first date to its last.

    An outage cannot fit inside a bucket the size of the threshold, so only each bucket's first and last
    readings are kept, reducing a camera-day to about a dozen rows. The gaps between buckets, plus the
    open-ended gaps before the first and after the last, are then clipped to the business hours of each
    date they overlap.
    """
    camera_window = Window.partitionBy(CAMERA_KEYS).orderBy("first")
    gap_before = struct(
        F.lag("last").over(camera_window).alias("start"), col("first").alias("end")
    )
    gap_after = struct(
        col("last").alias("start"), lead("first").over(camera_window).alias("end")
    )
    first_day = unix_date(local_date(coalesce("start", "end"), tz))
    last_day = unix_date(local_date(coalesce("end", "start"), tz))
    return (
        get_far_readings(line_counts, tz)
        .groupBy(*CAMERA_KEYS, bucket_start("recording_time", gap_threshold_us))
        .agg(
            F.min("recording_time").alias("first"),
            F.max("recording_time").alias("last"),
        )
        .withColumn(
            "silences", array(gap_before, when(gap_after.end.isNull(), gap_after))
        )
        .select(*CAMERA_KEYS, inline("silences"))
        .withColumn("day", explode(sequence(first_day, last_day)))
        .withColumn("date", date_from_unix_date("day"))
        .select(
            *CAMERA_DAY_KEYS,
            greatest("start", instant_at_local_hour("date", OPENING_HOUR, tz)).alias(
                "gap_start"
            ),
            least("end", instant_at_local_hour("date", 24, tz)).alias("gap_end"),
        )
        .withColumn("gap_us", micros_between("gap_start", "gap_end"))
        .filter(col("gap_us") > gap_threshold_us)
    )


def camera_clock_audit(detections: DataFrame) -> DataFrame:
    """Return the UTC offsets in each camera's timestamp strings and the lag between recording and arrival.

    Reports interpret these strings as local time, so they are distorted by a non-local offset or by
    frames timestamped after their arrival (counted in ``ahead``).
    """
    is_parseable = isnotnull("recorded")
    offset_label = coalesce(
        format_utc_offset(col("offset")),
        when(col("readable"), "none").otherwise("unreadable"),
    )
    lag = micros_between("recorded", "created_at")
    return (
        detections.filter(all_not_null(*CAMERA_KEYS))
        .withColumn("recorded", parse_instant("recording_time"))
        .groupBy(
            *CAMERA_KEYS,
            is_parseable.alias("readable"),
            when(is_parseable, parse_offset_micros("recording_time")).alias("offset"),
        )
        .agg(
            count("*").alias("sightings"),
            F.min(lag).alias("min_lag_us"),
            F.max(lag).alias("max_lag_us"),
            count_if(lag < 0).alias("ahead"),
        )
        .select(
            *CAMERA_KEYS,
            offset_label.alias("clock"),
            "sightings",
            "min_lag_us",
            "max_lag_us",
            "ahead",
        )
    )


def feed_reconciliation(
    line_counts: DataFrame,
    crossings: DataFrame,
    detections: DataFrame,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Return each camera's daily entry counts from counter readings, crossings and tracks; null where a feed has no data."""
    track_counts = (
        get_timestamped_detections(detections, "far")
        .groupBy(TRACK_KEYS)
        .agg(F.min("seen_at").cast("date").alias("date"))
        .groupBy(CAMERA_DAY_KEYS)
        .agg(count("*").alias("far_tracks"))
    )
    return (
        union_all(_entries_by_feed(line_counts, crossings, tz), track_counts)
        .groupBy(CAMERA_DAY_KEYS)
        .agg(
            *(
                F.max(measure).alias(measure)
                for measure in ("counter_entries", "crossing_entries", "far_tracks")
            )
        )
        .withColumn("difference", col("counter_entries") - col("crossing_entries"))
    )


def missing_day_estimates(
    line_counts: DataFrame, crossings: DataFrame, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Return ``visitors`` and its ``source`` for every date from a counting camera's first to its last.

    Dates with no ``counter`` readings are imputed from ``crossings``, scaled by the camera's median
    counter-to-crossings ratio. Failing that, the value is ``interpolated`` between the nearest dates with
    counter readings. Imputed values are never used as inputs to other estimates.
    """
    camera_window = Window.partitionBy(CAMERA_KEYS)
    counter_entries = col("counter_entries")
    observation = when(
        counter_entries.isNotNull(), struct("date", counter_entries.alias("visitors"))
    )
    agg_exprs = [
        F.max(name).alias(name) for name in ("counter_entries", "crossing_entries")
    ]
    daily_entries = (
        _entries_by_feed(line_counts, crossings, tz)
        .groupBy(CAMERA_DAY_KEYS)
        .agg(*agg_exprs)
    )
    daily_entries = daily_entries.withColumns(
        {
            "ratio": median(counter_entries / col("crossing_entries")).over(
                camera_window
            ),
            "before": F.max(observation).over(camera_window.orderBy("date")),
            "after": F.min(observation).over(
                preceding_rows_window(CAMERA_KEYS, [desc("date")])
            ),
            "days_to_next": coalesce(
                datediff(lead("date").over(camera_window.orderBy("date")), "date"),
                lit(1),
            ),
        }
    )
    date_spine = (
        daily_entries.filter(coalesce("before", "after").isNotNull())
        .withColumn("later", explode(sequence(lit(0), col("days_to_next") - 1)))
        .withColumn("date", date_add("date", "later"))
    )
    prev_obs = col("before")
    next_obs = col("after")
    is_original_row = col("later") == 0
    weighted_sum = prev_obs.visitors * datediff(
        next_obs.date, "date"
    ) + next_obs.visitors * datediff("date", prev_obs.date)
    visitors_by_source = {
        "counter": when(is_original_row, counter_entries),
        "crossings": when(is_original_row, col("crossing_entries") * col("ratio")),
        "interpolated": coalesce(
            weighted_sum / datediff(next_obs.date, prev_obs.date),
            prev_obs.visitors,
            next_obs.visitors,
        ),
    }
    source = coalesce(
        *(
            when(visitors.isNotNull(), name)
            for name, visitors in visitors_by_source.items()
        )
    )
    return date_spine.select(
        *CAMERA_DAY_KEYS,
        source.alias("source"),
        coalesce(*visitors_by_source.values()).alias("visitors"),
    )


def _entries_by_feed(
    line_counts: DataFrame, crossings: DataFrame, tz: str
) -> DataFrame:
    """Return ``counter_entries`` and ``crossing_entries`` per camera and date, as a separate row for each feed."""
    counter_entries = camera_day_visitors(line_counts, tz).withColumnRenamed(
        "visitors", "counter_entries"
    )
    crossing_entries = (
        crossings.filter(
            (col("activity") == "in") & all_not_null(*CAMERA_KEYS, "activity_date")
        )
        .groupBy(local_date("activity_date", tz).alias("date"), *CAMERA_KEYS)
        .agg(count_distinct("id").alias("crossing_entries"))
    )
    return union_all(counter_entries, crossing_entries)
