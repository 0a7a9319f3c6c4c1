"""Rank camera-days by how likely it is that the camera is blocked, moved or failing.

Each camera-day is summarized as a few *signals* derived from all three feeds. A camera's baseline is the
median of each signal over its days with data, and a day's anomaly score is its robust z-score against that
baseline. Volumes are adjusted for fleet-wide variation, so that holidays and data store outages are not
flagged as camera faults.
"""

import math
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count_if,
    create_map,
    date_from_unix_date,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    lead,
    least,
    lit,
    log1p,
    median,
    size,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from doortally.functions.clock import (
    DEFAULT_TZ,
    FIVE_MINUTES,
    local_date,
    micros_between,
)
from doortally.functions.nulls import all_not_null
from doortally.functions.numbers import array_literal, as_column
from doortally.functions.timetext import parse_instant
from doortally.operators.numbering import number_rows
from doortally.operators.sets import union_all
from doortally.schemas import CAMERA_KEYS, CAMERA_DAY_KEYS, COUNTER_COLUMNS
from doortally.workspace import checkpoint


class Symptom(NamedTuple):
    """The suspected fault when a signal is far below or above its baseline, or None if that direction is harmless."""

    too_low: str | None
    too_high: str | None


SYMPTOMS = {
    "readings": Symptom("failing", None),
    "crossings": Symptom("blocked", None),
    "frames": Symptom("blocked", "moved"),
    "counted_per_crossing": Symptom("failing", "failing"),
    "exit_share": Symptom("moved", "moved"),
    "confidence": Symptom("blocked", None),
    "broken_share": Symptom(None, "failing"),
    "late_share": Symptom(None, "failing"),
}

VOLUME_SIGNALS = ["readings", "crossings", "frames"]

# Minimum days needed to estimate a camera's baseline, and minimum cameras needed to estimate the fleet effect.
MIN_DAYS = 5
MIN_CAMERAS = 5

# A fleet-wide gap of over a year is not treated as an outage: it separates the service period from outlier dates.
_DAYS_PER_YEAR = 366

# The median absolute deviation of a normal distribution is this fraction of its standard deviation.
_MAD_PER_SIGMA = 0.6745


def camera_fault_scores(
    line_counts: DataFrame,
    crossings: DataFrame,
    detections: DataFrame,
    tz: str = DEFAULT_TZ,
    alert_threshold: float = 4.0,
) -> DataFrame:
    """Return a fault ``score`` and ``rank`` for every in-service camera-day, including days without data.

    A camera is in service from its first day with data to the fleet's last. ``silent_days`` is the length of the data
    gap containing the day, which distinguishes a decommissioned camera from one that has just failed.

    ``signal`` names the day's worst symptom and ``score`` is its absolute z-score. At or above ``alert_threshold``,
    ``suspect`` gives the likely fault. Days without a symptom, or without enough history, score 0.
    """
    camera_days = checkpoint(
        _fill_missing_service_days(
            checkpoint(_aggregate_daily_counts(line_counts, crossings, detections, tz))
        )
    )
    scored = _select_worst_symptoms(
        _add_robust_z_scores(_remove_fleet_effect(_compute_signals(camera_days)))
    ).select(
        *CAMERA_DAY_KEYS,
        zeroifnull("worst.score").alias("score"),
        when(F.col("worst.score") > 0, F.col("worst.signal")).alias("signal"),
        when(F.col("worst.score") >= alert_threshold, F.col("worst.suspect")).alias(
            "suspect"
        ),
        *VOLUME_SIGNALS,
        "silent_days",
    )
    return number_rows(checkpoint(scored), [desc("score"), *CAMERA_DAY_KEYS], "rank")


def _aggregate_daily_counts(
    line_counts: DataFrame, crossings: DataFrame, detections: DataFrame, tz: str
) -> DataFrame:
    """Compute metrics per camera and date in a single aggregation over all three feeds."""

    def normalize_feed(
        feed: DataFrame,
        volume: str,
        event_time: Column,
        is_invalid: Column,
        **columns: Column
    ) -> DataFrame:
        columns |= {"volume": lit(volume), "time": event_time, "broken": is_invalid}
        return feed.select(
            *CAMERA_KEYS,
            "created_at",
            *(value.alias(name) for name, value in columns.items()),
        )

    activity = F.col("activity")
    confidence = F.col("confidence")
    has_invalid_counter = ~all_not_null(*COUNTER_COLUMNS) | (
        least(*COUNTER_COLUMNS) < 0
    )
    # Take the lesser of the total and its gender breakdown, so a spike in only one does not become the daily count.
    visitor_count = least(
        F.col("visitor_in"), F.col("female_in").cast("long") + F.col("male_in")
    )
    records = union_all(
        normalize_feed(
            line_counts,
            "readings",
            F.col("recording_time"),
            has_invalid_counter,
            counted=when(~has_invalid_counter, visitor_count),
        ),
        normalize_feed(
            crossings,
            "crossings",
            F.col("activity_date"),
            activity.isNull(),
            is_exit=activity == "out",
        ),
        normalize_feed(
            detections,
            "frames",
            parse_instant("recording_time"),
            isnull("object_id"),
            confidence=confidence,
        ),
    )
    return records.groupBy(
        local_date(coalesce("time", "created_at"), tz).alias("date"), *CAMERA_KEYS
    ).agg(
        *(
            count_if(F.col("volume") == volume).alias(volume)
            for volume in VOLUME_SIGNALS
        ),
        F.max("counted").alias("counted"),
        count_if("is_exit").alias("exits"),
        avg(when(confidence.between(0, 1), confidence)).alias("confidence"),
        count_if(F.col("broken") | isnull("time")).alias("broken"),
        count_if(micros_between("time", "created_at") > FIVE_MINUTES).alias("late"),
    )


def _fill_missing_service_days(counts: DataFrame) -> DataFrame:
    """Add a zero-volume row for each in-service day on which a camera sent no data."""
    counts = counts.filter(all_not_null(*CAMERA_DAY_KEYS))
    (calendar, last_day), day = _collect_fleet_calendar(counts), unix_date("date")
    next_active_day = lead(day, default=last_day + 1).over(
        Window.partitionBy(CAMERA_KEYS).orderBy("date")
    )
    gap_days = F.filter(
        array_literal(calendar, "int"), lambda d: (d > day) & (d < F.col("heard_again"))
    )
    gap_rows = (
        counts.withColumn("heard_again", next_active_day)
        .filter(F.col("heard_again") > day + 1)
        .select(*CAMERA_KEYS, gap_days.alias("silence"))
        .select(
            *CAMERA_KEYS,
            size("silence").alias("silent_days"),
            explode("silence").alias("date"),
        )
        .withColumn("date", date_from_unix_date("date"))
    )
    return union_all(counts, gap_rows).fillna(0, [*VOLUME_SIGNALS, "silent_days"])


def _collect_fleet_calendar(counts: DataFrame) -> tuple[list[int], int]:
    """Return the fleet's in-service days and its last reliable day, as epoch days. Collects one count per date.

    One camera with a wrong clock must not make all the others appear offline, so the last reliable day must have
    data from multiple cameras or directly follow another day with data.
    """
    cameras_per_day = dict(counts.groupBy(unix_date("date")).count().collect())
    active_days = sorted(cameras_per_day)
    day_ranges = [
        range(day, next_day if next_day - day <= _DAYS_PER_YEAR else day + 1)
        for day, next_day in pairwise([*active_days, math.inf])
    ]
    last_day = max(
        (
            day
            for day in active_days
            if cameras_per_day[day] > 1 or day - 1 in cameras_per_day
        ),
        default=min(active_days, default=0),
    )
    return [day for day_range in day_ranges for day in day_range], last_day


def _null_if_no_data(value: Column | str) -> Column:
    """Return null on days without data, which would otherwise dominate the baseline of a long-offline camera."""
    return when(F.col("silent_days") == 0, as_column(value))


def _compute_signals(camera_days: DataFrame) -> DataFrame:
    """Return one row per camera-day and signal, with its ``value`` and the ``noise`` expected for its sample size."""
    total_rows = F.col("readings") + F.col("crossings") + F.col("frames")
    crossings = F.col("crossings")

    def estimate_noise(tolerance: float, row_stddev: float, count: Column) -> Column:
        """Return a fixed tolerance plus the standard error of a mean over ``count`` rows."""
        return tolerance + row_stddev / sqrt(count + 1)

    def build_volume_signal(name: str) -> tuple[Column, Column]:
        baseline = median(_null_if_no_data(name)).over(Window.partitionBy(CAMERA_KEYS))
        return when(baseline > 0, log1p(name)), estimate_noise(0.25, 3, baseline)

    signals = {
        **{name: build_volume_signal(name) for name in VOLUME_SIGNALS},
        "counted_per_crossing": (
            when(crossings > 0, log1p("counted") - log1p(crossings)),
            estimate_noise(0.1, 1, crossings),
        ),
        "exit_share": (
            try_divide("exits", crossings),
            estimate_noise(0.02, 0.5, crossings),
        ),
        "confidence": (F.col("confidence"), estimate_noise(0.02, 0.3, F.col("frames"))),
        "broken_share": (
            try_divide("broken", total_rows),
            estimate_noise(0.02, 0.3, total_rows),
        ),
        "late_share": (
            try_divide("late", total_rows),
            estimate_noise(0.05, 0.5, total_rows),
        ),
    }
    structs = [
        struct(lit(name).alias("signal"), value.alias("value"), noise.alias("noise"))
        for name, (value, noise) in signals.items()
    ]
    nested = camera_days.select(
        *CAMERA_DAY_KEYS,
        *VOLUME_SIGNALS,
        "silent_days",
        array(*structs).alias("signals"),
    )
    return nested.select("*", inline("signals")).drop("signals")


def _remove_fleet_effect(signals: DataFrame) -> DataFrame:
    """Subtract each date's fleet-wide median deviation from baseline from the volume signals."""
    value = F.col("value")
    deviation = value - median(_null_if_no_data(value)).over(
        Window.partitionBy(*CAMERA_KEYS, "signal")
    )
    # Include cameras without data only when too few cameras reported, as in a data store outage.
    median_candidates = [
        when(F.count(col) >= MIN_CAMERAS, median(col))
        for col in (_null_if_no_data("gain"), F.col("gain"))
    ]
    # Rounding leaves a few hundred distinct values, which bounds the median's memory use for any fleet size.
    fleet_effect = (
        signals.filter(F.col("signal").isin(VOLUME_SIGNALS))
        .select("date", "signal", "silent_days", F.round(deviation, 2).alias("gain"))
        .groupBy("date", "signal")
        .agg(coalesce(*median_candidates).alias("fleet_gain"))
    )
    return signals.join(fleet_effect, ["date", "signal"], "left").withColumn(
        "value", value - zeroifnull("fleet_gain")
    )


def _add_robust_z_scores(signals: DataFrame) -> DataFrame:
    """Add ``z``, the deviation of each value from its camera's median in robust standard deviations."""
    window = Window.partitionBy(*CAMERA_KEYS, "signal")
    value = F.col("value")
    sigma = greatest(
        median(_null_if_no_data(F.abs("deviation"))).over(window) / _MAD_PER_SIGMA,
        "noise",
    )
    z = when(
        F.count(_null_if_no_data(value)).over(window) >= MIN_DAYS,
        F.col("deviation") / sigma,
    )
    return signals.withColumn(
        "deviation", value - median(_null_if_no_data(value)).over(window)
    ).withColumn("z", z)


def _select_worst_symptoms(signals: DataFrame) -> DataFrame:
    """Return each camera-day's ``worst`` symptom as a struct of ``score``, ``signal`` and ``suspect``, or null."""
    faults_by_signal = create_map(
        *(
            lit(part)
            for name, symptom in SYMPTOMS.items()
            for part in (name, list(symptom))
        )
    )
    fault = faults_by_signal[F.col("signal")][(F.col("z") > 0).cast("int")]
    # A camera that sends no data at all is failing, not just blocked.
    suspect = (
        when(F.col("silent_days") > 0, "failing").otherwise(fault).alias("suspect")
    )
    symptom = when(
        fault.isNotNull(),
        struct(F.round(F.abs("z"), 6).alias("score"), "signal", suspect),
    )
    return signals.groupBy(*CAMERA_DAY_KEYS, *VOLUME_SIGNALS, "silent_days").agg(
        F.max(symptom).alias("worst")
    )
