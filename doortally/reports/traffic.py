"""Traffic time series computed from camera counters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    lead,
    lit,
    median,
    row_number,
    sequence,
    stack,
    struct,
    try_divide,
    unix_date,
    when,
)

from doortally.functions.clock import (
    DEFAULT_TZ,
    FIVE_MINUTES,
    MINUTE,
    local_hour,
    micros_between,
    add_micros,
    week_start,
)
from doortally.operators.counters import (
    get_far_readings,
    max_counter,
    filter_extreme_rows,
)
from doortally.operators.ordered import Groups, apply_with_skew_handling
from doortally.schemas import CAMERA_KEYS, CAMERA_DAY_KEYS, ZONE_KEYS, ZONE_DAY_KEYS


def camera_day_visitors(
    line_counts: DataFrame, tz: str = DEFAULT_TZ, at_least: int = 0
) -> DataFrame:
    """Return ``visitors`` per camera and date, defined as the maximum value of the entry counter."""
    totals = max_counter(
        get_far_readings(line_counts, tz), CAMERA_DAY_KEYS, "visitor_in", at_least
    )
    return totals.select(
        *CAMERA_DAY_KEYS, col("visitor_in").cast("long").alias("visitors")
    )


def zone_day_visitors(line_counts: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Sum visitors per zone and date, so a window partitioned by zone holds at most one row per date."""
    return (
        camera_day_visitors(line_counts, tz)
        .groupBy(ZONE_DAY_KEYS)
        .agg(F.sum("visitors").alias("visitors"))
    )


def readings_at_peak(line_counts: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Return the distinct readings with each camera's daily maximum ``visitor_peak``, including ties."""
    reading_cols = [
        "recording_time",
        "created_at",
        "visitor_peak",
        "female_peak",
        "male_peak",
    ]
    readings = get_far_readings(line_counts, tz).select(*CAMERA_DAY_KEYS, *reading_cols)
    return filter_extreme_rows(readings, CAMERA_DAY_KEYS, "visitor_peak").distinct()


def hourly_counter_traffic(line_counts: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Compute hourly traffic per direction from the cumulative counters, treating a decrease as a reset to 0."""
    value = col("value")
    previous = col("previous")
    directions = stack(
        lit(2), lit("in"), "visitor_in", lit("out"), "visitor_out"
    ).alias("direction", "value")
    increment = when(value >= previous, value - previous).otherwise(value)

    def aggregate_hourly(readings: DataFrame, camera_days: Groups) -> DataFrame:
        direction_groups = camera_days.finer("direction")
        values = max_counter(
            readings.select("*", directions),
            [*direction_groups.keys, "recording_time"],
            "value",
        )
        lagged = (
            direction_groups.timeline(values, "recording_time")
            .previous(previous=value)
            .rows
        )
        return lagged.groupBy(
            *CAMERA_DAY_KEYS,
            local_hour("recording_time", tz).alias("hour"),
            "direction",
        ).agg(
            F.sum(increment).alias("people"),
            count_if(value < previous).alias("restarts"),
        )

    return apply_with_skew_handling(
        get_far_readings(line_counts, tz), CAMERA_DAY_KEYS, aggregate_hourly
    )


def peak_series_filled(
    line_counts: DataFrame, tz: str = DEFAULT_TZ, fill_limit: int = 30 * MINUTE
) -> DataFrame:
    """Resample each camera-day's peaks to five-minute intervals, forward-filling for up to ``fill_limit``."""
    observed = max_counter(
        get_far_readings(line_counts, tz),
        [*CAMERA_DAY_KEYS, "bucket_start"],
        "visitor_peak",
    )
    next_start = lead("bucket_start").over(
        Window.partitionBy(CAMERA_DAY_KEYS).orderBy("bucket_start")
    )
    until_next = coalesce(micros_between("bucket_start", next_start), lit(FIVE_MINUTES))
    age = col("age")
    return (
        observed.withColumn("until_next", until_next)
        .withColumn(
            "age", explode(sequence(lit(0), col("until_next") - 1, lit(FIVE_MINUTES)))
        )
        .select(
            *CAMERA_KEYS,
            add_micros("bucket_start", age).alias("bucket_start"),
            (age == 0).alias("observed"),
            when(age <= fill_limit, col("visitor_peak")).alias("peak"),
        )
    )


def busiest_hours(
    line_counts: DataFrame, tz: str = DEFAULT_TZ, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` hours per zone and date, ranked by the hour's highest per-bucket sum of camera peaks."""
    rank_window = Window.partitionBy(ZONE_DAY_KEYS).orderBy(desc("crowd"), "hour")
    return (
        max_counter(
            get_far_readings(line_counts, tz),
            [*CAMERA_DAY_KEYS, "bucket_start"],
            "visitor_peak",
            at_least=1,
        )
        .groupBy(*ZONE_DAY_KEYS, "bucket_start")
        .agg(F.sum("visitor_peak").alias("crowd"))
        .groupBy(*ZONE_DAY_KEYS, local_hour("bucket_start", tz).alias("hour"))
        .agg(F.max("crowd").alias("crowd"))
        .select(
            *ZONE_DAY_KEYS,
            row_number().over(rank_window).alias("rank"),
            "hour",
            "crowd",
        )
        .filter(col("rank") <= top_n)
    )


def footfall_rollup(line_counts: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Roll up visitors to zone, client and fleet level, with weekly and all-time totals for each."""
    daily_visitors = camera_day_visitors(line_counts, tz).select(
        *ZONE_KEYS,
        week_start("date").alias("week_start"),
        struct(CAMERA_KEYS).alias("camera"),
        "visitors",
    )
    grouping_sets = [
        [*level, *period]
        for level in (ZONE_KEYS, ["client_id"], [])
        for period in (["week_start"], [])
    ]
    level = (
        when(isnotnull("zone_id"), "zone")
        .when(isnotnull("client_id"), "client")
        .otherwise("all")
    )
    return (
        daily_visitors.groupingSets(grouping_sets, *ZONE_KEYS, "week_start")
        .agg(
            F.sum("visitors").alias("visitors"),
            count("*").alias("camera_days"),
            count_distinct("camera").alias("cameras"),
        )
        .select(level.alias("level"), "*")
    )


def footfall_trend(line_counts: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Return daily visitors per zone with the week-over-week change and a seven-day moving average.

    Missing dates are not treated as zero.
    """
    date_window = Window.partitionBy(ZONE_KEYS).orderBy(unix_date("date"))
    seven_day_window = date_window.rangeBetween(-6, 0)
    week_before = F.max("visitors").over(date_window.rangeBetween(-7, -7))
    return zone_day_visitors(line_counts, tz).withColumns(
        {
            "week_before": week_before,
            "change": try_divide(col("visitors") - week_before, week_before),
            "mean_7d": avg("visitors").over(seven_day_window),
            "days_in_mean": count("*").over(seven_day_window).cast("int"),
        }
    )


def footfall_anomalies(
    line_counts: DataFrame,
    tz: str = DEFAULT_TZ,
    min_days: int = 7,
    threshold: float = 5.0,
) -> DataFrame:
    """Score each zone-day's distance from the zone median in median absolute deviations (MAD) and flag outliers."""
    zone_window = Window.partitionBy(ZONE_KEYS)
    difference = col("visitors") - col("usual")
    return (
        zone_day_visitors(line_counts, tz)
        .withColumn("usual", median("visitors").over(zone_window))
        .withColumn("deviation", median(F.abs(difference)).over(zone_window))
        .withColumn(
            "score",
            when(
                count("*").over(zone_window) >= min_days,
                try_divide(difference, "deviation"),
            ),
        )
        .withColumn("unusual", coalesce(F.abs("score") > threshold, lit(False)))
    )
