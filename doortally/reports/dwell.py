"""Dwell time reports computed from paired entries and exits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    explode,
    isnotnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from doortally.functions.clock import DEFAULT_TZ, MINUTE, SECOND, micros_between
from doortally.functions.numbers import exact_sum, rounded_mean, rounded_ratio
from doortally.operators.counters import get_far_readings
from doortally.operators.crossings import (
    count_crossings_by_timestamp,
    get_pairable_crossings,
)
from doortally.operators.ordered import Groups, apply_with_skew_handling
from doortally.operators.pairing import entry_runs, fifo_stays, lifo_stays
from doortally.operators.percentiles import (
    approx_percentiles,
    exact_percentiles,
    build_histogram,
)
from doortally.operators.sets import union_all
from doortally.schemas import CAMERA_KEYS, CAMERA_DAY_KEYS, ZONE_KEYS
from doortally.workspace import checkpoint

POLICIES = ["fifo", "pooled", "lifo", "latest", "earliest"]

SHORT_STAY_THRESHOLD = MINUTE

# Minimum number of people in view for a scene to be classified as busy.
BUSY_CROWD_THRESHOLD = 5


def pairing_policy_comparison(crossings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Return the stay count and the mean and maximum dwell time per zone for each of the five pairing policies."""
    return (
        apply_with_skew_handling(
            get_pairable_crossings(crossings, tz), CAMERA_DAY_KEYS, _totals_by_policy
        )
        .groupBy(*ZONE_KEYS, "policy")
        .agg(
            F.sum("entries").alias("entries"),
            zeroifnull(F.sum("pairs")).alias("pairs"),
            rounded_ratio(F.sum("total_us"), F.sum("pairs")).alias("avg_dwell_us"),
            F.max("longest_us").alias("max_dwell_us"),
        )
        .filter(col("entries") > 0)
    )


def _totals_by_policy(crossings: DataFrame, cameras: Groups) -> DataFrame:
    """Aggregate stays per zone and policy, with separate rows for each policy's input ``entries`` count.

    Each policy is aggregated before the union. Spark runs co-partitioned branches of a union in
    the same tasks, so unioning the raw stays would make every task run the sorts of all policies.
    """
    gender_groups = cameras.finer("gender")
    counts = cameras.shared(count_crossings_by_timestamp(crossings, gender_groups.keys))
    pooled_counts = counts.groupBy(*cameras.keys, "time").agg(
        F.sum("entries").alias("entries"), least(F.sum("exits"), lit(1)).alias("exits")
    )
    dwell_by_policy = create_map(
        *(lit("latest"), micros_between("latest_entry", "time_out")),
        *(lit("earliest"), micros_between("earliest_entry", "time_out")),
    )
    stay_dfs = [
        fifo_stays(counts, gender_groups).select(
            *ZONE_KEYS, lit("fifo").alias("policy"), "dwell_us"
        ),
        fifo_stays(pooled_counts, cameras).select(
            *ZONE_KEYS, lit("pooled").alias("policy"), "dwell_us"
        ),
        lifo_stays(counts, gender_groups).select(
            *ZONE_KEYS, lit("lifo").alias("policy"), "dwell_us"
        ),
        entry_runs(counts, gender_groups).select(
            *ZONE_KEYS, explode(dwell_by_policy).alias("policy", "dwell_us")
        ),
    ]
    agg_exprs = [
        count("dwell_us").alias("pairs"),
        exact_sum("dwell_us").alias("total_us"),
        F.max("dwell_us").alias("longest_us"),
    ]
    entries = counts.groupBy(ZONE_KEYS).agg(F.sum("entries").alias("entries"))
    return union_all(
        *(df.groupBy(*ZONE_KEYS, "policy").agg(*agg_exprs) for df in stay_dfs),
        entries.withColumn("policy", explode(lit(POLICIES))),
    )


def dwell_percentiles(pairs: DataFrame) -> DataFrame:
    """Compute exact dwell time percentiles in seconds and the share of short stays per zone and gender."""
    group_keys = [*ZONE_KEYS, "gender"]
    quantiles = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
    histogram = build_histogram(pairs, group_keys, "dwell_us")
    short_stay_count = when(
        col("dwell_us") < SHORT_STAY_THRESHOLD, col("count")
    ).otherwise(0)
    counts = histogram.groupBy(group_keys).agg(
        F.sum("count").alias("pairs"),
        (F.sum(short_stay_count) / F.sum("count")).alias("short_share"),
    )
    percentiles = exact_percentiles(
        histogram, group_keys, "dwell_us", quantiles, band_width=SECOND
    )
    seconds_cols = [(col(name) / SECOND).alias(name) for name in quantiles]
    return counts.join(percentiles, group_keys).select(
        *group_keys, "pairs", *seconds_cols, "short_share"
    )


def approx_dwell_percentiles(pairs: DataFrame) -> DataFrame:
    """Estimate dwell time percentiles per client and fleet-wide. Fleet-wide rows have a null ``client_id``."""
    exploded = pairs.select(
        explode(array("client_id", lit(None))).alias("client_id"), "dwell_us"
    )
    estimates = approx_percentiles(
        exploded, ["client_id"], "dwell_us", [25, 50, 90, 99], 100, rank_error=0.001
    )
    return estimates.withColumnsRenamed({"point": "percentile", "count": "pairs"})


def dwell_by_crowding(
    pairs: DataFrame,
    line_counts: DataFrame,
    tz: str = DEFAULT_TZ,
    max_age: int = 30 * MINUTE,
) -> DataFrame:
    """Aggregate stays per zone and crowding level at entry, using the camera's latest reading within ``max_age``.

    This is an as-of join, implemented by unioning entries with readings and forward-filling the latest
    reading, so each entry matches at most one reading.
    """
    readings = get_far_readings(line_counts, tz).filter(col("visitor_peak") >= 0)
    events = union_all(
        pairs.select(*CAMERA_KEYS, col("time_in").alias("time"), "dwell_us"),
        readings.select(
            *CAMERA_KEYS, col("recording_time").alias("time"), "visitor_peak"
        ),
    )
    reading = when(isnotnull("crowd"), struct("time", "crowd"))
    latest_reading = coalesce(reading, "earlier")
    crowd = when(
        micros_between(latest_reading.time, "time") <= max_age, latest_reading.crowd
    )
    crowding = (
        when(crowd >= BUSY_CROWD_THRESHOLD, "busy")
        .when(crowd > 0, "light")
        .when(crowd == 0, "empty")
    )
    crowding = crowding.otherwise("unknown").alias("crowding")

    def label_entries_with_crowding(df: DataFrame, cameras: Groups) -> DataFrame:
        per_timestamp = df.groupBy(*CAMERA_KEYS, "time").agg(
            F.max("visitor_peak").alias("crowd"),
            count("dwell_us").alias("pairs"),
            exact_sum("dwell_us").alias("dwell"),
        )
        forward_filled = (
            cameras.timeline(per_timestamp, "time").maxima_before(earlier=reading).rows
        )
        return forward_filled.filter(col("pairs") > 0).select(
            *ZONE_KEYS, crowding, "pairs", "dwell"
        )

    return (
        apply_with_skew_handling(
            checkpoint(events), CAMERA_KEYS, label_entries_with_crowding
        )
        .groupBy(*ZONE_KEYS, "crowding")
        .agg(
            F.sum("pairs").alias("pairs"),
            rounded_ratio(F.sum("dwell"), F.sum("pairs")).alias("avg_dwell_us"),
        )
    )
