"""Data quality reports across feeds: duplicates, missing values, late arrivals and ids missing from master data.

``feeds`` maps each feed name to its DataFrame.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    stack,
)

from doortally.functions.clock import (
    DEFAULT_TZ,
    FIVE_MINUTES,
    local_date,
    micros_between,
    slice_end,
)
from doortally.functions.nulls import all_not_null, is_one_of
from doortally.functions.timetext import parse_instant
from doortally.operators.crossings import DIRECTIONS
from doortally.operators.detections import CAMERA_TYPES
from doortally.operators.names import MasterTables
from doortally.operators.percentiles import approx_percentiles
from doortally.operators.sets import union_all
from doortally.schemas import CAMERA_KEYS, ZONE_KEYS


def _event_time(feed: str) -> Column:
    if feed == "detections":
        return parse_instant("recording_time")
    return F.col("activity_date" if feed == "crossings" else "recording_time")


def _has_known_type(feed: str) -> Column:
    return (
        is_one_of("activity", DIRECTIONS)
        if feed == "crossings"
        else is_one_of("camera_type", CAMERA_TYPES)
    )


def _union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Project all feeds to a common schema and union them."""

    def get_common_columns(feed: str) -> list[Column | str]:
        derived_cols = {
            "feed": lit(feed),
            "event_time": _event_time(feed),
            "is_known_kind": _has_known_type(feed),
        }
        return [
            "id",
            "created_at",
            *CAMERA_KEYS,
            *(col.alias(name) for name, col in derived_cols.items()),
        ]

    return union_all(
        *(df.select(get_common_columns(feed)) for feed, df in feeds.items())
    )


def feed_quality_report(
    feeds: Mapping[str, DataFrame], tz: str = DEFAULT_TZ
) -> DataFrame:
    """Count duplicate, incomplete, mislabelled and late rows per feed and arrival date."""
    defect_conditions = {
        "no_camera": ~all_not_null(*CAMERA_KEYS),
        "no_time": isnull("event_time"),
        "odd_kind": ~F.col("is_known_kind"),
        "late": micros_between("event_time", "created_at") > FIVE_MINUTES,
    }
    return (
        _union_feeds(feeds)
        .groupBy("feed", local_date("created_at", tz).alias("date"))
        .agg(
            count("*").alias("row_count"),
            (count("*") - count_distinct("id")).alias("repeats"),
            *(
                count_if(has_defect).alias(name)
                for name, has_defect in defect_conditions.items()
            ),
        )
    )


def approx_arrival_lag(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate each feed's median and tail arrival lag, which indicates how long reports should wait for late data."""
    lags = _union_feeds(feeds).select(
        "feed", micros_between("event_time", "created_at").alias("lag_us")
    )
    estimates = approx_percentiles(
        lags, ["feed"], "lag_us", [500, 950, 990, 999], 1000, rank_error=0.0001
    )
    return estimates.filter(F.col("count") > 0).withColumnsRenamed(
        {"point": "per_mille", "count": "row_count"}
    )


def unknown_master_ids(
    feeds: Mapping[str, DataFrame], masters: MasterTables
) -> DataFrame:
    """Find client and zone ids in the feeds that are missing from the master tables and so have no name in reports."""
    feed_by_count_col = {
        "readings": "line_counts",
        "crossings": "crossings",
        "detections": "detections",
    }
    zone_stats = (
        _union_feeds(feeds)
        .groupBy(ZONE_KEYS)
        .agg(
            *(
                count_if(F.col("feed") == feed).alias(name)
                for name, feed in feed_by_count_col.items()
            ),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
    )
    ids = stack(lit(2), lit("client"), "client_id", lit("zone"), "zone_id").alias(
        "kind", "missing_id"
    )
    master_ids = union_all(
        masters.clients.select(
            lit("client").alias("kind"), F.col("id").alias("missing_id")
        ),
        masters.zones.select(
            lit("zone").alias("kind"), F.col("id").alias("missing_id")
        ),
    )
    return (
        zone_stats.select("*", ids)
        .filter(isnotnull("missing_id"))
        .join(master_ids, master_ids.columns, "left_anti")
        .groupBy(master_ids.columns)
        .agg(
            *(F.sum(name).alias(name) for name in feed_by_count_col),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def poll_windows(line_counts: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Summarize the far-camera readings ingested in each five-minute polling window of the counter feed."""
    is_from_earlier_day = local_date("recording_time", tz) < local_date(
        "window_end", tz
    )
    return (
        line_counts.filter((F.col("camera_type") == "far") & all_not_null("created_at"))
        .withColumn("window_end", slice_end("created_at"))
        .groupBy("window_end")
        .agg(
            count("*").alias("readings"),
            count_distinct("id").alias("distinct_ids"),
            count_distinct(*CAMERA_KEYS).alias("cameras"),
            F.min("recording_time").alias("oldest_recording"),
            count_if(is_from_earlier_day).alias("earlier_days"),
        )
    )
