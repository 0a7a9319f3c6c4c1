"""Intermediate job steps exposed as queries, for tracing a reported metric back to its source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from doortally.functions import labels
from doortally.functions.clock import DEFAULT_TZ, local_date, local_micros, local_time
from doortally.functions.timetext import parse_instant, parse_wall_time
from doortally.operators import counters, crossings, detections, votes
from doortally.operators.pairing import pair_fifo
from doortally.periods import ALL_DATES, filter_to_business_hours
from doortally.reports import monitor, traffic
from doortally.schemas import CAMERA_DAY_KEYS, TRACK_KEYS
from doortally.sources import export
from doortally.sources.feeds import Source


def scan_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the export's far-camera counter items in the ``line_counts`` schema, before numeric validation."""
    return export.scan_feed(
        Source(spark, folder).export(), "line_counts", camera_type="far"
    )


def filter_business_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the crossings staged by the daily job, each assigned to the date in whose business hours it arrived."""
    return filter_to_business_hours(
        Source(spark, folder).crossings(), ALL_DATES, DEFAULT_TZ
    )


def split_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the input to pairing: valid entry and exit counts per camera, gender and timestamp."""
    return crossings.count_crossings_by_timestamp(
        crossings.get_pairable_crossings(Source(spark, folder).crossings()),
        [*CAMERA_DAY_KEYS, "gender"],
    )


def dedup_by_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate crossings by client and timestamp, as the stay export does."""
    return crossings.dedup_by_timestamp(
        Source(spark, folder).crossings(), ["client_id"]
    )


def mean_dwell(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and mean dwell time of FIFO stays per date, camera and gender."""
    return monitor.mean_dwell(pair_fifo(Source(spark, folder).crossings()))


def max_counter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum entry counter per camera and date, the input to the totals and trends."""
    return traffic.camera_day_visitors(Source(spark, folder).line_counts())


def latest_at_max(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reading that determines each camera's daily entry total."""
    return counters.DAY_TOTAL_RANKING.winners(
        counters.get_far_readings(Source(spark, folder).line_counts())
    )


def latest_at_bucket_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reading that determines each camera's peak in every five-minute bucket."""
    return counters.BUCKET_PEAK_RANKING.winners(
        counters.get_far_readings(Source(spark, folder).line_counts())
    )


def rejected_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Return detections that cannot be assigned to a track, with the rejection reason."""
    return detections.rejected_detections(Source(spark, folder).detections())


def localize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each detection's timestamp string as the wall-clock time used in reports and as true local time."""
    micros = local_micros("recorded_at", DEFAULT_TZ)
    timestamps = (
        Source(spark, folder)
        .detections()
        .select(
            "id",
            "recording_time",
            parse_wall_time("recording_time").alias("seen_at"),
            parse_instant("recording_time").alias("recorded_at"),
        )
    )
    return timestamps.withColumns(
        {
            "local_time": local_time("recorded_at", DEFAULT_TZ),
            "date": local_date("recorded_at", DEFAULT_TZ),
            "local_text": labels.format_local_timestamp("recorded_at", DEFAULT_TZ),
            "bucket": labels.five_minute_label(micros),
            "hour": labels.hour_label(micros),
        }
    )


def label_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each near-camera track's vote count for every gender and emotion label."""
    frames = detections.clean_detections(Source(spark, folder).detections(), "near")
    vote_counts = votes.label_votes(frames, TRACK_KEYS, ["gender", "emotion"])
    return vote_counts.filter(isnotnull("label")).select(
        *TRACK_KEYS, "attribute", "label", col("sightings").alias("votes")
    )


def resolve_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Return one gender per near-camera track, with the rule that selected it."""
    return votes.resolve_label(
        detections.clean_detections(Source(spark, folder).detections(), "near"),
        "gender",
    )


def unresolved_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return tracks whose emotion is not resolved by majority vote or confidence, with their arbitrary fallback label."""
    frames = detections.clean_detections(Source(spark, folder).detections(), "near")
    return (
        votes.resolve_label(frames, "emotion").filter(col("rule") == "any").drop("rule")
    )
