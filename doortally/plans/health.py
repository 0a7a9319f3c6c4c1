"""Queries on camera health and feed data quality."""

from pyspark.sql import DataFrame, SparkSession

from doortally.models import fault_scores
from doortally.reports import cameras, feeds
from doortally.sources.feeds import Source


def poll_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the data ingested by each five-minute poll of the counter feed."""
    return feeds.poll_windows(Source(spark, folder).line_counts())


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of duplicate, incomplete, mislabelled and late rows per feed."""
    return feeds.feed_quality_report(Source(spark, folder).feeds())


def approx_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate arrival lag percentiles per feed."""
    return feeds.approx_arrival_lag(Source(spark, folder).feeds())


def unknown_master_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return clients and zones that appear in the feeds but are missing from the master data."""
    source = Source(spark, folder)
    return feeds.unknown_master_ids(source.feeds(), source.masters())


def feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each camera's daily entry counts across counter readings, crossings and tracks."""
    return cameras.feed_reconciliation(**Source(spark, folder).feeds())


def counter_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Return counter readings that violate the feed's validation rules."""
    return cameras.counter_faults(Source(spark, folder).line_counts())


def camera_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gaps in each counting camera's readings during business hours."""
    return cameras.camera_outages(Source(spark, folder).line_counts())


def camera_clock_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the UTC offsets in each camera's timestamp strings and the lag between recording and arrival."""
    return cameras.camera_clock_audit(Source(spark, folder).detections())


def camera_fault_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank camera-days by the likelihood that the camera is blocked, moved or failing."""
    return fault_scores.camera_fault_scores(**Source(spark, folder).feeds())


def missing_day_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily visitors per camera, imputing and flagging dates with no counter readings."""
    source = Source(spark, folder)
    return cameras.missing_day_estimates(source.line_counts(), source.crossings())
