"""Queries on entries and exits: stays under each pairing policy, occupancy and traffic patterns."""

from pyspark.sql import DataFrame, SparkSession

from doortally.models import clusters, forecast, likely_stays
from doortally.operators import max_stay, pairing
from doortally.reports import dwell, occupancy
from doortally.sources.feeds import Source
from doortally.workspace import create_scratch_folder


def pair_fifo(spark: SparkSession, folder: str) -> DataFrame:
    """Pair entries and exits into stays in FIFO order, per camera and gender."""
    return pairing.pair_fifo(Source(spark, folder).crossings())


def pair_fifo_pooled(spark: SparkSession, folder: str) -> DataFrame:
    """Pair entries and exits in FIFO order per camera, ignoring gender and using each exit timestamp once."""
    return pairing.pair_fifo_pooled(Source(spark, folder).crossings())


def pair_lifo(spark: SparkSession, folder: str) -> DataFrame:
    """Pair entries and exits into stays in LIFO order, per camera and gender, keeping unmatched entries."""
    return pairing.pair_lifo(Source(spark, folder).crossings())


def pair_lifo_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Return the LIFO stays that have a matching exit."""
    return pairing.pair_lifo_complete(Source(spark, folder).crossings())


def pair_latest_entry(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each exit with the entry immediately before it."""
    return pairing.pair_latest_entry(Source(spark, folder).crossings())


def pair_earliest_entry(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each exit with the first entry since the previous exit."""
    return pairing.pair_earliest_entry(Source(spark, folder).crossings())


def pair_zone_max_stay(spark: SparkSession, folder: str) -> DataFrame:
    """Return stays of at most two hours, paired across a zone's cameras and across midnight."""
    return max_stay.pair_zone_max_stay(Source(spark, folder).crossings())


def pair_most_likely(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most likely stays given each zone's fitted dwell times, allowing for missed and misread crossings."""
    return likely_stays.pair_most_likely(Source(spark, folder).crossings())


def unmatched_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entries and exits left unmatched by FIFO pairing."""
    return pairing.unmatched_crossings(Source(spark, folder).crossings())


def pairing_policy_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each zone's stays across pairing policies."""
    return dwell.pairing_policy_comparison(Source(spark, folder).crossings())


def dwell_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact dwell time percentiles and the share of very short stays, per zone and gender."""
    return dwell.dwell_percentiles(pair_fifo(spark, folder))


def approx_dwell_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate dwell time percentiles per client and fleet-wide."""
    return dwell.approx_dwell_percentiles(pair_fifo(spark, folder))


def dwell_by_crowding(spark: SparkSession, folder: str) -> DataFrame:
    """Return dwell time grouped by the camera's crowding level at entry."""
    return dwell.dwell_by_crowding(
        pair_fifo(spark, folder), Source(spark, folder).line_counts()
    )


def zone_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's occupancy throughout the day."""
    return occupancy.zone_occupancy(Source(spark, folder).crossings())


def weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's typical entry counts by weekday and hour."""
    return occupancy.weekday_hour_profile(Source(spark, folder).crossings())


def footfall_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual entries per zone and hour, using the last week as the holdout set."""
    return forecast.backtest_last_week(
        Source(spark, folder).crossings(), create_scratch_folder(spark)
    )


def zone_traffic_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster zones by their daily traffic profile."""
    return clusters.cluster_zones(
        clusters.build_zone_profiles(Source(spark, folder).crossings()),
        create_scratch_folder(spark),
    )
