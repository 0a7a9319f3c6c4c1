"""Queries on far-camera visits, computed in full or maintained incrementally from slices."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from doortally.jobs import visit_history, visit_monitor
from doortally.operators import visits
from doortally.operators.detections import get_timestamped_detections
from doortally.operators.names import enrich_names
from doortally.periods import ALL_ARRIVALS, ALL_DATES, Arrivals, get_max_timestamp
from doortally.plans.trial import TRIAL_CLOCK, set_up_trial_run
from doortally.reports import visits as reports
from doortally.sources.feeds import Source
from doortally.sources.store import DatePartitionedTable
from doortally.workspace import checkpoint


def _slice_visits(source: Source) -> DataFrame:
    return visits.slice_visits(visits.far_frames(source.detections()))


def _backfill_then_update(
    source: Source,
    table: DatePartitionedTable,
    write_fn: Callable[[DatePartitionedTable, DataFrame], None],
) -> None:
    """Load all slices as a new deployment would: a backfill, then an incremental load of the last day."""
    slices = checkpoint(_slice_visits(source))
    if max_created_at := get_max_timestamp(slices, "created_at"):
        backfill_cutoff = max_created_at - timedelta(days=1)
        for arrivals in (
            Arrivals(through=backfill_cutoff),
            Arrivals(after=backfill_cutoff),
        ):
            write_fn(table, slices.filter(arrivals.cover()))


def far_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return one visit per far-camera track."""
    return visits.far_visits(visits.far_frames(Source(spark, folder).detections()))


def visits_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each slice, overwriting everything except the entry time, and return the stored visits."""
    source, target = set_up_trial_run(spark, folder)
    _backfill_then_update(source, target.visits, visit_monitor.upsert)
    return target.visits.read()


def visits_insert_new(spark: SparkSession, folder: str) -> DataFrame:
    """Insert only new visits (first write wins) and return the stored visits."""
    source, target = set_up_trial_run(spark, folder)
    _backfill_then_update(source, target.first_visits, visit_monitor.insert_new)
    return target.first_visits.read()


def visit_monitor_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Count visits per five-minute exit bucket, zone and gender, using the first-written version of each visit."""
    source = Source(spark, folder)
    return enrich_names(
        reports.visit_peak(visits.first_visits(_slice_visits(source))), source.masters()
    )


def visit_history_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily visit counts and mean dwell time per zone and gender, computed from complete tracks."""
    return enrich_names(
        reports.visit_state(far_visits(spark, folder)), Source(spark, folder).masters()
    )


def visit_monitor_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the track-based monitoring job over all slices and return visit counts and mean dwell time for every date."""
    source, target = set_up_trial_run(spark, folder)
    visit_monitor.run(source, target, ALL_ARRIVALS, TRIAL_CLOCK)
    return enrich_names(reports.visit_state(target.visits.read()), source.masters())


def visit_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the track-based daily job on the stored visits and return its hourly visit history."""
    source, target = set_up_trial_run(spark, folder)
    visit_monitor.upsert(target.visits, checkpoint(_slice_visits(source)))
    visit_history.run(source, target, ALL_DATES, TRIAL_CLOCK)
    return target.visit_history_hours.read().drop("created_at")


def stitched_visit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily visit counts and mean dwell time before and after splitting reused tracks and stitching fragments."""
    source = Source(spark, folder)
    return enrich_names(
        reports.stitched_visit_history(
            get_timestamped_detections(source.detections(), "far")
        ),
        source.masters(),
    )
