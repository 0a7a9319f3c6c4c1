"""Queries on counter readings: entry counts, peaks, history tables and traffic trends."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from doortally.jobs import daily_history, dated_snapshots, history_check, live_monitor
from doortally.jobs.warehouse import publish_snapshot
from doortally.models import traffic_index
from doortally.operators.counters import arrived_on_time
from doortally.operators.names import enrich_names
from doortally.operators.sets import union_all
from doortally.periods import ALL_DATES, POLL_INTERVAL
from doortally.plans.trial import TRIAL_CLOCK, set_up_trial_run
from doortally.reports import monitor, traffic
from doortally.schemas import NAMED_ZONE_COLUMNS, ZONE_DAY_KEYS, to_ddl
from doortally.sources.feeds import Source
from doortally.sources.store import DatePartitionedTable
from doortally.workspace import create_scratch_folder, run_concurrently


def monitor_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily entry counts per camera and gender."""
    source = Source(spark, folder)
    return enrich_names(
        monitor.monitor_state(source.line_counts()).drop("device_id"), source.masters()
    )


def monitor_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gender breakdown at each camera's peak in every five-minute bucket."""
    source = Source(spark, folder)
    return enrich_names(
        monitor.monitor_peak(source.line_counts()).drop("device_id"), source.masters()
    )


def history_peak_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest five-minute peak per hour, zone and gender."""
    source = Source(spark, folder)
    return enrich_names(
        monitor.history_peak_day(monitor.monitor_peak(source.line_counts())),
        source.masters(),
    )


def monitor_snapshot_refresh(
    spark: SparkSession, folder: str, clock: datetime = TRIAL_CLOCK
) -> DataFrame:
    """Reload the peak snapshot with all dates and return it, with ids numbered from 1 in report order."""
    source, target = set_up_trial_run(spark, folder)
    publish_snapshot(
        target.monitor_peak,
        monitor.monitor_peak(source.line_counts()),
        source.masters(),
        clock,
    )
    return target.monitor_peak.read()


def live_monitor_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the monitoring job in catch-up mode over the full export and return state and peak rows for every date."""
    source, target = set_up_trial_run(spark, folder)
    live_monitor.run(source, target, TRIAL_CLOCK, catch_up=True)
    readings = live_monitor.to_line_counts(target.readings.read())
    reports = union_all(
        monitor.monitor_state(readings).withColumn("report", lit("state")),
        monitor.monitor_peak(readings).withColumn("report", lit("peak")),
    )
    return enrich_names(
        reports.select("report", *ZONE_DAY_KEYS, "hour", "gender", "count"),
        source.masters(),
    )


def dated_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four snapshots as of the last poll of each date.

    The last full date before ``TRIAL_CLOCK`` comes from running the job. All other dates come from a single replay.
    """
    source, target = set_up_trial_run(spark, folder)
    last_poll = TRIAL_CLOCK - POLL_INTERVAL
    _, replayed = run_concurrently(
        spark,
        lambda: dated_snapshots.run(source, target, last_poll),
        lambda: dated_snapshots.build_end_of_day_snapshots(source),
    )
    return union_all(
        dated_snapshots.read_snapshots(target),
        replayed.filter(col("date") != last_poll.date()),
    ).select(
        "report",
        "date",
        "id",
        "created_at",
        *NAMED_ZONE_COLUMNS,
        "hour",
        "gender",
        "age",
        "count",
        "avg_dwell_us",
    )


def daily_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily job and return its history of visitor counts and mean dwell time."""
    source, target = set_up_trial_run(spark, folder)
    daily_history.run(source, target, ALL_DATES, TRIAL_CLOCK)
    return target.history_state.read().drop("created_at")


def history_late_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Write the hourly peak history from on-time readings, rerun it with late-arriving data and return the changes."""
    source, target = set_up_trial_run(spark, folder)
    on_time_readings = source.line_counts().filter(arrived_on_time())
    daily_history.write_peaks(
        on_time_readings, source.masters(), target, ALL_DATES, TRIAL_CLOCK
    )
    return daily_history.rerun_late_dates(source, target, TRIAL_CLOCK)


def history_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write a history table of daily counts and report whether each date has any rows."""
    counts = monitor.monitor_state(Source(spark, folder).line_counts())
    history = DatePartitionedTable(
        spark, f"{create_scratch_folder(spark)}/daily_counts", to_ddl(counts.schema)
    )
    history.replace_dates(counts, ALL_DATES)
    return history_check.run(history)


def readings_at_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Return every reading at which a camera reached its daily peak occupancy."""
    return traffic.readings_at_peak(Source(spark, folder).line_counts())


def hourly_counter_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Return entries and exits per camera and hour, accounting for camera restarts."""
    return traffic.hourly_counter_traffic(Source(spark, folder).line_counts())


def peak_series_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Return each camera's peaks as a gap-filled five-minute time series for charts."""
    return traffic.peak_series_filled(Source(spark, folder).line_counts())


def busiest_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three busiest hours per zone and day."""
    source = Source(spark, folder)
    return enrich_names(traffic.busiest_hours(source.line_counts()), source.masters())


def footfall_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly and overall visitor counts, rolled up by zone, client and fleet."""
    return traffic.footfall_rollup(Source(spark, folder).line_counts())


def footfall_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily visitors per zone with a week-over-week comparison and a seven-day moving average."""
    return traffic.footfall_trend(Source(spark, folder).line_counts())


def footfall_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily visitors per zone, with outliers flagged."""
    return traffic.footfall_anomalies(Source(spark, folder).line_counts())


def like_for_like_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return a fleet-wide daily traffic index, adjusted for changes in the set of active cameras."""
    return traffic_index.like_for_like_index(Source(spark, folder).line_counts())
