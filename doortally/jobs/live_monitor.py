"""Five-minute polling job that incrementally loads counter readings and rebuilds the two live snapshots."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from doortally.functions.clock import DEFAULT_TZ
from doortally.jobs.ingest import store_readings
from doortally.jobs.warehouse import Warehouse, publish_snapshot
from doortally.periods import ALL_ARRIVALS, Arrivals
from doortally.reports.monitor import monitor_peak, monitor_state
from doortally.sources import export
from doortally.sources.feeds import Source
from doortally.workspace import cached, run_concurrently


def run(
    source: Source,
    target: Warehouse,
    clock: datetime,
    tz: str = DEFAULT_TZ,
    catch_up: bool = False,
    day: date | None = None,
) -> None:
    """Load the five-minute arrival window ending at the minute of ``clock``, and snapshot ``day`` or the latest date.

    Also backfills lines created since the job's first run that are not yet stored: those from failed or skipped
    runs, and those the export delivered late. With ``catch_up``, the entire export is loaded. Only files that
    may contain such lines are read, and no line is stored twice.
    """
    spark = target.spark
    cursor = target.monitor_progress
    poll_window = ALL_ARRIVALS if catch_up else Arrivals.poll_at(clock)
    # List the files before reading the lines, so that no file is marked as processed without being read.
    after, listing = run_concurrently(
        spark, lambda: cursor.first_start(poll_window.after), source.export_files
    )
    file_status = cursor.take_stock(
        listing, arrivals := Arrivals(after, poll_window.through)
    )

    lines = export.decode(
        source.export_by_file().filter(cursor.is_due(file_status)), "line_counts", tz
    )
    with cached(lines.filter(Arrivals(after).cover() | isnull("created_at"))) as lines:
        store_readings(lines, target, arrivals, tz)
        readings = to_line_counts(target.readings.read_day(day))
        masters = source.masters()
        run_concurrently(
            spark,
            lambda: cursor.advance(file_status, lines, arrivals),
            lambda: publish_snapshot(
                target.monitor_state, monitor_state(readings, tz), masters, clock
            ),
            lambda: publish_snapshot(
                target.monitor_peak, monitor_peak(readings, tz), masters, clock
            ),
        )


def to_line_counts(readings: DataFrame) -> DataFrame:
    """Convert stored readings to the schema the counter reports expect. Only far-camera readings are ever stored."""
    return readings.withColumnRenamed("id_dynamo", "id").withColumn(
        "camera_type", lit("far")
    )
