"""Maintenance jobs for derived tables."""

from pyspark.sql.functions import lit

from doortally.functions.clock import DEFAULT_TZ, local_date
from doortally.jobs.warehouse import Warehouse
from doortally.operators.counters import distinct_readings
from doortally.operators.detections import rejected_detections
from doortally.periods import ALL_DATES, Dates
from doortally.reports.audience import track_sketches
from doortally.sources.feeds import Source


def compact_readings(
    source: Source, target: Warehouse, dates: Dates = ALL_DATES, tz: str = DEFAULT_TZ
) -> None:
    """Overwrite the ``dates`` partitions of ``distinct_readings`` with deduplicated far-camera readings."""
    readings = source.line_counts().filter(dates.cover_instant("recording_time", tz))
    target.distinct_readings.replace_dates(distinct_readings(readings, tz), dates)


def quarantine_detections(
    source: Source, target: Warehouse, dates: Dates = ALL_DATES, tz: str = DEFAULT_TZ
) -> None:
    """Overwrite the ``dates`` partitions of ``unusable_detections`` with rejected rows and their rejection reasons.

    Covers detections from any camera that cannot be assigned to a track.
    """
    date_filter = (
        lit(True) if dates == ALL_DATES else dates.cover_instant("created_at", tz)
    )
    rejected_df = rejected_detections(source.detections().filter(date_filter))
    target.unusable_detections.replace_dates(
        rejected_df.withColumn("date", local_date("created_at", tz)), dates
    )


def sketch_tracks(source: Source, target: Warehouse, dates: Dates = ALL_DATES) -> None:
    """Overwrite the ``dates`` partitions of ``track_sketches``, used to count distinct visitors over any period."""
    detections = source.detections().filter(dates.cover_time_text("recording_time"))
    target.track_sketches.replace_dates(track_sketches(detections), dates)
