"""Ingest the item export: append readings, stage crossings and detections, and quarantine invalid lines.

Lines are keyed by ``line_no`` plus some of their content, so reloading is idempotent and a new
export whose numbering restarts at 1 is not treated as a duplicate of the old one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull

from doortally.functions.clock import DEFAULT_TZ, local_date
from doortally.jobs.warehouse import Warehouse
from doortally.periods import ALL_ARRIVALS, ALL_DATES, Arrivals, Dates
from doortally.sources import export, files
from doortally.sources.feeds import Source
from doortally.sources.store import DatePartitionedTable
from doortally.workspace import cached, checkpoint, run_concurrently

_LOADED_LINE_KEY = ["line_no", "created_at", "id_dynamo"]
_QUARANTINE_KEY = ["line_no", "feed", "payload"]


def import_files(source: Source, path: str, feed: str) -> None:
    """Append a feed's JSON Lines files to the export table, continuing its line numbers and partitioning by hour."""
    export_path = source.path("feed_export")
    partition_columns = export.export_partition_columns(feed)
    last_line_no = (
        files.exists(source.spark, export_path)
        and source.export().agg(F.max("line_no")).first()[0]
    )
    lines = export.read_export_files(source.spark, path, feed)
    lines = lines.withColumns(
        {"line_no": col("line_no") + (last_line_no or 0), **partition_columns}
    )
    lines.write.partitionBy(*partition_columns).mode("append").parquet(export_path)


def select_valid_readings(lines: DataFrame, tz: str) -> DataFrame:
    """Select the valid readings from decoded counter lines and add their local recording ``date``."""
    readings = export.loaded(lines).withColumnRenamed("id", "id_dynamo")
    return readings.withColumn("date", local_date("recording_time", tz))


def load_readings(lines: DataFrame, target: Warehouse, tz: str = DEFAULT_TZ) -> None:
    """Append all far-camera counter readings in the export lines to ``readings``."""
    with cached(export.decode(lines, "line_counts", tz)) as decoded:
        store_readings(decoded, target, ALL_ARRIVALS, tz)


def store_readings(
    decoded: DataFrame, target: Warehouse, arrivals: Arrivals, tz: str
) -> None:
    """Route decoded counter lines in the arrival window to ``readings`` or quarantine, skipping any already stored."""
    # Lines with a null arrival time match no window, so the first run that reads them quarantines them.
    batch_df = decoded.filter(arrivals.cover() | isnull("created_at"))
    run_concurrently(
        target.spark,
        lambda: quarantine(batch_df, target),
        lambda: target.readings.append_new(
            select_valid_readings(batch_df, tz), _LOADED_LINE_KEY
        ),
    )


def quarantine(decoded: DataFrame, target: Warehouse) -> None:
    """Append invalid decoded lines to the quarantine table, skipping duplicates."""
    target.quarantine.append_new(export.filter_quarantined(decoded), _QUARANTINE_KEY)


def stage_crossings(
    source: Source, target: Warehouse, dates: Dates = ALL_DATES, tz: str = DEFAULT_TZ
) -> None:
    """Overwrite the loaded partitions of ``crossing_items`` with crossings that arrived in business hours."""
    _stage_feed(source, target, "crossings", target.crossing_items, dates, tz)


def stage_detections(
    source: Source, target: Warehouse, dates: Dates = ALL_DATES, tz: str = DEFAULT_TZ
) -> None:
    """Overwrite the loaded partitions of ``detection_items`` with near detections that arrived in business hours."""
    _stage_feed(source, target, "detections", target.detection_items, dates, tz)


def validate_export(
    source: Source, target: Warehouse, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Quarantine invalid lines from all feeds and return line counts by feed and outcome."""
    lines = checkpoint(export.classify_lines(source.export(), tz))
    quarantine(lines, target)
    return lines.groupBy("feed", "outcome").agg(
        count("*").alias("lines"), F.min("line_no").alias("first_line_no")
    )


def _stage_feed(
    source: Source,
    target: Warehouse,
    feed: str,
    staging_table: DatePartitionedTable,
    dates: Dates,
    tz: str,
) -> None:
    lines = source.needing(dates.as_arrivals(source.spark, tz)).export(feed)
    lines = export.decode(lines, feed, tz).withColumn(
        "date", local_date("created_at", tz)
    )
    with cached(
        lines.filter(dates.cover_instant("created_at", tz) | isnull("created_at"))
    ) as batch_df:
        run_concurrently(
            target.spark,
            lambda: quarantine(batch_df, target),
            lambda: staging_table.overwrite_loaded_dates(export.loaded(batch_df)),
        )
