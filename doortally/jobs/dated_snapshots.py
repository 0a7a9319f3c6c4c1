"""Point-in-time rebuild of all four live snapshots for one date, directly from the feeds."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from doortally.functions.clock import (
    DEFAULT_TZ,
    FIVE_MINUTES,
    instant_at_local_hour,
    local_date,
    add_micros,
    slice_end,
)
from doortally.jobs.warehouse import Warehouse, publish_snapshot, snapshot_order
from doortally.operators.names import enrich_names
from doortally.operators.numbering import number_rows
from doortally.operators.sets import union_all
from doortally.operators.visits import (
    far_frames,
    first_visits,
    slice_visits,
    upsert_visits,
)
from doortally.periods import (
    POLL_INTERVAL,
    Arrivals,
    Dates,
    to_local_date,
    get_max_timestamp,
    localize_datetime,
)
from doortally.reports.monitor import monitor_peak, monitor_state
from doortally.reports.visits import visit_peak, visit_state
from doortally.sources.feeds import Source
from doortally.workspace import checkpoint, run_concurrently

# Maps each report's short name to its snapshot table.
SNAPSHOT_TABLE_BY_REPORT = {
    "state": "monitor_state",
    "peak": "monitor_peak",
    "visit_state": "visit_monitor_state",
    "visit_peak": "visit_monitor_peak",
}


def run(
    source: Source,
    target: Warehouse,
    clock: datetime,
    day: date | None = None,
    tz: str = DEFAULT_TZ,
) -> None:
    """Overwrite the snapshots for ``day`` (default: the local date of ``clock``) from rows that arrived by ``clock``.

    Future-dated rows are ignored, past dates include late-arriving rows, and a date with no rows empties the snapshots.
    """
    spark = target.spark
    clock = localize_datetime(spark, clock, tz)
    day = day or to_local_date(spark, clock, tz)
    arrivals = Arrivals(through=clock)
    readings = source.line_counts().filter(
        arrivals.cover() & Dates.only(day).cover_instant("recording_time", tz)
    )

    # Every visit on this date has a frame on this date, so slices before the first such frame can be skipped.
    detections = source.needing(arrivals).detections()
    day_detections = detections.filter(
        Dates.only(day).cover_time_text("recording_time")
    )
    first_slice = (
        get_max_timestamp(
            day_detections.agg(F.min("created_at").alias("first")), slice_end("first")
        )
        or clock
    )
    slices = slice_visits(
        far_frames(detections, Arrivals(first_slice - POLL_INTERVAL, clock))
    )

    reports = _build_reports(
        readings, checkpoint(slices.filter(col("date") == day)), tz
    )
    masters = source.masters()
    tables = {name: getattr(target, SNAPSHOT_TABLE_BY_REPORT[name]) for name in reports}
    run_concurrently(
        spark,
        *(
            partial(publish_snapshot, tables[name], reports[name], masters, clock)
            for name in reports
        )
    )


def read_snapshots(target: Warehouse) -> DataFrame:
    """Union the four snapshot tables, with a ``report`` column identifying each."""
    return _union_reports(
        {
            name: getattr(target, table).read()
            for name, table in SNAPSHOT_TABLE_BY_REPORT.items()
        }
    )


def build_end_of_day_snapshots(source: Source, tz: str = DEFAULT_TZ) -> DataFrame:
    """Compute the output of ``run`` as of each date's last poll (23:55), for all dates in a single pass."""
    last_poll = add_micros(instant_at_local_hour("date", 24, tz), -FIVE_MINUTES)
    is_on_time = col("created_at") <= last_poll
    readings = (
        source.line_counts()
        .withColumn("date", local_date("recording_time", tz))
        .filter(is_on_time)
    )
    slices = checkpoint(
        slice_visits(far_frames(source.detections())).filter(is_on_time)
    )

    reports_df = _union_reports(_build_reports(readings, slices, tz))
    numbered_df = number_rows(
        reports_df, ["report", *snapshot_order(reports_df)], "number"
    )
    # Safe to broadcast: at most four rows per calendar date.
    offsets_df = broadcast(
        numbered_df.groupBy("report", "date").agg(F.min("number").alias("first"))
    )
    metadata_columns = {"id": col("number") - col("first") + 1, "created_at": last_poll}
    return enrich_names(
        numbered_df.join(offsets_df, ["report", "date"]).withColumns(metadata_columns),
        source.masters(),
    )


def _build_reports(
    readings: DataFrame, slices: DataFrame, tz: str
) -> dict[str, DataFrame]:
    return {
        "state": monitor_state(readings, tz),
        "peak": monitor_peak(readings, tz),
        "visit_state": visit_state(upsert_visits(slices)),
        "visit_peak": visit_peak(first_visits(slices)),
    }


def _union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        *(df.withColumn("report", lit(name)) for name, df in reports.items())
    )
