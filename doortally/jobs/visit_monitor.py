"""Track-based monitoring job that incrementally loads far-camera detections into visit tables and snapshots."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull

from doortally.functions.clock import DEFAULT_TZ, slice_end
from doortally.jobs.warehouse import Warehouse, publish_snapshot
from doortally.operators.visits import (
    VISIT,
    far_frames,
    first_visits,
    slice_visits,
    upsert_visits,
)
from doortally.periods import (
    EPOCH,
    Arrivals,
    floor_to_interval,
    get_max_timestamp,
    localize_datetime,
)
from doortally.reports.visits import visit_peak, visit_state
from doortally.sources.feeds import Source
from doortally.sources.store import DatePartitionedTable, collect_distinct_dates
from doortally.workspace import checkpoint, run_concurrently


def run(
    source: Source,
    target: Warehouse,
    arrivals: Arrivals,
    load_time: datetime,
    tz: str = DEFAULT_TZ,
    day: date | None = None,
) -> None:
    """Process the complete, pending five-minute slices in an arrival range, then snapshot ``day`` or the latest date.

    Naive datetimes are interpreted in ``tz``. A range with no upper bound treats the feed as complete. Each run also
    catches up on failed and skipped runs. Results are independent of slice order, so a backfill can safely follow
    scheduled runs.
    """
    spark = target.spark

    def floor_to_slice_boundary(bound: datetime | None) -> datetime | None:
        return floor_to_interval(localize_datetime(spark, bound, tz)) if bound else None

    end_time = floor_to_slice_boundary(arrivals.through) or get_max_timestamp(
        source.detections(), slice_end("created_at")
    )
    if end_time and (
        pending_ranges := target.visit_progress.begin(
            Arrivals(floor_to_slice_boundary(arrivals.after), end_time)
        )
    ):
        for arrival_range in pending_ranges:
            _apply_slices(
                source.needing(arrival_range).detections(), target, arrival_range
            )
        target.visit_progress.finish()

    masters, load_time = source.masters(), localize_datetime(spark, load_time, tz)
    state_df = visit_state(target.visits.read_day(day))
    peak_df = visit_peak(target.first_visits.read_day(day))
    run_concurrently(
        spark,
        lambda: publish_snapshot(
            target.visit_monitor_state, state_df, masters, load_time
        ),
        lambda: publish_snapshot(
            target.visit_monitor_peak, peak_df, masters, load_time
        ),
    )


def archive_far_detections(
    detections: DataFrame, target: Warehouse, arrivals: Arrivals
) -> None:
    """Write the raw far-camera detections in an arrival window to ``far_archive``.

    The batch ID is derived from the window start, so a retry overwrites the previous attempt. Rows with a
    null arrival time belong to the window that has no lower bound.
    """
    in_window = (
        arrivals.cover() if arrivals.after else arrivals.cover() | isnull("created_at")
    )
    batch_id = int((arrivals.after or EPOCH).timestamp())
    target.far_archive.put_batch(
        detections.filter((col("camera_type") == "far") & in_window), batch_id
    )


def upsert(table: DatePartitionedTable, visits: DataFrame) -> None:
    """Upsert per-slice visits into a table, rewriting only the affected date partitions."""
    table.merge(
        collect_distinct_dates(visits),
        lambda existing_df: upsert_visits(
            existing_df.unionByName(visits.select(existing_df.columns))
        ),
    )


def insert_new(table: DatePartitionedTable, visits: DataFrame) -> None:
    """Store the record from each visit's earliest slice, appending new keys.

    Date partitions are rewritten only when an incoming slice predates the stored one, as in a backfill.
    """
    table.finish_swap()
    existing_df = table.read(collect_distinct_dates(visits)).select(
        *VISIT, col("created_at").alias("stored_at")
    )
    joined_df = first_visits(visits).join(existing_df, VISIT, "left")
    changes_df = checkpoint(
        joined_df.filter(isnull("stored_at") | (col("created_at") < col("stored_at")))
    )
    if changes_df.filter(isnotnull("stored_at")).isEmpty():
        table.append(changes_df)
    else:
        table.merge(
            collect_distinct_dates(changes_df),
            lambda df: first_visits(df.unionByName(changes_df.select(df.columns))),
        )


def _apply_slices(detections: DataFrame, target: Warehouse, arrivals: Arrivals) -> None:
    visits = checkpoint(slice_visits(far_frames(detections, arrivals)))
    run_concurrently(
        target.spark,
        lambda: archive_far_detections(detections, target, arrivals),
        lambda: upsert(target.visits, visits),
        lambda: insert_new(target.first_visits, visits),
    )
