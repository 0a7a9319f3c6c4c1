"""Tables maintained by the batch jobs, each stored in its own subdirectory of the target folder."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from doortally.jobs.progress import ArrivalLog, ExportCursor
from doortally.operators.names import MasterTables, enrich_names
from doortally.periods import instant_literal
from doortally.schemas import (
    CAMERA_DDL,
    COUNTERS_DDL,
    CROSSINGS_SCHEMA,
    DETECTIONS_SCHEMA,
    NAMED_ZONE_DDL,
    SPAN_DDL,
    TRACK_DDL,
    ZONE_DDL,
    to_ddl,
)
from doortally.sources.store import DatePartitionedTable, DateContainer, Table

_AUDIT_DDL = "created_at timestamp, updated_at timestamp"
_REPORT_DDL = f"date date, {NAMED_ZONE_DDL}"
_SNAPSHOT_DDL = f"id bigint, {_AUDIT_DDL}, {_REPORT_DDL}"
_HISTORY_DDL = f"created_at timestamp, {_REPORT_DDL}"

_COUNTER_STATE_DDL = "gender string, age string, count int, avg_dwell_us bigint"
_COUNTER_PEAK_DDL = "hour string, gender string, age string, count int"
_VISIT_STATE_DDL = "gender string, age string, count bigint, avg_dwell_us bigint"
_VISIT_PEAK_DDL = "hour string, gender string, age string, count bigint"

_LINE_DDL = "line_no bigint, date date"
_READING_DDL = (
    f"created_at timestamp, recording_time timestamp, {CAMERA_DDL}, {COUNTERS_DDL}"
)
_STAY_DDL = "time_in timestamp, time_out timestamp, dwell_us bigint"
_TRACK_SPAN_DDL = f"{TRACK_DDL}, date date, {_AUDIT_DDL}, {SPAN_DDL}"
_PERSON_DDL = "gender string, age int, emotion string"
_REJECT_DDL = f"date date, {to_ddl(DETECTIONS_SCHEMA)}, reason string"
_ARCHIVE_DDL = (
    "created_at timestamp, client_id bigint, device_id bigint, zone_id bigint, gender string, updated_at timestamp, "
    "session_id string, confidence double, object_id string, id string, camera_type string, age int"
)

QUARANTINE_DDL = "line_no bigint, feed string, payload string, outcome string"
READINGS_DDL = f"{_LINE_DDL}, id_dynamo string, {_READING_DDL}"
PAIRS_DDL = f"date date, {CAMERA_DDL}, gender string, pair_no bigint, {_STAY_DDL}"
TRACKS_DDL = f"{_TRACK_SPAN_DDL}, {_PERSON_DDL}, confidence double"
VISITS_DDL = f"{_TRACK_SPAN_DDL}, gender string, age string, confidence double"
FIRST_VISITS_DDL = (
    f"{_TRACK_SPAN_DDL}, hour string, gender string, age string, confidence double"
)

SNAPSHOT_TABLES = [
    "monitor_state",
    "monitor_peak",
    "visit_monitor_state",
    "visit_monitor_peak",
]
HISTORY_TABLES = [
    "history_state",
    "history_peak_day",
    "history_demographic",
    "visit_history_state",
    "visit_history_hours",
]

# Sort key for assigning snapshot IDs. Columns missing from a report are skipped.
_SNAPSHOT_SORT_COLUMNS = [
    "date",
    "client_id",
    "zone_id",
    "hour",
    "gender",
    "count",
    "device_id",
]


class Warehouse:
    """Catalog of the batch jobs' tables. In history and snapshot tables, ``created_at`` is the load time."""

    def __init__(self, spark: SparkSession, folder: str):
        def make_table(name: str, *columns: str, as_read: bool = False) -> Table:
            return Table(spark, f"{folder}/{name}", ", ".join(columns), as_read)

        def make_partitioned_table(
            name: str, *columns: str, as_read: bool = False
        ) -> DatePartitionedTable:
            return DatePartitionedTable(
                spark, f"{folder}/{name}", ", ".join(columns), as_read
            )

        self.spark = spark

        # Ingested from the export
        self.quarantine = make_table("quarantine", QUARANTINE_DDL)
        self.readings = make_partitioned_table("readings", READINGS_DDL)
        self.crossing_items = make_partitioned_table(
            "crossing_items", _LINE_DDL, to_ddl(CROSSINGS_SCHEMA), as_read=True
        )
        self.detection_items = make_partitioned_table(
            "detection_items",
            _LINE_DDL,
            to_ddl(DETECTIONS_SCHEMA, without="camera_type"),
            as_read=True,
        )

        # Live monitoring
        self.monitor_state = make_table(
            "monitor_state", _SNAPSHOT_DDL, _COUNTER_STATE_DDL
        )
        self.monitor_peak = make_table("monitor_peak", _SNAPSHOT_DDL, _COUNTER_PEAK_DDL)
        self.monitor_progress = ExportCursor(spark, f"{folder}/monitor_cursor")

        # Daily history
        self.staged_crossings = make_partitioned_table(
            "staged_crossings", "date date", to_ddl(CROSSINGS_SCHEMA), as_read=True
        )
        self.dwell_pairs = make_partitioned_table("dwell_pairs", PAIRS_DDL)
        self.history_state = make_partitioned_table(
            "history_state", _HISTORY_DDL, _COUNTER_STATE_DDL
        )
        self.history_peak_day = make_partitioned_table(
            "history_peak_day", _HISTORY_DDL, _COUNTER_PEAK_DDL
        )

        # Demographics
        self.staged_detections = make_partitioned_table(
            "staged_detections", "date date", to_ddl(DETECTIONS_SCHEMA), as_read=True
        )
        self.rejected_detections = make_partitioned_table(
            "rejected_detections", _REJECT_DDL
        )
        self.demographic = make_partitioned_table("demographic", TRACKS_DDL)
        self.history_demographic = make_partitioned_table(
            "history_demographic",
            _HISTORY_DDL,
            _PERSON_DDL,
            "count bigint, avg_dwell_us bigint",
        )

        # Track-based monitoring and history
        self.far_archive = make_table("far_archive", _ARCHIVE_DDL, as_read=True)
        self.visits = make_partitioned_table("visits", VISITS_DDL)
        self.first_visits = make_partitioned_table("first_visits", FIRST_VISITS_DDL)
        self.visit_monitor_state = make_table(
            "visit_monitor_state", _SNAPSHOT_DDL, _VISIT_STATE_DDL
        )
        self.visit_monitor_peak = make_table(
            "visit_monitor_peak", _SNAPSHOT_DDL, _VISIT_PEAK_DDL
        )
        self.visit_progress = ArrivalLog(spark, f"{folder}/visit_ranges")
        self.visit_history_state = make_partitioned_table(
            "visit_history_state", _HISTORY_DDL, _VISIT_STATE_DDL
        )
        self.visit_history_hours = make_partitioned_table(
            "visit_history_hours", _HISTORY_DDL, _VISIT_PEAK_DDL
        )

        # Maintenance
        self.latest_detections = make_partitioned_table(
            "latest_detections", "date date", to_ddl(DETECTIONS_SCHEMA)
        )
        self.distinct_readings = make_partitioned_table(
            "distinct_readings", "id string, date date", _READING_DDL, "copies bigint"
        )
        self.unusable_detections = make_partitioned_table(
            "unusable_detections", _REJECT_DDL
        )
        self.track_sketches = make_partitioned_table(
            "track_sketches", "date date", ZONE_DDL, "sightings bigint, sketch binary"
        )


def add_audit_columns(report: DataFrame, clock: datetime) -> DataFrame:
    """Set ``created_at`` and ``updated_at`` to the load time, passed in as ``clock`` to make reruns reproducible."""
    return report.withColumns(
        dict.fromkeys(["created_at", "updated_at"], instant_literal(clock))
    )


def snapshot_order(report: DataFrame) -> list[Column]:
    return [
        asc_nulls_last(name)
        for name in _SNAPSHOT_SORT_COLUMNS
        if name in report.columns
    ]


def publish_snapshot(
    table: Table, report: DataFrame, masters: MasterTables, clock: datetime
) -> None:
    """Overwrite a snapshot table with a report, adding master data names, audit columns and 1-based IDs in sort order."""
    table.refresh_snapshot(
        add_audit_columns(enrich_names(report, masters), clock), snapshot_order(report)
    )


def publish_history(
    table: DatePartitionedTable,
    report: DataFrame,
    masters: MasterTables,
    dates: DateContainer,
    clock: datetime,
) -> None:
    """Overwrite the ``dates`` partitions of a history table with a report, adding master data names and the load time."""
    table.replace_dates(add_audit_columns(enrich_names(report, masters), clock), dates)
