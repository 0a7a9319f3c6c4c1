"""Input table schemas and the key columns that identify zones, cameras and tracks."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Keys are composite because a zone id can appear under multiple clients and a device id in multiple zones.
ZONE_KEYS = ["client_id", "zone_id"]
CAMERA_KEYS = [*ZONE_KEYS, "device_id"]
SESSION_KEYS = [*CAMERA_KEYS, "session_id"]
TRACK_KEYS = [*SESSION_KEYS, "object_id"]

NAMED_ZONE_COLUMNS = ["client_id", "client_name", "zone_id", "zone_name"]
ZONE_DAY_KEYS = ["date", *ZONE_KEYS]
CAMERA_DAY_KEYS = ["date", *CAMERA_KEYS]

# Each reading has nine counters: total, female and male counts for each of three measures.
MEASURES = ["peak", "in", "out"]
COUNTER_COLUMNS = [
    f"{prefix}_{measure}"
    for measure in MEASURES
    for prefix in ("visitor", "female", "male")
]


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LINE_COUNTS_SCHEMA = _build_schema(
    id=StringType(),
    created_at=TimestampType(),
    recording_time=TimestampType(),
    camera_type=StringType(),
    **dict.fromkeys(CAMERA_KEYS, LongType()),
    **dict.fromkeys(COUNTER_COLUMNS, IntegerType()),
)

CROSSINGS_SCHEMA = _build_schema(
    id=StringType(),
    created_at=TimestampType(),
    activity_date=TimestampType(),
    **dict.fromkeys(CAMERA_KEYS, LongType()),
    activity=StringType(),
    gender=StringType(),
)

DETECTIONS_SCHEMA = _build_schema(
    id=StringType(),
    created_at=TimestampType(),
    updated_at=TimestampType(),
    recording_time=StringType(),
    **dict.fromkeys(CAMERA_KEYS, LongType()),
    session_id=StringType(),
    object_id=StringType(),
    camera_type=StringType(),
    gender=StringType(),
    age=IntegerType(),
    emotion=StringType(),
    confidence=DoubleType(),
)

FEED_SCHEMAS = {
    "line_counts": LINE_COUNTS_SCHEMA,
    "crossings": CROSSINGS_SCHEMA,
    "detections": DETECTIONS_SCHEMA,
}

TABLE_SCHEMAS = {
    **FEED_SCHEMAS,
    "feed_export": _build_schema(
        line_no=LongType(), feed=StringType(), payload=StringType()
    ),
    "master_client": _build_schema(id=LongType(), name=StringType()),
    "master_zone": _build_schema(id=LongType(), zone_name=StringType()),
}

# DDL fragments shared by the schemas of stored tables.
ZONE_DDL = "client_id bigint, zone_id bigint"
CAMERA_DDL = f"{ZONE_DDL}, device_id bigint"
TRACK_DDL = f"{CAMERA_DDL}, session_id string, object_id int"
NAMED_ZONE_DDL = (
    "client_id bigint, client_name string, zone_id bigint, zone_name string"
)
COUNTERS_DDL = ", ".join(f"{counter} int" for counter in COUNTER_COLUMNS)
SPAN_DDL = "time_in timestamp_ntz, time_out timestamp_ntz, duration_us bigint"


def to_ddl(schema: StructType, without: str | None = None) -> str:
    """Format a schema as a DDL column list, excluding the column named by ``without``."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}"
        for field in schema
        if field.name != without
    )
