"""Builders for small source tables. Rows are dicts with valid defaults, and times are local (UTC+7)."""

import itertools
import json
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from doortally.schemas import COUNTER_COLUMNS, TABLE_SCHEMAS

LOCAL_TZ = timezone(timedelta(hours=7))
DEFAULT_DATE = "2024-03-04"
DEFAULT_CAMERA = {"client_id": 1, "zone_id": 1, "device_id": 1}
SESSION_ID = "0a1b2c3d-0000-4000-8000-00000000000f"

_id_counter = itertools.count()


def local_time(time: str | datetime) -> datetime:
    """Parse ``"10:05"`` (on the default date) or ``"2024-03-05 10:05"`` as local time. Datetimes pass through."""
    if isinstance(time, datetime):
        return time
    return datetime.fromisoformat(
        time if "-" in time else f"{DEFAULT_DATE} {time}"
    ).replace(tzinfo=LOCAL_TZ)


def naive_time(time: str) -> datetime:
    return local_time(time).replace(tzinfo=None)


def _make_base_item(time: str | datetime, arrived: str | None) -> dict:
    return {
        "id": f"{next(_id_counter):08d}",
        "created_at": local_time(arrived or time),
        **DEFAULT_CAMERA,
    }


def reading(time: str | datetime, arrived: str | None = None, **overrides) -> dict:
    counters = dict.fromkeys(COUNTER_COLUMNS, 0)
    return {
        **_make_base_item(time, arrived),
        "recording_time": local_time(time),
        "camera_type": "far",
        **counters,
        **overrides,
    }


def crossing(
    time: str | datetime,
    activity: str,
    gender: str | None = "female",
    arrived: str | None = None,
    **overrides,
):
    return {
        **_make_base_item(time, arrived),
        "activity_date": local_time(time),
        "activity": activity,
        "gender": gender,
        **overrides,
    }


def detection(
    time: str | datetime,
    object_id: int | str | None = 1,
    arrived: str | None = None,
    **overrides,
) -> dict:
    frame = {
        "recording_time": local_time(time).isoformat(" "),
        "session_id": SESSION_ID,
        "camera_type": "near",
    }
    predictions = {"gender": "Man", "age": 30, "emotion": "happy", "confidence": 0.5}
    object_id_str = None if object_id is None else str(object_id)
    return {
        **_make_base_item(time, arrived),
        **frame,
        **predictions,
        "object_id": object_id_str,
        **overrides,
    }


def to_payload(row: dict) -> str:
    """Serialize a feed row as a JSON line in the item export format."""

    def to_attribute_value(value) -> dict:
        if value is None:
            return {"NULL": True}
        return {"N" if isinstance(value, int | float) else "S": str(value)}

    return json.dumps(
        {"Item": {name: to_attribute_value(value) for name, value in row.items()}}
    )


def make_export_lines(
    feed: str, rows: list[dict | str | None], first_line_no: int = 1
) -> list[dict]:
    """Build numbered export lines from feed rows or raw payloads."""
    payloads = [to_payload(row) if isinstance(row, dict) else row for row in rows]
    return [
        {"line_no": line_no, "feed": feed, "payload": payload}
        for line_no, payload in enumerate(payloads, first_line_no)
    ]


def write_source(folder: Path | str, **tables: list[dict]) -> str:
    """Append a Parquet file to each given table in the source folder, and create any missing tables as empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table_dir = Path(folder) / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                tables.get(name, []), to_arrow_schema(schema)
            )
            # Write under a temporary name, then rename, so a running stream never reads a partial file.
            pq.write_table(arrow_table, table_dir / "_unfinished")
            (table_dir / "_unfinished").rename(
                table_dir / f"{uuid.uuid4().hex}.parquet"
            )
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls last. Timestamps keep their time zone."""
    table = df.select(*columns).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows
