"""Maintain the latest version of each detection, handling duplicates, updates and out-of-order loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct

from doortally.functions.clock import DEFAULT_TZ, local_date
from doortally.jobs.warehouse import Warehouse
from doortally.schemas import DETECTIONS_SCHEMA
from doortally.sources.store import collect_distinct_dates
from doortally.workspace import checkpoint

# The highest version is kept, with nulls sorting lowest. All other columns act as deterministic tiebreakers.
_VERSION_ORDER_COLUMNS = [
    "updated_at",
    *(name for name in DETECTIONS_SCHEMA.names if name not in ("id", "updated_at")),
]


def upsert_detections(
    batch_df: DataFrame, target: Warehouse, tz: str = DEFAULT_TZ
) -> None:
    """Upsert a batch into ``latest_detections``, which has one row per ``id`` and is partitioned by arrival date.

    New ids are appended. If the batch supersedes stored rows, only partitions that lose or gain a row are rewritten.
    """
    table = target.latest_detections
    table.finish_swap()
    incoming_df = checkpoint(
        batch_df.groupBy("id").agg(
            F.max(struct(_VERSION_ORDER_COLUMNS)).alias("version")
        )
    )
    # An id can be in any partition, so scan only the ids across the table, then read full rows from matching partitions.
    matched_dates = collect_distinct_dates(
        table.read().join(incoming_df, "id", "left_semi")
    )
    existing_df = table.read(matched_dates).select(
        "id", "date", struct(_VERSION_ORDER_COLUMNS).alias("stored")
    )
    is_newer = isnull("stored") | (col("version") > col("stored"))
    changes_df = checkpoint(
        incoming_df.join(existing_df, "id", "left").filter(is_newer)
    )

    upserts_df = changes_df.select("id", "version.*").withColumn(
        "date", local_date("created_at", tz)
    )
    if stale_dates := collect_distinct_dates(changes_df.filter(isnotnull("stored"))):
        table.merge(
            stale_dates | collect_distinct_dates(upserts_df),
            lambda df: df.join(changes_df, "id", "left_anti").unionByName(upserts_df),
        )
    else:
        table.append(upserts_df)
