"""Enrich reports with client and zone names."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from doortally.operators.joins import fits_broadcast, salted_join
from doortally.operators.ordered import detect_hot_groups
from doortally.workspace import checkpoint


class MasterTables(NamedTuple):
    """Master data tables ``clients(id, name)`` and ``zones(id, zone_name)``, each unique on ``id``."""

    clients: DataFrame
    zones: DataFrame


def enrich_names(report: DataFrame, master_tables: MasterTables) -> DataFrame:
    """Add ``client_name`` after ``client_id`` and ``zone_name`` after ``zone_id``; null for unmatched ids.

    Apply this last, to aggregated rows. The master tables grow over time, so there is no broadcast
    hint: Spark broadcasts them while they are below its size threshold. Above it, the report is
    checkpointed and checked for skew, and hot client or zone keys are salted across partitions.
    """
    clients = master_tables.clients.select(
        col("id").alias("client_id"), col("name").alias("client_name")
    )
    zones = master_tables.zones.select(col("id").alias("zone_id"), "zone_name")
    columns = list(report.columns)
    columns.insert(columns.index("client_id") + 1, "client_name")
    columns.insert(columns.index("zone_id") + 1, "zone_name")
    if fits_broadcast(clients) and fits_broadcast(zones):
        return (
            report.join(clients, "client_id", "left")
            .join(zones, "zone_id", "left")
            .select(columns)
        )
    enriched_df = report = checkpoint(report)
    for join_key, lookup_df in (("client_id", clients), ("zone_id", zones)):
        enriched_df = salted_join(
            enriched_df,
            lookup_df,
            [join_key],
            detect_hot_groups(report, [join_key]),
            report.columns,
            "left",
        )
    return enriched_df.select(columns)
