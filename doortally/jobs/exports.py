"""CSV exports of stays for consumers outside Spark. Each export has its own directory under ``output``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from doortally.functions.clock import DEFAULT_TZ
from doortally.functions.labels import format_local_timestamp
from doortally.operators.crossings import dedup_by_timestamp, split_crossings
from doortally.operators.numbering import number_lines
from doortally.operators.pairing import lifo_stays, pair_crossings, pair_fifo
from doortally.schemas import CAMERA_KEYS, CAMERA_DDL
from doortally.sources.csv_files import read_csv, write_csv
from doortally.sources.feeds import Source
from doortally.workspace import checkpoint

_STAYS_DDL = (
    "client_id bigint, gender string, activity_time_in string, activity_time_out string"
)
_PAIRS_DDL = (
    f"{CAMERA_DDL}, gender string, activity_date_in string, activity_date_out string"
)


def export_stays(source: Source, output: str, tz: str = DEFAULT_TZ) -> None:
    """Write each client's LIFO-paired stays across all its cameras, deduplicating crossings by timestamp.

    Gender is not normalized, so unknown values pair only with the same value. Unmatched entries have no exit time.
    """
    raw_crossings = source.crossings().select(
        "id", "client_id", "activity_date", "activity", "gender"
    )
    crossings = split_crossings(
        checkpoint(dedup_by_timestamp(raw_crossings, ["client_id"])), tz
    )
    # Wrapping gender in a struct makes the key null-safe, so null genders form their own group.
    stays = pair_crossings(
        crossings.withColumn("who", struct("gender")),
        ["client_id", "date", "who"],
        lifo_stays,
    )
    time_columns = [
        format_local_timestamp(f"time_{suffix}", tz).alias(f"activity_time_{suffix}")
        for suffix in ("in", "out")
    ]
    write_csv(stays.select("client_id", "who.gender", *time_columns), f"{output}/stays")


def read_stays(spark: SparkSession, output: str) -> DataFrame:
    return read_csv(spark, f"{output}/stays", _STAYS_DDL, multi_line=True)


def export_pairs(source: Source, output: str, tz: str = DEFAULT_TZ) -> None:
    """Write each camera's FIFO pairs, globally sorted by entry time across the output files."""
    # pair_no is the final sort key so that many identical pairs can still be split across files, avoiding skew.
    pairs = pair_fifo(source.crossings(), tz).orderBy(
        "time_in", *CAMERA_KEYS, "gender", "time_out", "pair_no"
    )
    time_columns = [
        format_local_timestamp(f"time_{suffix}", tz).alias(f"activity_date_{suffix}")
        for suffix in ("in", "out")
    ]
    write_csv(pairs.select(*CAMERA_KEYS, "gender", *time_columns), f"{output}/pairs")


def read_pairs(spark: SparkSession, output: str) -> DataFrame:
    """Read the exported pairs, adding each row's ``position`` among the data lines of all files."""
    return number_lines(read_csv(spark, f"{output}/pairs", _PAIRS_DDL), "position")
