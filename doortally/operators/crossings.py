"""Entry and exit events, and the running occupancy counts derived from them.

Crossings have no person id. All pairing and counting starts from *steps*: rows with a ``time`` and the
number of ``entries`` and ``exits`` at that time. Duplicate rows are thus aggregated into a count before
any sort. Within a step, exits are processed first, so an exit never matches a simultaneous entry.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, struct

from doortally.functions.clock import DEFAULT_TZ, local_date, local_hour
from doortally.functions.nulls import all_not_null
from doortally.operators.ordered import Timeline
from doortally.schemas import CAMERA_KEYS, ZONE_KEYS

GENDERS = ["female", "male"]
DIRECTIONS = ["in", "out"]


def split_crossings(crossings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Return entries and exits with a non-null timestamp, adding ``is_entry``, ``time`` and the local ``date``."""
    return crossings.filter(
        col("activity").isin(DIRECTIONS) & all_not_null("activity_date")
    ).withColumns(
        {
            "is_entry": col("activity") == "in",
            "time": col("activity_date"),
            "date": local_date("activity_date", tz),
        }
    )


def get_pairable_crossings(crossings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Return the entries and exits eligible for pairing: those with non-null camera keys and a known gender."""
    return split_crossings(
        crossings.filter(all_not_null(*CAMERA_KEYS) & col("gender").isin(GENDERS)), tz
    )


def zone_crossings(crossings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Return crossings with non-null zone keys, for any gender or device. Use ``distinct()`` to drop redeliveries."""
    valid_df = split_crossings(crossings.filter(all_not_null(*ZONE_KEYS)), tz)
    return valid_df.select("id", *ZONE_KEYS, "date", "time", "is_entry")


def count_hourly_entries(crossings: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Count ``entries`` per zone, local ``date`` and ``hour``. Hours with no entries are omitted."""
    entries = zone_crossings(crossings, tz).filter("is_entry").distinct()
    return entries.groupBy(
        *ZONE_KEYS, "date", local_hour("time", tz).alias("hour")
    ).agg(count("*").alias("entries"))


def dedup_by_timestamp(crossings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate crossings on ``keys`` and ``activity_date``, keeping the row with the smallest id."""
    dedup_keys = [*keys, "activity_date"]
    payload = struct(
        "id", *(name for name in crossings.columns if name not in ["id", *dedup_keys])
    )
    deduped_df = (
        crossings.filter(all_not_null(*dedup_keys))
        .groupBy(dedup_keys)
        .agg(F.min(payload).alias("kept"))
    )
    return deduped_df.select(*dedup_keys, "kept.*").select(crossings.columns)


def count_crossings_by_timestamp(
    crossings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate the output of :func:`split_crossings` into one step per group and timestamp."""
    is_entry = col("is_entry")
    return crossings.groupBy(*keys, "time").agg(
        count_if(is_entry).alias("entries"), count_if(~is_entry).alias("exits")
    )


def compute_running_counts(steps: Timeline) -> Timeline:
    """Compute running counts over each group's ordered steps, ignoring exits at zero occupancy. Adds:

    ``entries_before``, ``matched_before``
        the number of entries and of matched exits in earlier steps
    ``matched``
        the number of this step's exits that match an entry

    No sequential scan is needed. Define the *deficit* as cumulative exits minus earlier entries. An exit
    is ignored exactly when it raises the deficit to a new positive maximum, so the cumulative ``ignored``
    count is a running maximum.
    """
    exits = col("exits")
    ignored_before = greatest("record", lit(0))
    ignored = greatest(ignored_before, _exit_deficit())
    count_cols = {
        "ignored": ignored,
        "matched_before": col("exits_before") - ignored_before,
        "matched": exits - (ignored - ignored_before),
    }
    return (
        steps.sums_before(entries_before=col("entries"), exits_before=exits)
        .maxima_before(record=_exit_deficit())
        .then(lambda df: df.withColumns(count_cols))
    )


def with_min_future_occupancy(running_counts: Timeline) -> DataFrame:
    """Add the minimum occupancy from each step's exits onward to the output of :func:`compute_running_counts`."""
    max_deficit = greatest(_exit_deficit(), "record_ahead")
    df = running_counts.backwards().maxima_before(record_ahead=_exit_deficit()).rows
    return df.withColumn("lowest_ahead", greatest(col("ignored") - max_deficit, lit(0)))


def _exit_deficit() -> Column:
    return col("exits_before") + col("exits") - col("entries_before")
