"""Filter, deduplicate and rank far-camera counter readings by day or time bucket."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from doortally.functions.clock import DEFAULT_TZ, bucket_start, local_date
from doortally.functions.nulls import all_not_null
from doortally.operators.ordered import with_group_totals
from doortally.schemas import CAMERA_KEYS, CAMERA_DAY_KEYS, COUNTER_COLUMNS


def get_far_readings(line_counts: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Return far-camera readings with non-null camera keys and time, adding local ``date`` and ``bucket_start``."""
    valid_df = line_counts.filter(
        (col("camera_type") == "far") & all_not_null(*CAMERA_KEYS, "recording_time")
    )
    return valid_df.withColumns(
        {
            "date": local_date("recording_time", tz),
            "bucket_start": bucket_start("recording_time"),
        }
    )


def arrived_on_time(tz: str = DEFAULT_TZ) -> Column:
    """Return whether a reading was ingested by the end of its local date, or false if either timestamp is null."""
    return coalesce(
        local_date("created_at", tz) <= local_date("recording_time", tz), lit(False)
    )


@dataclass(frozen=True)
class ReadingRanking:
    """Selects the top reading per ``keys``, ordered by the ``ranking`` columns descending with nulls last.

    The ranking ends with all remaining output values as tie-breakers, so the result is deterministic.
    """

    keys: Sequence[str]
    ranking: Sequence[str]

    def entrants(self, readings: DataFrame) -> DataFrame:
        return readings.filter(all_not_null(self.ranking[0])).select(
            *self.keys, *self.ranking
        )

    def winners(self, readings: DataFrame) -> DataFrame:
        """Return the top reading per key using map-side aggregation. The output can be re-ranked with new readings."""
        top_df = (
            self.entrants(readings)
            .groupBy(*self.keys)
            .agg(F.max(struct(*self.ranking)).alias("best"))
        )
        return top_df.select(*self.keys, "best.*")


# Entry counts are cumulative since midnight, so the reading with the highest count holds the daily total.
DAY_TOTAL_RANKING = ReadingRanking(
    CAMERA_DAY_KEYS,
    ["visitor_in", "recording_time", "created_at", "male_in", "female_in"],
)

BUCKET_PEAK_RANKING = ReadingRanking(
    [*CAMERA_DAY_KEYS, "bucket_start"],
    ["visitor_peak", "created_at", "recording_time", "male_peak", "female_peak"],
)


def unpivot_gender_counts(readings: DataFrame, measure: str) -> DataFrame:
    """Unpivot each reading into two ``gender``, ``count`` rows. A null or negative count yields (null, 0)."""

    def build_gender_struct(gender: str) -> Column:
        count = col(f"{gender}_{measure}")
        return struct(
            when(count >= 0, gender).alias("gender"),
            greatest(count, lit(0)).alias("count"),
        )

    return readings.select(
        "*", inline(array(build_gender_struct("female"), build_gender_struct("male")))
    )


def max_counter(
    readings: DataFrame, keys: Sequence[str], counter_col: str, at_least: int = 0
) -> DataFrame:
    """Return the maximum ``counter_col`` per group, ignoring values below ``at_least`` (cameras report -1 on error)."""
    return (
        readings.filter(col(counter_col) >= at_least)
        .groupBy(*keys)
        .agg(F.max(counter_col).alias(counter_col))
    )


def filter_extreme_rows(
    df: DataFrame, keys: Sequence[str], value_col: str, highest: bool = True
) -> DataFrame:
    """Return the rows with their group's maximum (or minimum) ``value_col``, including ties."""
    with_extreme_df = with_group_totals(
        df, keys, extreme=F.max(value_col) if highest else F.min(value_col)
    )
    return with_extreme_df.filter(col(value_col) == col("extreme")).select(df.columns)


def distinct_readings(line_counts: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Deduplicate far-camera readings, keeping the smallest id and counting the ``copies`` loaded."""
    dedup_keys = ["created_at", "recording_time", *CAMERA_KEYS, *COUNTER_COLUMNS]
    return (
        line_counts.filter(
            (col("camera_type") == "far") & all_not_null("recording_time")
        )
        .groupBy(dedup_keys)
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        .select(
            "id", local_date("recording_time", tz).alias("date"), *dedup_keys, "copies"
        )
    )
