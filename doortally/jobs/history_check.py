"""Read-only completeness check that verifies a history table has rows for every date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    unix_date,
    zeroifnull,
)

from doortally.periods import ALL_DATES, Dates
from doortally.sources.store import DatePartitionedTable


def run(table: DatePartitionedTable, dates: Dates = ALL_DATES) -> DataFrame:
    """Return ``date``, ``row_count`` and ``passed`` per date. Open bounds default to the table's min or max date."""
    counts = table.read(dates).groupBy("date").count()
    start_date = (
        lit(dates.first) if dates.first else coalesce(F.min("date"), lit(dates.last))
    )
    end_date = (
        lit(dates.last) if dates.last else coalesce(F.max("date"), lit(dates.first))
    )
    date_spine = (
        counts.agg(
            unix_date(start_date).alias("first"), unix_date(end_date).alias("last")
        )
        .select(explode(sequence("first", "last")).alias("day"))
        .select(date_from_unix_date("day").alias("date"))
    )
    daily_counts = date_spine.join(counts, "date", "left").select(
        "date", zeroifnull("count").alias("row_count")
    )
    return daily_counts.withColumn("passed", col("row_count") > 0)


def find_missing_dates(
    table: DatePartitionedTable, dates: Dates = ALL_DATES
) -> list[date]:
    """Return the dates with no rows in ascending order, for scheduler alerts."""
    return sorted(
        row.date for row in run(table, dates).filter(~col("passed")).collect()
    )
