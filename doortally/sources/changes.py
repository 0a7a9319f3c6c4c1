"""Change log storage for frequently updated tables, where an update writes only the changed rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, count, explode, lit

from doortally.periods import ALL_DATES
from doortally.sources.store import (
    DatePartitionedTable,
    DateContainer,
    conform_to_schema,
    collect_distinct_dates,
)

RowFilter = Callable[[DataFrame], DataFrame]


class ChangeLog:
    """A date-partitioned table stored as a ``log`` whose ``weight`` counts inserts (positive) or deletes (negative).

    Any engine can reconstruct the table by grouping the log by all other columns and keeping positive weight sums.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self.log = DatePartitionedTable(spark, path, f"{columns}, weight bigint")

    def read(
        self, dates: DateContainer = ALL_DATES, row_filter: RowFilter = lambda df: df
    ) -> DataFrame:
        """Return the current rows for ``dates``. ``row_filter`` is applied before the changes are aggregated."""
        current_rows = self._netted(row_filter(self.log.read(dates)))
        copies = explode(array_repeat(lit(0), col("weight").cast("int")))
        return current_rows.withColumn("weight", copies).drop("weight")

    def add(self, df: DataFrame) -> None:
        self.log.extend(df.withColumn("weight", lit(1)))

    def revise(
        self, dates: DateContainer, row_filter: RowFilter, df: DataFrame
    ) -> None:
        """Replace the rows matching ``row_filter`` on ``dates`` with ``df`` by appending the delta to the log.

        This is idempotent: a retry appends only the changes that an interrupted run did not write, if any.
        """
        self.log.finish_swap()
        if not any(day in dates for day in self.log.dates()):
            self.add(df)
            return
        inserts = conform_to_schema(df.withColumn("weight", lit(1)), self.log.schema)
        retractions = row_filter(self.log.read(dates)).withColumn(
            "weight", -col("weight")
        )
        self.log.extend(self._netted(inserts.unionByName(retractions)))

    def compact(self, dates: DateContainer = ALL_DATES) -> None:
        """Rewrite the partitions in ``dates`` whose log consists mostly of changes that cancel out.

        A rewrite is smaller than the data appended since the previous one, so write amplification stays below 2x.
        """
        sizes = (
            self.log.read(dates)
            .groupBy("date")
            .agg(count("*").alias("logged"), F.sum("weight").alias("present"))
        )
        if dates_to_compact := collect_distinct_dates(
            sizes.filter("logged > 2 * present")
        ):
            self.log.merge(dates_to_compact, self._netted)

    def _netted(self, changes: DataFrame) -> DataFrame:
        return (
            changes.groupBy(self.log.schema.names[:-1])
            .agg(F.sum("weight").alias("weight"))
            .filter("weight != 0")
        )
