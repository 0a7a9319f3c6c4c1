"""Tables stored as plain Parquet directories that any Spark reader can open, with writes that are safe to rerun.

Columns are matched to a table's declared schema by name. A table that was never written reads as empty.
Each table assumes a single writer.

Parquet has no atomic overwrite, so replacement rows are first written in full to a *staging* table and a marker file
records the pending swap. Reads are then served from staging until the rows have been copied into the table and the
marker is cleared. If a write is interrupted, readers see either the old or the new rows, and the next write completes
the pending swap.
"""

import json
from collections.abc import Callable, Collection, Container, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from doortally.operators.numbering import number_rows
from doortally.periods import ALL_DATES
from doortally.schemas import to_ddl
from doortally.sources import files
from doortally.workspace import cached

# Dates are passed as ISO strings, matching partition directory names; None is the null date partition.
DateText = str | None

# A date range or a set of individual dates.
DateContainer = Container[DateText]

_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def collect_distinct_dates(rows: DataFrame) -> set[DateText]:
    """Collect the distinct ``date`` values to the driver. The result grows with the number of days, not of rows."""
    return {
        day
        for (day,) in rows.select("date")
        .distinct()
        .select(col("date").cast("string"))
        .collect()
    }


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns from ``rows`` by name and cast them. Raises if a column is missing."""
    return rows.select(schema.names).to(schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from the query plan."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


class Table:
    """A Parquet directory with a declared schema.

    Rows are rebalanced on write to produce well-sized files, coalescing small partitions and splitting skewed dates.
    Set ``as_read`` to skip that shuffle for a table that stores most of a feed, where the input splits are adequate.
    """

    partitioning: tuple[str, ...] = ()

    def __init__(
        self, spark: SparkSession, path: str, columns: str, as_read: bool = False
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.as_read = as_read

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        table = self if self._pending() is None else self._aside
        return table._read([table.path] if table.exists() else [])

    def append(self, rows: DataFrame) -> None:
        """Append rows, skipping the write if there are none."""
        if not rows.isEmpty():
            self.extend(rows)

    def extend(self, rows: DataFrame) -> None:
        """Append rows without an emptiness check, for DataFrames that are too expensive to evaluate twice."""
        self.finish_swap()
        self._writer(rows).mode("append").parquet(self.path)

    def append_new(self, rows: DataFrame, key_columns: Sequence[str]) -> None:
        """Append only rows whose key is not already in the table, so the first write wins and reruns are idempotent.

        Key comparison is null-safe, except for the first key column, which must be numeric.
        """
        self.finish_swap()
        if not self.exists():
            self.append(rows)
            return
        existing_df = self._rivals(rows).filter(
            col(key_columns[0]).between(
                *rows.agg(F.min(key_columns[0]), F.max(key_columns[0])).first()
            )
        )
        existing_df = existing_df.select(struct(*key_columns).alias("stored_key"))
        with cached(
            rows.join(
                existing_df, struct(*key_columns) == col("stored_key"), "left_anti"
            )
        ) as new_df:
            self.append(new_df)

    def put_batch(self, rows: DataFrame, batch: int) -> None:
        """Write rows to a ``batch`` partition. Rewriting the same batch overwrites its rows instead of duplicating them."""
        self._overwrite_partitions(self._writer(rows, batch=lit(batch)))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        files.require_replaceable(self.spark, self.path)
        self.finish_swap()
        if self.exists():
            self._swap(rows, [])
        else:
            self._overwrite(rows)

    def refresh_snapshot(
        self, report_df: DataFrame, order_by: Sequence[Column | str]
    ) -> None:
        """Overwrite the entire table, assigning consecutive ``id`` values from 1 in ``order_by`` order."""
        self.replace(number_rows(report_df, order_by, "id"))

    def finish_swap(self) -> None:
        """Commit any staged rows, such as those of an interrupted write. Call this before a read-modify-write."""
        if (replaced_dates := self._pending()) is not None:
            self._copy_in(replaced_dates)
            files.write_marker(self.spark, f"{self._swap_folder}/pending", "")

    def _swap(self, rows: DataFrame, replaced_dates: list[DateText]) -> None:
        self._aside._overwrite(rows)
        files.write_marker(
            self.spark, f"{self._swap_folder}/pending", json.dumps(replaced_dates)
        )
        self.finish_swap()

    def _copy_in(self, replaced_dates: list[DateText]) -> None:
        self._overwrite(self._aside._read([self._aside.path]))

    def _pending(self) -> list[DateText] | None:
        """Return the date partitions that the staged rows replace, or None if no swap is pending."""
        marker = files.read_marker(self.spark, f"{self._swap_folder}/pending")
        # A truncated marker means the table has not been modified yet.
        return json.loads(marker) if marker.endswith("]") else None

    @property
    def _swap_folder(self) -> str:
        parent, separator, name = self.path.rstrip("/").rpartition("/")
        return f"{parent}{separator}_swap/{name}"

    @cached_property
    def _aside(self) -> "Table":
        return type(self)(
            self.spark, f"{self._swap_folder}/rows", self.columns, self.as_read
        )

    def _rivals(self, rows: DataFrame) -> DataFrame:
        """Return the existing rows whose keys could conflict with ``rows``."""
        return self.read()

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(self.schema.names)

    def _writer(
        self, rows: DataFrame, **extra_partition_columns: Column
    ) -> DataFrameWriter:
        rows = conform_to_schema(rows, self.schema)
        output_df = rows if self.as_read else rows.hint("rebalance", *self.partitioning)
        return output_df.withColumns(extra_partition_columns).write.partitionBy(
            [*self.partitioning, *extra_partition_columns]
        )

    def _overwrite(self, rows: DataFrame) -> None:
        conform_to_schema(rows, self.schema).write.mode("overwrite").parquet(self.path)

    def _overwrite_partitions(self, writer: DataFrameWriter) -> None:
        # In dynamic mode Spark writes to a hidden staging directory and moves partitions into place once all tasks finish.
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )


class DatePartitionedTable(Table):
    """A table partitioned by its ``date`` column. Reads and writes access only the requested partitions."""

    partitioning = ("date",)

    def dates(self) -> list[DateText]:
        staged_dates = [] if self._pending() is None else self._aside._folder_dates()
        return sorted(
            {*self._folder_dates(), *staged_dates},
            key=lambda day: day or _NULL_DATE_PARTITION,
        )

    def read(self, dates: DateContainer = ALL_DATES) -> DataFrame:
        if (replaced_dates := self._pending()) is None:
            return self._read_dates(self._folder_dates(), dates)
        staged_dates = self._aside._folder_dates()
        unchanged_dates = set(self._folder_dates()).difference(
            replaced_dates, staged_dates
        )
        return self._read_dates(unchanged_dates, dates).union(
            self._aside._read_dates(staged_dates, dates)
        )

    def read_with_following(self, dates: Collection[DateText]) -> DataFrame:
        """Read ``dates`` and the next existing partition after each, for computations that cross midnight."""
        existing_dates = list(filter(None, self.dates()))
        return self.read(
            {
                *dates,
                *(
                    min(
                        (candidate for candidate in existing_dates if candidate > day),
                        default=day,
                    )
                    for day in dates
                ),
            }
        )

    def read_day(self, day: date | None = None) -> DataFrame:
        """Read a single date partition, defaulting to the latest."""
        return self.read(
            [day.isoformat()] if day else list(filter(None, self.dates()))[-1:]
        )

    def overwrite_loaded_dates(self, rows: DataFrame) -> None:
        """Overwrite only the date partitions present in ``rows``, so an empty extract is a no-op."""
        self.replace_dates(rows, collect_distinct_dates(rows) if self.exists() else [])

    def replace_dates(self, rows: DataFrame, dates: DateContainer) -> None:
        """Overwrite the ``dates`` partitions with ``rows``, truncating any that receive no rows."""
        self.merge(dates, lambda _: rows)

    def merge(
        self, dates: DateContainer, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the ``dates`` partitions with ``merge_fn`` applied to their rows. ``merge_fn`` must be idempotent."""
        self.finish_swap()
        if existing_dates := [day for day in self._folder_dates() if day in dates]:
            self._swap(merge_fn(self._read_dates(existing_dates)), existing_dates)
        else:
            self._overwrite_partitions(self._writer(merge_fn(self._read([]))))

    def _copy_in(self, replaced_dates: list[DateText]) -> None:
        staged_dates = self._aside._folder_dates()
        self._overwrite_partitions(
            self._aside._read_dates(staged_dates).write.partitionBy("date")
        )
        for day in set(replaced_dates).difference(staged_dates):
            files.require_replaceable(self.spark, self._folder(day))
            Table(
                self.spark, self._folder(day), to_ddl(self.schema, without="date")
            )._overwrite(self._read([]))

    def _overwrite(self, rows: DataFrame) -> None:
        self._writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path)

    def _folder_dates(self) -> list[DateText]:
        partition_names = [
            name
            for name in files.list_folder(self.spark, self.path)
            if name.startswith("date=")
        ]
        return [
            None if name.endswith(_NULL_DATE_PARTITION) else name.removeprefix("date=")
            for name in partition_names
        ]

    def _read_dates(
        self,
        existing_dates: Collection[DateText],
        requested_dates: DateContainer = ALL_DATES,
    ) -> DataFrame:
        return self._read(
            sorted(
                self._folder(day) for day in existing_dates if day in requested_dates
            )
        )

    def _folder(self, day: DateText) -> str:
        return f"{self.path}/date={day or _NULL_DATE_PARTITION}"

    def _rivals(self, rows: DataFrame) -> DataFrame:
        return self.read(collect_distinct_dates(rows))
