"""Progress tracking for the five-minute jobs, so that restarts and backfills can identify pending work."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, isnull, lit

from doortally.functions.numbers import array_literal
from doortally.periods import EPOCH, MICROSECOND, Arrivals
from doortally.sources.store import Table

# Sentinel for an unbounded start in a stored range.
_MIN_MICROS = -(1 << 63)

# Maximum number of file names to collect for scan pruning. Above this limit, all files are scanned.
_MAX_TRACKED_FILES = 10_000


def _to_micros(timestamp: datetime | None) -> int:
    return (timestamp - EPOCH) // MICROSECOND if timestamp else _MIN_MICROS


def _from_micros(micros: int) -> datetime | None:
    return None if micros == _MIN_MICROS else EPOCH + micros * MICROSECOND


class ArrivalLog:
    """Log of the non-overlapping arrival-time ranges that runs have started or finished.

    Adjacent finished ranges are merged, so a job that runs on schedule stores only one or two rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.ranges = Table(
            spark, path, "after_us bigint, through_us bigint, finished boolean"
        )

    def begin(self, requested: Arrivals) -> list[Arrivals]:
        """Log and return the pending ranges: failed ranges with their original bounds, and new parts of ``requested``.

        If runs were skipped, the requested range is extended back to the end of the last logged range.
        """
        ranges = sorted(map(tuple, self.ranges.read().collect()))
        start = _to_micros(requested.after)
        end = _to_micros(requested.through)
        start = min(start, ranges[-1][1]) if ranges else start
        gaps = []
        for after, through, _ in [*ranges, (end, end, True)]:
            if start < min(after, end):
                gaps.append((start, min(after, end), False))
            start = max(start, through)
        if gaps:
            self._store(ranges := sorted(ranges + gaps))
        return [
            Arrivals(_from_micros(after), _from_micros(through))
            for after, through, finished in ranges
            if not finished
        ]

    def finish(self) -> None:
        """Mark all started ranges as finished and merge adjacent ones."""
        merged = []
        for after, through, _ in sorted(self.ranges.read().collect()):
            merged.append(
                (
                    merged.pop()[0] if merged and merged[-1][1] == after else after,
                    through,
                    True,
                )
            )
        self._store(merged)

    def _store(self, ranges: list[tuple[int, int, bool]]) -> None:
        schema = self.ranges.schema
        rows = array_literal(
            (dict(zip(schema.names, row, strict=True)) for row in ranges),
            schema.simpleString(),
        )
        self.ranges.replace(
            self.ranges.spark.range(1, numPartitions=1).select(inline(rows))
        )


class ExportCursor:
    """Tracks which export files may still contain lines that a polling job has not loaded.

    A line can reach the export long after its item was created, and line numbers can reset. Neither works as a
    high-water mark, so progress is tracked per file. A file is read when it is new or modified, and again once
    the run time reaches its ``next_due``, the earliest creation time that was still in the future when last read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.start = Table(spark, f"{path}/start", "after_us bigint")
        self.files = Table(
            spark,
            f"{path}/files",
            "path string, file string, after_us bigint, next_due timestamp",
        )

    def first_start(self, after: datetime | None) -> datetime | None:
        """Return the earliest window start of any run, including this one. Persist it now in case the run fails."""
        stored_start = self.start.read().first()
        if stored_start and stored_start.after_us <= _to_micros(after):
            return _from_micros(stored_start.after_us)
        self.start.replace(
            self.start.spark.range(1, numPartitions=1).select(
                lit(_to_micros(after)).alias("after_us")
            )
        )
        return after

    def take_stock(self, listing: DataFrame, arrivals: Arrivals) -> DataFrame:
        """Join a file listing to the stored progress on ``path`` and ``file``, and flag the files that are ``due``."""
        is_due = (
            isnull("after_us")
            | (col("after_us") > _to_micros(arrivals.after))
            | arrivals.cover("next_due")
        )
        self.files.finish_swap()
        return listing.join(self.files.read(), ["path", "file"], "left").withColumn(
            "due", is_due
        )

    def is_due(self, file_status: DataFrame) -> Column:
        """Return a predicate on ``file`` that matches all due files. Spark prunes the files that do not match."""
        if not self.files.exists():
            return lit(True)
        due_files = [
            file
            for (file,) in file_status.filter("due")
            .select("file")
            .take(_MAX_TRACKED_FILES + 1)
        ]
        return (
            col("file").isin(due_files)
            if len(due_files) <= _MAX_TRACKED_FILES
            else lit(True)
        )

    def advance(
        self, file_status: DataFrame, lines: DataFrame, arrivals: Arrivals
    ) -> None:
        """Record that ``arrivals`` were loaded from the due files. ``lines`` must have ``file`` and ``created_at``."""
        future_lines = lines.filter(
            Arrivals(after=arrivals.through).cover() if arrivals.through else lit(False)
        )
        next_due = future_lines.groupBy("file").agg(
            F.min("created_at").alias("next_due")
        )
        loaded_files = (
            file_status.filter("due").drop("next_due").join(next_due, "file", "left")
        )
        loaded_files = loaded_files.withColumn(
            "after_us", lit(_to_micros(arrivals.after))
        )
        self.files.replace(loaded_files.unionByName(file_status.filter("not due")))
