"""Readers for the source directory, which has one ``<table>.parquet`` file or directory per feed and master table."""

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, unix_millis

from doortally.operators.names import MasterTables
from doortally.periods import ALL_ARRIVALS, Arrivals
from doortally.schemas import FEED_SCHEMAS, TABLE_SCHEMAS
from doortally.sources import export

_EXPORT_TABLE = "feed_export"


@dataclass(frozen=True)
class Source:
    """Source table readers that use explicit schemas to avoid schema inference scans."""

    spark: SparkSession
    folder: str
    needed: Arrivals = ALL_ARRIVALS

    def needing(self, arrivals: Arrivals) -> Self:
        """Return a copy of this source that prunes export files with no rows in the given arrival range."""
        return replace(self, needed=arrivals)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            self.path(name), recursiveFileLookup=name == _EXPORT_TABLE
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream that covers both existing and new files."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        # By default Spark ignores files more than a week older than the newest one, which could skip restored files.
        reader = reader.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A plain path must be a directory, whereas a glob may also match a single file.
        return reader.parquet(
            f"{self.folder}/{{{name}.parquet}}",
            recursiveFileLookup=name == _EXPORT_TABLE,
        )

    def line_counts(self) -> DataFrame:
        return self.table("line_counts")

    def crossings(self) -> DataFrame:
        return self.table("crossings")

    def detections(self) -> DataFrame:
        return self.table("detections")

    def feeds(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in FEED_SCHEMAS}

    def export(self, feed: str | None = None) -> DataFrame:
        """Read the export, pruning imported files that have no rows for ``feed`` or for the required arrival range."""
        return self.table(_EXPORT_TABLE).filter(
            export.file_pruning_filter(col("_metadata.file_path"), feed, self.needed)
        )

    def export_by_file(self) -> DataFrame:
        """Read the export with a ``file`` column holding the fingerprint of each line's source file."""
        metadata = col("_metadata")
        return self.table(_EXPORT_TABLE).select(
            "*",
            _file_fingerprint(
                metadata.file_name, metadata.file_size, metadata.file_modification_time
            ),
        )

    def export_files(self) -> DataFrame:
        """List the ``path`` and ``file`` fingerprint of each export file without reading its contents."""
        listing = self.spark.read.load(
            self.path(_EXPORT_TABLE), "binaryFile", recursiveFileLookup=True
        )
        return listing.select(
            "path",
            _file_fingerprint(
                col("_metadata.file_name"), col("length"), col("modificationTime")
            ),
        )

    def masters(self) -> MasterTables:
        return MasterTables(self.table("master_client"), self.table("master_zone"))


@dataclass(frozen=True)
class ExportSource(Source):
    """A source that decodes its feeds from the item export, for batch jobs at sites without feed tables.

    Reading a feed passes its decoded lines to ``quarantine``, so malformed records are not silently dropped.
    """

    quarantine: Callable[[DataFrame], None] = field(kw_only=True)

    def table(self, name: str) -> DataFrame:
        if name not in FEED_SCHEMAS:
            return super().table(name)
        decoded_df = export.decode(self.export(name), name)
        self.quarantine(decoded_df)
        if name == "line_counts":
            # Readings with an invalid number are quarantined, consistent with the monitoring job's load.
            return export.loaded(decoded_df).select(FEED_SCHEMAS[name].names)
        return export.scan_feed(self.export(name), name)


def _file_fingerprint(name: Column, size: Column, modified_at: Column) -> Column:
    """Build a fingerprint that changes when a file is replaced by another with the same name."""
    return concat_ws(" ", name, size, unix_millis(modified_at)).alias("file")
