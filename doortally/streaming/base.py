"""Base class for streaming jobs: reads feeds as file streams and starts, stops and resumes the query."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from doortally.functions.clock import DEFAULT_TZ
from doortally.sources.feeds import Source


class Stream(ABC):
    """A streaming job that stores its tables and checkpoint under ``<target>/<name>``."""

    name: ClassVar[str]
    feeds: ClassVar[tuple[str, ...]]

    def __init__(self, source: Source, target: str, tz: str = DEFAULT_TZ):
        self.source = source
        self.spark = source.spark
        self.folder = f"{target}/{self.name}"
        self.tz = tz

    @abstractmethod
    def prepare(self, *feed_dfs: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from one input stream per entry in ``feeds``."""

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the output sink for the prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the stream's output tables."""

    def start(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval`` (e.g. ``"5 minutes"``) or, if unset, with ``availableNow``."""
        prepared_df = self.prepare(
            *(self.source.stream(feed, files_per_batch) for feed in self.feeds)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.sink(prepared_df.writeStream)
            .trigger(**trigger)
            .start(checkpointLocation=f"{self.folder}/checkpoint")
        )

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all available files, stop, and return the result."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.result()
