"""Incremental merge streams whose results are independent of row order, micro-batch boundaries and restarts.

Camera feeds arrive out of order, sometimes days late, and a watermark would drop such rows depending on
where batch boundaries fall. State is therefore kept in date-partitioned tables. Each batch reads only the
affected partitions, recomputes only the affected groups, and appends only the rows that changed.
Lateness is determined from a row's own event time and arrival time, never from other rows.

After a restart, Spark replays an uncommitted batch with the same ID and rows. Every write is either
keyed by that batch ID or an idempotent update, so each row takes effect exactly once.
"""

from abc import abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    timestamp_micros,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from doortally.functions.clock import DAY, micros_between
from doortally.schemas import to_ddl
from doortally.sources.changes import ChangeLog
from doortally.sources.store import (
    DatePartitionedTable,
    DateContainer,
    Table,
    collect_distinct_dates,
)
from doortally.streaming.base import Stream
from doortally.workspace import cached, checkpoint, run_concurrently

MAX_DELAY = DAY

# Number of batches between checks for whether the updated change log partitions need compaction.
COMPACTION_INTERVAL = 12


def is_within_max_delay(event_time: Column | str) -> Column:
    """Check whether a row arrived at most ``MAX_DELAY`` after its event time. False if either timestamp is null."""
    return coalesce(micros_between(event_time, "created_at") <= MAX_DELAY, lit(False))


def get_time_range(df: DataFrame, micros: Column) -> tuple[int, int]:
    """Return a batch's min and max times. Used as filter literals, they let Spark skip files and row groups."""
    min_us, max_us = df.agg(F.min(micros), F.max(micros)).first()
    return (0, -1) if min_us is None else (min_us, max_us)


def in_time_range(timestamp_col: str, min_us: int, max_us: int) -> Column:
    return col(timestamp_col).between(
        timestamp_micros(lit(min_us)), timestamp_micros(lit(max_us))
    )


class BatchKeyFilter:
    """A Bloom-style filter on a batch's group keys, applied without a shuffle and therefore unaffected by key skew.

    Keys are hashed into a fixed-size bitmap, which bounds the broadcast size. A hash collision is a
    false positive that only causes an unnecessary recomputation. ``scope`` restricts matches to
    the groups whose rows the caller reads in full.
    """

    WORDS = 1 << 20

    def __init__(
        self, batch: DataFrame, keys: Sequence[str], scope: Column | bool = True
    ):
        key_hash = xxhash64(*keys)
        word_index = pmod(shiftright(key_hash, 6), lit(self.WORDS))
        bit_mask = call_function(
            "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
        )
        self._bitmap = broadcast(
            checkpoint(
                batch.groupBy(word_index.alias("word")).agg(
                    bit_or(bit_mask).alias("bits")
                )
            )
        )
        self._is_touched = (word_index == col("word")) & (
            col("bits").bitwiseAND(bit_mask) != 0
        )
        self._scope = lit(scope)

    def among(self, df: DataFrame) -> DataFrame:
        return df.filter(self._scope).join(self._bitmap, self._is_touched, "left_semi")


class MergingStream(Stream):
    """A stream that merges each micro-batch into its tables. Prepared rows where ``on_time`` is false go to ``too_late``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Merge one micro-batch of prepared rows into the stream's tables."""

    def table(self, name: str, schema_ddl: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema_ddl)

    def dated_table(self, name: str, schema_ddl: str) -> DatePartitionedTable:
        return DatePartitionedTable(self.spark, f"{self.folder}/{name}", schema_ddl)

    def change_log(self, name: str, schema_ddl: str) -> ChangeLog:
        return ChangeLog(self.spark, f"{self.folder}/{name}", schema_ddl)

    def revise(
        self,
        table: ChangeLog,
        dates: DateContainer,
        key_filter: BatchKeyFilter,
        df: DataFrame,
        batch: int,
    ) -> None:
        """Replace the affected groups' rows on ``dates`` with ``df``, periodically compacting the change log."""
        table.revise(dates, key_filter.among, df)
        if (batch + 1) % COMPACTION_INTERVAL == 0:
            table.compact(dates)

    def journal_table(self, name: str, schema_ddl: str) -> DatePartitionedTable:
        """Return a date-partitioned table that stores incoming batches without rebalancing them."""
        return DatePartitionedTable(
            self.spark, f"{self.folder}/{name}", schema_ddl, as_read=True
        )

    def file_batch(
        self, journal: DatePartitionedTable, batch_df: DataFrame, batch: int
    ) -> set[str]:
        """Write a batch to a journal table and return its distinct dates."""
        dates, _ = run_concurrently(
            self.spark,
            lambda: collect_distinct_dates(batch_df),
            lambda: journal.put_batch(batch_df, batch),
        )
        return dates

    @cached_property
    def too_late(self) -> Table:
        """The table of rows rejected as late."""
        prepared_df = self.prepare(*map(self.source.table, self.feeds))
        return self.table("too_late", to_ddl(prepared_df.schema, without="on_time"))

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self._handle_batch)

    def _handle_batch(self, batch_df: DataFrame, batch: int) -> None:
        with cached(batch_df):
            if "on_time" not in batch_df.columns:
                self.apply(batch_df, batch)
                return
            run_concurrently(
                self.spark,
                lambda: self.apply(batch_df.filter("on_time").drop("on_time"), batch),
                lambda: self.too_late.put_batch(
                    batch_df.filter(~col("on_time")), batch
                ),
            )
