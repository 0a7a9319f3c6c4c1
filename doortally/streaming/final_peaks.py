"""Append-only five-minute peaks, for downstream consumers that can't handle updates.

Watermarks are tracked per camera, so a row can't close another camera's buckets and a camera that sends its backlog
after an outage loses no data. A camera's ``clock`` is the maximum of ``least(recording_time, created_at)`` over its
readings. A reading whose arrival time is more than five minutes after the batch timestamp, which input rows can't
influence, does not advance the clock.
"""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from doortally.functions.clock import (
    FIVE_MINUTES,
    MINUTE,
    bucket_start,
    local_date,
    micros_between,
)
from doortally.functions.nulls import all_not_null
from doortally.operators.counters import BUCKET_PEAK_RANKING
from doortally.operators.names import enrich_names
from doortally.reports.monitor import peak_split
from doortally.schemas import CAMERA_KEYS, CAMERA_DDL
from doortally.sources.store import DatePartitionedTable, Table
from doortally.streaming.base import Stream
from doortally.workspace import checkpoint, run_concurrently

_READING_DDL = (
    f"date date, {CAMERA_DDL}, bucket_start timestamp, "
    "visitor_peak int, created_at timestamp, recording_time timestamp, male_peak int, female_peak int"
)


class FinalPeaks(Stream):
    """Append each bucket to ``final`` once its camera's clock is 30 minutes past the end of the bucket.

    Until then the bucket is held in ``open``. Rejected far-camera readings are written to ``too_late`` with the
    reason ``bucket_closed``, or ``incomplete`` if the camera, time or peak is null.
    """

    name = "final_peaks"
    feeds = ("line_counts",)
    wait = 30 * MINUTE

    @cached_property
    def final(self) -> DatePartitionedTable:
        return DatePartitionedTable(self.spark, f"{self.folder}/final", _READING_DDL)

    @cached_property
    def open(self) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/open",
            f"{_READING_DDL}, clock timestamp, as_of_batch bigint",
        )

    @cached_property
    def too_late(self) -> Table:
        return Table(
            self.spark,
            f"{self.folder}/too_late",
            f"id string, {_READING_DDL}, reason string",
        )

    def prepare(self, line_counts_df: DataFrame) -> DataFrame:
        # In a stream, current_timestamp() is the batch timestamp. Spark logs it, so a replayed batch sees the same value.
        is_valid_arrival = (
            micros_between(current_timestamp(), "created_at") <= FIVE_MINUTES
        )
        derived_columns = {
            "date": local_date("recording_time", self.tz),
            "bucket_start": bucket_start("recording_time"),
            "clock": when(is_valid_arrival, least("recording_time", "created_at")),
        }
        return line_counts_df.filter(col("camera_type") == "far").withColumns(
            derived_columns
        )

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Process one micro-batch idempotently.

        ``open`` is overwritten last and records the batch ID, so a replayed batch is either recomputed identically or skipped.
        """
        state_df = checkpoint(self.open.read())
        if not state_df.filter(col("as_of_batch") >= batch).isEmpty():
            return
        is_closed = coalesce(
            micros_between("bucket_start", "watermark") >= FIVE_MINUTES + self.wait,
            lit(False),
        )
        reject_reason = when(
            ~all_not_null(*BUCKET_PEAK_RANKING.keys, "visitor_peak"), "incomplete"
        ).when(is_closed, "bucket_closed")
        watermarks_df = checkpoint(
            state_df.groupBy(CAMERA_KEYS).agg(F.max("clock").alias("watermark"))
        )
        flagged_df = checkpoint(
            batch_df.join(watermarks_df, CAMERA_KEYS, "left").withColumn(
                "reason", reject_reason
            )
        )

        previous_peaks_df = state_df.drop("as_of_batch")
        buckets_df = checkpoint(
            previous_peaks_df.union(
                flagged_df.filter(isnull("reason")).select(previous_peaks_df.columns)
            )
            .groupBy(*BUCKET_PEAK_RANKING.keys)
            .agg(
                F.max(struct(*BUCKET_PEAK_RANKING.ranking)).alias("best"),
                F.max("clock").alias("clock"),
            )
            .select(
                *BUCKET_PEAK_RANKING.keys,
                "best.*",
                F.max("clock").over(Window.partitionBy(CAMERA_KEYS)).alias("watermark"),
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.final.put_batch(buckets_df.filter(is_closed), batch),
            lambda: self.too_late.put_batch(
                flagged_df.filter(isnotnull("reason")), batch
            ),
        )
        open_df = buckets_df.filter(~is_closed).withColumnRenamed("watermark", "clock")
        self.open.replace(open_df.withColumn("as_of_batch", lit(batch)))

    def result(self) -> DataFrame:
        """Return all peaks so far. Rows where ``is_final`` is false can still change."""
        final_df, open_df = (
            peak_split(table.read(), self.tz)
            .drop("age")
            .withColumn("is_final", lit(table is self.final))
            for table in (self.final, self.open)
        )
        return enrich_names(final_df.union(open_df), self.source.masters())
