"""Streaming jobs for counter readings: ingestion, live state and peaks, and camera inactivity alerts."""

from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lead, unix_micros, when

from doortally.functions.clock import (
    HOUR,
    bucket_start,
    local_date,
    micros_between,
    add_micros,
)
from doortally.functions.nulls import all_not_null
from doortally.jobs.ingest import select_valid_readings
from doortally.jobs.warehouse import QUARANTINE_DDL, READINGS_DDL
from doortally.operators.counters import (
    BUCKET_PEAK_RANKING,
    DAY_TOTAL_RANKING,
    ReadingRanking,
    arrived_on_time,
    get_far_readings,
    unpivot_gender_counts,
)
from doortally.operators.names import enrich_names
from doortally.operators.ordered import preceding_rows_window
from doortally.reports.monitor import peak_split
from doortally.schemas import CAMERA_KEYS, CAMERA_DAY_KEYS, CAMERA_DDL, to_ddl
from doortally.sources import export
from doortally.sources.changes import ChangeLog
from doortally.sources.store import DatePartitionedTable, Table, collect_distinct_dates
from doortally.streaming.merging import (
    MergingStream,
    BatchKeyFilter,
    in_time_range,
    get_time_range,
)
from doortally.workspace import checkpoint, run_concurrently


class IngestLineCounts(MergingStream):
    """Append newly exported far-camera readings to a date-partitioned table and quarantine invalid lines."""

    name = "ingest_line_counts"
    feeds = ("feed_export",)

    @cached_property
    def readings(self) -> DatePartitionedTable:
        return self.dated_table("readings", READINGS_DDL)

    @cached_property
    def quarantine(self) -> Table:
        return self.table("quarantine", QUARANTINE_DDL)

    def prepare(self, lines_df: DataFrame) -> DataFrame:
        return export.decode(lines_df, "line_counts", self.tz)

    def apply(self, lines_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.readings.put_batch(
                select_valid_readings(lines_df, self.tz), batch_id
            ),
            lambda: self.quarantine.put_batch(
                export.filter_quarantined(lines_df), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.readings.read()


class _TopReadingStream(MergingStream):
    """Maintain the top-ranked reading per key by ranking each micro-batch together with the stored top readings."""

    feeds = ("line_counts",)
    contest: ClassVar[ReadingRanking]

    @cached_property
    def winners(self) -> ChangeLog:
        candidates_df = self.contest.entrants(
            get_far_readings(self.source.line_counts(), self.tz)
        )
        return self.change_log("winners", to_ddl(candidates_df.schema))

    def prepare(self, line_counts_df: DataFrame) -> DataFrame:
        readings_df = get_far_readings(line_counts_df, self.tz).filter(
            all_not_null(self.contest.ranking[0])
        )
        on_time = arrived_on_time(self.tz).alias("on_time")
        return readings_df.select(
            "id", *self.contest.keys, *self.contest.ranking, on_time
        )

    def apply(self, readings_df: DataFrame, batch_id: int) -> None:
        candidates_df = self.contest.entrants(readings_df)
        if not self.winners.log.dates():
            self.winners.add(self.contest.winners(candidates_df))
            return
        self.winners.log.finish_swap()
        dates = collect_distinct_dates(candidates_df)
        key_filter = self.touched(candidates_df)
        top_df = self.contest.winners(
            self.winners.read(dates, key_filter.among).unionByName(candidates_df)
        )
        self.revise(self.winners, dates, key_filter, top_df, batch_id)

    def touched(self, candidates_df: DataFrame) -> BatchKeyFilter:
        return BatchKeyFilter(candidates_df, self.contest.keys)


class MonitorState(_TopReadingStream):
    """Update each camera's daily entry count until the day ends."""

    name = "monitor_state"
    contest = DAY_TOTAL_RANKING

    def result(self) -> DataFrame:
        counts_df = unpivot_gender_counts(self.winners.read(), "in")
        state_df = counts_df.select(
            *CAMERA_DAY_KEYS, col("recording_time").alias("as_of"), "gender", "count"
        )
        return enrich_names(state_df, self.source.masters())


class MonitorPeak(_TopReadingStream):
    """Maintain five-minute peaks. Late-arriving readings can update their bucket until the day ends."""

    name = "monitor_peak"
    contest = BUCKET_PEAK_RANKING

    def touched(self, candidates_df: DataFrame) -> BatchKeyFilter:
        bucket_range = get_time_range(candidates_df, unix_micros("bucket_start"))
        return BatchKeyFilter(
            candidates_df,
            self.contest.keys,
            in_time_range("bucket_start", *bucket_range),
        )

    def result(self) -> DataFrame:
        return enrich_names(
            peak_split(self.winners.read(), self.tz).drop("age"), self.source.masters()
        )


class CameraSilence(MergingStream):
    """Raise an alert when a camera sends no data for two hours, and resolve it when the camera resumes.

    Each stored row is an activity session and the inactivity gap after it. Sessions are partitioned by
    the date on which that gap ended, with a camera's current session in the null partition. New arrivals
    can only affect partitions from their own date onward, so older history is never read. The current time
    is the latest arrival from any camera, so an alert does not depend on new data from the inactive camera.
    """

    name = "camera_silence"
    feeds = ("line_counts",)
    max_silence = 2 * HOUR

    @cached_property
    def spells(self) -> DatePartitionedTable:
        timestamps_ddl = "first_heard timestamp, last_heard timestamp, raised_at timestamp, resumed_at timestamp"
        return self.dated_table("spells", f"date date, {CAMERA_DDL}, {timestamps_ddl}")

    def prepare(self, line_counts_df: DataFrame) -> DataFrame:
        arrivals_df = line_counts_df.filter(
            (col("camera_type") == "far") & all_not_null(*CAMERA_KEYS, "created_at")
        )
        return arrivals_df.select(
            *CAMERA_KEYS, "created_at", local_date("created_at", self.tz).alias("date")
        )

    def apply(self, arrivals_df: DataFrame, batch_id: int) -> None:
        arrival_dates = collect_distinct_dates(arrivals_df)
        if not arrival_dates:
            return
        later_dates = {
            day for day in self.spells.dates() if day and day >= min(arrival_dates)
        }
        # A bucket of width max_silence cannot contain a longer gap, so each bucket belongs to a single session.
        intervals_df = (
            arrivals_df.groupBy(
                *CAMERA_KEYS,
                bucket_start("created_at", self.max_silence).alias("bucket"),
            )
            .agg(
                F.min("created_at").alias("first_heard"),
                F.max("created_at").alias("last_heard"),
            )
            .drop("bucket")
        )
        self.spells.merge(
            {None, *arrival_dates, *later_dates},
            lambda stored_df: self._join_up(
                checkpoint(
                    intervals_df.unionByName(stored_df.select(intervals_df.columns))
                )
            ),
        )

    def result(self) -> DataFrame:
        alerts_df = self.spells.read().filter(isnotnull("raised_at"))
        return alerts_df.select(*CAMERA_KEYS, "last_heard", "raised_at", "resumed_at")

    def _join_up(self, intervals_df: DataFrame) -> DataFrame:
        (now_micros,) = intervals_df.agg(unix_micros(F.max("last_heard"))).first()
        camera_window = Window.partitionBy(CAMERA_KEYS).orderBy("first_heard")
        prev_arrival = F.max("last_heard").over(
            preceding_rows_window(CAMERA_KEYS, ["first_heard"])
        )
        alert_time = add_micros("last_heard", self.max_silence)
        return (
            intervals_df.withColumn(
                "ends_silence",
                micros_between(prev_arrival, "first_heard") > self.max_silence,
            )
            .withColumn("spell", count_if("ends_silence").over(camera_window))
            .groupBy(*CAMERA_KEYS, "spell")
            .agg(
                F.min("first_heard").alias("first_heard"),
                F.max("last_heard").alias("last_heard"),
            )
            .withColumn(
                "raised_at", when(unix_micros(alert_time) < now_micros, alert_time)
            )
            .withColumn("resumed_at", lead("first_heard").over(camera_window))
            .withColumn("date", local_date("resumed_at", self.tz))
        )
