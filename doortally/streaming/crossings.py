"""Streaming jobs over entries and exits: live stays, occupancy, sliding footfall, and face sightings after each entry.

Each job writes its micro-batches to a date-partitioned journal and recomputes the affected groups from it, because one
late crossing can change every subsequent pair in its group, and a duplicate can arrive any time after the original.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    timestamp_micros,
    unix_micros,
)

from doortally.functions.clock import local_micros_to_instant, local_date, wall_micros
from doortally.functions.nulls import all_not_null
from doortally.jobs.warehouse import PAIRS_DDL
from doortally.operators.crossings import get_pairable_crossings, split_crossings
from doortally.operators.detections import get_timestamped_detections
from doortally.operators.pairing import PAIRING_KEYS, fifo_stays, pair_crossings
from doortally.operators.sets import union_all
from doortally.operators.sightings import (
    CELL_KEYS,
    MAX_SIGHTING_DELAY,
    assign_entry_cells,
    match_sightings,
    explode_sighting_cells,
)
from doortally.periods import is_on_dates
from doortally.reports.occupancy import (
    WINDOW_LENGTH,
    explode_sliding_windows,
    occupancy_by_bucket,
    sliding_footfall,
)
from doortally.schemas import (
    CAMERA_DDL,
    TRACK_KEYS,
    TRACK_DDL,
    ZONE_KEYS,
    ZONE_DAY_KEYS,
    ZONE_DDL,
)
from doortally.sources.changes import ChangeLog
from doortally.sources.store import DatePartitionedTable, collect_distinct_dates
from doortally.streaming.merging import (
    MergingStream,
    BatchKeyFilter,
    in_time_range,
    get_time_range,
    is_within_max_delay,
)
from doortally.workspace import run_concurrently

_CROSSING_DDL = "date date, time timestamp, is_entry boolean"


class PairFifo(MergingStream):
    """Pair entries with exits in FIFO order as they arrive. Stays of people still inside have no exit yet."""

    name = "pair_fifo"
    feeds = ("crossings",)

    @cached_property
    def journal(self) -> DatePartitionedTable:
        return self.journal_table(
            "journal", f"{_CROSSING_DDL}, {CAMERA_DDL}, gender string"
        )

    @cached_property
    def stays(self) -> ChangeLog:
        return self.change_log("stays", PAIRS_DDL)

    def prepare(self, crossings_df: DataFrame) -> DataFrame:
        return get_pairable_crossings(crossings_df, self.tz).withColumn(
            "on_time", is_within_max_delay("time")
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        dates = self.file_batch(self.journal, batch_df, batch)
        key_filter = BatchKeyFilter(batch_df, PAIRING_KEYS)
        stays_df = pair_crossings(
            key_filter.among(self.journal.read(dates)), PAIRING_KEYS, fifo_stays
        )
        self.revise(self.stays, dates, key_filter, stays_df, batch)

    def result(self) -> DataFrame:
        return self.stays.read()


class _ZoneCountStream(MergingStream):
    """Base class for streams that count entries and exits per zone, across all genders and devices."""

    feeds = ("crossings",)

    @cached_property
    def journal(self) -> DatePartitionedTable:
        return self.journal_table("journal", f"{_CROSSING_DDL}, {ZONE_DDL}, id string")

    def prepare(self, crossings_df: DataFrame) -> DataFrame:
        valid_df = split_crossings(
            crossings_df.filter(all_not_null(*ZONE_KEYS)), self.tz
        )
        return valid_df.withColumn("on_time", is_within_max_delay("time"))


class ZoneOccupancy(_ZoneCountStream):
    """Maintain occupancy per zone and time bucket, for capacity limits and staffing."""

    name = "zone_occupancy"

    @cached_property
    def buckets(self) -> ChangeLog:
        counts_ddl = "entries bigint, exits bigint, ignored_exits bigint, peak bigint, closing bigint"
        return self.change_log(
            "buckets", f"date date, {ZONE_DDL}, bucket_start timestamp, {counts_ddl}"
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        dates = self.file_batch(self.journal, batch_df, batch)
        key_filter = BatchKeyFilter(batch_df, ZONE_DAY_KEYS)
        self.revise(
            self.buckets,
            dates,
            key_filter,
            occupancy_by_bucket(key_filter.among(self.journal.read(dates))),
            batch,
        )

    def result(self) -> DataFrame:
        return self.buckets.read().drop("date")


class SlidingFootfall(_ZoneCountStream):
    """Maintain entry and exit counts per zone over 15-minute sliding windows, deduplicating redelivered crossings."""

    name = "sliding_footfall"

    @cached_property
    def windows(self) -> ChangeLog:
        counts_ddl = (
            "window_start timestamp, window_end timestamp, entries bigint, exits bigint"
        )
        return self.change_log("windows", f"date date, {ZONE_DDL}, {counts_ddl}")

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        def add_date(df: DataFrame) -> DataFrame:
            return df.withColumn("date", local_date("window_start", self.tz))

        self.journal.put_batch(batch_df, batch)
        windowed_df = explode_sliding_windows(batch_df)
        dates, (min_us, max_us) = collect_distinct_dates(
            add_date(windowed_df)
        ), get_time_range(windowed_df, unix_micros("window_start"))
        scope = in_time_range("window_start", min_us, max_us) & is_on_dates(
            "window_start", dates, self.tz
        )
        key_filter = BatchKeyFilter(windowed_df, [*ZONE_KEYS, "window_start"], scope)
        journal_df = self.journal.read_with_following(dates).filter(
            in_time_range("time", min_us, max_us + WINDOW_LENGTH)
        )
        affected_df = key_filter.among(explode_sliding_windows(journal_df))
        self.revise(
            self.windows,
            dates,
            key_filter,
            add_date(sliding_footfall(affected_df)),
            batch,
        )

    def result(self) -> DataFrame:
        return self.windows.read().drop("date")


class EntrySightings(MergingStream):
    """Join entries to faces detected shortly afterwards by near cameras in the same zone, regardless of arrival order."""

    name = "entry_sightings"
    feeds = ("crossings", "detections")

    @cached_property
    def entries(self) -> DatePartitionedTable:
        return self.journal_table(
            "entries", f"date date, id string, {ZONE_DDL}, activity_date timestamp"
        )

    @cached_property
    def sightings(self) -> DatePartitionedTable:
        return self.journal_table(
            "sightings", f"date date, {TRACK_DDL}, sighted_at timestamp"
        )

    @cached_property
    def matches(self) -> ChangeLog:
        return self.change_log(
            "matches",
            f"{self.entries.columns}, cell bigint, tracks bigint, first_delay_us bigint",
        )

    def prepare(self, crossings_df: DataFrame, detections_df: DataFrame) -> DataFrame:
        entries_df = crossings_df.filter(
            (col("activity") == "in") & all_not_null(*ZONE_KEYS, "activity_date")
        )
        sighted_at = local_micros_to_instant(wall_micros("seen_at"), self.tz).alias(
            "sighted_at"
        )
        events_df = union_all(
            entries_df.select("id", "created_at", *ZONE_KEYS, "activity_date"),
            get_timestamped_detections(detections_df, "near").select(
                "id", "created_at", *TRACK_KEYS, sighted_at
            ),
        )
        event_time = coalesce("activity_date", "sighted_at")
        return events_df.withColumns(
            {
                "date": local_date(event_time, self.tz),
                "on_time": is_within_max_delay(event_time),
            }
        )

    def apply(self, batch_df: DataFrame, batch: int) -> None:
        entries_df, sightings_df = batch_df.filter(
            isnotnull("activity_date")
        ), batch_df.filter(isnotnull("sighted_at"))
        cells_df = union_all(
            assign_entry_cells(entries_df), explode_sighting_cells(sightings_df)
        )
        cell_start = timestamp_micros("cell")
        dates, (min_us, max_us), *_ = run_concurrently(
            self.spark,
            lambda: collect_distinct_dates(
                cells_df.withColumn("date", local_date(cell_start, self.tz))
            ),
            lambda: get_time_range(cells_df, col("cell")),
            lambda: self.entries.put_batch(entries_df, batch),
            lambda: self.sightings.put_batch(sightings_df, batch),
        )
        key_filter = BatchKeyFilter(
            cells_df,
            CELL_KEYS,
            col("cell").between(min_us, max_us)
            & is_on_dates(cell_start, dates, self.tz),
        )
        entries_df = self.entries.read(dates).filter(
            in_time_range("activity_date", min_us, max_us + MAX_SIGHTING_DELAY)
        )
        sightings_df = self.sightings.read_with_following(dates).filter(
            in_time_range("sighted_at", min_us, max_us + 2 * MAX_SIGHTING_DELAY)
        )
        entries_df, sightings_df = key_filter.among(
            assign_entry_cells(entries_df)
        ), key_filter.among(explode_sighting_cells(sightings_df))
        self.revise(
            self.matches,
            dates,
            key_filter,
            match_sightings(entries_df.distinct(), sightings_df),
            batch,
        )

    def result(self) -> DataFrame:
        return self.matches.read().drop("date", "cell")
