"""Streams of detections: far-camera visits and near-camera people.

A vote can't be corrected from its result, so frames are filed in a journal by date, and each batch
holds the votes that it touches again, over all their frames.
"""

from abc import abstractmethod
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    lit,
    sequence,
    unix_micros,
)

from doortally.functions.clock import (
    date_of,
    local_micros_to_instant,
    local_date,
    slice_end,
    wall_micros,
    wall_time,
)
from doortally.functions.nulls import all_not_null
from doortally.jobs.warehouse import FIRST_VISITS_DDL, VISITS_DDL
from doortally.operators.detections import get_timestamped_detections
from doortally.operators.tracks import (
    MAX_APPEARANCE_GAP,
    number_appearances,
    resolve_demographics,
    track_spans,
)
from doortally.operators.visits import (
    far_frames,
    first_visits,
    slice_visits,
    upsert_visits,
)
from doortally.periods import is_on_dates
from doortally.schemas import SPAN_DDL, TRACK_KEYS, TRACK_DDL
from doortally.sources.changes import ChangeLog
from doortally.sources.store import DatePartitionedTable, collect_distinct_dates
from doortally.streaming.merging import (
    MergingStream,
    BatchKeyFilter,
    in_time_range,
    get_time_range,
    is_within_max_delay,
)
from doortally.workspace import checkpoint

_FRAME_DDL = (
    f"date date, {TRACK_DDL}, seen_at timestamp_ntz, gender string, confidence double"
)


class _VisitStream(MergingStream):
    """Keep the visits of every arrival slice stored, and fold them into one row per track and date.

    Slices are set by ``created_at`` and not by batches. More frames of a slice can even move its visit
    to another date, which is why the slices' own visits are kept: the earlier date is folded anew too.
    """

    feeds = ("detections",)
    columns: ClassVar[str]

    @staticmethod
    @abstractmethod
    def fold(slices: DataFrame) -> DataFrame:
        """Reduce slice visits to one row per track and date."""

    @cached_property
    def journal(self) -> DatePartitionedTable:
        return self.journal_table("journal", f"{_FRAME_DDL}, created_at timestamp")

    @cached_property
    def slices(self) -> ChangeLog:
        return self.change_log("slices", FIRST_VISITS_DDL)

    @cached_property
    def visits(self) -> ChangeLog:
        return self.change_log("visits", self.columns)

    def prepare(self, detections: DataFrame) -> DataFrame:
        frames = far_frames(detections).withColumn(
            "created_at", slice_end("created_at")
        )
        return frames.withColumn("date", local_date("created_at", self.tz)).select(
            self.journal.schema.names
        )

    def apply(self, frames: DataFrame, batch: int) -> None:
        arrival_dates = self.file_batch(self.journal, frames, batch)
        # Batches come roughly in arrival order, so these bounds skip nearly all of the journal's files.
        in_range = in_time_range(
            "created_at", *get_time_range(frames, unix_micros("created_at"))
        )
        touched = BatchKeyFilter(
            frames,
            [*TRACK_KEYS, "created_at"],
            in_range & is_on_dates("created_at", arrival_dates, self.tz),
        )

        known = touched.among(self.journal.read(arrival_dates))
        dates = collect_distinct_dates(
            known.withColumn("date", col("seen_at").cast("date"))
        ) - {None}
        self.revise(self.slices, dates, touched, slice_visits(known), batch)
        tracks = BatchKeyFilter(frames, TRACK_KEYS)
        self.revise(
            self.visits,
            dates,
            tracks,
            self.fold(self.slices.read(dates, tracks.among)),
            batch,
        )

    def result(self) -> DataFrame:
        return self.visits.read()


class VisitsUpsert(_VisitStream):
    """Keep each far-camera visit with its first entry time and all else from its newest slice."""

    name = "visits_upsert"
    columns = VISITS_DDL
    fold = staticmethod(upsert_visits)


class VisitsInsertNew(_VisitStream):
    """Record each far-camera visit once, as its first slice shows it."""

    name = "visits_insert_new"
    columns = FIRST_VISITS_DDL
    fold = staticmethod(first_visits)


class DemographicTracks(MergingStream):
    """Resolve each near-camera appearance into a person's gender, age and emotion.

    Appearances are stored while still open, under the date on which they end, and replaced when new
    frames extend them or join two of them.
    """

    name = "demographic_tracks"
    feeds = ("detections",)

    @cached_property
    def journal(self) -> DatePartitionedTable:
        return self.journal_table("journal", f"{_FRAME_DDL}, age int, emotion string")

    @cached_property
    def appearances(self) -> ChangeLog:
        person = "gender string, age int, emotion string, confidence double"
        return self.change_log(
            "appearances",
            f"date date, {TRACK_DDL}, {SPAN_DDL}, sightings bigint, {person}",
        )

    def prepare(self, detections: DataFrame) -> DataFrame:
        frames = get_timestamped_detections(
            detections.filter(all_not_null("created_at")), "near"
        )
        on_time = is_within_max_delay(
            local_micros_to_instant(wall_micros("seen_at"), self.tz)
        )
        return frames.withColumns(
            {"date": col("seen_at").cast("date"), "on_time": on_time}
        )

    def apply(self, frames: DataFrame, batch: int) -> None:
        self.appearances.log.finish_swap()
        stretches, dates = self._open_stretches(
            frames, self.file_batch(self.journal, frames, batch)
        )
        first, last = get_time_range(
            stretches.select(explode(array("start", "end")).alias("at")), col("at")
        )
        journal = self.journal.read(dates).filter(
            col("seen_at").between(*map(wall_time, map(lit, (first, last))))
        )
        touched = BatchKeyFilter(stretches, TRACK_KEYS)
        people = resolve_demographics(
            number_appearances(touched.among(journal)), [*TRACK_KEYS, "appearance_no"]
        )

        in_stretch = wall_micros("time_out").between(col("start"), col("end"))
        fresh = (
            people.join(stretches, TRACK_KEYS)
            .filter(in_stretch)
            .withColumn("date", col("time_out").cast("date"))
        )
        stored = self.appearances.read(dates, touched.among)
        outside = stored.join(stretches, TRACK_KEYS, "left").filter(
            isnull("start") | ~in_stretch
        )
        revised = outside.select(stored.columns).union(fresh.select(stored.columns))
        self.revise(self.appearances, dates, touched, revised, batch)

    def result(self) -> DataFrame:
        return self.appearances.read().drop("date")

    def _open_stretches(
        self, frames: DataFrame, dates: set[str]
    ) -> tuple[DataFrame, set[str]]:
        """Per track, the ``start`` and ``end`` of all that new frames can change; and the dates that this is on."""
        new = checkpoint(track_spans(frames))
        if not dates or not self.appearances.log.exists():
            return new, dates
        reopened = checkpoint(self._appearances_near(new))
        days = explode(sequence(date_of(col("start")), date_of(col("end"))))
        widest = (
            new.unionByName(reopened)
            .groupBy(TRACK_KEYS)
            .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        )
        return checkpoint(widest), dates | collect_distinct_dates(
            reopened.select(days.alias("date"))
        )

    def _appearances_near(self, new: DataFrame) -> DataFrame:
        """The spans of the stored appearances that a track's new frames can extend or join.

        Appearances only grow, so the log's replaced ones do no harm, and they stand in for any that a stop lost.
        """
        earliest = col("start") - MAX_APPEARANCE_GAP
        latest = col("end") + MAX_APPEARANCE_GAP
        first_date = min(
            collect_distinct_dates(new.withColumn("date", date_of(earliest)))
        )
        recent = self.appearances.log.read(
            {day for day in self.appearances.log.dates() if day >= first_date}
        )
        start = wall_micros("time_in")
        end = wall_micros("time_out")
        near = recent.join(new, TRACK_KEYS).filter(
            (end >= earliest) & (start <= latest)
        )
        return near.select(*TRACK_KEYS, start.alias("start"), end.alias("end"))
