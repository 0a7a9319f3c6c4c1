"""Aggregate frames into tracks, each with a time span, voted labels, age and confidence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, percentile, rint, when

from doortally.functions.clock import FIVE_MINUTES, wall_micros
from doortally.functions.numbers import floor_to_multiple
from doortally.operators.joins import salted_join
from doortally.operators.ordered import detect_hot_groups
from doortally.operators.votes import label_votes, score_votes, winning_value
from doortally.schemas import TRACK_KEYS
from doortally.workspace import checkpoint

SPAN_COLUMNS = ["time_in", "time_out", "duration_us"]
PERSON_COLUMNS = ["gender", "age", "emotion", "confidence"]

# A longer gap between frames means that the tracker has reused the ID for another person.
MAX_APPEARANCE_GAP = FIVE_MINUTES


def _frame_span_aggregates() -> list[Column]:
    return [F.min("seen_at").alias("time_in"), F.max("seen_at").alias("time_out")]


def _merged_span_aggregates() -> list[Column]:
    return [F.min("time_in").alias("time_in"), F.max("time_out").alias("time_out")]


def add_duration(spans_df: DataFrame) -> DataFrame:
    return spans_df.withColumn(
        "duration_us", wall_micros("time_out") - wall_micros("time_in")
    )


def track_spans(
    frames: DataFrame, keys: Sequence[Column | str] = TRACK_KEYS
) -> DataFrame:
    """Return the ``start`` and ``end`` of each track as wall-clock times in microseconds."""
    return frames.groupBy(*keys).agg(
        wall_micros(F.min("seen_at")).alias("start"),
        wall_micros(F.max("seen_at")).alias("end"),
    )


def assemble_tracks(
    frames: DataFrame,
    keys: Sequence[str],
    voted_attributes: Sequence[str],
    with_age: bool = False,
) -> DataFrame:
    """Aggregate frames in a single pass to one row per ``keys``, which identify a track or a track segment.

    Output columns: the keys, the time span and its ``date``, ``sightings``, the maximum ``confidence``, the
    winning label for each of ``voted_attributes`` and, if ``with_age`` is set, the median ``age``.
    """
    attributes = [*voted_attributes, "age"] if with_age else voted_attributes
    max_confidence = F.max("confidence").alias("confidence")
    vote_counts_df = score_votes(
        label_votes(
            frames, keys, attributes, *_frame_span_aggregates(), max_confidence
        ),
        keys,
    )
    attribute_aggs = [
        winning_value("label", attribute).alias(attribute)
        for attribute in voted_attributes
    ]
    if with_age:
        attribute_aggs.append(_median_age().alias("age"))
    tracks_df = vote_counts_df.groupBy(*keys).agg(
        *_merged_span_aggregates(),
        F.sum(when(col("attribute") == voted_attributes[0], col("sightings"))).alias(
            "sightings"
        ),
        max_confidence,
        *attribute_aggs,
    )
    return add_duration(tracks_df).withColumn("date", col("time_in").cast("date"))


def resolve_demographics(
    frames: DataFrame, keys: Sequence[str] = TRACK_KEYS
) -> DataFrame:
    """Run :func:`assemble_tracks` with all near-camera attributes: gender, emotion and age."""
    return assemble_tracks(frames, keys, ["gender", "emotion"], with_age=True)


def _median_age() -> Column:
    """Return an aggregate over vote counts that computes the exact median age, rounded half to even."""
    age = when(col("attribute") == "age", col("label").try_cast("int"))
    return rint(percentile(age, 0.5, col("sightings"))).cast("int")


def _aggregate_appearance_buckets(frames: DataFrame) -> DataFrame:
    """Aggregate each track's frames by time bucket (``part``) and assign each bucket its ``appearance_no``.

    The bucket width equals the maximum gap, so a bucket never spans two appearances. The window processes
    one row per five minutes of a track, regardless of the frame count.
    """
    track_window = Window.partitionBy(TRACK_KEYS).orderBy("part")
    gap_us = wall_micros("time_in") - wall_micros(lag("time_out").over(track_window))
    return (
        frames.groupBy(*TRACK_KEYS, _appearance_bucket().alias("part"))
        .agg(*_frame_span_aggregates(), count("*").alias("sightings"))
        .withColumn("is_return", gap_us > MAX_APPEARANCE_GAP)
        .withColumn(
            "appearance_no", (count_if("is_return").over(track_window) + 1).cast("int")
        )
    )


def _appearance_bucket() -> Column:
    return floor_to_multiple(wall_micros("seen_at"), MAX_APPEARANCE_GAP)


def split_appearances(frames: DataFrame) -> DataFrame:
    """Sessionize tracks by inactivity gap, returning one row per appearance with its time span and ``sightings``."""
    appearances_df = (
        _aggregate_appearance_buckets(frames)
        .groupBy(*TRACK_KEYS, "appearance_no")
        .agg(*_merged_span_aggregates(), F.sum("sightings").alias("sightings"))
    )
    return add_duration(appearances_df).select(
        *TRACK_KEYS, "appearance_no", *SPAN_COLUMNS, "sightings"
    )


def number_appearances(frames: DataFrame) -> DataFrame:
    """Add to each frame the ``appearance_no`` that :func:`split_appearances` assigns to it.

    A camera with a stuck clock can put any number of frames in one bucket, so hot keys are salted across all tasks.
    """
    join_keys = [*TRACK_KEYS, "part"]
    buckets_df = checkpoint(
        _aggregate_appearance_buckets(frames).select(
            *join_keys, "appearance_no", "sightings"
        )
    )
    is_hot = detect_hot_groups(buckets_df, join_keys, "sightings")
    numbered_df = salted_join(
        frames.withColumn("part", _appearance_bucket()),
        buckets_df.drop("sightings"),
        join_keys,
        is_hot,
        frames.columns,
    )
    return numbered_df.drop("part")
