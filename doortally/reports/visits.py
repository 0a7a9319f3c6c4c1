"""Far-camera visit counts, the track-based equivalents of the counter reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct

from doortally.functions.clock import DEFAULT_TZ, date_of, local_micros, wall_micros
from doortally.functions.labels import hour_label
from doortally.functions.nulls import all_not_null
from doortally.functions.numbers import rounded_mean
from doortally.operators.linking import chain_spans
from doortally.operators.sets import union_all
from doortally.operators.tracks import split_appearances
from doortally.schemas import SESSION_KEYS, ZONE_KEYS
from doortally.workspace import checkpoint


def visit_state(visits: DataFrame) -> DataFrame:
    """Return visit count and mean duration per date, zone, gender and age, excluding null dates and genders."""
    return (
        visits.filter(all_not_null("date", "gender"))
        .groupBy("date", *ZONE_KEYS, "gender", "age")
        .agg(
            count("*").alias("count"), rounded_mean("duration_us").alias("avg_dwell_us")
        )
    )


def visit_peak(visits: DataFrame) -> DataFrame:
    """Count visits per date, zone, ``hour`` label, gender and age. Null genders form a separate group."""
    return visits.groupBy("date", *ZONE_KEYS, "hour", "gender", "age").count()


def visits_by_load_hour(visits: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Count stored visits per local hour of ``created_at``, which is the first load time, not the visit start."""
    return visit_peak(
        visits.withColumn("hour", hour_label(local_micros("created_at", tz)))
    )


def party_footfall(members: DataFrame) -> DataFrame:
    """Count visits by party rather than by person, since a group such as a family makes a single purchase.

    Each party is attributed to its start date.
    """
    party_size = col("party_size")
    return (
        members.filter(col("object_id") == col("party_id"))
        .groupBy(col("party_start").cast("date").alias("date"), *ZONE_KEYS)
        .agg(
            count("*").alias("parties"),
            F.sum(party_size).alias("people"),
            count_if(party_size == 1).alias("alone"),
            avg(party_size).alias("mean_size"),
            F.max(party_size).alias("largest"),
        )
    )


def stitched_visit_history(frames: DataFrame) -> DataFrame:
    """Measure how tracker errors distort visit counts and mean duration per zone and date.

    ``tracks`` use the raw tracker ids, ``appearances`` are tracks split at long detection gaps, and ``visits`` are
    appearances stitched across brief tracking losses. Each is attributed to its start date.
    """
    span_cols = {"start": wall_micros("time_in"), "end": wall_micros("time_out")}
    appearances = split_appearances(frames).withColumns(span_cols)
    appearances = checkpoint(
        chain_spans(appearances, struct("object_id", "appearance_no"))
    )

    def compute_durations(level: str, key: str) -> DataFrame:
        spans = appearances.groupBy(*SESSION_KEYS, key).agg(
            F.min("start").alias("start"), F.max("end").alias("end")
        )
        return spans.select(
            date_of(col("start")).alias("date"),
            *ZONE_KEYS,
            (col("end") - col("start")).alias(level),
        )

    key_by_level = {"track": "object_id", "appearance": "node", "visit": "chain_id"}
    return (
        union_all(
            *(compute_durations(level, key) for level, key in key_by_level.items())
        )
        .groupBy("date", *ZONE_KEYS)
        .agg(
            *(count(level).alias(f"{level}s") for level in key_by_level),
            *(
                rounded_mean(level).alias(f"{level}_avg_dwell_us")
                for level in ("track", "visit")
            ),
        )
    )
