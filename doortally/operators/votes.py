"""Plurality voting that resolves a track's noisy per-frame labels to one gender and one emotion.

Three rules apply in order. A *leader* is a most frequent non-null label that occurs at least twice.

``mode``
    If there is exactly one leader, it wins.
``spread``
    If leaders tie, the label whose confidence has the lowest standard deviation wins. All of the track's labels
    are candidates, including null and single-occurrence ones, unless ``tied_only`` restricts them to the leaders.
``any``
    If there are no leaders, or no confidence values to compare, all labels are tied.

Remaining ties are broken by a hash of the track and the label, so results are deterministic.

Frames are first aggregated into one vote count per track, attribute and label. Partial aggregation runs
before the shuffle, so the downstream windows process only a few rows even for a very long track.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    dense_rank,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    md5,
    min_by,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from doortally.schemas import TRACK_KEYS

VOTE_RULES = ["mode", "spread", "any"]

# Round spreads before comparing them, so that floating-point summation order cannot affect the result.
SPREAD_DECIMALS = 12


def label_votes(
    frames: DataFrame,
    keys: Sequence[str],
    attributes: Sequence[str],
    *extra_aggs: Column
) -> DataFrame:
    """Count the votes for each value of the ``attributes`` columns, also computing any ``extra_aggs``.

    Output columns: the keys, ``attribute``, ``label``, ``sightings``, and the count (``scored``) and
    ``variance`` of the label's confidence values.
    """
    label_structs = [
        struct(lit(name), col(name).cast("string").alias("label"))
        for name in attributes
    ]
    return (
        frames.select("*", inline(array(*label_structs)).alias("attribute", "label"))
        .groupBy(*keys, "attribute", "label")
        .agg(
            count("*").alias("sightings"),
            count("confidence").alias("scored"),
            var_pop("confidence").alias("variance"),
            *extra_aggs,
        )
    )


def score_votes(vote_counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``is_leader``, ``top_votes``, the number of ``leaders``, the deciding ``rule`` and, for ties, the ``spread``.

    ``keys`` identify a track or a track segment. The result is partitioned by track, so downstream
    per-track aggregations need no further shuffle.
    """
    attribute_window = Window.partitionBy(*keys, "attribute")
    eligible_votes = when(
        isnotnull("label") & (col("sightings") >= 2), col("sightings")
    )
    vote_stats_df = vote_counts_df.repartition(*TRACK_KEYS).withColumns(
        {
            "top_votes": F.max(eligible_votes).over(attribute_window),
            "_repeated_labels": count(eligible_votes).over(attribute_window),
            "_any_scored": F.max("scored").over(attribute_window) > 0,
        }
    )
    is_leader = coalesce(eligible_votes == col("top_votes"), lit(False))
    with_leaders_df = vote_stats_df.withColumns(
        {"is_leader": is_leader, "leaders": count_if(is_leader).over(attribute_window)}
    )

    # The spread is the sample standard deviation, with each confidence value counted once per repeated label.
    is_tied = col("leaders") > 1
    sample_size = col("scored") * col("_repeated_labels")
    spread = F.round(
        sqrt(col("variance") * try_divide(sample_size, sample_size - 1)),
        SPREAD_DECIMALS,
    )
    rule = (
        when(col("leaders") == 1, "mode")
        .when(is_tied & col("_any_scored"), "spread")
        .otherwise("any")
    )
    return with_leaders_df.withColumns(
        {"spread": when(is_tied, spread), "rule": rule}
    ).drop("_repeated_labels", "_any_scored")


def score_track_votes(frames: DataFrame, *attributes: str) -> DataFrame:
    """Count and score the label votes for each whole track."""
    return score_votes(label_votes(frames, TRACK_KEYS, attributes), TRACK_KEYS)


def winning_value(
    value: Column | str, attribute: str | None = None, tied_only: bool = False
) -> Column:
    """Return an aggregate over scored vote counts that selects ``value`` from the winning label's row."""
    has_single_leader = col("leaders") == 1
    is_candidate = col("is_leader") | (
        col("leaders") == 0 if tied_only else ~has_single_leader
    )
    if attribute is not None:
        is_candidate &= col("attribute") == attribute
    tiebreaker = when(
        ~has_single_leader, md5(concat_ws("|", "session_id", "object_id", "label"))
    )
    return min_by(
        value, when(is_candidate, struct(isnull("spread"), "spread", tiebreaker))
    )


def resolve_label(
    frames: DataFrame, attribute: str, tied_only: bool = False
) -> DataFrame:
    """Return one row per track with the winning value of ``attribute`` and the deciding ``rule``."""
    winner = winning_value("label", tied_only=tied_only).alias(attribute)
    return (
        score_track_votes(frames, attribute)
        .groupBy(TRACK_KEYS)
        .agg(winner, F.max("rule").alias("rule"))
    )


def rank_votes(frames: DataFrame, attribute: str) -> DataFrame:
    """Rank the labels that occur at least twice in a track by vote count, and flag tracks with a single leader."""
    track_window = Window.partitionBy(TRACK_KEYS)
    vote_counts_df = label_votes(
        frames.filter(isnotnull(attribute)), TRACK_KEYS, [attribute]
    )
    return (
        vote_counts_df.filter(col("sightings") >= 2)
        .select(
            *TRACK_KEYS, col("label").alias(attribute), col("sightings").alias("votes")
        )
        .withColumn("vote_rank", dense_rank().over(track_window.orderBy(desc("votes"))))
        .withColumn(
            "clear_winner", count_if(col("vote_rank") == 1).over(track_window) == 1
        )
    )
