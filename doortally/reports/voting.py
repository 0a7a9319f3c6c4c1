"""Label voting diagnostics for tuning and auditing the camera models.

Every function takes cleaned near-camera frames.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    least,
    lit,
    row_number,
    when,
    xxhash64,
)

from doortally.functions.nulls import all_not_null
from doortally.operators.ordered import Groups, apply_with_skew_handling
from doortally.operators.votes import (
    VOTE_RULES,
    score_track_votes,
    resolve_label,
    winning_value,
)
from doortally.schemas import CAMERA_KEYS, TRACK_KEYS, ZONE_KEYS
from doortally.workspace import checkpoint


def _get_tied_votes(frames: DataFrame, attribute: str) -> DataFrame:
    return score_track_votes(frames, attribute).filter(col("leaders") > 1)


def confidence_spread(frames: DataFrame, attribute: str) -> DataFrame:
    """Return each label's confidence spread for tracks with a tied vote, flagging the lowest spread per track."""
    is_lowest = col("spread") == F.min("spread").over(Window.partitionBy(TRACK_KEYS))
    lowest_spread_flag = coalesce(is_lowest, lit(False)).alias("steadiest")
    label = col("label").alias(attribute)
    return _get_tied_votes(frames, attribute).select(
        *TRACK_KEYS, label, "sightings", "spread", lowest_spread_flag
    )


def break_ties_among_leaders(frames: DataFrame, attribute: str) -> DataFrame:
    """For tracks with a tied vote, compare the winner among only the tied labels with the default winner."""
    default_col = f"default_{attribute}"
    return (
        _get_tied_votes(frames, attribute)
        .groupBy(TRACK_KEYS)
        .agg(
            winning_value("label", tied_only=True).alias(attribute),
            F.max("top_votes").alias("votes"),
            winning_value("label").alias(default_col),
        )
        .withColumn("differs", ~equal_null(attribute, default_col))
    )


def vote_tier_summary(frames: DataFrame) -> DataFrame:
    """Per camera and attribute, count the tracks decided by each rule and those whose winner lacked the most votes."""
    max_votes = F.max(when(isnotnull("label"), col("sightings")))
    return (
        score_track_votes(frames, "emotion", "gender")
        .groupBy(*TRACK_KEYS, "attribute")
        .agg(
            F.max("rule").alias("rule"),
            (max_votes > winning_value("sightings")).alias("overruled"),
        )
        .groupBy(*CAMERA_KEYS, "attribute")
        .agg(
            count("*").alias("tracks"),
            *(count_if(col("rule") == rule).alias(f"by_{rule}") for rule in VOTE_RULES),
            count_if("overruled").alias("overruled"),
        )
    )


def emotion_transitions(frames: DataFrame) -> DataFrame:
    """Count emotion transitions between consecutive frames of a track, per zone."""

    def extract_transitions(df: DataFrame, tracks: Groups) -> DataFrame:
        valid_frames = df.filter(all_not_null("seen_at", "emotion"))
        deduplicated = valid_frames.groupBy(*TRACK_KEYS, "seen_at").agg(
            F.min("emotion").alias("to_emotion")
        )
        lagged = tracks.timeline(deduplicated, "seen_at").previous(
            from_emotion=col("to_emotion")
        )
        return lagged.rows.select(*ZONE_KEYS, "from_emotion", "to_emotion")

    from_emotion_total = F.sum("transitions").over(
        Window.partitionBy(*ZONE_KEYS, "from_emotion")
    )
    return (
        apply_with_skew_handling(frames, TRACK_KEYS, extract_transitions)
        .filter(isnotnull("from_emotion"))
        .groupBy(*ZONE_KEYS, "from_emotion", "to_emotion")
        .agg(count("*").alias("transitions"))
        .withColumn("share", col("transitions") / from_emotion_total)
    )


def sample_tracks_for_review(
    frames: DataFrame, sample_size: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of up to ``sample_size`` tracks per zone and deciding rule for video review.

    Each track has a sampling weight. Ordering by a seeded hash makes the sample uniform and independent of row order.
    Spark keeps only each task's top ``sample_size`` rows per stratum before the shuffle.
    """
    stratum_keys = [*ZONE_KEYS, "rule"]
    tracks = checkpoint(resolve_label(frames, "emotion"))
    sample_window = Window.partitionBy(stratum_keys).orderBy(
        xxhash64(lit(seed), *TRACK_KEYS), *TRACK_KEYS
    )
    sampled = tracks.withColumn("draw", row_number().over(sample_window)).filter(
        col("draw") <= sample_size
    )
    stratum_counts = tracks.groupBy(stratum_keys).agg(
        count("*").alias("stratum_tracks")
    )
    weight = (col("stratum_tracks") / least("stratum_tracks", lit(sample_size))).alias(
        "weight"
    )
    return sampled.join(stratum_counts, stratum_keys).select(
        *stratum_keys,
        "draw",
        "stratum_tracks",
        weight,
        "device_id",
        "session_id",
        "object_id",
        "emotion",
    )
