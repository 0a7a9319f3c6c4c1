"""Calibrate confidence scores to the probability that a frame's gender matches its track's majority gender."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull

from doortally.functions.numbers import integer_divide
from doortally.models.kernels import pool_adjacent_violators
from doortally.operators.detections import MAN, WOMAN, get_valid_detections
from doortally.operators.numbering import range_partition_rows
from doortally.operators.ordered import (
    Groups,
    apply_with_skew_handling,
    with_group_totals,
)
from doortally.operators.sets import union_all
from doortally.schemas import TRACK_KEYS
from doortally.workspace import checkpoint, get_shuffle_partitions

# Minimum number of frames for a track's majority vote to be reliable.
MIN_FRAMES = 3

SECTIONS_PER_MERGE = 32

_COUNT_COLUMNS = ["confidence", "frames", "agreeing"]


def agreement_by_confidence(detections: DataFrame) -> DataFrame:
    """Count ``frames`` and those ``agreeing`` with their track's majority gender, per camera type and confidence.

    Tracks without a majority are excluded.
    """
    frames = get_valid_detections(detections.where(col("gender").isin(MAN, WOMAN)))
    is_man = col("gender") == MAN
    men = col("men")
    women = col("women")
    return (
        with_group_totals(
            frames, TRACK_KEYS, men=count_if(is_man), women=count_if(~is_man)
        )
        .where(
            (men + women >= MIN_FRAMES)
            & (men != women)
            & col("confidence").between(0, 1)
        )
        .groupBy("camera_type", "confidence")
        .agg(
            count("*").alias("frames"),
            count_if(is_man == (men > women)).alias("agreeing"),
        )
    )


def confidence_calibration(detections: DataFrame) -> DataFrame:
    """Add ``calibrated``, the isotonic regression of agreement rate on confidence for each camera type.

    The fit is constant within each *pool* of adjacent confidences. Adjacent violators can be pooled in any order
    with the same result, so each range partition is pooled independently and adjacent partitions are then merged
    hierarchically. Nothing is collected to the driver. Pool rates are strictly increasing, so n frames leave at
    most about n**(2/3) pools.
    """
    points = range_partition_rows(
        agreement_by_confidence(detections), ["camera_type", "confidence"]
    )
    pools = _pool_adjacent_violators(points)
    num_sections = get_shuffle_partitions(detections.sparkSession)
    while num_sections > 1:
        pools = _pool_adjacent_violators(
            pools.withColumn(
                "section", integer_divide(col("section"), SECTIONS_PER_MERGE)
            )
        )
        num_sections = -(-num_sections // SECTIONS_PER_MERGE)
    pool_starts = checkpoint(
        pools.select(
            "camera_type", "confidence", (col("agreeing") / col("frames")).alias("rate")
        )
    )

    def forward_fill_pool_rate(df: DataFrame, groups: Groups) -> DataFrame:
        """Assign each point the rate of its pool.

        A pool's start row has null ``frames``, so it sorts before the pool's first point. Rates are increasing, so
        the running maximum is the current pool's rate.
        """
        filled = (
            groups.timeline(df, "confidence", "frames")
            .maxima_before(calibrated=col("rate"))
            .rows
        )
        return filled.where(isnotnull("frames")).select(
            "camera_type", *_COUNT_COLUMNS, "calibrated"
        )

    return apply_with_skew_handling(
        union_all(points.drop("section", "row_in_section"), pool_starts),
        ["camera_type"],
        forward_fill_pool_rate,
    )


def _pool_adjacent_violators(pools: DataFrame) -> DataFrame:
    """Pool adjacent violators within each camera type and section. Each pool is keyed by its lowest confidence."""
    keys = ["camera_type", "section"]

    def pool_section(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        sorted_rows = pdf.sort_values("confidence")[_COUNT_COLUMNS].itertuples(
            index=False
        )
        return pd.DataFrame(
            pool_adjacent_violators(sorted_rows), columns=_COUNT_COLUMNS
        ).assign(**dict(zip(keys, key)))

    pools = pools.select(*keys, *_COUNT_COLUMNS)
    return pools.groupBy(keys).applyInPandas(pool_section, pools.schema)
