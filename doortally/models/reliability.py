"""Estimate each camera's per-frame gender classification accuracy without ground truth.

Uses expectation-maximisation (EM) following Dawid and Skene (1979). Each track has a latent true
gender, each frame reports it correctly with probability ``accuracy``, and each zone has its own male
share. A track's sufficient statistic is its *margin*, its ``Man`` frames minus its ``Woman`` frames, so
frames are aggregated once into a per-camera margin histogram, and EM iterates over that alone.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    count_if,
    exp,
    inline,
    lit,
    log,
    size,
    sort_array,
    struct,
    zip_with,
)

from doortally.operators.detections import MAN, WOMAN, get_valid_detections
from doortally.schemas import CAMERA_KEYS, TRACK_KEYS, ZONE_KEYS
from doortally.workspace import checkpoint

INITIAL_ACCURACY = 0.8
INITIAL_MALE_SHARE = 0.5


def camera_reliability(
    detections: DataFrame, iterations: int = 20, max_cells_per_row: int = 50_000
) -> DataFrame:
    """Return ``tracks``, ``frames``, ``accuracy`` and ``zone_male_share`` for each camera.

    Zones are fitted independently. A zone with at most ``max_cells_per_row`` histogram cells is collected
    into a single row and fitted without a shuffle. Larger zones run the same EM steps using joins.
    """
    histogram = checkpoint(_margin_histogram(detections))
    oversized_zones = (
        histogram.groupBy(ZONE_KEYS).count().filter(col("count") > max_cells_per_row)
    )
    if oversized_zones.isEmpty():
        return _fit_with_arrays(histogram, iterations)
    small_df, large_df = (
        histogram.join(oversized_zones, ZONE_KEYS, how)
        for how in ("left_anti", "left_semi")
    )
    return _fit_with_arrays(small_df, iterations).unionByName(
        _fit_with_joins(checkpoint(large_df), iterations)
    )


def _margin_histogram(detections: DataFrame) -> DataFrame:
    male_frames = count_if(col("gender") == MAN)
    female_frames = count_if(col("gender") == WOMAN)
    return (
        get_valid_detections(detections.filter(col("gender").isin(MAN, WOMAN)))
        .groupBy(TRACK_KEYS)
        .agg(
            (male_frames - female_frames).alias("margin"),
            female_frames.alias("women"),
            F.count("*").alias("frames"),
        )
        .groupBy(*CAMERA_KEYS, "margin")
        .agg(
            F.count("*").alias("tracks"),
            F.sum("women").alias("women"),
            F.sum("frames").alias("frames"),
        )
    )


def _expected_counts(
    cell: Column, accuracy: Column, male_share: Column
) -> dict[str, Column]:
    """Compute the E-step counts for a histogram cell: total and male tracks, total and correct frames."""
    log_odds = log(male_share / (1 - male_share)) + cell.margin * log(
        accuracy / (1 - accuracy)
    )
    male_tracks = cell.tracks / (1 + exp(-log_odds))
    return {
        "tracks": cell.tracks,
        "male": male_tracks,
        "frames": cell.frames,
        "correct": cell.women + male_tracks * cell.margin,
    }


def _laplace_smooth(hits: Column, trials: Column) -> Column:
    return (1 + hits) / (2 + trials)


def _fit_with_arrays(histogram: DataFrame, iterations: int) -> DataFrame:
    def sum_array(items: Column, value_fn: Callable[[Column], Column]) -> Column:
        return aggregate(items, lit(0.0), lambda acc, item: acc + value_fn(item))

    def run_em_step(params: Column, _: Column) -> Column:
        def sum_expected(name: str, camera: Column, accuracy: Column) -> Column:
            return sum_array(
                camera.cells,
                lambda cell: _expected_counts(cell, accuracy, params.male_share)[name],
            )

        correct_frames = zip_with(
            "cameras",
            params.accuracy,
            lambda camera, accuracy: sum_expected("correct", camera, accuracy),
        )
        male_tracks = zip_with(
            "cameras",
            params.accuracy,
            lambda camera, accuracy: sum_expected("male", camera, accuracy),
        )
        accuracy = zip_with(correct_frames, "cameras.frames", _laplace_smooth)
        male_share = _laplace_smooth(
            sum_array(male_tracks, lambda count: count), col("zone_tracks")
        )
        return struct(accuracy.alias("accuracy"), male_share.alias("male_share"))

    initial_params = struct(
        array_repeat(lit(INITIAL_ACCURACY), size("cameras")).alias("accuracy"),
        lit(INITIAL_MALE_SHARE).alias("male_share"),
    )
    return (
        histogram.groupBy(CAMERA_KEYS)
        .agg(
            F.sum("tracks").alias("tracks"),
            F.sum("frames").alias("frames"),
            sort_array(
                collect_list(struct("margin", "tracks", "women", "frames"))
            ).alias("cells"),
        )
        .groupBy(ZONE_KEYS)
        .agg(
            F.sum("tracks").alias("zone_tracks"),
            sort_array(
                collect_list(struct("device_id", "tracks", "frames", "cells"))
            ).alias("cameras"),
        )
        .select(
            "*",
            inline(
                array(
                    aggregate(
                        array_repeat(lit(0), iterations), initial_params, run_em_step
                    )
                )
            ),
        )
        .select(*ZONE_KEYS, "male_share", inline(arrays_zip("cameras", "accuracy")))
        .select(
            *ZONE_KEYS,
            "cameras.device_id",
            "cameras.tracks",
            "cameras.frames",
            "accuracy",
            "male_share",
        )
        .withColumnRenamed("male_share", "zone_male_share")
    )


def _fit_with_joins(histogram: DataFrame, iterations: int) -> DataFrame:
    params_df = histogram.select(CAMERA_KEYS).distinct()
    params_df = params_df.withColumns(
        {"accuracy": lit(INITIAL_ACCURACY), "zone_male_share": lit(INITIAL_MALE_SHARE)}
    )
    cells_df = histogram.select(
        *CAMERA_KEYS, struct("margin", "tracks", "women", "frames").alias("cell")
    )
    expected_counts = _expected_counts(
        col("cell"), col("accuracy"), col("zone_male_share")
    )
    for _ in range(iterations):
        agg_exprs = [
            F.sum(value).alias(name) for name, value in expected_counts.items()
        ]
        camera_totals = checkpoint(
            cells_df.join(params_df, CAMERA_KEYS).groupBy(CAMERA_KEYS).agg(*agg_exprs)
        )
        zone_shares = camera_totals.groupBy(ZONE_KEYS).agg(
            _laplace_smooth(F.sum("male"), F.sum("tracks")).alias("zone_male_share")
        )
        params_df = camera_totals.withColumn(
            "accuracy", _laplace_smooth(col("correct"), col("frames"))
        ).join(zone_shares, ZONE_KEYS)
    return params_df.select(
        *CAMERA_KEYS, "tracks", "frames", "accuracy", "zone_male_share"
    )
