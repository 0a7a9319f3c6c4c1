"""Tests for fitted models, using brute force, synthetic ground truth and holdout data."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from doortally.models import calibration, clusters, forecast, long_stay
from doortally.models.calibration import confidence_calibration
from doortally.models.fault_scores import camera_fault_scores
from doortally.models.reliability import camera_reliability
from doortally.plans.catalog import QUERIES
from doortally.schemas import ZONE_KEYS
from doortally.sources.feeds import Source
from tests.compare import assert_tables_equal, run_reference_sql
from tests.rows import local_time, crossing, detection, reading, values

START_TIME = local_time("2024-02-26 00:00")


def compute_roc_auc(predictions: pd.DataFrame) -> float:
    positive_count = predictions["long_stay"].sum()
    rank_sum = predictions["probability"].rank()[predictions["long_stay"]].sum()
    return (rank_sum - positive_count * (positive_count + 1) / 2) / (
        positive_count * (len(predictions) - positive_count)
    )


def test_forecast_beats_constant_baseline_on_holdout_week(spark, sample):
    folder = sample("sf0.1")
    result = QUERIES["footfall_forecast"](spark, folder).toPandas()
    baseline_sql = f"""
        SELECT client_id, zone_id, count(*) / 24 / count(DISTINCT date) AS flat
        FROM stated WHERE activity = 'in' AND date < DATE '{result["date"].min()}' GROUP BY ALL
    """
    comparison = result.merge(
        run_reference_sql("zone_crossings", folder, baseline_sql).to_pandas(),
        on=ZONE_KEYS,
        how="outer",
    )
    assert set(comparison.groupby(ZONE_KEYS).size()) == {168}
    squared_errors = {
        name: ((comparison[name] - comparison["actual"]) ** 2).sum(skipna=False)
        for name in ("predicted", "flat")
    }
    assert squared_errors["predicted"] <= 0.95 * squared_errors["flat"]


def test_forecast_learns_pattern_without_holdout_leakage(source_of, tmp_path):
    def make_entries(days, per_day):
        return [
            crossing(START_TIME + timedelta(days=day, hours=12), "in")
            for day in days
            for _ in range(per_day)
        ]

    train_rows = make_entries(range(14), 10)
    dirty_rows = [train_rows[0], crossing(START_TIME, "IN")]
    dirty_rows += [
        crossing(START_TIME, "in", zone_id=None),
        crossing(START_TIME, "in", activity_date=None),
    ]
    low_traffic_df, high_traffic_df = (
        forecast.backtest_last_week(
            source_of(
                crossings=train_rows + dirty_rows + make_entries(range(14, 21), count)
            ).crossings(),
            folder,
        )
        for count, folder in [
            (1, str(tmp_path / "quiet")),
            (50, str(tmp_path / "busy")),
        ]
    )
    assert values(low_traffic_df, "date", "hour", "predicted") == values(
        high_traffic_df, "date", "hour", "predicted"
    )
    assert (
        values(high_traffic_df.where("predicted > 0"), "hour", "actual", "predicted")
        == [(12, 50, pytest.approx(10))] * 7
    )


def test_clusters_are_compact_and_deterministic_on_sample_data(spark, sample, tmp_path):
    profiles_df = clusters.build_zone_profiles(
        Source(spark, sample("sf0.1")).crossings()
    )
    result_df = clusters.cluster_zones(profiles_df, str(tmp_path / "first"))
    zones = result_df.join(profiles_df, ZONE_KEYS).toPandas()
    points = np.stack(zones["profile"])
    centroids = np.stack(
        [points[zones["cluster"] == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)

    assert zones["distance"].to_numpy() == pytest.approx(distances.min(axis=1))
    assert (zones["distance"] ** 2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    saved_centroids = values(
        spark.read.parquet(str(tmp_path / "first" / "zone_clusters")),
        "cluster",
        "mean_profile",
    )
    assert np.array([profile for _, profile in saved_centroids]) == pytest.approx(
        centroids
    )
    assert_tables_equal(
        clusters.cluster_zones(profiles_df.repartition(5), str(tmp_path / "second")),
        result_df,
    )


def test_clustering_recovers_two_synthetic_profiles_and_skips_sparse_zones(
    source_of, tmp_path
):
    rows = [
        crossing("12:00" if zone % 2 else "19:00", "in", zone_id=zone)
        for zone in range(6)
        for _ in range(20)
    ]
    sparse_zone_rows = [crossing("03:00", "in", zone_id=99)] * 30
    result_df = clusters.cluster_zones(
        clusters.build_zone_profiles(
            source_of(crossings=rows + sparse_zone_rows).crossings()
        ),
        str(tmp_path),
    )
    assert values(result_df, "zone_id", "distance") == [(zone, 0) for zone in range(6)]
    assert set(values(result_df, "peak_hour", "cluster")) in [
        {(12, 0), (19, 1)},
        {(12, 1), (19, 0)},
    ]


def test_long_stay_model_meets_auc_threshold_on_holdout_week(spark, sample):
    assert (
        compute_roc_auc(QUERIES["long_stay_model"](spark, sample("sf0.1")).toPandas())
        >= 0.65
    )


def test_long_stay_model_uses_only_first_frame_features(source_of, tmp_path):
    def make_track(object_id, day, duration_seconds, **first_frame_fields):
        start = START_TIME + timedelta(days=day, hours=12)
        return [
            detection(start, object_id, **first_frame_fields),
            detection(start + timedelta(seconds=duration_seconds), object_id),
        ]

    train_frames = [
        frame
        for n in range(140)
        for frame in make_track(n, n // 10, 60 if n % 2 else 5, age=60 if n % 2 else 20)
    ]
    null_features = dict.fromkeys(["age", "gender", "emotion", "confidence"])
    holdout_frames = [
        *make_track(200, 20, 30, age=60),
        *make_track(201, 20, 29, age=60),
        *make_track(202, 20, 90, age=20),
    ]
    new_camera_frame = detection(
        START_TIME + timedelta(days=20), 203, device_id=9, **null_features
    )
    detections_df = source_of(
        detections=[*train_frames, *holdout_frames, new_camera_frame]
    ).detections()
    old_long_stay, old_short_stay, young_long_stay, unknown_visitor = values(
        long_stay.backtest_last_week(detections_df, str(tmp_path)),
        "object_id",
        "long_stay",
        "probability",
    )
    assert (old_long_stay[1], old_short_stay[1]) == (True, False)
    assert old_long_stay[2] == old_short_stay[2] > 0.9 > 0.1 > young_long_stay[2]
    assert 0 <= unknown_visitor[2] <= 1

    untrained_df = long_stay.backtest_last_week(
        source_of(detections=holdout_frames).detections(), str(tmp_path)
    )
    assert values(untrained_df, "probability") == [0.5] * 3


def test_distributed_calibration_matches_exact_isotonic_regression(
    hot_spark, source_of
):
    rng, rows = random.Random(4), []
    for object_id in range(150):
        for _ in range(rng.randrange(1, 8)):
            confidence = rng.choice(
                [*np.linspace(0, 1, 21).tolist(), -0.0, None, 1.5, float("nan")]
            )
            gender = rng.choice(["Man", "Man", "Man", "Woman", "man", None])
            camera_type = ["near", "far"][object_id % 2]
            rows.append(
                detection(
                    "10:00",
                    object_id,
                    camera_type=camera_type,
                    gender=gender,
                    confidence=confidence,
                )
            )
    result = confidence_calibration(
        Source(hot_spark, source_of(detections=rows).folder).detections()
    ).toPandas()

    frames = (
        pd.DataFrame(rows)
        .query("gender in ['Man', 'Woman']")
        .assign(man=lambda pdf: pdf["gender"] == "Man")
    )
    male_share, track_size = (
        frames.groupby("object_id")["man"].transform(agg_func)
        for agg_func in ("mean", "size")
    )
    frames["agrees"] = frames["man"] == (male_share > 0.5)
    examples = frames[(track_size >= 3) & (male_share != 0.5)].query(
        "0 <= confidence <= 1"
    )
    for camera_type, group in examples.groupby("camera_type"):
        counts, hits = (
            group.groupby("confidence")["agrees"].agg(agg_func).tolist()
            for agg_func in ("size", "sum")
        )
        # Apply the min-max formula for isotonic regression over all intervals containing each point.
        expected = [
            max(
                min(
                    sum(hits[a:b]) / sum(counts[a:b])
                    for b in range(i + 1, len(hits) + 1)
                )
                for a in range(i + 1)
            )
            for i in range(len(hits))
        ]
        actual = result[result["camera_type"] == camera_type].sort_values("confidence")
        assert (actual["frames"].tolist(), actual["agreeing"].tolist()) == (
            counts,
            hits,
        )
        assert actual["calibrated"].tolist() == pytest.approx(expected)


def test_high_cardinality_calibration_avoids_collecting_data_to_driver(
    hot_spark, source_of, monkeypatch
):
    rng = random.Random(5)
    collected_rows = []
    original_collect = type(hot_spark.range(0)).collect
    confidences = [rng.random() for _ in range(20_000)]
    rows = [
        detection(
            "10:00", confidence=c, gender="Man" if rng.uniform(-1, 1) < c else "Woman"
        )
        for c in confidences
    ]
    monkeypatch.setattr(calibration, "SECTIONS_PER_MERGE", 2)
    monkeypatch.setattr(
        type(hot_spark.range(0)),
        "collect",
        lambda df: collected_rows.extend(batch := original_collect(df)) or batch,
    )
    result = confidence_calibration(
        Source(hot_spark, source_of(detections=rows).folder).detections()
    ).toArrow()
    assert len(collected_rows) < 10

    # The optimal fit is non-decreasing, and its cumulative residual is non-negative and zero at every step.
    result = result.to_pandas().sort_values("confidence")
    steps = result["calibrated"].diff(-1).fillna(-1)
    cumulative_residuals = (result["agreeing"] - result["calibrated"]).cumsum()
    assert len(result) == 20_000 and steps.max() <= 0
    assert (
        cumulative_residuals.min() > -1e-6
        and cumulative_residuals[steps < 0].max() < 1e-6
    )


def test_reliability_is_unchanged_when_zones_exceed_max_cells_per_row(
    spark, awkward_folder
):
    detections_df = Source(spark, awkward_folder).detections()
    assert_tables_equal(
        camera_reliability(detections_df, 3, max_cells_per_row=10),
        camera_reliability(detections_df, 3),
    )


def test_reliability_avoids_underflow_on_long_tracks(source_of):
    rows = [detection("10:00", gender="Woman")] * 9_000 + [
        detection("10:00", gender="Man")
    ] * 1_000
    (camera,) = camera_reliability(source_of(detections=rows).detections()).collect()
    assert (camera.accuracy, camera.zone_male_share) == pytest.approx(
        (9_001 / 10_002, 1 / 3)
    )


def test_fault_scores_rank_injected_faults_first_and_ignore_fleet_wide_holiday(
    source_of,
):
    rng = random.Random(5)
    feeds = {"line_counts": [], "crossings": [], "detections": []}
    blocked_device_day = (1, 3)
    moved_device_day = (2, 5)
    offline_device_day = (3, 7)
    holiday = 9
    for device, day in [
        (device, day)
        for device in range(8)
        for day in range(12)
        if (device, day) != offline_device_day
    ]:
        noon, overrides = START_TIME + timedelta(days=day, hours=12), {
            "device_id": device
        }
        visitor_count = (
            0
            if (device, day) == blocked_device_day
            else rng.randrange(3, 6) if day == holiday else rng.randrange(50, 70)
        )
        feeds["line_counts"] += [
            reading(noon, visitor_in=visitor_count, male_in=visitor_count, **overrides)
            for _ in range(30)
        ]
        directions = ["in", "in" if (device, day) == moved_device_day else "out"]
        feeds["crossings"] += [
            crossing(noon, activity, **overrides)
            for activity in directions * visitor_count
        ]
        feeds["detections"] += [
            detection(noon, confidence=rng.uniform(0.6, 0.9), **overrides)
            for _ in range(2 * visitor_count)
        ]
    feeds["crossings"].append(crossing(START_TIME, "in", device_id=None))
    feeds["crossings"].append(
        crossing(START_TIME, "in", activity_date=None, created_at=None)
    )

    scores_df = camera_fault_scores(**source_of(**feeds).feeds())
    assert values(scores_df, "rank") == list(range(1, 8 * 12 + 1))
    assert values(
        scores_df.where("rank <= 3 OR suspect IS NOT NULL"),
        "device_id",
        "date",
        "suspect",
    ) == [
        (1, date(2024, 2, 29), "blocked"),
        (2, date(2024, 3, 2), "moved"),
        (3, date(2024, 3, 4), "failing"),
    ]


def test_fault_scores_flag_long_and_permanent_outages_but_not_outlier_dates(source_of):
    active_days_by_device = {
        1: [*range(10), *range(71, 80)],
        2: range(70),
        3: range(80),
    }
    device_times = [
        (device, START_TIME + timedelta(days=day))
        for device, days in active_days_by_device.items()
        for day in days
    ]
    readings = [
        reading(time, device_id=device)
        for device, time in device_times
        for _ in range(30)
    ]
    scores_df = camera_fault_scores(
        **source_of(
            line_counts=[*readings, reading("9999-01-01 00:00", device_id=9)]
        ).feeds()
    )
    suspects = values(
        scores_df.where("suspect IS NOT NULL"), "device_id", "suspect", "silent_days"
    )
    assert suspects == [(1, "failing", 61)] * 61 + [(2, "failing", 10)] * 10
    assert scores_df.count() == 3 * 80 + 1


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("footfall_forecast", "predicted"),
        ("zone_traffic_clusters", "distance"),
        ("long_stay_model", "probability"),
        ("confidence_calibration", "calibrated"),
        ("camera_fault_scores", "score"),
    ],
)
def test_estimates_are_finite_on_edge_case_data(spark, awkward_folder, name, column):
    estimates = values(QUERIES[name](spark, awkward_folder), column)
    assert estimates and all(0 <= estimate < float("inf") for estimate in estimates)
