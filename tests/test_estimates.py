"""Tests that approximate and sampled results stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from doortally.operators.detections import clean_detections
from doortally.plans import crossings, health, people
from doortally.reports.voting import sample_tracks_for_review
from doortally.schemas import TRACK_KEYS, ZONE_KEYS
from tests.compare import assert_tables_equal, run_reference_sql
from tests.rows import detection, values


@pytest.fixture(params=["sample", "awkward"])
def folder(request, sample, awkward_folder):
    return sample("sf0.01") if request.param == "sample" else awkward_folder


def assert_ranks_within(estimates, exact, rank_error):
    """Assert that each quantile estimate is within ``rank_error`` of its target rank.

    ``estimates`` holds sorted (group, quantile, count, value) tuples; ``exact`` holds each group's sorted ``values``.
    """
    exact = {row["key"]: row["values"] for row in exact.to_pylist()}
    assert Counter(group for group, *_ in estimates) == dict.fromkeys(exact, 4)
    running_max = {}
    for group, quantile, count, value in estimates:
        sorted_values = exact[group]
        assert count == len(sorted_values)
        assert running_max.get(group, sorted_values[0]) <= value <= sorted_values[-1]
        assert bisect_left(sorted_values, value) <= (quantile + rank_error) * count + 1
        assert bisect_right(sorted_values, value) >= (quantile - rank_error) * count - 1
        running_max[group] = value


def test_approx_dwell_percentiles_are_within_error_bound(spark, folder):
    result = values(
        crossings.approx_dwell_percentiles(spark, folder),
        "client_id",
        "percentile",
        "pairs",
        "dwell_us",
    )
    select_sql = "SELECT client_id AS key, list(dwell_us ORDER BY dwell_us) AS values FROM stated GROUP BY ROLLUP (1)"
    estimates = [
        (client_id, percentile / 100, *rest) for client_id, percentile, *rest in result
    ]
    assert_ranks_within(
        estimates, run_reference_sql("pair_fifo", folder, select_sql), 0.005
    )


def test_approx_arrival_lag_is_within_error_bound(spark, folder):
    result = values(
        health.approx_arrival_lag(spark, folder),
        "feed",
        "per_mille",
        "row_count",
        "lag_us",
    )
    lags_sql = "SELECT feed, epoch_us(created_at) - event_us AS lag FROM stated WHERE lag IS NOT NULL"
    select_sql = f"SELECT feed AS key, list(lag ORDER BY lag) AS values FROM ({lags_sql}) GROUP BY feed"
    exact = run_reference_sql("feed_items", folder, select_sql)
    assert_ranks_within(
        [(feed, per_mille / 1000, *rest) for feed, per_mille, *rest in result],
        exact,
        0.0005,
    )


def test_approx_track_counts_are_within_error_bound(spark, folder):
    select_sql = """
        SELECT track.client_id, track.zone_id, seen_at::DATE AS date, count(*) AS n, count(DISTINCT track) AS tracks
        FROM stated WHERE seen_at IS NOT NULL GROUP BY ROLLUP (1, 2, 3)
    """
    exact = {
        tuple(row.values())[:3]: row
        for row in run_reference_sql("valid_frames", folder, select_sql).to_pylist()
    }
    result = people.approx_track_counts(spark, folder).collect()
    assert len(result) == len(exact)
    for level, *group_key, detection_count, track_count in result:
        expected = exact[tuple(group_key)]
        assert level == ["zone_day", "zone", "client", "all"][group_key.count(None)]
        assert detection_count == expected["n"]
        assert abs(track_count - expected["tracks"]) <= max(
            2, 0.05 * expected["tracks"]
        )


def test_review_sample_contains_existing_tracks_and_weights_sum_to_stratum_size(
    spark, folder
):
    strata = defaultdict(set)
    samples = defaultdict(list)
    for row in run_reference_sql("resolve_emotion", folder).to_pylist():
        strata[row["client_id"], row["zone_id"], row["rule"]].add(
            tuple(row[name] for name in [*TRACK_KEYS, "emotion"])
        )
    for row in people.track_review_sample(spark, folder).collect():
        samples[row.client_id, row.zone_id, row.rule].append(row)

    assert samples.keys() == strata.keys()
    for stratum, rows in samples.items():
        sample_size = min(10, len(strata[stratum]))
        assert sorted(row.draw for row in rows) == list(range(1, sample_size + 1))
        assert (
            len(
                {tuple(row[name] for name in [*TRACK_KEYS, "emotion"]) for row in rows}
                & strata[stratum]
            )
            == sample_size
        )
        assert (
            sum(row.weight for row in rows)
            == pytest.approx(len(strata[stratum]))
            == rows[0].stratum_tracks
        )


def test_review_sample_is_unbiased_and_deterministic(source_of):
    # In each zone, tracks with object IDs of 20 and above have twice as many frames.
    object_ids = [*range(40), *range(40), *range(20, 40), *range(20, 40)]
    rows = [
        detection("10:00", object_id, zone_id=zone_id)
        for zone_id in range(100)
        for object_id in object_ids
    ]
    frames_df = clean_detections(source_of(detections=rows).detections())
    sampled_tracks = values(
        sample_tracks_for_review(frames_df), *ZONE_KEYS, "object_id"
    )
    assert 450 < sum(object_id < 20 for *_, object_id in sampled_tracks) < 550
    assert_tables_equal(
        sample_tracks_for_review(frames_df.repartition(7)),
        sample_tracks_for_review(frames_df),
    )
    assert (
        values(sample_tracks_for_review(frames_df, seed=1), *ZONE_KEYS, "object_id")
        != sampled_tracks
    )
