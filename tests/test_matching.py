"""Tests for likelihood-based pairing and cross-camera journeys, using brute force and simulated visitors."""

import itertools
import random
from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from doortally.models.journeys import cross_camera_journeys
from doortally.models.kernels import solve_max_gain_flows, compute_flow_offsets
from doortally.models.likely_stays import pair_most_likely
from doortally.operators.pairing import pair_fifo
from doortally.sources.feeds import Source
from tests.compare import run_reference_sql
from tests.rows import local_time, crossing, detection, values

MEDIAN_MINUTES = {1: 5, 2: 30}


@settings(max_examples=300, deadline=None, database=None)
@given(
    gain=arrays(int, (4, 4), elements=st.integers(-5, 20), fill=st.nothing()),
    unit_rows=st.lists(st.integers(0, 3), max_size=6),
    unit_columns=st.lists(st.integers(0, 3), max_size=6),
)
def test_max_gain_flows_match_brute_force_assignment(gain, unit_rows, unit_columns):
    supply, demand = (
        np.bincount(np.array(indices, dtype=int), minlength=4)
        for indices in (unit_rows, unit_columns)
    )
    flows = np.zeros_like(gain)

    def get_gain_band(row):
        positive_columns = np.flatnonzero(gain[row] > 0)
        return (
            (
                positive_columns[0],
                gain[row, positive_columns[0] : positive_columns[-1] + 1],
            )
            if len(positive_columns)
            else (row, gain[row, :0])
        )

    for row, column, amount in solve_max_gain_flows(get_gain_band, supply, demand):
        flows[row, column] = amount
    assert (flows.sum(axis=1) <= supply).all() and (flows.sum(axis=0) <= demand).all()

    unit_gains = np.maximum(gain, 0)[unit_rows][:, unit_columns]
    wide_gains = unit_gains if len(unit_gains) <= len(unit_gains.T) else unit_gains.T
    assignments = itertools.permutations(range(wide_gains.shape[1]), len(wide_gains))
    assert (flows * gain).sum() == max(
        wide_gains[range(len(wide_gains)), list(assignment)].sum()
        for assignment in assignments
    )


def test_flow_offsets_are_sequential_within_each_cell():
    counts = np.array([3, 2, 4])
    cells = np.array([2, 0, 2, 0])
    sizes = np.array([1, 1, 2, 1])
    assert compute_flow_offsets(counts, cells, sizes).tolist() == [5, 0, 6, 1]


def simulate_crossings():
    """Generate crossings whose IDs identify the visitor. About 5% are dropped and 5% have the wrong gender."""
    rng, rows = random.Random(6), []
    for (zone, median), day, visitor_no in itertools.product(
        MEDIAN_MINUTES.items(), range(8), range(60)
    ):
        time_in = local_time("08:00") + timedelta(days=day, hours=rng.uniform(0, 12))
        time_out = time_in + timedelta(minutes=median * rng.lognormvariate(0, 0.3))
        gender, wrong_gender = rng.sample(["female", "male"], 2)
        for time, activity in [(time_in, "in"), (time_out, "out")]:
            if rng.random() > 0.05:
                overrides = {
                    "id": f"{zone}-{day}-{visitor_no}/{activity}",
                    "zone_id": zone,
                }
                rows.append(
                    crossing(
                        time,
                        activity,
                        gender if rng.random() > 0.05 else wrong_gender,
                        **overrides,
                    )
                )
    return rows


def test_likelihood_pairing_recovers_more_true_stays_than_fifo(source_of):
    rows = simulate_crossings()
    crossings_df = source_of(crossings=rows).crossings()
    visitor_by_time = {row["activity_date"]: row["id"].split("/")[0] for row in rows}

    def count_correct_pairs(stays_df):
        pairs = values(stays_df.filter("dwell_us > 0"), "time_in", "time_out")
        return sum(
            visitor_by_time[time_in] == visitor_by_time[time_out]
            for time_in, time_out in pairs
        )

    stays_df = pair_most_likely(crossings_df)
    assert dict(values(stays_df, "zone_id", "median_minutes")) == pytest.approx(
        MEDIAN_MINUTES, rel=0.15
    )
    assert count_correct_pairs(stays_df) > 0.6 * len(rows) / 2
    assert count_correct_pairs(stays_df) > 2 * count_correct_pairs(
        pair_fifo(crossings_df)
    )


def test_short_and_very_long_stays_are_all_paired_when_no_crossing_is_missed(source_of):
    rng, rows = random.Random(7), []
    visits = [
        (1, local_time("08:00") + timedelta(minutes=5 * n), 30) for n in range(100)
    ]
    visits += [
        (2, local_time("08:00") + timedelta(minutes=n, seconds=rng.uniform(0, 40)), 0.7)
        for n in range(100)
    ]
    visits += [
        (3, local_time("06:00") + timedelta(days=n, hours=rng.uniform(0, 3)), 9 * 3600)
        for n in range(20)
    ]
    for visit_no, (zone, time_in, dwell_seconds) in enumerate(visits):
        for activity, time in [
            ("in", time_in),
            ("out", time_in + timedelta(seconds=dwell_seconds)),
        ]:
            rows.append(
                crossing(time, activity, id=f"{visit_no:03} {activity}", zone_id=zone)
            )
    stays_df = pair_most_likely(source_of(crossings=rows).crossings())
    assert values(stays_df, "id_in", "id_out") == [
        (f"{n:03} in", f"{n:03} out") for n in range(len(visits))
    ]


def test_likelihood_pairing_recovers_median_dwell_under_heavy_traffic(source_of):
    rng, rows = random.Random(8), []
    for _ in range(20_000):
        # Simulate bursts of visitors arriving by train.
        time_in = local_time("08:00") + timedelta(
            minutes=rng.choice([0, 25, 70, 85]) + rng.uniform(0, 6)
        )
        time_out, gender = time_in + timedelta(
            minutes=10 * rng.lognormvariate(0, 0.35)
        ), rng.choice(["female", "male"])
        rows += [
            crossing(time, activity, gender)
            for time, activity in [(time_in, "in"), (time_out, "out")]
            if rng.random() > 0.05
        ]
    dwell_times_us = values(
        pair_most_likely(source_of(crossings=rows).crossings()).filter("dwell_us > 0"),
        "dwell_us",
    )
    assert len(dwell_times_us) > 0.88 * 20_000
    assert np.median(dwell_times_us) / 60e6 == pytest.approx(10, rel=0.1)


def test_every_crossing_is_in_exactly_one_stay_even_with_hot_keys(
    hot_spark, awkward_folder
):
    stays_df = pair_most_likely(Source(hot_spark, awkward_folder).crossings())
    crossing_ids = [
        crossing_id
        for pair in values(stays_df, "id_in", "id_out")
        for crossing_id in pair
        if crossing_id
    ]
    assert sorted(crossing_ids) == sorted(
        run_reference_sql("zone_crossings", awkward_folder)["id"].to_pylist()
    )
    assert stays_df.filter("dwell_us <= 0 OR log_odds <= 0").isEmpty()


def test_journeys_distinguish_visitors_entering_together(source_of):
    couple_entries = [
        crossing("10:00:00", "in", "female", id="her"),
        crossing("10:00:00.2", "in", "male", id="him"),
    ]
    unmatched_entry = crossing("11:00", "in", "unknown", id="unseen")
    frames = [
        detection("10:00:00.1", 1, camera_type="far", gender="Man"),
        detection("10:00:00.3", 2, camera_type="far", gender="Woman"),
        detection("10:00:02", 1, device_id=2, gender="Man", age=41, emotion="sad"),
        # This camera reports timestamps in UTC.
        detection(
            "10:00:03",
            2,
            device_id=3,
            gender="Woman",
            age=39,
            recording_time="2024-03-04T03:00:03Z",
        ),
        detection("11:00:00", 3, device_id=4, camera_type="far"),
        detection("11:00:30", 4, device_id=2),
    ]
    source = source_of(
        crossings=[*couple_entries, couple_entries[0], unmatched_entry],
        detections=frames,
    )
    journeys_df = cross_camera_journeys(
        pair_most_likely(source.crossings()), source.detections()
    )
    assert values(
        journeys_df,
        "id_in",
        "far_object_id",
        "near_device_id",
        "gender",
        "age",
        "emotion",
    ) == [
        ("her", 2, 3, "female", 39, "happy"),
        ("him", 1, 2, "male", 41, "sad"),
        ("unseen", None, None, None, None, None),
    ]


def test_journeys_match_most_simulated_visitors_to_correct_face_track(source_of):
    rng, crossings, frames = random.Random(10), [], []
    for group_no in range(300):
        arrival_time = local_time("09:00") + timedelta(hours=rng.uniform(0, 10))
        for visitor_id in range(3 * group_no, 3 * group_no + rng.choice([1, 1, 2, 3])):
            time_in = arrival_time + timedelta(seconds=rng.uniform(0, 3))
            is_male = rng.random() < 0.5
            crossings.append(
                crossing(
                    time_in, "in", "male" if is_male else "female", id=str(visitor_id)
                )
            )
            # About 10% of faces go undetected, and 5% of detections have the wrong gender.
            if rng.random() > 0.1:
                gender = "Man" if is_male != (rng.random() < 0.05) else "Woman"
                detected_at = time_in + timedelta(seconds=rng.uniform(1, 3))
                frames.append(
                    detection(detected_at, visitor_id, device_id=2, gender=gender)
                )

    source = source_of(crossings=crossings, detections=frames)
    journeys_df = cross_camera_journeys(
        pair_most_likely(source.crossings()), source.detections()
    )
    matches = values(
        journeys_df.filter("near_object_id IS NOT NULL"), "id_in", "near_object_id"
    )
    assert len(matches) > 0.97 * len(frames)
    assert sum(
        int(entry_id) == object_id for entry_id, object_id in matches
    ) > 0.8 * len(frames)


def test_each_entry_has_one_journey_and_each_track_is_matched_at_most_once(
    spark, awkward_folder
):
    source = Source(spark, awkward_folder)
    journeys_df = cross_camera_journeys(
        pair_most_likely(source.crossings()), source.detections()
    )
    entries = run_reference_sql(
        "zone_crossings",
        awkward_folder,
        "SELECT id FROM stated WHERE activity = 'in' ORDER BY id",
    )
    assert values(journeys_df, "id_in") == entries["id"].to_pylist()
    for camera_type in ("far", "near"):
        track_keys = [
            "client_id",
            "zone_id",
            *(
                f"{camera_type}_{column}"
                for column in ("device_id", "session_id", "object_id")
            ),
        ]
        matched_tracks = values(
            journeys_df.filter(f"{camera_type}_object_id IS NOT NULL"), *track_keys
        )
        assert len(matched_tracks) == len(set(matched_tracks)) > 0
