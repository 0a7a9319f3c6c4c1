"""Tests for pairing policies, covering hand-computed examples and maximum-stay boundary cases."""

import random
from datetime import timedelta

import pytest

from doortally.functions.clock import MINUTE
from doortally.operators import pairing
from doortally.operators.max_stay import pair_within_max_stay, pair_zone_max_stay
from doortally.sources.feeds import Source
from tests.rows import local_time, crossing, values

# Minutes after 10:00. The exits at 0 and 7 are unmatched; the one at 7 has the same timestamp as an entry.
FEMALE_CROSSING_MINUTES = {"in": [1, 2, 3, 7, 8], "out": [0, 4, 5, 6, 7, 9]}
MALE_CROSSING_MINUTES = {"out": [10]}


def get_in_out_minutes(stays_df):
    return [
        (time_in.minute, time_out and time_out.minute)
        for time_in, time_out in values(stays_df, "time_in", "time_out")
    ]


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (pairing.pair_fifo, [(1, 4), (2, 5), (3, 6), (7, 9)]),
        (pairing.pair_fifo_pooled, [(1, 4), (2, 5), (3, 6), (7, 9), (8, 10)]),
        (pairing.pair_lifo, [(1, 6), (2, 5), (3, 4), (7, None), (8, 9)]),
        (pairing.pair_lifo_complete, [(1, 6), (2, 5), (3, 4), (8, 9)]),
        (pairing.pair_latest_entry, [(3, 4), (8, 9)]),
        (pairing.pair_earliest_entry, [(1, 4), (7, 9)]),
    ],
)
def test_policy_matches_hand_computed_pairs(source_of, policy, expected):
    rows = [
        crossing(f"10:{minute:02}", activity, gender)
        for gender, minutes_by_activity in [
            ("female", FEMALE_CROSSING_MINUTES),
            ("male", MALE_CROSSING_MINUTES),
        ]
        for activity, minutes in minutes_by_activity.items()
        for minute in minutes
    ]
    assert get_in_out_minutes(policy(source_of(crossings=rows).crossings())) == expected


@pytest.mark.parametrize(
    ("policy", "first_pairs", "last_pairs"),
    [
        (pairing.pair_fifo, [(1, 3), (2, 4)], []),
        (pairing.pair_fifo_pooled, [(1, 3), (2, 4)], [(14, 16)]),
        (pairing.pair_lifo, [(1, 4), (2, 3)], [(14, None), (15, None)]),
        (pairing.pair_lifo_complete, [(1, 4), (2, 3)], []),
        (pairing.pair_latest_entry, [(2, 3)], []),
        (pairing.pair_earliest_entry, [(1, 3)], []),
    ],
)
def test_unmatched_exits_do_not_shift_later_pairs(
    source_of, policy, first_pairs, last_pairs
):
    female_activities = "in in out out out in out out in out out in out in in".split()
    rows = [
        crossing(f"10:{minute:02}", activity)
        for minute, activity in enumerate(female_activities, 1)
    ]
    stays_df = policy(
        source_of(crossings=[*rows, crossing("10:16", "out", "male")]).crossings()
    )
    assert get_in_out_minutes(stays_df) == [
        *first_pairs,
        (6, 7),
        (9, 10),
        (12, 13),
        *last_pairs,
    ]


def test_max_stay_is_inclusive_and_expired_entry_does_not_consume_exit(source_of):
    entries = [crossing("22:59:59.999999", "in"), crossing("23:00", "in")]
    rows = [*entries, crossing("2024-03-05 01:00", "out", device_id=2)]
    stays_df = pair_zone_max_stay(source_of(crossings=rows).crossings())
    assert values(stays_df, "pair_no", "time_in", "device_out") == [
        (1, local_time("23:00"), 2)
    ]


@pytest.mark.parametrize("session", ["spark", "hot_spark"])
def test_max_stay_pairing_matches_linear_search_under_continuous_traffic(
    request, source_of, session, monkeypatch
):
    monkeypatch.setattr("doortally.operators.max_stay._CHUNK", 3)
    rng, rows, expected = random.Random(7), [], []
    for zone, entry_probability in enumerate([0.3, 0.5, 0.5, 0.7]):
        times = (
            local_time("20:00") + timedelta(minutes=rng.randrange(600))
            for _ in range(900)
        )
        events = [(time, rng.random() < entry_probability) for time in times]
        rows += [
            crossing(time, "in" if is_entry else "out", zone_id=zone)
            for time, is_entry in events
        ]
        exits, pairs = sorted(time for time, is_entry in events if not is_entry), []
        for time_in in sorted(time for time, is_entry in events if is_entry):
            if time_out := next(
                (
                    time
                    for time in exits
                    if time_in < time <= time_in + timedelta(minutes=7)
                ),
                None,
            ):
                exits.remove(time_out)
                pairs.append((zone, len(pairs) + 1, time_in, time_out))
        expected += pairs

    crossings_df = Source(
        request.getfixturevalue(session), source_of(crossings=rows).folder
    ).crossings()
    stays_df = pair_zone_max_stay(crossings_df, max_stay=7 * MINUTE)
    assert values(stays_df, "zone_id", "pair_no", "time_in", "time_out") == expected


@pytest.mark.parametrize("session", ["spark", "hot_spark"])
def test_timestamp_ties_are_ordered_by_label_with_nulls_first(request, session):
    events = [
        (1, local_time("10:00"), True, label) for label in ("é", None, "z", "Z", "Z")
    ]
    events += [
        (1, local_time("10:01"), False, label) for label in ("d", "c", "b", "a", None)
    ]
    events += [
        (2, local_time("10:00"), True, "no exit"),
        (3, local_time("10:01"), False, "no entry"),
        (1, None, True, "no time"),
    ]
    schema = "key int, time timestamp, is_entry boolean, id string"
    events_df = request.getfixturevalue(session).createDataFrame(events, schema)
    pairs = values(
        pair_within_max_stay(events_df, ["key"], "id", MINUTE),
        "pair_no",
        "id_in",
        "id_out",
    )
    assert pairs == [
        (1, None, None),
        (2, "Z", "a"),
        (3, "Z", "b"),
        (4, "z", "c"),
        (5, "é", "d"),
    ]
