"""Tests for label voting, and for track stitching and party detection with long chains and large groups."""

import random
from datetime import timedelta
from hashlib import md5

from doortally.operators.detections import clean_detections, get_timestamped_detections
from doortally.operators.linking import find_parties, stitch_tracks
from doortally.operators.votes import resolve_label
from tests.compare import assert_tables_equal, run_reference_sql
from tests.rows import SESSION_ID, local_time, detection, values


def after(seconds):
    return local_time("10:00") + timedelta(seconds=seconds)


def test_resolve_label_applies_each_voting_rule(source_of):
    tie = [("a", 0.5), ("a", 0.9), ("b", 0.7), ("b", 0.8)]
    majority = [("a", 0.1), ("a", 0.2), ("b", 0.9)]
    no_repeats = [("a", 0.9), ("b", 0.1)]
    votes_per_track = [
        majority,
        tie,
        [*tie, ("c", 0.1)],
        [*tie, (None, 0.1)],
        no_repeats,
    ]
    rows = [
        detection("10:00", object_id, emotion=label, confidence=confidence)
        for object_id, votes in enumerate(votes_per_track)
        for label, confidence in votes
    ]
    frames = clean_detections(source_of(detections=rows).detections())
    hash_tiebreak_label = min(
        "ab", key=lambda label: md5(f"{SESSION_ID}|4|{label}".encode()).hexdigest()
    )

    def get_resolved_labels(**options):
        return [
            row[1:]
            for row in values(
                resolve_label(frames, "emotion", **options),
                "object_id",
                "emotion",
                "rule",
            )
        ]

    assert get_resolved_labels() == [
        ("a", "mode"),
        ("b", "spread"),
        ("c", "spread"),
        (None, "spread"),
        (hash_tiebreak_label, "any"),
    ]
    assert get_resolved_labels(tied_only=True) == [
        ("a", "mode"),
        *[("b", "spread")] * 3,
        (hash_tiebreak_label, "any"),
    ]


def test_stitch_tracks_links_hundreds_of_fragments_into_one_chain(source_of):
    object_ids = random.Random(8).sample(range(1000), 300)
    rows = [
        detection(after(3 * position + offset), object_id)
        for position, object_id in enumerate(object_ids)
        for offset in (0, 1)
    ]
    chains = stitch_tracks(
        get_timestamped_detections(source_of(detections=rows).detections())
    )
    assert values(chains, "position", "object_id") == list(enumerate(object_ids, 1))
    assert set(values(chains, "chain_id", "chain_length", "chain_duration_us")) == {
        (object_ids[0], 300, 898_000_000)
    }


def test_find_parties_matches_all_pairs_reference_on_dense_input(source_of):
    rng = random.Random(9)
    intervals = [(rng.randrange(90), 100 + rng.randrange(200)) for _ in range(550)]
    rows = [
        detection(after(offset), object_id, camera_type="far")
        for object_id, interval in enumerate(intervals)
        for offset in interval
    ]
    source = source_of(detections=rows)
    expected = run_reference_sql("visitor_groups", source.folder)
    assert 50 < max(expected["party_size"].to_pylist()) < 500
    assert_tables_equal(
        find_parties(get_timestamped_detections(source.detections())), expected
    )
