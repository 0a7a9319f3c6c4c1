"""Link each visitor across three feeds by matching line crossings to far and near camera tracks.

The feeds share no person id. However, a person crossing the line appears on that far camera immediately, and
on one of the zone's near cameras shortly afterwards, in order of entry. Entries are therefore matched to track
starts one-to-one, as they are to exits, so people entering together are not all linked to the same track.

Matching runs in two passes. The strict pass requires equal genders and a start within the expected delay. The
relaxed pass matches the remainder regardless of gender, with a tolerance for cameras that round their timestamps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    isnotnull,
    lit,
    stack,
    struct,
    timestamp_micros,
    when,
    zeroifnull,
)

from doortally.functions.clock import SECOND, local_time, add_micros, wall_micros
from doortally.functions.timetext import parse_instant
from doortally.models.likely_stays import gender_sign
from doortally.operators.detections import recode_gender, get_valid_detections
from doortally.operators.max_stay import pair_within_max_stay
from doortally.operators.sets import union_all
from doortally.operators.tracks import resolve_demographics
from doortally.schemas import CAMERA_KEYS, TRACK_KEYS, ZONE_KEYS, ZONE_DAY_KEYS
from doortally.workspace import checkpoint, run_concurrently

# Maximum expected delay between a crossing and the start of the person's track, by camera type.
EXPECTED_DELAY = {"far": SECOND, "near": 4 * SECOND}
MATCH_TOLERANCE = SECOND

# A far track must come from the same camera as the entry; a near track can come from any near camera in the zone.
_MATCH_KEYS = [*ZONE_KEYS, "camera_type", "far_device_id"]
_TRACK_DETAIL_COLUMNS = ["device_id", "session_id", "object_id", "duration_us"]


def cross_camera_journeys(stays: DataFrame, detections: DataFrame) -> DataFrame:
    """Return one row per entry in ``stays`` (from ``pair_most_likely``), with its matched far and near tracks.

    Each track belongs to at most one journey. ``age`` and ``emotion`` come from the near track, and ``gender``
    is a majority vote of the entry, the exit and the two tracks. Each is null if it cannot be determined.
    """
    visits, tracks = run_concurrently(
        stays.sparkSession,
        lambda: checkpoint(stays.filter(isnotnull("id_in"))),
        lambda: checkpoint(_prepare_tracks(detections)),
    )
    events = _build_match_events(visits, tracks)
    strict_matches = checkpoint(
        _match_entries_to_tracks(
            events.filter(col("sign") != 0), [*_MATCH_KEYS, "sign"], slack=0
        )
    )
    stacked_ids = stack(lit(2), lit(True), "id_in", lit(False), "item").alias(
        "is_entry", "item"
    )
    matched_keys = strict_matches.select("camera_type", stacked_ids)
    matches = strict_matches.unionByName(
        _match_entries_to_tracks(
            checkpoint(events.join(matched_keys, matched_keys.columns, "left_anti")),
            _MATCH_KEYS,
            MATCH_TOLERANCE,
        )
    )

    track_details = struct(*_TRACK_DETAIL_COLUMNS, "sign", "age", "emotion")
    track_aggs = [
        F.max(when(col("camera_type") == camera_type, track_details)).alias(camera_type)
        for camera_type in EXPECTED_DELAY
    ]
    journeys = visits.join(
        matches.join(tracks, ["camera_type", "item"]).groupBy("id_in").agg(*track_aggs),
        "id_in",
        "left",
    )

    gender_vote = (
        gender_sign("gender_in")
        + gender_sign("gender_out")
        + zeroifnull("far.sign")
        + zeroifnull("near.sign")
    )
    return journeys.select(
        *ZONE_DAY_KEYS,
        *("id_in", "time_in", "id_out", "time_out", "dwell_us"),
        *(
            col(f"{camera_type}.{name}").alias(f"{camera_type}_{name}")
            for camera_type in EXPECTED_DELAY
            for name in _TRACK_DETAIL_COLUMNS
        ),
        when(gender_vote > 0, "male").when(gender_vote < 0, "female").alias("gender"),
        "near.age",
        "near.emotion",
    )


def _prepare_tracks(detections: DataFrame) -> DataFrame:
    # Matching to the second needs absolute timestamps, so the camera's UTC offset is applied here, not discarded.
    frames = recode_gender(
        get_valid_detections(
            detections, seen_at=local_time(parse_instant("recording_time"), "UTC")
        )
    )
    # The majority vote sorts by these keys, which is fastest with the highest-cardinality key first.
    tracks = resolve_demographics(
        frames, [*reversed(TRACK_KEYS), "camera_type"]
    ).filter(isnotnull("time_in"))
    start_time = timestamp_micros(wall_micros("time_in"))
    return tracks.withColumns(
        {
            "item": concat_ws("/", *TRACK_KEYS),
            "time": start_time,
            "sign": gender_sign("gender"),
        }
    )


def _build_match_events(visits: DataFrame, tracks: DataFrame) -> DataFrame:
    """Union track starts with entries, duplicating each entry so it can match both a far and a near track."""
    entries = visits.select(
        *ZONE_KEYS,
        col("device_in").alias("device_id"),
        explode(lit(list(EXPECTED_DELAY))).alias("camera_type"),
        col("id_in").alias("item"),
        col("time_in").alias("time"),
        gender_sign("gender_in").alias("sign"),
        lit(True).alias("is_entry"),
    )
    track_starts = tracks.select(
        *CAMERA_KEYS,
        "camera_type",
        "item",
        "time",
        "sign",
        lit(False).alias("is_entry"),
    )
    far_device_id = when(col("camera_type") == "far", col("device_id")).otherwise(0)
    return (
        union_all(entries, track_starts)
        .withColumn("far_device_id", far_device_id)
        .filter(isnotnull("far_device_id"))
    )


def _match_entries_to_tracks(
    events: DataFrame, keys: list[str], slack: int
) -> DataFrame:
    """Match each entry to a track that starts within ``[entry - slack, entry + expected delay + slack]``."""
    # Pairing only matches strictly later events, so shift each entry to just before the start of its window.
    shifted = events.withColumn(
        "time", add_micros("time", when(col("is_entry"), -slack - 1).otherwise(0))
    )
    pairs = pair_within_max_stay(
        shifted, keys, "item", _expected_delay() + 2 * slack + 1
    )
    return pairs.select(
        "camera_type", col("item_in").alias("id_in"), col("item_out").alias("item")
    )


def _expected_delay() -> Column:
    return when(col("camera_type") == "far", EXPECTED_DELAY["far"]).otherwise(
        EXPECTED_DELAY["near"]
    )
