"""Queries on detections: tracks, label votes and visitor demographics."""

from pyspark.sql import DataFrame, SparkSession

from doortally.jobs import daily_demographics, upkeep
from doortally.models import calibration, journeys, likely_stays, long_stay, reliability
from doortally.operators import detections, linking, tracks, votes
from doortally.periods import ALL_DATES
from doortally.plans.trial import TRIAL_CLOCK, set_up_trial_run
from doortally.reports import audience, occupancy, visits, voting
from doortally.sources.feeds import Source
from doortally.workspace import create_scratch_folder


def _read_near_frames(spark: SparkSession, folder: str) -> DataFrame:
    return detections.clean_detections(Source(spark, folder).detections(), "near")


def clean_detections(spark: SparkSession, folder: str) -> DataFrame:
    """Return validated, typed detections and quarantine invalid rows with their rejection reason."""
    source, target = set_up_trial_run(spark, folder)
    upkeep.quarantine_detections(source, target)
    return detections.clean_detections(source.detections())


def emotion_vote_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each near-camera track's repeated emotions by vote count."""
    return votes.rank_votes(_read_near_frames(spark, folder), "emotion")


def emotion_confidence_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spread of each emotion's confidence scores for tracks with a tied vote."""
    return voting.confidence_spread(_read_near_frames(spark, folder), "emotion")


def resolve_emotion(spark: SparkSession, folder: str) -> DataFrame:
    """Return one emotion per near-camera track, with the rule that selected it."""
    return votes.resolve_label(_read_near_frames(spark, folder), "emotion")


def resolve_emotion_tied_only(spark: SparkSession, folder: str) -> DataFrame:
    """Break emotion ties among the top-voted labels only and return the result alongside the default one."""
    return voting.break_ties_among_leaders(_read_near_frames(spark, folder), "emotion")


def vote_tier_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how often each rule resolves gender and emotion, per camera."""
    return voting.vote_tier_summary(_read_near_frames(spark, folder))


def emotion_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return frame-to-frame emotion transitions per zone."""
    return voting.emotion_transitions(_read_near_frames(spark, folder))


def track_review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of tracks, stratified by zone and vote rule, for review against the video."""
    return voting.sample_tracks_for_review(_read_near_frames(spark, folder))


def demographic_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per person tracked by a near camera."""
    return audience.demographic_tracks(Source(spark, folder).detections())


def daily_demographic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the demographics job and return its history of counts and mean dwell time by gender, age and emotion."""
    source, target = set_up_trial_run(spark, folder)
    daily_demographics.run(source, target, ALL_DATES, TRIAL_CLOCK)
    return target.history_demographic.read().drop("created_at")


def audience_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's weekly audience mix by gender and ten-year age band, alongside the client-level mix."""
    return audience.audience_mix(demographic_tracks(spark, folder))


def approx_track_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct visitor counts per zone, client and fleet from stored daily sketches."""
    source, target = set_up_trial_run(spark, folder)
    upkeep.sketch_tracks(source, target)
    return audience.approx_track_counts(target.track_sketches.read())


def split_reused_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Split tracks at long inactivity gaps so that a reused track id is not counted as one long stay."""
    return tracks.split_appearances(
        detections.get_timestamped_detections(Source(spark, folder).detections())
    )


def stitch_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Link track fragments where the tracker lost and then reacquired a person."""
    return linking.stitch_tracks(
        detections.get_timestamped_detections(Source(spark, folder).detections())
    )


def visitor_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group far-camera tracks into parties that arrive and leave together."""
    return linking.find_parties(
        detections.get_timestamped_detections(Source(spark, folder).detections(), "far")
    )


def party_footfall(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily party counts and party sizes per zone."""
    return visits.party_footfall(visitor_groups(spark, folder))


def concurrent_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum number of concurrent tracks per zone and day."""
    return occupancy.concurrent_tracks(Source(spark, folder).detections())


def camera_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each camera's per-frame gender accuracy and each zone's true gender mix."""
    return reliability.camera_reliability(Source(spark, folder).detections())


def confidence_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the probability that a frame's gender matches its track's, by confidence score."""
    return calibration.confidence_calibration(Source(spark, folder).detections())


def long_stay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return each track's predicted long-stay probability and actual outcome, using the last week as the holdout set."""
    return long_stay.backtest_last_week(
        Source(spark, folder).detections(), create_scratch_folder(spark)
    )


def cross_camera_journeys(
    spark: SparkSession, folder: str, stays: DataFrame | None = None
) -> DataFrame:
    """Link each counted entry to its exit and its far- and near-camera tracks, adding age and emotion.

    ``stays`` is a precomputed result of ``pair_most_likely``. If omitted, that model is fitted first.
    """
    source = Source(spark, folder)
    if stays is None:
        stays = likely_stays.pair_most_likely(source.crossings())
    return journeys.cross_camera_journeys(stays, source.detections())
