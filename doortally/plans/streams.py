"""Queries that run a stream over all files in a source folder and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from doortally.sources.feeds import Source
from doortally.streaming import crossings, detections, final_peaks, readings
from doortally.streaming.base import Stream
from doortally.workspace import create_scratch_folder


def _run_catch_up(stream: type[Stream], spark: SparkSession, folder: str) -> DataFrame:
    return stream(Source(spark, folder), create_scratch_folder(spark)).catch_up()


def stream_ingest_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the export into the readings table and return its contents."""
    return _run_catch_up(readings.IngestLineCounts, spark, folder)


def stream_monitor_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily entry counts per camera and gender, from readings that arrived before the end of their day."""
    return _run_catch_up(readings.MonitorState, spark, folder)


def stream_monitor_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Return five-minute peaks from readings that arrived before the end of their day."""
    return _run_catch_up(readings.MonitorPeak, spark, folder)


def stream_final_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return five-minute peaks, each finalized once the camera's event time is 30 minutes past the bucket."""
    return _run_catch_up(final_peaks.FinalPeaks, spark, folder)


def stream_camera_silence(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for counting cameras with no data received for two hours."""
    return _run_catch_up(readings.CameraSilence, spark, folder)


def stream_pair_fifo(spark: SparkSession, folder: str) -> DataFrame:
    """Pair crossings in FIFO order as they arrive and return both completed and open stays."""
    return _run_catch_up(crossings.PairFifo, spark, folder)


def stream_zone_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's occupancy, updated incrementally as crossings arrive."""
    return _run_catch_up(crossings.ZoneOccupancy, spark, folder)


def stream_sliding_footfall(spark: SparkSession, folder: str) -> DataFrame:
    """Count entries and exits per zone in 15-minute windows that slide every five minutes."""
    return _run_catch_up(crossings.SlidingFootfall, spark, folder)


def stream_entry_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entry with the number of faces detected by the zone's near cameras shortly afterwards."""
    return _run_catch_up(crossings.EntrySightings, spark, folder)


def stream_visits_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return far-camera visits, upserted as detections arrive."""
    return _run_catch_up(detections.VisitsUpsert, spark, folder)


def stream_visits_insert_new(spark: SparkSession, folder: str) -> DataFrame:
    """Return far-camera visits, each inserted only once as detections arrive."""
    return _run_catch_up(detections.VisitsInsertNew, spark, folder)


def stream_demographic_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Return near-camera appearances with their demographics, resolved as detections arrive."""
    return _run_catch_up(detections.DemographicTracks, spark, folder)
