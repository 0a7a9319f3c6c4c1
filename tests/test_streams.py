"""Test that streams match the batch result for any micro-batch split and recover from crashes."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from doortally.sources.feeds import Source
from doortally.sources.store import Table
from doortally.streaming.catalog import STREAMS
from doortally.streaming.crossings import EntrySightings, PairFifo, SlidingFootfall
from doortally.streaming.detections import DemographicTracks, VisitsUpsert
from doortally.streaming.final_peaks import FinalPeaks
from doortally.streaming.merging import MergingStream, BatchKeyFilter
from doortally.streaming.readings import CameraSilence, IngestLineCounts, MonitorPeak
from tests import awkward
from tests.compare import assert_tables_equal, run_reference_sql
from tests.rows import (
    local_time,
    crossing,
    detection,
    make_export_lines,
    reading,
    values,
    naive_time,
    write_source,
)

MINUTE_DIRECTION_PAIRS = [(0, "in"), (3, "out")]


def with_crash_after_writes(stream_cls):
    class Crashing(stream_cls):
        def apply(self, rows, batch):
            super().apply(rows, batch)
            raise RuntimeError("stopped before the batch was committed")

    return Crashing


@pytest.fixture(scope="module")
def after_rough_ride(ahead, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_with_crash_and_replay(name):
        """Process shuffled rows in three micro-batches and return the actual and expected results.

        The second batch crashes after writing but before committing, and is replayed on restart.
        """
        tables = awkward.generate_tables(seed=2, size=900)
        rng = random.Random(3)
        source_dir = write_source(
            root / name,
            master_client=tables["master_client"],
            master_zone=tables["master_zone"],
        )
        shuffled_feeds = {
            feed: rng.sample(tables[feed], len(tables[feed]))
            for feed in STREAMS[name].feeds
        }
        source = Source(spark, source_dir)
        target = f"{source_dir}/target"
        for batch_index in range(3):
            write_source(
                source_dir,
                **{feed: rows[batch_index::3] for feed, rows in shuffled_feeds.items()},
            )
            if batch_index == 1:
                with pytest.raises(StreamingQueryException, match="stopped before"):
                    with_crash_after_writes(STREAMS[name])(source, target).catch_up()
            else:
                result_df = STREAMS[name](source, target).catch_up()
        return result_df.toArrow(), run_reference_sql(f"stream_{name}", source_dir)

    with pytest.MonkeyPatch.context() as monkeypatch:
        # Shrink the bitmap to force hash collisions between affected and unaffected groups, as happens at scale.
        monkeypatch.setattr(BatchKeyFilter, "WORDS", 4)
        monkeypatch.setattr("doortally.streaming.merging.COMPACTION_INTERVAL", 1)
        yield ahead(
            test_batches_order_and_crashes_change_nothing, run_with_crash_and_replay
        )


@pytest.fixture
def feed(spark, tmp_path):
    """Provide ``feed(stream_cls, table=rows)``, which processes one more micro-batch and returns the stream."""

    def process_batch(stream_cls, **tables):
        stream = stream_cls(
            Source(spark, write_source(tmp_path / "source", **tables)),
            str(tmp_path / "target"),
        )
        stream.catch_up()
        return stream

    return process_batch


@pytest.mark.parametrize(
    "name", [name for name in STREAMS if issubclass(STREAMS[name], MergingStream)]
)
def test_batches_order_and_crashes_change_nothing(after_rough_ride, name):
    assert_tables_equal(*after_rough_ride(name))


def test_replayed_batch_writes_quarantined_and_late_rows_exactly_once(
    source_of, tmp_path
):
    late_crossing = crossing("10:00", "in", arrived="2024-03-05 10:00:00.000001")
    source = source_of(
        feed_export=make_export_lines("line_counts", [None]), crossings=[late_crossing]
    )
    target = str(tmp_path)
    for stream_cls in (IngestLineCounts, PairFifo):
        with pytest.raises(StreamingQueryException):
            with_crash_after_writes(stream_cls)(source, target).catch_up()
        assert stream_cls(source, target).catch_up().isEmpty()
    assert values(
        IngestLineCounts(source, target).quarantine.read(), "line_no", "outcome"
    ) == [(1, "malformed")]
    assert values(PairFifo(source, target).too_late.read(), "id") == [
        late_crossing["id"]
    ]


def test_running_stream_processes_new_files_incrementally(spark, tmp_path):
    source_dir = write_source(
        tmp_path / "source",
        line_counts=[reading("10:01", visitor_peak=1, female_peak=1)],
    )
    stream = MonitorPeak(Source(spark, source_dir), str(tmp_path / "target"))
    query = stream.start(interval="100 milliseconds", files_per_batch=1)
    try:
        query.processAllAvailable()
        assert values(stream.result(), "count") == [0, 1]
        write_source(
            source_dir, line_counts=[reading("10:02", visitor_peak=2, female_peak=2)]
        )
        query.processAllAvailable()
        assert values(stream.result(), "count") == [0, 2]
    finally:
        query.stop()


def test_late_reading_updates_bucket_until_end_of_day(feed):
    feed(MonitorPeak, line_counts=[reading("10:01", visitor_peak=2, female_peak=2)])
    late = reading("10:02", arrived="23:59:59", visitor_peak=3, female_peak=3)
    too_late = reading(
        "10:03", arrived="2024-03-05 00:00", visitor_peak=9, female_peak=9
    )
    stream = feed(MonitorPeak, line_counts=[late, too_late])
    assert values(stream.result(), "gender", "count") == [("female", 3), ("male", 0)]
    assert values(stream.too_late.read(), "id") == [too_late["id"]]


def test_final_peak_accepts_corrections_until_per_camera_watermark_passes(feed):
    def get_female_peak_and_rejects(*readings):
        stream = feed(FinalPeaks, line_counts=list(readings))
        first_bucket_df = stream.result().filter(
            "gender = 'female' AND device_id = 1 AND hour = '10:00 - 10:05'"
        )
        return values(first_bucket_df, "count", "is_final"), values(
            stream.too_late.read(), "id", "reason"
        )

    clock_skewed_readings = [
        reading(f"{year}-01-01 00:00", device_id=2) for year in (1969, 2025, 2030)
    ]
    clock_skewed_readings += [
        reading("2999-01-01 00:00"),
        reading("2025-01-01 00:00", arrived="10:02"),
    ]
    assert get_female_peak_and_rejects(
        reading("10:01", visitor_peak=2, female_peak=2), *clock_skewed_readings
    ) == ([(2, False)], [])
    correction = reading("10:02", created_at=None, visitor_peak=3, female_peak=3)
    assert get_female_peak_and_rejects(correction, reading("10:35")) == (
        [(3, True)],
        [],
    )
    rejected_readings = [
        reading("10:03", "10:36", id="a", visitor_peak=9),
        reading("10:36", id="b", zone_id=None),
    ]
    assert get_female_peak_and_rejects(*rejected_readings) == (
        [(3, True)],
        [("a", "bucket_closed"), ("b", "incomplete")],
    )


def test_silence_alert_is_triggered_by_other_cameras_then_resolved_then_retracted(feed):
    def get_alerts_after(*readings):
        result_df = (
            feed(CameraSilence, line_counts=list(readings))
            .result()
            .filter("device_id = 1")
        )
        return values(result_df, "raised_at", "resumed_at")

    assert get_alerts_after(
        reading("22:00"), reading("2024-03-05 00:01", device_id=2)
    ) == [(local_time("2024-03-05 00:00"), None)]
    assert get_alerts_after(reading("2024-03-05 01:00")) == [
        (local_time("2024-03-05 00:00"), local_time("2024-03-05 01:00"))
    ]
    assert get_alerts_after(reading("23:30")) == []


def test_unmatched_entry_is_paired_with_exit_from_later_batch(feed):
    assert values(
        feed(PairFifo, crossings=[crossing("10:00", "in")]).result(), "time_out"
    ) == [None]
    assert values(
        feed(PairFifo, crossings=[crossing("10:07", "out")]).result(), "time_out"
    ) == [local_time("10:07")]


def test_sliding_windows_span_midnight_and_deduplicate_crossings(feed):
    entry = crossing("2024-03-05 00:01", "in")
    feed(SlidingFootfall, crossings=[entry])
    result_df = feed(
        SlidingFootfall, crossings=[entry, crossing("23:59", "out")]
    ).result()
    expected = [
        (local_time("23:45"), 0, 1),
        (local_time("23:50"), 1, 1),
        (local_time("23:55"), 1, 1),
        (local_time("2024-03-05 00:00"), 1, 0),
    ]
    assert values(result_df, "window_start", "entries", "exits") == expected


def test_detection_after_midnight_updates_previous_day_entry(feed):
    assert values(
        feed(EntrySightings, crossings=[crossing("23:59:58", "in")]).result(), "tracks"
    ) == [0]
    result_df = feed(
        EntrySightings, detections=[detection("2024-03-05 00:00:03")]
    ).result()
    assert values(result_df, "tracks", "first_delay_us") == [(1, 5_000_000)]


def test_slice_split_across_batches_can_move_visit_to_previous_day(feed):
    arrival_time = "2024-03-05 00:01"
    feed(VisitsUpsert, detections=[detection(arrival_time, camera_type="far")])
    result_df = feed(
        VisitsUpsert,
        detections=[detection("23:59", arrived=arrival_time, camera_type="far")],
    ).result()
    assert values(result_df, "time_in", "time_out") == [
        (naive_time("23:59"), naive_time(arrival_time))
    ]


def test_late_detection_merges_two_sessions_across_midnight(feed):
    stream_before_merge = feed(
        DemographicTracks,
        detections=[
            detection("23:52"),
            detection("23:56"),
            detection("2024-03-05 00:05"),
        ],
    )
    assert values(stream_before_merge.result(), "sightings") == [1, 2]
    stream_after_merge = feed(
        DemographicTracks, detections=[detection("2024-03-05 00:00")]
    )
    assert values(stream_after_merge.result(), "time_in", "sightings") == [
        (naive_time("23:52"), 4)
    ]
