"""Tests for scheduled jobs: processing windows, idempotent reruns and failure recovery."""

import gzip
from datetime import date
from pathlib import Path

import pytest

from doortally.jobs import (
    dated_snapshots,
    exports,
    ingest,
    live_monitor,
    revisions,
    visit_history,
    visit_monitor,
)
from doortally.jobs.progress import ArrivalLog
from doortally.jobs.warehouse import Warehouse
from doortally.operators.counters import distinct_readings
from doortally.periods import ALL_ARRIVALS, Arrivals, Dates
from doortally.sources import export
from doortally.workspace import checkpoint
from tests.compare import assert_tables_equal
from tests.rows import (
    local_time,
    crossing,
    detection,
    make_export_lines,
    to_payload,
    reading,
    values,
    naive_time,
    write_source,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 3, day) for day in (4, 5, 6))
CURRENT_TIME = local_time("2024-03-06 00:10")


def stop(*_):
    raise RuntimeError("stopped")


def test_scheduled_poll_loads_its_window_and_recovers_failed_poll(
    source_of, target, monkeypatch
):
    times = ["10:00:00", "10:00:01", "10:05:00", "10:10:00", "10:10:01"]
    items = [
        reading(time, visitor_in=count, female_in=count)
        for count, time in enumerate(times)
    ]
    # The truncated line and the invalid number are synthetic.
    source = source_of(
        feed_export=make_export_lines(
            "line_counts", [*items, '{"Item":', reading("10:02", male_in="n/a")]
        )
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(live_monitor, "store_readings", stop)
        live_monitor.run(source, target, local_time("10:05:30"))

    for _ in range(2):
        live_monitor.run(source, target, local_time("10:10:30"))
        assert values(target.readings.read(), "line_no") == [2, 3, 4]
    assert values(target.quarantine.read(), "line_no", "outcome") == [
        (6, "malformed"),
        (7, "bad_number"),
    ]
    assert values(target.quarantine.read().filter("line_no = 6"), "payload") == [
        '{"Item":'
    ]
    assert values(target.monitor_state.read(), "id", "gender", "count") == [
        (1, "female", 3),
        (2, "male", 0),
    ]
    assert values(target.monitor_peak.read(), "id", "created_at") == [
        (n, local_time("10:10:30")) for n in range(1, 7)
    ]


def test_incremental_polls_match_single_catch_up_with_late_data_and_line_number_reset(
    spark, source_of, target, tmp_path
):
    # The truncated lines are synthetic.
    batches = {
        "10:05": make_export_lines(
            "line_counts",
            [reading("10:01"), reading("10:12"), '{"Item":', reading("10:03", id=None)],
        ),
        "10:10": make_export_lines(
            "line_counts", [reading("10:04:59"), reading("10:07")], first_line_no=5
        ),
        "10:15": make_export_lines(
            "line_counts", [reading("10:01"), reading("10:13"), '{"It']
        ),
    }
    source = source_of()
    for poll_time, lines in batches.items():
        write_source(source.folder, feed_export=lines)
        live_monitor.run(source, target, local_time(poll_time))
        assert max(values(target.readings.read(), "created_at")) <= local_time(
            poll_time
        )

    single_run_target = Warehouse(spark, str(tmp_path / "at_once"))
    live_monitor.run(source, single_run_target, local_time("10:15"), catch_up=True)
    assert (
        single_run_target.readings.read().count(),
        single_run_target.quarantine.read().count(),
    ) == (7, 2)
    for table_name in ("readings", "quarantine", "monitor_peak"):
        assert_tables_equal(
            getattr(target, table_name).read(),
            getattr(single_run_target, table_name).read(),
        )


def test_poll_reads_only_new_or_due_files(source_of, target, monkeypatch):
    decoded_line_numbers = []
    original_decode = export.decode

    def spy_decode(lines_df, *args):
        decoded_line_numbers.append(values(lines_df, "line_no"))
        return original_decode(lines_df, *args)

    monkeypatch.setattr(export, "decode", spy_decode)
    source = source_of(
        feed_export=make_export_lines(
            "line_counts", [reading("09:00"), reading("2030-01-01 00:00")]
        )
    )
    write_source(
        source.folder,
        feed_export=make_export_lines(
            "line_counts", [reading("10:07")], first_line_no=3
        ),
    )
    for poll_time in ("10:05", "10:10", "10:15"):
        live_monitor.run(source, target, local_time(poll_time))
    assert values(target.readings.read(), "line_no") == [3]
    live_monitor.run(source, target, local_time("10:15"), catch_up=True)
    assert decoded_line_numbers == [[1, 2, 3], [3], [], [1, 2, 3]]
    assert values(target.readings.read(), "line_no") == [1, 2, 3]


def test_decode_requires_single_json_value_and_ignores_non_string_attributes(source_of):
    # The malformed lines are synthetic.
    line = to_payload(reading("10:00", id="a"))
    lines = [
        f" {line}\n",
        line + ',"x":1',
        line + "," + line,
        line + "]",
        line.replace('"a"', '{"a":1}'),
    ]
    decoded_df = export.decode(
        source_of(feed_export=make_export_lines("line_counts", lines)).export(),
        "line_counts",
    )
    outcomes = [row[1:] for row in values(decoded_df, "line_no", "outcome", "id")]
    assert outcomes == [("loaded", "a"), *[("malformed", None)] * 3, ("loaded", None)]


def test_snapshots_contain_only_latest_date(source_of, target):
    source = source_of(
        feed_export=make_export_lines(
            "line_counts", [reading("10:00"), reading("2024-03-05 09:00")]
        )
    )
    live_monitor.run(source, target, CURRENT_TIME, catch_up=True)
    assert values(target.readings.read(), "date") == [MONDAY, TUESDAY]
    assert (
        values(target.monitor_state.read(), "date")
        == values(target.monitor_peak.read(), "date")
        == [TUESDAY] * 2
    )


def test_staging_overwrites_loaded_dates_and_ignores_empty_extract(source_of, target):
    def stage_and_read(*rows):
        ingest.stage_crossings(
            source_of(feed_export=make_export_lines("crossings", list(rows))), target
        )
        return values(target.crossing_items.read(), "date", "activity")

    assert stage_and_read(
        crossing("06:00", "in"), crossing("2024-03-05 07:00", "in")
    ) == [(MONDAY, "in"), (TUESDAY, "in")]
    assert stage_and_read(crossing("23:59:59.999999", "out")) == [
        (MONDAY, "out"),
        (TUESDAY, "in"),
    ]
    assert stage_and_read(crossing("05:59:59.999999", "pass")) == [
        (MONDAY, "out"),
        (TUESDAY, "in"),
    ]


def test_import_continues_from_last_line_number(source_of, tmp_path):
    source = source_of(
        feed_export=make_export_lines(
            "crossings", [crossing("09:00", "in")], first_line_no=40
        )
    )
    lines = [to_payload(reading(time)) for time in ("10:00", "10:01", "10:02")]
    (tmp_path / "a.json.gz").write_bytes(gzip.compress("\n".join(lines[:2]).encode()))
    (tmp_path / "b.json").write_text(lines[2])
    ingest.import_files(source, str(tmp_path), "line_counts")
    assert values(
        source.export().filter("feed = 'line_counts'"), "line_no", "payload"
    ) == list(enumerate(lines, 41))


def test_staging_one_date_prunes_unrelated_import_partitions(
    source_of, target, tmp_path
):
    source = source_of(
        feed_export=make_export_lines("crossings", [crossing("09:00", "in")])
    )
    lines = [
        to_payload(crossing(time, "out"))
        for time in ("2024-03-03 23:59", "23:59", "2024-03-05 00:00")
    ]
    (tmp_path / "lines.json").write_text("\n".join([*lines, "not an item"]))
    for feed in ("crossings", "detections"):
        ingest.import_files(source, str(tmp_path / "lines.json"), feed)
    partition_suffixes = (
        f"={int(local_time('23:00').timestamp()) // 3600}",
        "=__HIVE_DEFAULT_PARTITION__",
    )
    for file in Path(source.path("feed_export")).glob("*/*/*.parquet"):
        if not (
            file.parent.name.endswith(partition_suffixes)
            and file.parent.parent.name == "of_feed=crossings"
        ):
            file.write_text("made unreadable for the test")

    ingest.stage_crossings(source, target, Dates.only(MONDAY))
    assert values(target.crossing_items.read(), "line_no") == [1, 3]
    assert values(target.quarantine.read(), "payload") == ["not an item"]


def test_visit_monitor_resumes_after_last_completed_slice(
    source_of, target, monkeypatch
):
    early_frames = [
        detection(time, camera_type="far", confidence=0.9)
        for time in ("10:01", "10:04")
    ]
    later_frames = [
        detection(time, camera_type="far", gender="Woman", confidence=None)
        for time in ("10:06", "10:08")
    ]
    source = source_of(
        detections=[*early_frames, *later_frames, detection("10:16", camera_type="far")]
    )
    visit_monitor.run(
        source, target, Arrivals(naive_time("10:00"), naive_time("10:07")), CURRENT_TIME
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(ArrivalLog, "finish", stop)
        visit_monitor.run(
            source,
            target,
            Arrivals(local_time("10:05"), local_time("10:10")),
            CURRENT_TIME,
        )
    visit_monitor.run(
        source, target, Arrivals(local_time("10:10"), local_time("10:17")), CURRENT_TIME
    )

    columns = ["time_in", "time_out", "duration_us", "gender", "confidence"]
    assert values(target.visits.read(), *columns) == [
        (naive_time("10:01"), naive_time("10:08"), 120_000_000, "Woman", None)
    ]
    assert values(target.first_visits.read(), *columns) == [
        (naive_time("10:01"), naive_time("10:04"), 180_000_000, "Man", 0.9)
    ]
    assert values(target.far_archive.read(), "id") == [
        frame["id"] for frame in early_frames + later_frames
    ]
    assert values(target.visit_monitor_state.read(), "id", "gender") == [(1, "Woman")]
    assert values(target.visit_monitor_peak.read(), "id", "hour") == [
        (1, "10:00 - 10:05")
    ]

    for _ in range(2):
        visit_history.run(source, target, Dates.only(MONDAY), CURRENT_TIME)
    assert values(target.visit_history_state.read(), "count", "avg_dwell_us") == [
        (1, 120_000_000)
    ]
    assert values(target.visit_history_hours.read(), "hour") == ["10:00 - 11:00"]


def test_backfill_after_scheduled_and_failed_runs_matches_single_run(
    spark, source_of, target, tmp_path, monkeypatch
):
    object_id_by_time = {
        "08:01": 1,
        "08:02": 2,
        "09:30": 1,
        "10:01": 1,
        "10:06": 1,
        "10:11": 3,
    }
    frames = [
        detection(time, object_id, camera_type="far")
        for time, object_id in object_id_by_time.items()
    ]
    source = source_of(
        detections=[*frames, detection("09:00", camera_type="far", created_at=None)]
    )
    visit_monitor.run(
        source, target, Arrivals(local_time("10:00"), local_time("10:05")), CURRENT_TIME
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(ArrivalLog, "finish", stop)
        visit_monitor.run(
            source,
            target,
            Arrivals(local_time("09:00"), local_time("10:00")),
            CURRENT_TIME,
        )
    visit_monitor.run(source, target, ALL_ARRIVALS, CURRENT_TIME)

    single_run_target = Warehouse(spark, str(tmp_path / "at_once"))
    visit_monitor.run(source, single_run_target, ALL_ARRIVALS, CURRENT_TIME)
    assert values(target.first_visits.read(), "time_in") == [
        naive_time("08:01"),
        naive_time("08:02"),
        naive_time("10:11"),
    ]
    assert target.visit_progress.ranges.read().count() == 1
    for table_name in ("visits", "first_visits", "far_archive"):
        assert_tables_equal(
            getattr(target, table_name).read(),
            getattr(single_run_target, table_name).read(),
        )


def test_dated_snapshots_contain_only_their_date_as_of_run_time(source_of, target):
    future_dated = {"time": "2024-03-09 10:00", "arrived": "10:00"}
    late_arriving = {"time": "11:00", "arrived": "2024-03-05 08:00"}
    readings = [
        reading("10:00", male_in=1),
        reading(**future_dated, male_in=9),
        reading(**late_arriving, male_in=2),
    ]
    frames = [
        detection("10:01", camera_type="far"),
        detection(**future_dated, object_id=2, camera_type="far"),
    ]
    source = source_of(
        line_counts=readings,
        detections=[
            *frames,
            detection(**late_arriving, object_id=3, camera_type="far"),
        ],
    )

    def run_and_get_male_counts(run_time, snapshot_date=None):
        dated_snapshots.run(source, target, run_time, snapshot_date)
        states_df = dated_snapshots.read_snapshots(target).filter(
            "report LIKE '%state' AND gender IN ('male', 'Man')"
        )
        return values(states_df, "report", "date", "count")

    assert run_and_get_male_counts(naive_time("10:02")) == [
        ("state", MONDAY, 1),
        ("visit_state", MONDAY, 1),
    ]
    assert run_and_get_male_counts(CURRENT_TIME, MONDAY) == [
        ("state", MONDAY, 2),
        ("visit_state", MONDAY, 2),
    ]
    assert (
        run_and_get_male_counts(CURRENT_TIME) == []
        and dated_snapshots.read_snapshots(target).isEmpty()
    )


def test_upsert_replaces_entire_row_and_ignores_stale_versions(source_of, target):
    def upsert_and_get_emotions(*batch):
        revisions.upsert_detections(
            source_of(detections=list(batch)).detections(), target
        )
        return values(target.latest_detections.read(), "id", "emotion")

    original = detection("10:00", id="a", updated_at=local_time("10:00"))
    revised = original | {
        "created_at": local_time("2024-03-05 09:00"),
        "updated_at": local_time("2024-03-05 09:00"),
        "emotion": None,
    }
    tied_versions = [
        detection("10:00", id="b", emotion=emotion)
        for emotion in ("sad", "angry", None)
    ]
    assert upsert_and_get_emotions(original, original, *tied_versions) == [
        ("a", "happy"),
        ("b", "sad"),
    ]
    assert upsert_and_get_emotions(revised) == [("a", None), ("b", "sad")]
    stored_files = set(target.latest_detections.read().inputFiles())
    assert (
        upsert_and_get_emotions(original, revised)
        == upsert_and_get_emotions(original)
        == [("a", None), ("b", "sad")]
    )
    assert set(target.latest_detections.read().inputFiles()) == stored_files


def test_stay_export_writes_header_and_empty_fields_and_overwrites_previous_export(
    source_of, tmp_path
):
    exports.export_stays(source_of(crossings=[crossing("08:00", "in")]), str(tmp_path))
    exports.export_stays(
        source_of(crossings=[crossing("09:05:07.000250", "in", " male")]), str(tmp_path)
    )
    (file,) = Path(tmp_path, "stays").glob("*.csv")
    header = "client_id,gender,activity_time_in,activity_time_out"
    assert file.read_text().splitlines() == [
        header,
        "1, male,2024-03-04 09:05:07.000250+07:00,",
    ]


def test_stay_export_round_trips_arbitrary_gender_strings(source_of, tmp_path):
    # Synthetic values that CSV readers and writers commonly alter.
    genders = [
        "",
        " ",
        '""',
        '"',
        "\r",
        "\n",
        "a\r",
        "\t",
        "\x00",
        "a\x00b",
        "\ufeff",
        "\\",
        '\\"',
        "null",
        None,
    ]
    genders.append("x" * 50_000)
    source = source_of(
        crossings=[
            crossing(f"10:{minute:02}", "in", gender)
            for minute, gender in enumerate(genders)
        ]
    )
    exports.export_stays(source, str(tmp_path))
    rows = values(
        exports.read_stays(source.spark, str(tmp_path)), "activity_time_in", "gender"
    )
    assert [gender for _, gender in rows] == genders
