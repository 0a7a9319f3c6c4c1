"""Tests that the CLI passes the correct dates and clock times to jobs and returns the correct exit codes."""

import pytest

from doortally.cli import COMMANDS, DAILY_JOB_OPTIONS, main
from doortally.jobs.warehouse import Warehouse
from doortally.plans.trial import create_scratch_database
from tests.rows import (
    local_time,
    crossing,
    detection,
    make_export_lines,
    reading,
    values,
)


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert "monitor_peak                The gender split" in capsys.readouterr().out


def test_daily_job_defaults_to_local_date_of_clock(spark, source_of, tmp_path, capsys):
    source = source_of(line_counts=[reading("01:00")]).folder
    target = str(tmp_path)
    assert (
        main(
            [
                "daily-history",
                "--source",
                source,
                "--target",
                target,
                "--clock",
                "2024-03-04 02:00",
            ]
        )
        == 0
    )
    assert (
        values(Warehouse(spark, target).history_state.read(), "created_at")
        == [local_time("02:00")] * 2
    )

    assert main(["check", "--target", target, "--date", "2024-03-04"]) == 0
    assert (
        main(
            [
                "check",
                "--target",
                target,
                "--date",
                "2024-03-04",
                "--last-date",
                "2024-03-05",
            ]
        )
        == 1
    )
    assert capsys.readouterr().out == "history_state has no rows for 2024-03-05\n"


def test_daily_job_reads_directly_from_export(spark, source_of, tmp_path):
    readings = [
        reading("12:00", visitor_in=1, female_in=1),
        reading("13:00", visitor_in=2, male_in=None),
    ]
    lines = make_export_lines("line_counts", readings)
    lines += make_export_lines(
        "crossings",
        [crossing("10:00", "in"), crossing("10:01", "out")],
        first_line_no=3,
    )
    source = source_of(feed_export=lines).folder
    main(
        [
            "daily-history",
            "--source",
            source,
            "--from-export",
            "--target",
            str(tmp_path),
            "--date",
            "2024-03-04",
        ]
    )
    history_df = Warehouse(spark, str(tmp_path)).history_state.read()
    assert values(history_df, "gender", "count", "avg_dwell_us") == [
        ("female", 1, 60_000_000),
        ("male", 0, None),
    ]
    assert values(
        Warehouse(spark, str(tmp_path)).quarantine.read(), "line_no", "outcome"
    ) == [(2, "bad_number")]


def test_future_dated_reading_does_not_change_scheduled_snapshot_date(
    spark, source_of, tmp_path
):
    readings = [
        reading("10:01", male_in=1),
        reading("2024-03-09 10:00", arrived="10:02", male_in=9),
    ]
    source = source_of(feed_export=make_export_lines("line_counts", readings)).folder
    main(
        [
            "live-monitor",
            "--source",
            source,
            "--target",
            str(tmp_path),
            "--clock",
            "2024-03-04 10:05",
        ]
    )
    assert values(Warehouse(spark, str(tmp_path)).monitor_state.read(), "count") == [
        0,
        1,
    ]


def test_query_saves_result_without_overwriting_existing_files(
    spark, source_of, tmp_path
):
    args = [
        "query",
        "max_counter",
        "--source",
        source_of(line_counts=[reading("10:00", visitor_in=4)]).folder,
    ]
    assert main([*args, "--save", str(tmp_path / "result")]) == 0
    assert values(spark.read.parquet(str(tmp_path / "result")), "visitors") == [4]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main([*args, "--save", str(tmp_path)])


def test_publish_replaces_previous_live_snapshot_in_database(
    spark, source_of, tmp_path
):
    source = source_of(
        feed_export=make_export_lines(
            "line_counts", [reading("10:01", male_in=1), reading("10:06", male_in=2)]
        )
    )
    connection = create_scratch_database(spark)
    for clock in ("2024-03-04 10:05", "2024-03-04 10:10"):
        main(
            [
                "live-monitor",
                "--source",
                source.folder,
                "--target",
                str(tmp_path),
                "--clock",
                clock,
            ]
        )
        main(
            [
                "publish",
                "monitor_state",
                "--target",
                str(tmp_path),
                "--url",
                connection.url,
            ]
        )
    published_df = connection.reader(spark).load(dbtable="monitor_state")
    assert values(published_df, "id", "count", "created_at") == [
        (1, 0, local_time("10:10")),
        (2, 2, local_time("10:10")),
    ]


@pytest.mark.parametrize(
    "command",
    [
        *(
            name
            for name, (_, options) in COMMANDS.items()
            if options == DAILY_JOB_OPTIONS and name != "daily-history"
        ),
        *(
            "visit-monitor",
            "late-rerun",
            "validate-export",
            "export-stays",
            "export-pairs",
            "stream monitor_state",
        ),
        *("snapshots", "merge-revisions"),
    ],
)
def test_remaining_jobs_succeed_and_write_output(source_of, tmp_path, command):
    feeds = {"line_counts": [reading("10:01")], "crossings": [crossing("10:01", "in")]}
    source = source_of(
        **feeds,
        detections=[detection("10:01")],
        feed_export=make_export_lines("crossings", [None]),
    )
    option_values = {
        "--source": source.folder,
        "--target": tmp_path,
        "--output": tmp_path,
        "--clock": "2024-03-04 10:05",
    }
    _, options = COMMANDS[command.split()[0]]
    assert (
        main(
            [
                *command.split(),
                *(
                    f"{option}={option_values[option]}"
                    for option in options
                    if option in option_values
                ),
            ]
        )
        == 0
    )
    assert any(tmp_path.iterdir())
