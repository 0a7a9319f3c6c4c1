"""Command-line interface: ``python -m doortally <command> --help``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import cached_property, partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from doortally.functions.clock import DEFAULT_TZ
from doortally.jobs import (
    daily_demographics,
    daily_history,
    dated_snapshots,
    exports,
    history_check,
    ingest,
    live_monitor,
    publishing,
    revisions,
    upkeep,
    visit_history,
    visit_monitor,
)
from doortally.jobs.warehouse import HISTORY_TABLES, SNAPSHOT_TABLES, Warehouse
from doortally.periods import (
    POLL_INTERVAL,
    Arrivals,
    Dates,
    to_local_date,
    localize_datetime,
)
from doortally.plans.catalog import QUERIES
from doortally.schemas import FEED_SCHEMAS
from doortally.session import build_session
from doortally.sources.database import Connection
from doortally.sources.feeds import ExportSource, Source
from doortally.streaming.catalog import STREAMS

OPTIONS = {
    "--source": {
        "required": True,
        "help": "folder with the feed tables and master lists",
    },
    "--from-export": {
        "action": "store_true",
        "help": "decode the feeds from the source's item export",
    },
    "--target": {
        "required": True,
        "help": "folder in which the stored tables are kept",
    },
    "--output": {"required": True, "help": "folder under which the export is written"},
    "--save": {
        "help": "a new folder for the whole result as Parquet; without it the first rows are shown"
    },
    "--tz": {
        "default": DEFAULT_TZ,
        "help": "time zone of the sites (default: %(default)s)",
    },
    "--clock": {
        "type": datetime.fromisoformat,
        "help": "time of the run, local without an offset (default: now)",
    },
    "--date": {
        "type": date.fromisoformat,
        "help": "local date to process (default: the clock's)",
    },
    "--last-date": {
        "type": date.fromisoformat,
        "help": "process all dates from --date through this one",
    },
    "--after": {
        "type": datetime.fromisoformat,
        "help": "take arrivals after this time",
    },
    "--catch-up": {
        "action": "store_true",
        "help": "take everything that has arrived so far",
    },
    "--table": {"choices": HISTORY_TABLES, "default": HISTORY_TABLES[0]},
    "--files": {"required": True, "help": "JSON-lines files, plain or compressed"},
    "--feed": {"required": True, "choices": list(FEED_SCHEMAS)},
    "--url": {"required": True, "help": "JDBC URL of the database"},
    "--login": {
        "type": Path,
        "help": "JSON file with the user, the password and any other JDBC options",
    },
    "--interval": {
        "help": 'keep running with a batch every, say, "5 minutes"; without it, stop when caught up'
    },
    "query": {
        "choices": list(QUERIES),
        "metavar": "QUERY",
        "help": 'one of the names that "list" shows',
    },
    "report": {"choices": [*SNAPSHOT_TABLES, *HISTORY_TABLES]},
    "stream": {"choices": list(STREAMS)},
}

JOB_OPTIONS = ("--source", "--from-export", "--target", "--tz", "--clock")
DAILY_JOB_OPTIONS = (*JOB_OPTIONS, "--date", "--last-date")
PUBLISH_OPTIONS = ("--url", "--login", "--tz", "--clock", "--date", "--last-date")


class RunContext:
    """Parsed CLI options and the job arguments derived from them."""

    def __init__(self, options: argparse.Namespace):
        self.options = options
        self.tz = getattr(options, "tz", DEFAULT_TZ)

    @cached_property
    def spark(self) -> SparkSession:
        return build_session()

    @property
    def source(self) -> Source:
        if not getattr(self.options, "from_export", False):
            return Source(self.spark, self.options.source)
        return ExportSource(
            self.spark,
            self.options.source,
            quarantine=partial(ingest.quarantine, target=self.target),
        )

    @property
    def target(self) -> Warehouse:
        return Warehouse(self.spark, self.options.target)

    @cached_property
    def clock(self) -> datetime:
        return localize_datetime(
            self.spark, self.options.clock or datetime.now(timezone.utc), self.tz
        )

    @property
    def after(self) -> datetime | None:
        return self.options.after and localize_datetime(
            self.spark, self.options.after, self.tz
        )

    @cached_property
    def day(self) -> date:
        return self.options.date or to_local_date(self.spark, self.clock, self.tz)

    @property
    def dates(self) -> Dates:
        return Dates(self.day, self.options.last_date or self.day)

    @property
    def connection(self) -> Connection:
        return Connection(
            self.options.url,
            json.loads(self.options.login.read_text()) if self.options.login else {},
        )

    def deliver(self, df: DataFrame) -> None:
        if self.options.save:
            df.write.parquet(self.options.save)
        else:
            df.show(truncate=40)


# A command handler may return an exit code.
CommandHandler = Callable[[RunContext], int | None]

COMMANDS: dict[str, tuple[CommandHandler, Sequence[str]]] = {}


def command(name: str, *options: str) -> Callable[[CommandHandler], CommandHandler]:
    """Register a function as a CLI subcommand, using its docstring as the help text."""

    def register(handler: CommandHandler) -> CommandHandler:
        COMMANDS[name] = (handler, options)
        return handler

    return register


@command("list")
def _list(_: RunContext) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


@command("query", "query", "--source", "--save")
def _query(run: RunContext) -> None:
    """Run a built-in query."""
    run.deliver(QUERIES[run.options.query](run.spark, run.options.source))


@command("live-monitor", *JOB_OPTIONS, "--catch-up", "--date")
def _live_monitor(run: RunContext) -> None:
    """Load the last five minutes of readings and rebuild the live snapshots."""
    live_monitor.run(
        run.source, run.target, run.clock, run.tz, run.options.catch_up, run.day
    )


@command("snapshots", *JOB_OPTIONS, "--date")
def _snapshots(run: RunContext) -> None:
    """Rebuild all four live snapshots for a date, as of the run time."""
    dated_snapshots.run(run.source, run.target, run.clock, run.day, run.tz)


@command("daily-history", *DAILY_JOB_OPTIONS)
def _daily_history(run: RunContext) -> None:
    """Write visitor counts, mean dwell time and hourly peaks."""
    daily_history.run(run.source, run.target, run.dates, run.clock, run.tz)


@command("daily-demographics", *DAILY_JOB_OPTIONS)
def _daily_demographics(run: RunContext) -> None:
    """Write counts and mean stay duration by gender, age and emotion."""
    daily_demographics.run(run.source, run.target, run.dates, run.clock, run.tz)


@command("check", "--target", "--table", "--tz", "--clock", "--date", "--last-date")
def _check(run: RunContext) -> int:
    """Exit with status 1 if a history table has no rows for a requested date."""
    missing_dates = history_check.find_missing_dates(
        getattr(run.target, run.options.table), run.dates
    )
    for day in missing_dates:
        print(f"{run.options.table} has no rows for {day}")
    return 1 if missing_dates else 0


@command("late-rerun", *JOB_OPTIONS, "--after", "--save")
def _late_rerun(run: RunContext) -> None:
    """Recompute hourly peaks for dates with late-arriving readings and report the changes."""
    run.deliver(
        daily_history.rerun_late_dates(
            run.source, run.target, run.clock, Arrivals(run.after), run.tz
        )
    )


@command("visit-monitor", *JOB_OPTIONS, "--after", "--catch-up", "--date")
def _visit_monitor(run: RunContext) -> None:
    """Update the stored visits and snapshots from the latest slices of far-camera detections."""
    after = None if run.options.catch_up else run.after or run.clock - POLL_INTERVAL
    visit_monitor.run(
        run.source, run.target, Arrivals(after, run.clock), run.clock, run.tz, run.day
    )


@command("visit-history", *DAILY_JOB_OPTIONS)
def _visit_history(run: RunContext) -> None:
    """Write daily and hourly counts from the stored visits."""
    visit_history.run(run.source, run.target, run.dates, run.clock, run.tz)


@command("import-files", "--source", "--files", "--feed")
def _import_files(run: RunContext) -> None:
    """Append exported JSON Lines files to the source's export table."""
    ingest.import_files(run.source, run.options.files, run.options.feed)


@command("validate-export", "--source", "--target", "--tz", "--save")
def _validate_export(run: RunContext) -> None:
    """Quarantine invalid export lines and count lines by outcome."""
    run.deliver(ingest.validate_export(run.source, run.target, run.tz))


@command("stage-crossings", *DAILY_JOB_OPTIONS)
def _stage_crossings(run: RunContext) -> None:
    """Stage the export's crossings."""
    ingest.stage_crossings(run.source, run.target, run.dates, run.tz)


@command("stage-detections", *DAILY_JOB_OPTIONS)
def _stage_detections(run: RunContext) -> None:
    """Stage the export's near-camera detections."""
    ingest.stage_detections(run.source, run.target, run.dates, run.tz)


@command("compact-readings", *DAILY_JOB_OPTIONS)
def _compact_readings(run: RunContext) -> None:
    """Compact the readings table, removing duplicates from repeated loads."""
    upkeep.compact_readings(run.source, run.target, run.dates, run.tz)


@command("set-aside-rejects", *DAILY_JOB_OPTIONS)
def _quarantine_detections(run: RunContext) -> None:
    """Quarantine detections that cannot be assigned to a track, with the rejection reason."""
    upkeep.quarantine_detections(run.source, run.target, run.dates, run.tz)


@command("sketch-tracks", *DAILY_JOB_OPTIONS)
def _sketch_tracks(run: RunContext) -> None:
    """Store daily sketches for distinct visitor counts."""
    upkeep.sketch_tracks(run.source, run.target, run.dates)


@command("merge-revisions", *JOB_OPTIONS, "--after")
def _merge_revisions(run: RunContext) -> None:
    """Upsert the latest version of each detection. With --after, merge only rows created or updated since then."""
    detections = run.source.detections()
    since = Arrivals(run.after)
    if run.after:
        detections = detections.filter(
            since.cover("created_at") | since.cover("updated_at")
        )
    revisions.upsert_detections(detections, run.target, run.tz)


@command("export-stays", "--source", "--output", "--tz")
def _export_stays(run: RunContext) -> None:
    """Write last-in first-out stays as CSV."""
    exports.export_stays(run.source, run.options.output, run.tz)


@command("export-pairs", "--source", "--output", "--tz")
def _export_pairs(run: RunContext) -> None:
    """Write first-in first-out pairs as ordered CSV."""
    exports.export_pairs(run.source, run.options.output, run.tz)


@command("publish", "report", "--target", *PUBLISH_OPTIONS)
def _publish(run: RunContext) -> None:
    """Publish a snapshot, or a date range of a history table, to the database table of the same name."""
    if run.options.report in SNAPSHOT_TABLES:
        publishing.publish_snapshot(run.target, run.connection, run.options.report)
    else:
        publishing.publish_histories(
            run.target, run.connection, run.dates, run.clock, (run.options.report,)
        )


@command("publish-history", "--target", *PUBLISH_OPTIONS)
def _publish_history(run: RunContext) -> None:
    """Publish a date range of the visitor, hourly peak and demographic history tables to the database."""
    publishing.publish_histories(run.target, run.connection, run.dates, run.clock)


@command("publish-details", "--source", *PUBLISH_OPTIONS)
def _publish_details(run: RunContext) -> None:
    """Publish the tracks, visits and pairs underlying the reports to the database."""
    publishing.publish_details(run.source, run.connection, run.dates, run.clock, run.tz)


@command("stream", "stream", "--source", "--target", "--tz", "--interval")
def _stream(run: RunContext) -> None:
    """Start or resume a stream."""
    stream = STREAMS[run.options.stream](run.source, run.options.target, run.tz)
    stream.start(run.options.interval).awaitTermination()


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="doortally", description="Footfall analytics for camera feeds."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, option_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in option_names:
            subparser.add_argument(option, **OPTIONS[option])
        subparser.set_defaults(action=handler)

    options = parser.parse_args(argv)
    return options.action(RunContext(options)) or 0
