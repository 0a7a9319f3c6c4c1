"""Daily track-based job that aggregates stored visits into visit counts, average dwell time and hourly visits."""

from datetime import datetime

from doortally.functions.clock import DEFAULT_TZ
from doortally.jobs.warehouse import Warehouse, publish_history
from doortally.periods import Dates
from doortally.reports.visits import visit_state, visits_by_load_hour
from doortally.sources.feeds import Source
from doortally.workspace import run_concurrently


def run(
    source: Source,
    target: Warehouse,
    dates: Dates,
    load_time: datetime,
    tz: str = DEFAULT_TZ,
) -> None:
    """Overwrite the ``dates`` partitions of ``visit_history_state`` and ``visit_history_hours``."""
    visits = target.visits.read(dates)
    masters = source.masters()
    run_concurrently(
        target.spark,
        lambda: publish_history(
            target.visit_history_state, visit_state(visits), masters, dates, load_time
        ),
        lambda: publish_history(
            target.visit_history_hours,
            visits_by_load_hour(visits, tz),
            masters,
            dates,
            load_time,
        ),
    )
