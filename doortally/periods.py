"""Date and time ranges for a run, expressed as filters with literal bounds to allow predicate pushdown."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    date_from_unix_date,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from doortally.functions.clock import (
    local_micros_to_instant,
    instant_at_local_hour,
    local_date,
    local_hour,
)
from doortally.functions.numbers import array_literal, as_column

# Business hours run from this local hour until midnight.
OPENING_HOUR = 6

POLL_INTERVAL = timedelta(minutes=5)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROSECOND = timedelta(microseconds=1)


def _time_since_epoch(dt: datetime) -> timedelta:
    if dt.utcoffset() is None:
        raise ValueError(f"{dt} has no UTC offset, so it names no instant.")
    return dt - EPOCH


def instant_literal(dt: datetime) -> Column:
    return timestamp_micros(lit(_time_since_epoch(dt) // MICROSECOND))


def get_max_timestamp(df: DataFrame, timestamp_col: Column | str) -> datetime | None:
    """Return the maximum of a timestamp column, capped at ``datetime.max``, or None if it has no values."""
    (micros,) = df.agg(unix_micros(F.max(timestamp_col))).first()
    if micros is None:
        return None
    return EPOCH + min(
        micros * MICROSECOND,
        _time_since_epoch(datetime.max.replace(tzinfo=timezone.utc)),
    )


def start_of_last_week(df: DataFrame) -> Column:
    """Return, as a literal, the first date of the seven-day period ending on the latest ``date`` in ``df``."""
    (max_epoch_day,) = df.agg(unix_date(F.max("date"))).first()
    return date_from_unix_date(lit((max_epoch_day or 0) - 6))


def localize_datetime(spark: SparkSession, dt: datetime, tz: str) -> datetime:
    """Make ``dt`` timezone-aware. A naive value is interpreted as local time in ``tz``, as resolved by Spark."""
    if dt.utcoffset() is not None:
        return dt
    wall_micros = _time_since_epoch(dt.replace(tzinfo=timezone.utc)) // MICROSECOND
    return get_max_timestamp(
        spark.range(1), local_micros_to_instant(lit(wall_micros), tz)
    )


def to_local_date(spark: SparkSession, dt: datetime, tz: str) -> date:
    """Return the local date in ``tz`` of a timezone-aware datetime."""
    return spark.range(1).select(local_date(instant_literal(dt), tz)).first()[0]


def floor_to_interval(dt: datetime, interval: timedelta = POLL_INTERVAL) -> datetime:
    """Round ``dt`` down to a multiple of ``interval`` since the epoch."""
    return EPOCH + _time_since_epoch(dt) // interval * interval


def in_business_hours(timestamp_col: Column | str, tz: str) -> Column:
    return local_hour(timestamp_col, tz) >= OPENING_HOUR


@dataclass(frozen=True)
class Dates:
    """An inclusive range of local dates from ``first`` to ``last``. An omitted end is unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"The first date, {self.first}, is after the last, {self.last}."
            )

    @classmethod
    def only(cls, day: date) -> "Dates":
        return cls(day, day)

    def __contains__(self, day: str | None) -> bool:
        """Return whether an ISO date string is in the range. None matches only ``ALL_DATES``."""
        if day is None:
            return self == ALL_DATES
        return (not self.first or day >= str(self.first)) and (
            not self.last or day <= str(self.last)
        )

    def as_arrivals(self, spark: SparkSession, tz: str) -> "Arrivals":
        """Convert the date range to the equivalent range of arrival timestamps."""
        boundary_dates = [self.first, self.last and self.last + timedelta(days=1)]
        return Arrivals(
            *(
                day
                and localize_datetime(spark, datetime.combine(day, time()), tz)
                - MICROSECOND
                for day in boundary_dates
            )
        )

    def cover_instant(self, column: str, tz: str) -> Column:
        return self._cover(column, lambda day: instant_at_local_hour(lit(day), 0, tz))

    def cover_time_text(self, column: str) -> Column:
        """Return a range predicate for timestamp strings. They start with an ISO date, so they compare without parsing."""
        return self._cover(column, lambda day: lit(day.isoformat()))

    def _cover(self, column: str, start_of_day: Callable[[date], Column]) -> Column:
        predicate = col(column).isNotNull()
        if self.first:
            predicate &= col(column) >= start_of_day(self.first)
        if self.last:
            predicate &= col(column) < start_of_day(self.last + timedelta(days=1))
        return predicate


@dataclass(frozen=True)
class Arrivals:
    """The half-open arrival time range ``(after, through]``, so that adjacent windows have no overlaps or gaps."""

    after: datetime | None = None
    through: datetime | None = None

    @classmethod
    def poll_at(cls, poll_time: datetime) -> "Arrivals":
        """Return the five-minute window ending at ``poll_time``, truncated to the minute."""
        end = floor_to_interval(poll_time, timedelta(minutes=1))
        return cls(end - POLL_INTERVAL, end)

    def cover(self, column: str = "created_at") -> Column:
        predicate = col(column).isNotNull()
        if self.after:
            predicate &= col(column) > instant_literal(self.after)
        if self.through:
            predicate &= col(column) <= instant_literal(self.through)
        return predicate


ALL_DATES = Dates()
ALL_ARRIVALS = Arrivals()


def filter_to_business_hours(feed_df: DataFrame, dates: Dates, tz: str) -> DataFrame:
    """Keep the rows that arrived during business hours on ``dates``, and add their local ``date``."""
    filtered_df = feed_df.filter(
        dates.cover_instant("created_at", tz) & in_business_hours("created_at", tz)
    )
    return filtered_df.withColumn("date", local_date("created_at", tz))


def is_on_dates(
    timestamp_col: Column | str, iso_dates: Collection[str], tz: str
) -> Column:
    """Return a predicate that is true when the timestamp's local date is in ``iso_dates``."""
    timestamp_col = as_column(timestamp_col)
    date_array = array_literal(iso_dates, "string").cast("array<date>")
    start = instant_at_local_hour(array_min(date_array), 0, tz)
    end = instant_at_local_hour(array_max(date_array), 24, tz)
    return (
        (timestamp_col >= start)
        & (timestamp_col < end)
        & array_contains(date_array, local_date(timestamp_col, tz))
    )
