"""Time arithmetic that is independent of the session time zone.

An *instant* is a ``timestamp``. A *wall time* is a ``timestamp_ntz``: the local wall-clock time at a site.
Casts between the two, ``date_format`` and ``timestampdiff`` all use the session time zone and shift
values that fall into its daylight-saving gaps, so these functions operate on epoch microseconds instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    weekday,
)

from doortally.functions.numbers import as_column, floor_to_multiple, integer_divide

# Default site time zone. Every ``tz`` argument also accepts a region ID, such as "Europe/Oslo".
DEFAULT_TZ = "+07:00"

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
FIVE_MINUTES = 5 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH_NTZ_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def wall_micros(timestamp_ntz: Column | str) -> Column:
    """Convert a wall time to microseconds since 1970-01-01 00:00 local time."""
    return integer_divide(
        as_column(timestamp_ntz) - expr(_EPOCH_NTZ_SQL),
        expr("INTERVAL '0.000001' SECOND"),
    )


def wall_time(micros: Column | str) -> Column:
    """Convert microseconds to a wall time. The inverse of :func:`wall_micros`."""
    return timestamp_add("MICROSECOND", as_column(micros), expr(_EPOCH_NTZ_SQL))


def local_micros(instant: Column | str, tz: str) -> Column:
    """Convert an instant to its wall time in ``tz``, in microseconds as in :func:`wall_micros`."""
    return unix_micros(from_utc_timestamp(instant, tz))


def local_time(instant: Column | str, tz: str) -> Column:
    return wall_time(local_micros(instant, tz))


def local_date(instant: Column | str, tz: str) -> Column:
    return date_of(local_micros(instant, tz))


def local_hour(instant: Column | str, tz: str) -> Column:
    return hour_of(local_micros(instant, tz))


def date_of(micros: Column) -> Column:
    """Extract the calendar date from a wall time in microseconds."""
    return date_from_unix_date(integer_divide(floor_to_multiple(micros, DAY), DAY))


def hour_of(micros: Column) -> Column:
    """Extract the hour of day (0 to 23) from a wall time in microseconds."""
    return integer_divide(pmod(micros, lit(DAY)), HOUR).cast("int")


def local_micros_to_instant(micros: Column, tz: str) -> Column:
    """Convert a wall time in ``tz``, given in microseconds, to an instant."""
    return to_utc_timestamp(timestamp_micros(micros), tz)


def instant_at_local_hour(date: Column | str, hour: int, tz: str) -> Column:
    """Return the instant at ``hour`` on a local date. Hour 24 is the following midnight."""
    return local_micros_to_instant(unix_date(date).cast("long") * DAY + hour * HOUR, tz)


def bucket_start(instant: Column | str, length: Column | int = FIVE_MINUTES) -> Column:
    """Return the start of the bucket ``[start, start + length)`` that contains an instant."""
    return timestamp_micros(floor_to_multiple(unix_micros(instant), length))


def slice_end(instant: Column | str) -> Column:
    """Round an instant up to the end ``T`` of its five-minute arrival slice ``(T - 5 minutes, T]``."""
    return timestamp_micros(
        floor_to_multiple(unix_micros(instant) - 1, FIVE_MINUTES) + FIVE_MINUTES
    )


def add_micros(instant: Column | str, micros: Column | int) -> Column:
    return timestamp_micros(unix_micros(instant) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))
