"""Time formatting for reports and exports. ``micros`` is always a wall time in microseconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, lpad, pmod, substring, unix_micros, when

from doortally.functions.clock import (
    FIVE_MINUTES,
    HOUR,
    MINUTE,
    SECOND,
    date_of,
    hour_of,
    local_micros,
)
from doortally.functions.numbers import floor_to_multiple, integer_divide


def _zero_pad(number: Column, digits: int = 2) -> Column:
    return lpad(number.cast("string"), digits, "0")


def _format_hh_mm(micros: Column) -> Column:
    minute = integer_divide(pmod(micros, lit(HOUR)), MINUTE)
    return concat(_zero_pad(hour_of(micros)), lit(":"), _zero_pad(minute))


def _bucket_label(micros: Column, length: int) -> Column:
    start = floor_to_multiple(micros, length)
    return concat(_format_hh_mm(start), lit(" - "), _format_hh_mm(start + length))


def five_minute_label(micros: Column) -> Column:
    """Format a five-minute bucket as ``08:05 - 08:10``. The last bucket of a day is ``23:55 - 00:00``."""
    return _bucket_label(micros, FIVE_MINUTES)


def hour_label(micros: Column) -> Column:
    """Format an hourly bucket as ``08:00 - 09:00``, as used in the visit history."""
    return _bucket_label(micros, HOUR)


def peak_hour_label(bucket_label: Column | str) -> Column:
    """Convert ``08:05 - 08:10`` to the peak history's hour label ``08:00 - 9:00``. The end hour is not zero-padded."""
    start = substring(bucket_label, 1, 2)
    end = (start.cast("int") + 1) % 24
    return concat(start, lit(":00 - "), end.cast("string"), lit(":00"))


def format_utc_offset(offset: Column) -> Column:
    """Format a UTC offset in microseconds as ``+07:00``."""
    return concat(when(offset < 0, "-").otherwise("+"), _format_hh_mm(F.abs(offset)))


def format_local_timestamp(instant: Column | str, tz: str) -> Column:
    """An instant as local text that loses nothing: ``2024-03-04 09:05:07.000250+07:00``."""
    micros = local_micros(instant, tz)
    return concat(
        date_of(micros).cast("string"),
        lit(" "),
        _format_hh_mm(micros),
        lit(":"),
        _zero_pad(integer_divide(pmod(micros, lit(MINUTE)), SECOND)),
        lit("."),
        _zero_pad(pmod(micros, lit(SECOND)), 6),
        format_utc_offset(micros - unix_micros(instant)),
    )
