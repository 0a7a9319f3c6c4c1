"""Times as cameras write them: ``2024-03-04 09:05:07.25+07:00``, ``...T09:05:07Z``, ``... +0700``.

Anything outside this grammar, or not a real date, reads as null. Spark's own cast accepts far more
(a bare year, a zone name, padding), so it is applied only to text that has passed the pattern.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    replace,
    substring,
    timestamp_micros,
    when,
    zeroifnull,
)

from doortally.functions.clock import HOUR, MINUTE, wall_micros
from doortally.functions.numbers import as_column, integer_divide

_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_OFFSET_PATTERN = r"Z|[+-](?:(?:0\d|1[0-7]):?[0-5]\d|18:?00)"

# Group 1 captures the wall time, without the offset.
TIMESTAMP_PATTERN = (
    rf"\A({_DATE_PATTERN}[ T]{_TIME_PATTERN})(?: ?(?:{_OFFSET_PATTERN}))?\z"
)


def parse_wall_time(text: Column | str) -> Column:
    """Parse a timestamp string as a wall time. Any UTC offset is discarded, not applied."""
    return regexp_extract(text, TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def parse_instant(text: Column | str) -> Column:
    """Parse a timestamp string as an instant. Strings without an offset are treated as UTC."""
    return timestamp_micros(
        wall_micros(parse_wall_time(text)) - zeroifnull(parse_offset_micros(text))
    )


def parse_offset_micros(text: Column | str) -> Column:
    """Parse the trailing UTC offset in microseconds, or return null if absent. Assumes a valid timestamp string."""
    # With colons removed, "+07:00" and "+0700" both end in "+0700", which casts to the integer 700.
    suffix = substring(replace(substring(text, -6, 6), lit(":")), -5, 5)
    hhmm = when(substring(suffix, 1, 1).isin("+", "-"), suffix.try_cast("bigint"))
    return when(as_column(text).endswith("Z"), 0).otherwise(
        integer_divide(hhmm, 100) * HOUR + hhmm % 100 * MINUTE
    )
