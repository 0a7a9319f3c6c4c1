"""Exact integer arithmetic and numeric string parsing."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    from_json,
    lit,
    pmod,
    regexp_extract,
    when,
)
from pyspark.sql.types import DataType

# ASCII digits with an optional minus sign and an optional decimal fraction; group 1 is the integer part.
_NUMBER_PATTERN = r"\A(-?[0-9]+)(?:\.[0-9]+)?\z"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal. Parsing one JSON string is much faster than ``lit``, which calls the JVM per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def floor_to_multiple(value: Column, step: Column | int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return value - pmod(value, lit(step))


def exact_sum(value: Column | str) -> Column:
    """Aggregate: sum 64-bit integers as decimals to avoid overflow."""
    return F.sum(as_column(value).cast("decimal(28,0)"))


def sum_by_category(
    category: Column, categories: Iterable[int], value: Column
) -> Column:
    """Aggregate: sum ``value`` into an array with one element per category (0 if absent). Use with few categories."""
    return array(
        [
            F.sum(when(category == category_id, value).otherwise(0))
            for category_id in categories
        ]
    )


def rounded_ratio(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded half up, or null if the count is 0. The total must be non-negative."""
    return when(count > 0, integer_divide(2 * total + count, 2 * count))


def rounded_mean(value: Column | str) -> Column:
    """Aggregate: compute the exact mean of non-negative integers, rounded half up."""
    return rounded_ratio(exact_sum(value), F.count(value))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def parse_integer(text: Column, data_type: DataType) -> Column:
    """Parse the integer part of a numeric string. Return null if it is malformed or overflows ``data_type``."""
    return regexp_extract(text, _NUMBER_PATTERN, 1).try_cast(data_type)


def parse_double(text: Column) -> Column:
    """Parse a numeric string as a double. Return null if it is malformed or out of range."""
    return finite_or_null(regexp_extract(text, _NUMBER_PATTERN, 0).try_cast("double"))
