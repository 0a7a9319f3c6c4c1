"""Null-handling predicates."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, lit


def all_not_null(*columns: str) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return reduce(and_, map(isnotnull, columns))


def is_one_of(column: str, values: list[str]) -> Column:
    """Null-safe ``isin``: return false for null, so the result can be negated and counted."""
    return coalesce(col(column).isin(values), lit(False))
