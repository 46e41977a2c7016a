"""Numeric, boolean and datetime expressions shared across operators."""

import functools
import operator
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_dt_interval, unix_date

DateLike = date | datetime | str


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return functools.reduce(operator.or_, conditions, lit(False))


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Supports Parquet filter pushdown."""
    return (number > float("-inf")) & (number < float("inf"))


def timestamp(value: DateLike) -> Column:
    """Create a ``timestamp_ntz`` literal. A date maps to midnight at the start of that day."""
    return lit(str(value)).cast("timestamp_ntz")


def hours(count: int) -> Column:
    """Create an interval of exactly ``count`` hours to add to a ``timestamp_ntz``."""
    return make_dt_interval(hours=lit(count))


def epoch_day(value: Column) -> Column:
    """Convert a date or timestamp to the number of calendar days since 1970-01-01."""
    return unix_date(value.cast("date"))
