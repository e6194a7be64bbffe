"""Null-safe scalar expressions.

Spark orders NaN above every number, so ``NaN > 0.4`` is true and ``max`` returns NaN. The
operators therefore convert NaN, and usually infinite values too, to null before any comparison.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nanvl,
    to_date,
    trunc,
    try_divide,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and infinite values, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, preserving infinite values."""
    return nanvl(value, lit(None))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month of a ``TIMESTAMP_NTZ``, regardless of session time zone."""
    return trunc(to_date(timestamp), "month")
