"""Moving between wide feature columns and ``array<double>`` vectors, and checking vectors."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    expr,
    isnull,
    lit,
    size,
    when,
)

from assaynet.functions import sql_text
from assaynet.functions.scalars import ColumnOrName


def assemble_vector(columns: Sequence[str], *, finite_only: bool = False) -> Column:
    """Assemble columns into a vector; ``finite_only`` replaces NaN and infinities with null."""
    elements = [f"double({sql_text.quote_identifier(name)})" for name in columns]
    if finite_only:
        elements = map(sql_text.finite, elements)
    return expr(f"array({', '.join(elements)})")


def expand_vector(vector: str, columns: Sequence[str]) -> list[Column]:
    """Expand a vector column into named columns; the inverse of :func:`assemble_vector`."""
    return [
        expr(
            f"get({sql_text.quote_identifier(vector)}, {pos}) AS {sql_text.quote_identifier(name)}"
        )
        for pos, name in enumerate(columns)
    ]


def count_missing(vector: ColumnOrName) -> Column:
    """Count the null elements in a vector."""
    return size(F.filter(vector, lambda element: element.isNull()))


def all_finite(vector: ColumnOrName) -> Column:
    """Return true if the vector is non-empty and all elements are finite, else false."""
    # array_contains returns null if there is no match and an element is null, and array_max treats
    # NaN as the largest value. Unlike forall, both functions support whole-stage code generation.
    is_valid = ~array_contains(vector, -math.inf) & (array_max(vector) < math.inf)
    return coalesce(is_valid, lit(False))


def is_complete(vector: ColumnOrName, width: int) -> Column:
    """Return true if the vector has exactly ``width`` elements, all finite, else false."""
    return (size(vector) == width) & all_finite(vector)


def all_probabilities(vector: ColumnOrName) -> Column:
    """Return whether the vector is non-empty with all values in [0, 1]. They need not sum to 1."""
    return all_finite(vector) & (array_min(vector) >= 0) & (array_max(vector) <= 1)


def invalid_reason(vector: ColumnOrName, width: int) -> Column:
    """Return the reason a vector is invalid for a network with ``width`` inputs; null if valid."""
    return (
        when(isnull(vector), "no_features")
        .when(size(vector) != width, "wrong_width")
        .when(~all_finite(vector), "not_finite")
    )
