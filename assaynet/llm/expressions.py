"""Building blocks for operators that are written as column expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    floor,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)


def text_of(name: str) -> Column:
    """Read a text column, with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even when a lambda uses it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of an array for an associative ``combine``.

    The stride doubles on every pass, so n elements take O(n log n) steps. Appending to an
    accumulator would copy it n times.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(get(acc, i - stride), value)
            ),
        )

    def scan_array(array: Column) -> Column:
        max_exponent = floor(log2(greatest(size(array), lit(1))))
        return aggregate(sequence(lit(0), max_exponent), array, scan_step)

    return let(values, scan_array)


def merged(
    spans: Column, start_field: str = "start", end_fields: Sequence[str] = ("end",)
) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted by ``start_field``.

    ``end_fields`` names the exclusive end field, followed by any other fields that describe it.
    """

    def merge_spans(sorted_spans: Column, max_ends: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            has_gap = (
                get(max_ends, i - 1)[end_fields[0]] < get(sorted_spans, i)[start_field]
            )
            return coalesce(has_gap, lit(True))

        return zip_with(
            F.filter(sorted_spans, lambda _, i: is_boundary(i)),
            F.filter(max_ends, lambda _, i: is_boundary(i + 1)),
            lambda first_span, max_end: reduce(
                lambda span, field: span.withField(field, max_end[field]),
                end_fields,
                first_span,
            ),
        )

    def running_max_ends(sorted_spans: Column) -> Column:
        ends = transform(
            sorted_spans,
            lambda span: struct(*(span[field].alias(field) for field in end_fields)),
        )
        return prefix_scan(ends, greatest)

    return let(
        spans,
        lambda bound: let(
            running_max_ends(bound), lambda max_ends: merge_spans(bound, max_ends)
        ),
    )


def replace_spans(segments: Column, spans: Column, replacement: str) -> Column:
    """Concatenate a string array, substituting ``replacement`` for each sorted, disjoint span."""

    def build_text(segments: Column, spans: Column) -> Column:
        def concat_range(start: Column, end: Column) -> Column:
            selected = transform(sequence(start, end - 1), lambda i: get(segments, i))
            return when(start < end, concat_ws("", selected)).otherwise("")

        gap_starts = array_prepend(spans.end, lit(0))
        gap_ends = array_append(spans.start, size(segments))
        return concat_ws(replacement, zip_with(gap_starts, gap_ends, concat_range))

    return let(
        segments,
        lambda bound_segments: let(
            spans, lambda bound_spans: build_text(bound_segments, bound_spans)
        ),
    )
