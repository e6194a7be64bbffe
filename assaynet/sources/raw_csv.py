"""Parse and validate headerless CSV uploads: an id, a diagnosis and a fixed number of features.

Spark's CSV parser converts the values, but is too permissive to validate them: it skips blank lines
and parses ``1d``, ``0x1p3`` and ``Infinity`` as numbers. Each line is therefore also matched
against a strict regex, and invalid lines keep their raw text and get a rejection reason.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    expr,
    from_csv,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    replace,
    trim,
    url_decode,
    when,
)

from assaynet import defaults
from assaynet.functions.labels import encode_label
from assaynet.functions.vectors import all_finite, expand_vector
from assaynet.runtime import with_optimizer_barrier
from assaynet.sources.storage import write_table
from assaynet.sources.tables import feature_fields, feature_names

# Reasons to exclude a line from training, in order of precedence. The first four mean malformed.
REASONS = ("blank", "wrong_width", "bad_id", "bad_number", "unmapped", "incomplete")

# All quantifiers are possessive, so matching takes linear time on lines of any length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_INTEGER_PATTERN = r" *+[+-]?+\d++ *+"
_FEATURE_VALUE_PATTERN = (
    r" *+(?:[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|NaN|NA)?+ *+"
)

_CSV_OPTIONS = {"escape": '"', "nanValue": "NA"}


def raw_schema(
    feature_count: int = defaults.FEATURE_COUNT, labelled: bool = True
) -> str:
    """Return the DDL schema of a CSV line. The id is read as a string because it may be padded."""
    return (
        f"id string, {'diagnosis string, ' * labelled}{feature_fields(feature_count)}"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as ``file_name`` and ``line`` rows, including blank lines."""
    return spark.read.text(path).select(
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        col("value").alias("line"),
    )


def parse_lines(
    lines_df: DataFrame,
    feature_count: int = defaults.FEATURE_COUNT,
    *,
    labelled: bool = True,
) -> DataFrame:
    """Add ``id``, ``diagnosis``, ``features`` and ``reason`` to a batch or streaming DataFrame.

    ``reason`` is null for a well-formed line. Missing feature values (empty, NA, NaN) become null.
    If ``labelled`` is false, lines have no diagnosis field and ``diagnosis`` is null.
    """
    line = col("line")
    matches_pattern = line.rlike(_line_pattern(feature_count, labelled))
    fields = when(
        matches_pattern,
        from_csv(line, raw_schema(feature_count, labelled), _CSV_OPTIONS),
    )
    features_sql = ", ".join(
        f"nanvl(fields.{name}, NULL)" for name in feature_names(feature_count)
    )
    typed_df = lines_df.withColumn("fields", with_optimizer_barrier(fields)).select(
        *lines_df.columns,
        col("fields.id").try_cast("bigint").alias("id"),
        expr("fields.diagnosis" if labelled else "string(NULL) AS diagnosis"),
        with_optimizer_barrier(expr(f"array({features_sql})")).alias("features"),
    )
    return typed_df.withColumn("reason", _malformed_reason(feature_count + labelled))


def flag_untrainable(parsed_df: DataFrame, *, allow_missing: bool = False) -> DataFrame:
    """Set ``reason`` on well-formed lines with an unknown diagnosis or a missing feature value."""
    reason = when(encode_label("diagnosis").isNull(), "unmapped")
    if not allow_missing:
        reason = reason.when(~all_finite("features"), "incomplete")
    return parsed_df.withColumn("reason", coalesce("reason", reason))


def drop_accepted_text(parsed_df: DataFrame) -> DataFrame:
    """Null out the raw text of accepted lines, which halves the DataFrame's size when cached."""
    return parsed_df.withColumn("line", when(isnotnull("reason"), col("line")))


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that have no rejection reason."""
    return parsed_df.filter(isnull("reason"))


def filter_rejected(parsed_df: DataFrame, *source_cols: str) -> DataFrame:
    """Return the lines to quarantine, with their ``source_cols``, raw text and rejection reason."""
    return parsed_df.filter(isnotnull("reason")).select(*source_cols, "line", "reason")


def read_raw_csv(
    spark: SparkSession,
    path: str,
    output_path: str,
    feature_count: int = defaults.FEATURE_COUNT,
) -> DataFrame:
    """Read the well-formed lines under ``path`` into a typed DataFrame.

    All lines are parsed once and written to ``<output_path>/lines`` by :func:`write_by_status`.
    """
    parsed_df = parse_lines(read_lines(spark, path), feature_count)
    feature_cols = feature_names(feature_count)
    typed_df = parsed_df.select("*", *expand_vector("features", feature_cols)).drop(
        "features"
    )
    accepted_df, _ = write_by_status(typed_df, f"{output_path}/lines")
    return accepted_df.select("id", "diagnosis", *feature_cols)


def write_by_status(parsed_df: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write all lines in one pass and return the accepted and quarantined DataFrames.

    The output is partitioned into ``status=accepted`` and ``status=quarantined``. Only quarantined
    lines keep their raw text.
    """
    status = when(isnull("reason"), "accepted").otherwise("quarantined")
    lines_df = write_table(
        drop_accepted_text(parsed_df).withColumn("status", status), path, ["status"]
    )
    quarantined_df = lines_df.filter("status = 'quarantined'").select(
        "file_name", "line", "reason"
    )
    return (
        lines_df.filter("status = 'accepted'").drop("line", "reason", "status"),
        quarantined_df,
    )


def audit_files(
    lines_df: DataFrame, feature_count: int = defaults.FEATURE_COUNT
) -> DataFrame:
    """Count lines by reason and find the first rejected ``line_id`` for each ``file_name``."""
    reason = col("reason")
    flagged_df = flag_untrainable(parse_lines(lines_df, feature_count))
    return flagged_df.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        *[count_if(reason == name).alias(f"n_{name}") for name in REASONS],
        count_if(reason.isNull()).alias("n_clean"),
        F.min(when(reason.isNotNull(), col("line_id"))).alias("first_bad_line_id"),
    )


def _maybe_quoted(pattern: str) -> str:
    return f'(?>"{pattern}"|{pattern})'


def _line_pattern(feature_count: int, labelled: bool) -> str:
    features_pattern = (
        f"(?:,{_maybe_quoted(_FEATURE_VALUE_PATTERN)}){{{feature_count}}}+"
    )
    diagnosis_pattern = f",{_FIELD_PATTERN}" if labelled else ""
    return (
        rf"\A{_maybe_quoted(_INTEGER_PATTERN)}{diagnosis_pattern}{features_pattern}\z"
    )


def _malformed_reason(fields_after_id: int) -> Column:
    """Return a line's first validation failure, including numeric overflow the regex misses."""
    line = col("line")
    has_overflow = array_contains("features", math.inf) | array_contains(
        "features", -math.inf
    )
    is_well_formed = isnotnull("id") & ~has_overflow.eqNullSafe(True)
    raw_id = regexp_extract(line, rf'\A("?)({_INTEGER_PATTERN})\1,', 2)
    return (
        when(is_well_formed, lit(None))
        .when(trim(coalesce(line, lit(""))) == "", "blank")
        .when(
            ~line.rlike(
                rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{fields_after_id}}}+\z"
            ),
            "wrong_width",
        )
        .when(raw_id.try_cast("bigint").isNull(), "bad_id")
        .otherwise("bad_number")
    )
