"""Rule-based quality filtering with a failure bitmask, using only built-in Spark functions.

Scanning the texts is the expensive step, so it is done once: a metrics table stores each document's
metrics and one bit per failed rule. A policy is then just a mask over those bits, and the effect of
a policy change can be computed from the counts of the distinct bitmasks.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from assaynet.llm.expressions import let, text_of
from assaynet.llm.frames import with_struct_fields

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3

# Maps each rule to its failure condition. A rule's position determines its bit in stored metrics
# tables, so this mapping is append-only: add a new rule to change a threshold.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "some_lines_repeated": "100 * n_dup_lines > 30 * n_lines",
    "too_long": "n_words > 100000",
    "most_lines_repeated": "100 * n_dup_lines > 50 * n_lines",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "100 * n_capitals > 60 * n_letters",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document is kept if it passes all of them."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.rules) - set(RULES)):
            raise ValueError(f"unknown rules: {', '.join(unknown)}")

    def violations(self) -> Column:
        """Return ``failure_bits`` masked to the rules that this policy enforces."""
        return col("failure_bits").bitwiseAND(
            sum(RULE_BITS[name] for name in set(self.rules))
        )

    def keeps(self) -> Column:
        """Return a predicate that is true for rows that pass this policy."""
        return self.violations() == 0


BASE_POLICY = Policy("v1", ("too_short", "repeated_phrases"))
STRICT_POLICY = Policy(
    "v2",
    (
        *BASE_POLICY.rules,
        "symbol_heavy",
        "odd_word_length",
        "some_lines_repeated",
        "too_long",
    ),
)
CURRENT_POLICY = Policy(
    "v3",
    (
        *BASE_POLICY.rules,
        "symbol_heavy",
        "odd_word_length",
        "most_lines_repeated",
        "few_letters",
        "shouting",
    ),
)
POLICIES = (BASE_POLICY, STRICT_POLICY, CURRENT_POLICY)


def with_quality_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add each text's quality metrics, and ``failure_bits`` with one bit set per failed rule.

    ``n_words``         runs of characters other than ASCII whitespace
    ``word_chars``      code points in words (``n_letters`` letters, ``n_capitals`` uppercase)
    ``n_symbols``       occurrences of any of ``#*$%&|<>``
    ``n_lines``         non-blank lines, of which ``n_dup_lines`` duplicate an earlier line
    ``n_repeat_words``  words covered by any trigram that occurs more than once

    A null or empty text has 0 for every metric and fails only ``too_short``.
    """
    metrics = with_struct_fields(docs, let(text_of(text_col), _compute_text_metrics))
    bits = [
        when(expr(condition), RULE_BITS[name]).otherwise(0)
        for name, condition in RULES.items()
    ]
    return metrics.withColumn("failure_bits", reduce(operator.add, bits).cast("long"))


def write_quality_metrics(
    docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write one metrics row per input row, with the id but not the text, to a new directory."""
    metrics = with_quality_metrics(docs.select(id_col, text_col), text_col).drop(
        text_col
    )
    metrics.write.parquet(path)
    return docs.sparkSession.read.schema(metrics.schema).parquet(path)


def apply_policy(metrics: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag, computed from ``failure_bits`` alone, and the ``policy`` version."""
    return metrics.withColumns({"kept": policy.keeps(), "policy": lit(policy.version)})


def compute_ablations(
    metrics: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Compute the effect of toggling each individual rule in each policy.

    Returns one row per policy and rule, or no rows for empty input. ``n_failed`` counts documents
    that fail the rule, and ``fails_with_bits`` is the bitmask of all other rules that any of them
    fails. ``n_kept`` and ``words_kept`` describe the unchanged policy, and the ``_if_toggled``
    columns describe it with the rule toggled.
    """
    bitmask_counts = metrics.groupBy("failure_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    policy_rules = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule).alias("rule"),
            lit(rule in policy.rules).alias("enforced"),
            lit(bit).cast("long").alias("bit"),
            policy.violations().alias("violations"),
        )
        for policy in policies
        for rule, bit in RULE_BITS.items()
    ]
    rule_bit = col("failure_bits").bitwiseAND(col("bit"))
    other_bits = col("failure_bits").bitwiseXOR(rule_bit)
    is_kept = col("violations") == 0
    is_kept_if_toggled = col("violations").bitwiseXOR(rule_bit) == 0

    def sum_where(condition: Column, col_name: str) -> Column:
        return F.sum(when(condition, col(col_name)).otherwise(0))

    return (
        bitmask_counts.select("*", inline(array(*policy_rules)))
        .groupBy("policy", "rule", "enforced")
        .agg(
            sum_where(rule_bit != 0, "n_docs").alias("n_failed"),
            bit_or(when(rule_bit != 0, other_bits).otherwise(0)).alias(
                "fails_with_bits"
            ),
            sum_where(is_kept, "n_docs").alias("n_kept"),
            sum_where(is_kept_if_toggled, "n_docs").alias("n_kept_if_toggled"),
            sum_where(is_kept, "n_words").alias("words_kept"),
            sum_where(is_kept_if_toggled, "n_words").alias("words_kept_if_toggled"),
        )
    )


def _compute_text_metrics(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column, chars: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(chars),
            "n_symbols": regexp_count(chars, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_letters": length(chars) - regexp_count(chars, lit(r"[^a-z\p{L}\p{M}]")),
            "n_capitals": regexp_count(chars, lit(r"\p{Lu}")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    parts = struct(
        regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
    )
    return let(
        parts,
        lambda p: let(
            concat_ws("", p.words), lambda chars: build_metrics(p.words, p.lines, chars)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes duplicate n-grams adjacent, so the cost is O(n log n) even for very long texts.
    """

    def build_ngram(start: Column) -> Column:
        ngram_text = concat_ws(
            " ", *(words[start + offset] for offset in range(_REPEAT_WINDOW))
        )
        return struct(ngram_text.alias("spelled"), start.alias("start"))

    def find_duplicates(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda ngram, i: (ngram.spelled == get(sorted_ngrams, i - 1).spelled)
            | (ngram.spelled == get(sorted_ngrams, i + 1).spelled),
        )

    ngrams = transform(sequence(lit(0), size(words) - _REPEAT_WINDOW), build_ngram)
    word_positions = transform(
        let(sort_array(ngrams), find_duplicates),
        lambda ngram: array(
            *(ngram.start + offset for offset in range(_REPEAT_WINDOW))
        ),
    )
    count = size(array_distinct(flatten(word_positions)))
    return when(size(words) > _REPEAT_WINDOW, count).otherwise(0)
