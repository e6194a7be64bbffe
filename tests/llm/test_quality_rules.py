"""Tests for rule-based quality metrics, filter policies and policy ablations."""

import pytest

from assaynet.llm import queries, quality_rules
from assaynet.llm.quality_rules import (
    BASE_POLICY,
    RULE_BITS,
    CURRENT_POLICY,
    POLICIES,
    Policy,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_rows_by_key,
    read_column_by_key,
    with_conflicting_columns,
)

LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": f"{generate_text(2, 30)} " * 2,
    "symbol_heavy": generate_text(3, 80).replace(" ", " #"),
    "odd_word_length": " ".join(word * 3 for word in generate_text(4, 80).split()),
    "some_lines_repeated": f"{generate_text(5, 80)}\nok\nok",
    "few_letters": " ".join(map(str, range(1000, 1080))),
    "shouting": generate_text(6, 80).upper(),
}


def test_metrics_match_brute_force_on_edge_case_texts(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a b c a b c",
                "a a a a",
                "a a a",
                generate_text(0, 120_000, 60),
            ]
        )
    )
    metrics = collect_rows_by_key(
        quality_rules.with_quality_metrics(documents(spark, texts.items())).drop("text")
    )
    for doc_id, text in texts.items():
        assert (
            brute_force.compute_quality_metrics(text).items() <= metrics[doc_id].items()
        )
    assert (
        metrics[0]["failure_bits"]
        == metrics[1]["failure_bits"]
        == RULE_BITS["too_short"]
    )
    assert metrics[len(texts) - 1]["failure_bits"] & RULE_BITS["too_long"]


def test_each_violation_sets_its_failure_bit_and_clean_text_sets_none(spark):
    docs = documents(
        spark, enumerate([*LOW_QUALITY_TEXTS.values(), generate_text(7, 50)])
    )
    metrics = collect_rows_by_key(
        quality_rules.apply_policy(quality_rules.with_quality_metrics(docs))
    )
    assert [metrics[i]["failure_bits"] for i in sorted(metrics)] == [
        *map(RULE_BITS.get, LOW_QUALITY_TEXTS),
        0,
    ]
    assert [metrics[i]["kept"] for i in sorted(metrics)] == [
        *(r not in CURRENT_POLICY.rules for r in LOW_QUALITY_TEXTS),
        True,
    ]


def test_ablations_match_toggling_each_rule_on_stored_metrics(spark, tmp_path):
    docs = documents(
        spark,
        enumerate(
            [*LOW_QUALITY_TEXTS.values(), *EDGE_CASE_TEXTS, generate_text(7, 60)]
        ),
    )
    metrics_df = quality_rules.write_quality_metrics(docs, str(tmp_path / "ledger"))
    assert "text" not in metrics_df.columns
    rows = metrics_df.collect()
    report = quality_rules.compute_ablations(metrics_df).collect()
    assert len(report) == len(POLICIES) * len(RULE_BITS)
    for ablation in report:
        [rules] = [
            set(policy.rules)
            for policy in POLICIES
            if policy.version == ablation.policy
        ]
        for suffix, active_rules in (
            ("", rules),
            ("_if_toggled", rules ^ {ablation.rule}),
        ):
            passing_rows = [
                row
                for row in rows
                if not any(row.failure_bits & RULE_BITS[r] for r in active_rules)
            ]
            assert ablation[f"n_kept{suffix}"] == len(passing_rows)
            assert ablation[f"words_kept{suffix}"] == sum(
                row.n_words for row in passing_rows
            )
        assert ablation.n_failed == sum(
            bool(row.failure_bits & RULE_BITS[ablation.rule]) for row in rows
        )


def test_preserves_duplicate_rows_and_replaces_conflicting_columns(spark):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (None, "a b")])
    rows = quality_rules.with_quality_metrics(
        with_conflicting_columns(docs, "N_WORDS", "words")
    ).collect()
    assert [(row.n_words, row.words, row["odd.name"]) for row in rows] == [
        (2, "mine", "mine")
    ] * 3


def test_empty_input_gives_empty_metrics_and_ablations(spark):
    metrics_df = quality_rules.with_quality_metrics(documents(spark, []))
    assert (
        metrics_df.isEmpty()
        and quality_rules.compute_ablations(metrics_df, [BASE_POLICY]).isEmpty()
    )


def test_policy_rejects_unknown_rules():
    with pytest.raises(ValueError, match="rude"):
        Policy("mine", ("too_short", "rude"))


def test_query_matches_brute_force_and_agrees_with_quality_labels(spark, lab_tables):
    result = collect_rows_by_key(queries.rule_ledger(spark, lab_tables))
    texts = read_column_by_key(lab_tables, "documents")
    assert result.keys() == texts.keys()
    for doc_id, text in texts.items():
        row = result[doc_id]
        assert brute_force.compute_quality_metrics(text).items() <= row.items()
        assert row["base_failed"] == (
            row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        )
        assert not (row["kept"] and row["base_failed"])
    labels = read_column_by_key(lab_tables, "labels", "quality")
    label_matches = [
        result[i]["kept"] == label
        for i, label in labels.items()
        if not result[i]["base_failed"]
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
