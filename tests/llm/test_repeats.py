"""Tests for suffix automata and repeated passage removal."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assaynet.llm import queries, suffix_automaton
from assaynet.llm.repeats import ShardSizes, remove_repeated_passages
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    collect_rows_by_key,
    read_column_by_key,
    with_conflicting_columns,
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abc", max_size=12), max_size=5),
    st.text("abc", max_size=15),
    st.integers(0, 5),
)
def test_matching_statistics_return_longest_matches_in_earlier_documents(
    passages, text, doc_id
):
    automaton = suffix_automaton.build_automaton(enumerate(passages))
    earlier_text = " ".join(passages[:doc_id])
    expected_lengths = [
        max(size for size in range(end + 1) if text[end - size : end] in earlier_text)
        for end in range(1, len(text) + 1)
    ]
    assert (
        list(suffix_automaton.matching_statistics(automaton, text, doc_id))
        == expected_lengths
    )


@pytest.mark.parametrize(
    "sizes",
    [ShardSizes(), ShardSizes(shard=400, broadcast=0, stream=1000)],
    ids=["broadcast", "routed"],
)
def test_removal_matches_brute_force(spark, sizes):
    base_text = generate_text(1, 120)
    words = generate_text(2, 13).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[base_text] * 20,
        *(
            replace_random_words(generate_text(3, 20_000), seed, 50)
            for seed in range(2)
        ),
        *(replace_random_words(base_text, seed, 1 + seed % 6) for seed in range(30)),
        *(
            f"{generate_text(10 + n, 9)} {' '.join(words[: 12 + n % 2])}\n{generate_text(50 + n, 9)}"
            for n in range(20)
        ),
        *(
            generate_text(seed, 150, vocabulary=2).replace(".", "")
            for seed in range(12)
        ),
    ]
    texts = dict(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    result = collect_rows_by_key(
        remove_repeated_passages(documents(spark, texts.items()), sizes=sizes)
    )
    for doc_id, expected_words in brute_force.remove_duplicate_spans(texts).items():
        row = result[doc_id]
        n_words = len(brute_force.split_words(texts[doc_id]))
        assert brute_force.split_words(row["kept_text"]) == expected_words
        assert (row["n_words"], row["n_removed"]) == (
            n_words,
            n_words - len(expected_words),
        )


def test_preserves_whitespace_and_handles_duplicate_or_null_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\ta  b c y\nz"),
        (2, "y z a b c"),
        (None, "a b c"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "id", "spans", "n_words")
    result = remove_repeated_passages(docs, min_words=3).collect()
    assert sorted(row.kept_text for row in result) == [
        " x\ty\nz",
        *["a b c"] * 3,
        "y z ",
    ]
    assert all(row.id == row.spans == "mine" for row in result)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, lab_tables):
    texts = read_column_by_key(lab_tables, "documents")
    result = collect_rows_by_key(queries.repeated_passages(spark, lab_tables))
    for doc_id, expected_words in brute_force.remove_duplicate_spans(texts).items():
        n_words = len(brute_force.split_words(texts[doc_id]))
        digest = brute_force.sha256(" ".join(expected_words))
        assert tuple(result.pop(doc_id).values()) == (
            doc_id,
            n_words,
            n_words - len(expected_words),
            digest,
        )
    assert not result
