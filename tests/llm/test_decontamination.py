"""Tests for benchmark contamination detection."""

import pytest

from assaynet.llm import queries
from assaynet.llm.decontamination import with_contamination
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_rows_by_key,
    read_column_by_key,
    with_conflicting_columns,
)

QUESTION = generate_text(1, 25)
SHARED = generate_text(2, 12)
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, f"{SHARED} {generate_text(3, 5)}"),
    (9, f"{generate_text(4, 5)} {SHARED}"),
    (9, f"{generate_text(4, 5)} {SHARED}"),
    (4, "Größe, 😀"),
    (5, "echo"),
    (6, " ".join(QUESTION.split()[3:5])),
    (7, "?!"),
    (8, None),
    (None, "same line"),
]
TEXTS = dict(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            f"😀é {QUESTION.upper().replace(' ', ' -- ')} tail",
            " ".join(QUESTION.split()[8:17]),
            f"x{SHARED}",
            f"{SHARED}\n{QUESTION} between {SHARED}",
            "GRÖSSE 😀 echoes",
        ]
    )
)


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return documents(spark, items).toDF("item_id", "text")


@pytest.mark.parametrize("max_pattern_bytes", [1_000_000, 3_500])
def test_hits_items_and_offsets_match_brute_force(spark, max_pattern_bytes):
    docs = with_conflicting_columns(
        documents(spark, TEXTS.items()), "spans", "hits", "digest"
    )
    result = collect_rows_by_key(
        with_contamination(
            docs, create_benchmark_df(spark), max_pattern_bytes=max_pattern_bytes
        )
    )
    for doc_id, expected in brute_force.compute_contamination(
        TEXTS, BENCHMARK_ITEMS
    ).items():
        assert {name: result[doc_id][name] for name in expected} == expected
        assert result[doc_id]["hits"] == result[doc_id]["digest"] == "mine"


def test_questions_and_answers_are_matched_separately(spark):
    items = spark.createDataFrame(
        [("q", "what is it", "a thing")], "item_id string, q string, a string"
    )
    docs = documents(spark, [(0, "So, A thing!"), (1, "is it a")])
    result = collect_rows_by_key(with_contamination(docs, items, item_cols=["q", "a"]))
    assert (
        result[0]["spans"] == [{"start": 4, "end": 11}]
        and not result[1]["contaminated"]
    )


def test_handles_empty_inputs_and_duplicate_rows(spark):
    docs = documents(spark, [(1, "echo"), (1, "echo"), (None, "echo")])
    assert [
        row.n_hit
        for row in with_contamination(docs, create_benchmark_df(spark)).collect()
    ] == [1, 1, 1]
    assert [
        row.n_hit
        for row in with_contamination(docs, create_benchmark_df(spark, [])).collect()
    ] == [0, 0, 0]
    assert with_contamination(
        documents(spark, []), create_benchmark_df(spark)
    ).isEmpty()


def test_benchmark_overlap_query_matches_brute_force(spark, lab_tables):
    items = list(read_column_by_key(lab_tables, "benchmark").items())
    expected = brute_force.compute_contamination(
        read_column_by_key(lab_tables, "documents"), items
    )
    result = collect_rows_by_key(queries.benchmark_overlap(spark, lab_tables))
    assert result.keys() == expected.keys() and any(
        row["contaminated"] for row in result.values()
    )
    for doc_id, row in expected.items():
        item_ids = row.pop("item_ids")
        digests = {
            "n_items": len(item_ids),
            "items_sha256": brute_force.sha256(",".join(item_ids)),
        }
        assert result[doc_id] == {"doc_id": doc_id, **row, **digests}
