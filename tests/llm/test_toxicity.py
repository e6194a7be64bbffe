"""Tests for lexicon matching and learning. The insults and their obfuscations are synthetic."""

import random
import zlib
from itertools import product
from statistics import mean

import pytest

from assaynet.llm import queries
from assaynet.llm.lexicon import Lexicon, Matcher, fold
from assaynet.llm.toxicity import learn_lexicon, with_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    collect_rows_by_key,
    read_column_by_key,
    with_conflicting_columns,
)

LEXICON = Lexicon(
    {"dolt": 3.0, "nitwit*": 2.0, "get lost": 1.0}, ("get lost in", "nitwitch*")
)


def learn_lexicon_from_examples(spark, examples: list[tuple[str, int]]) -> Lexicon:
    docs = documents(spark, enumerate(text for text, _ in examples))
    labels = list(enumerate(label for _, label in examples))
    return learn_lexicon(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))


def generate_consonant_words(length: int) -> list[str]:
    return list(map("".join, product("bcdfghjkm", repeat=length)))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("You DOLT!", {"dolt": 1}),
        ("d0lt do1t dol7 d01t", {"dolt": 4}),
        ("dоlt ｄｏｌｔ do​lt DΟLΤ", {"dolt": 4}),
        ("dolt$$$ dolt!! _dolt_ dolt's", {"dolt": 4}),
        ("n1twits and n!tw!ttery", {"nitwit*": 2}),
        ("Get,\n lost", {"get lost": 1}),
        ("dolts undolt dölt", {}),
        ("we get lost in a nitwitchery, so get lost", {"get lost": 1}),
    ],
)
def test_matches_obfuscated_terms_and_skips_exceptions(text, expected):
    terms = list(LEXICON.weights)
    hits, _ = Matcher(terms, LEXICON.exceptions).match(text)
    assert {terms[term_index]: count for term_index, count in hits.items()} == expected


def test_fold_preserves_numeric_tokens():
    assert fold("Room 455, $5 or 1337") == ["room", "455", "5", "or", "1337"]


def test_lexicon_save_load_round_trip(tmp_path):
    LEXICON.save(f"{tmp_path}/lexicon.json")
    assert Lexicon.load(f"{tmp_path}/lexicon.json") == LEXICON


def test_scores_decrease_with_length_and_edge_cases_get_base_score(spark):
    texts = [
        f"dolt dolt {generate_text(0, n_words)}" for n_words in (10, 100, 1000)
    ] + EDGE_CASE_TEXTS
    docs = with_conflicting_columns(documents(spark, enumerate(texts)), "score")
    result = collect_rows_by_key(with_toxicity(docs, LEXICON))
    short_score, medium_score, long_score, *base_scores = (
        result[doc_id]["score"] for doc_id in sorted(result)
    )
    assert (
        1 > short_score > medium_score > long_score > base_scores[0] > 0
        and len(set(base_scores)) == 1
    )
    assert (result[0]["n_hits"], result[0]["terms"]) == (2, ["dolt"])


def test_learns_stems_and_their_exceptions(spark):
    def build_text(doc_id: int) -> str:
        rng = random.Random(doc_id)
        insults = (f"grum{''.join(rng.sample('bcdfghjkmnpq', 2))}" for _ in range(2))
        return f"{generate_text(doc_id, 60, 200)} grum {' '.join(insults) if doc_id % 5 == 0 else ''}"

    docs = documents(
        spark, [*((doc_id, build_text(doc_id)) for doc_id in range(400)), (400, None)]
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    edge_case_labels = [(0, 1), (301, None), (302, 7), (None, 1), (400, 0)]
    lexicon = learn_lexicon(
        docs, spark.createDataFrame(labels + edge_case_labels, "doc_id long, toxic int")
    )
    assert (
        max(lexicon.weights, key=lexicon.weights.get) == "grum*"
        and "grum" in lexicon.exceptions
    )
    result = collect_rows_by_key(with_toxicity(docs, lexicon))
    assert all((result[i]["score"] >= 0.3) == (i % 5 == 0) for i in range(300, 400))


def test_learns_every_term_with_sufficient_support(spark):
    insults = generate_consonant_words(3)[:600]
    examples = [
        (f"{word} {generate_text(seed, 4, 200)}", 1)
        for seed, word in enumerate(insults * 8)
    ]
    examples += [(generate_text(seed, 30, 200), 0) for seed in range(5000, 8000)]
    assert set(learn_lexicon_from_examples(spark, examples).weights) == set(insults)


def test_every_benign_word_matching_a_stem_becomes_an_exception(spark):
    benign_words, insults = (
        [f"grum{suffix}" for suffix in generate_consonant_words(length)]
        for length in (4, 3)
    )
    examples = [(word, 1) for word in insults]
    examples += [
        (f"{word} {generate_text(seed, 20, 200)}", 0)
        for seed, word in enumerate(benign_words * 3)
    ]
    assert set(learn_lexicon_from_examples(spark, examples).exceptions) == set(
        benign_words
    )


@pytest.mark.parametrize("n_edits", [0, 1])
def test_duplicate_toxic_documents_do_not_add_spurious_terms(spark, n_edits):
    insults = ["oaf", "cad", "cur"]
    examples = [
        (f"{generate_text(seed, 40, 200)} {insults[seed % 3]}", 1)
        for seed in range(150)
    ]
    examples += [(generate_text(seed, 100, 200), 0) for seed in range(150, 1000)]
    duplicated_text = " ".join(generate_consonant_words(3))
    examples += [
        (f"{replace_random_words(duplicated_text, seed, n_edits)} oaf", 1)
        for seed in range(200)
    ]
    assert set(learn_lexicon_from_examples(spark, examples).weights) == set(insults)


def test_empty_input_produces_empty_lexicon(spark):
    empty_df = documents(spark, [])
    lexicon = learn_lexicon(empty_df, empty_df.selectExpr("doc_id", "0 AS toxic"))
    assert not lexicon.weights and with_toxicity(empty_df, lexicon).collect() == []
    rows = with_toxicity(documents(spark, [(1, "dolt")] * 2), lexicon).collect()
    assert [row.score < 0.1 for row in rows] == [True, True]


def test_query_is_accurate_on_held_out_labels(spark, busy_lab_tables):
    result = collect_rows_by_key(queries.toxicity_scores(spark, busy_lab_tables))
    for doc_id, row in result.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert row["predicted"] == (row["score"] >= 0.3)
    labels = read_column_by_key(busy_lab_tables, "labels", "toxic")
    quality_labels = read_column_by_key(busy_lab_tables, "labels", "quality")
    predictions = {i: result[i]["predicted"] for i in labels if result[i]["held_out"]}
    assert mean(predictions[i] for i in predictions if not labels[i]) <= 0.01
    assert mean(predictions[i] for i in predictions if labels[i]) >= 0.95
    # Low-quality documents can be labelled toxic even if they no longer contain any insults.
    assert (
        mean(predictions[i] for i in predictions if labels[i] and quality_labels[i])
        >= 0.98
    )
