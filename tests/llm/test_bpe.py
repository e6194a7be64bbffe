"""Tests for tree-reduction BPE encoding, using tiktoken as the reference."""

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from assaynet.llm import bpe, queries
from assaynet.llm.chunks import SPLIT_PATTERN, encode_by_chunks, vocabulary_path
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_rows_by_key,
    read_column_by_key,
    with_conflicting_columns,
)

RANKS = bpe.read_ranks(vocabulary_path(queries.RANKS_FILE))
REFERENCE_ENCODER = tiktoken.Encoding(
    "own", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
ENCODER = bpe.TreeEncoder(RANKS)
EDGE_CASE_TEXT_STRATEGY = st.text(
    " \n\t\r'stlrevmd.,!09aZé日😀  　\u0085 \x1c\x00", max_size=30
)


@settings(max_examples=300, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=4))
def test_chunked_encoding_matches_tiktoken(texts):
    encoded = encode_by_chunks(pa.array(texts, pa.string()), ENCODER.encode_texts)
    assert encoded.to_pylist() == list(map(REFERENCE_ENCODER.encode_ordinary, texts))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.tuples(*[st.text("ab", max_size=25)] * 3),
)
def test_join_is_associative_and_matches_merge_by_rank(tokens, parts):
    ranks = {token.encode(): rank for rank, token in enumerate(["a", "b", *tokens])}
    encoder = bpe.TreeEncoder(ranks)
    a, b, c = (encoder.reduce(part.encode()) for part in parts)
    expected = bpe.merge_by_rank("".join(parts).encode(), ranks)
    assert (
        encoder.join(encoder.join(a, b), c)
        == encoder.join(a, encoder.join(b, c))
        == expected
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 5001,
        "<|endoftext|>",
        "." * 4097,
        generate_text(0, 20_000),
        "twice",
        "twice",
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "ids"
    )
    rows = bpe.decode(bpe.encode(docs, RANKS), RANKS).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == REFERENCE_ENCODER.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_encode_uses_custom_split_pattern(spark):
    pattern = r"\p{N}{1,2}|[^\p{N}]+"
    reference_encoder = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=RANKS, special_tokens={}
    )
    row = bpe.encode(
        documents(spark, [(0, "in 2024, or so")]), RANKS, pattern=pattern
    ).first()
    assert row.ids == reference_encoder.encode_ordinary(row.text)


def test_null_and_unknown_ids_decode_to_null(spark):
    id_lists = [None, [], [RANKS[b"a"]], [RANKS[b"a"], None], [-5], [10**6]]
    df = spark.createDataFrame(list(enumerate(id_lists)), "doc_id long, ids array<int>")
    result = collect_rows_by_key(bpe.decode(df, RANKS))
    assert [result[i]["decoded"] for i in range(6)] == [
        None,
        b"",
        b"a",
        None,
        None,
        None,
    ]


def test_accepts_empty_input_and_rejects_incomplete_vocabulary(spark):
    assert bpe.decode(bpe.encode(documents(spark, []), RANKS), RANKS).collect() == []
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(documents(spark, []), {b"a": 0})


def test_round_trip_query_matches_tiktoken(spark, lab_tables):
    round_trip_df = queries.bpe_round_trip(spark, lab_tables)
    plan = round_trip_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == plan.count("apply(apply(") == 1
    result = collect_rows_by_key(round_trip_df)
    for doc_id, text in read_column_by_key(lab_tables, "documents").items():
        ids = np.array(REFERENCE_ENCODER.encode_ordinary(text), "<u4")
        assert result.pop(doc_id) == {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": brute_force.sha256(ids.tobytes()),
            "decoded_sha256": brute_force.sha256(text),
        }
    assert not result
