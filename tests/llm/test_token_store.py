"""Tests for binary token shards and their perfect-hash index."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from assaynet.llm import perfect_hash, queries
from assaynet.llm.chunks import vocabulary_path
from assaynet.llm.token_store import TokenStore, write_tokens
from assaynet.llm.tokenizer_files import BatchTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_rows_by_key,
    read_column_by_key,
    with_conflicting_columns,
)
from tests.llm.test_bpe import EDGE_CASE_TEXT_STRATEGY

TOKENIZER_PATH = vocabulary_path(queries.TOKENIZER_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
REFERENCE_TOKENIZER.encode_special_tokens = True
BATCH_TOKENIZER = BatchTokenizer(REFERENCE_TOKENIZER.to_str())


def ids_of(text, *end):
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, *end]


@pytest.mark.parametrize("n_keys", [*range(1, 12), 50_000])
def test_hash_is_minimal_and_perfect(n_keys):
    keys = np.arange(n_keys) * 7 - 20
    pilots = perfect_hash.find_pilots(keys)
    slots = perfect_hash.compute_slots(
        keys, pilots[perfect_hash.assign_groups(keys, n_keys)], n_keys
    )
    assert sorted(slots) == list(range(n_keys))


@settings(max_examples=200, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=4))
def test_encoding_distinct_chunks_equals_encoding_whole_texts(texts):
    assert BATCH_TOKENIZER.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(ids_of, texts)
    )


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    text = "Some  Words, here."
    encoded = BatchTokenizer(tokenizer.to_str()).encode(pa.array([text]))
    assert encoded.to_pylist() == [tokenizer.encode(text, add_special_tokens=False).ids]


def test_shards_store_raw_ids_in_key_order_and_support_lookup_by_key(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        *(generate_text(seed, 40) for seed in range(50)),
    ]
    texts = {(index * 37) % 101 - 50: text for index, text in enumerate(texts)}
    docs = with_conflicting_columns(documents(spark, texts.items()), "key", "shard")
    path = tmp_path / "store"
    write_tokens(
        docs, str(path), TOKENIZER_PATH, end_id=7, shard_tokens=500, bucket_keys=2
    )
    store, all_ids = TokenStore.open(str(path)), []
    fetched = collect_rows_by_key(store.fetch(spark.range(-60, 60).toDF("doc_id")))
    assert fetched.keys() == texts.keys()
    for key in sorted(texts):
        ids, row = ids_of(texts[key], 7), fetched[key]
        assert (
            store.get(key).tolist() == np.frombuffer(row["ids"], "<u4").tolist() == ids
        )
        assert (row["start"], row["n_tokens"]) == (len(all_ids), len(ids))
        all_ids += ids
    shards = sorted((path / "tokens").iterdir())
    assert len(shards) > 3
    assert (
        b"".join(shard.read_bytes() for shard in shards)
        == np.array(all_ids, "<u2").tobytes()
    )
    assert all(store.get(key) is None for key in range(100, 300))


def test_handles_duplicate_and_null_string_keys_with_uint32_ids(spark, tmp_path):
    rows = [("ü", "one"), ("ü", "one"), (None, "nobody"), ("b", "two")]
    docs = spark.createDataFrame(rows, "url string, text string")
    store = write_tokens(
        docs, str(tmp_path / "store"), TOKENIZER_PATH, end_id=70_000, key_col="url"
    )
    assert store.dtype == "<u4" and store.get("ü").tolist() == ids_of("one", 70_000)
    assert sum(store.shard_tokens) == sum(len(ids_of(text, 0)) for _, text in rows)
    assert collect_rows_by_key(store.fetch(docs, "url"), "url").keys() == {"ü", "b"}


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    docs = documents(spark, [])
    path = str(tmp_path / "store")
    store = write_tokens(docs, path, TOKENIZER_PATH, end_id=0)
    assert store.get(1) is None and store.fetch(spark.range(3), "id").isEmpty()
    with pytest.raises(FileExistsError):
        write_tokens(docs, path, TOKENIZER_PATH, end_id=0)


def test_query_matches_reference_tokenizer(spark, lab_tables):
    result = collect_rows_by_key(queries.token_shards(spark, lab_tables))
    offset = 0
    for doc_id, text in sorted(read_column_by_key(lab_tables, "documents").items()):
        ids = np.array(ids_of(text, 0), "<u4")
        assert tuple(result.pop(doc_id).values()) == (
            doc_id,
            offset,
            len(ids),
            zlib.crc32(ids),
        )
        offset += len(ids)
    assert not result
