"""Batch encoding with a Hugging Face ``tokenizer.json`` file."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from assaynet.llm.arrays import get_byte_buffers, to_list_array, sizes_to_offsets
from assaynet.llm.chunks import encode_by_chunks

_CHUNKS_PER_CALL = 500


class BatchTokenizer:
    """Encodes texts without truncation or padding, treating special tokens as ordinary text."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.max_id = max(vocabulary.values())
        self._token_bytes = np.zeros(self.max_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._by_chunks = _is_plain_byte_level(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._by_chunks:
            return encode_by_chunks(texts, self._encode_chunks)
        return pa.array(
            map(self._ids, texts.to_pylist()), pa.list_(pa.int32()), size=len(texts)
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode chunks in batches, recovering chunk boundaries from token byte lengths."""
        batches = (
            chunks[start : start + _CHUNKS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
            for start in range(0, len(chunks) + 1, _CHUNKS_PER_CALL)
        )
        ids = np.concatenate(
            [np.array(self._ids(batch), np.int32) for batch in batches]
        )
        token_offsets = sizes_to_offsets(self._token_bytes[ids])
        return to_list_array(
            ids, np.searchsorted(token_offsets, get_byte_buffers(chunks)[1])
        )

    def _ids(self, text: str | list[str]) -> list[int]:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return encoding.ids


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether only the default regex splits texts and each byte belongs to one token."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(token["special"] for token in config["added_tokens"])
    )
