"""Whitespace tokenization and word n-gram hashing for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from assaynet.llm.arrays import flatten_lists, mix64, sizes_to_offsets

_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class Words:
    """A batch of texts split into words on ASCII whitespace.

    ``flat`` holds all words and ``offsets`` marks the text boundaries. For each word, ``row`` is
    the index of its text, ``position`` its index within that text, and ``remaining`` the number of
    words left in the text, including itself.
    """

    def __init__(self, texts: pa.Array) -> None:
        tokens, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        self.flat = tokens.filter(non_empty)
        self.offsets = sizes_to_offsets(non_empty)[offsets]
        self.counts = np.diff(self.offsets)
        self.row = np.repeat(np.arange(len(texts)), self.counts)
        self.position = np.arange(len(self.flat)) - self.offsets[self.row]
        self.remaining = self.counts[self.row] - self.position
        self._hashes: np.ndarray | None = None

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        if self._hashes is None:
            encoded = self.flat.dictionary_encode()
            distinct_words = encoded.dictionary.cast(pa.binary()).to_numpy(
                zero_copy_only=False
            )
            hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, distinct_words),
                np.uint64,
                len(distinct_words),
            )
            self._hashes = hashes[encoded.indices.to_numpy()]
        return self._hashes

    def grams(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        word_hashes = self.hashes()
        ngram_hashes = word_hashes.copy()
        for shift in range(1, n):
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes[:-shift] += word_hashes[shift:] * (
                self.remaining[:-shift] > shift
            )
        return mix64(ngram_hashes)
