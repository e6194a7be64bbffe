"""Byte-level BPE as a monoid: encode each half of a piece, then join the two encodings.

A token pair is *stable* if encoding its concatenated bytes yields the same two tokens. A token
sequence is the encoding of its bytes if and only if every adjacent pair is stable: the first merge
to cross a token boundary would also occur for that pair in isolation. A join therefore only needs
to re-encode a window around the boundary, expanding it until both edges are stable. Tokens outside
the window are then guaranteed not to change. The join is associative, so any reduction tree
produces the same ids as merging the whole piece by rank.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from assaynet.llm.arrays import flatten_lists
from assaynet.llm.chunks import SPLIT_PATTERN, encode_by_chunks
from assaynet.llm.expressions import text_of
from assaynet.llm.frames import map_texts

Ranks = dict[bytes, int]
TokenIds = tuple[int, ...]

_SLICE_BYTES = 6 << 20
_LEAF_BYTES = 4
_LEAF_IDS = 1024
# Encodings of short byte strings are cached. The cache is cleared when it is full.
_MAX_CACHE_KEY_BYTES = 32
_MAX_CACHE_ENTRIES = 300_000


def read_ranks(path: str) -> Ranks:
    """Read a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
    with open(path, "rb") as lines:
        entries = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(
    docs: DataFrame,
    ranks: Ranks,
    text_col: str = "text",
    ids_col: str = "ids",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add a column of token ids, encoding each match of ``pattern`` separately.

    No special tokens are used, and null or empty text yields an empty list. No shuffle is needed.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    ranks_bc = docs.sparkSession.sparkContext.broadcast(ranks)

    def build_encode_fn() -> Callable[[pa.Array], pa.Array]:
        encoder = TreeEncoder(ranks_bc.value, pattern)
        if pattern != SPLIT_PATTERN:
            return encoder.encode_texts
        return lambda texts: encode_by_chunks(texts, encoder.encode_texts)

    ids = map_texts(build_encode_fn, text_of(text_col), "array<int>", _SLICE_BYTES)
    return docs.withColumn(ids_col, ids)


def decode(
    df: DataFrame, ranks: Ranks, ids_col: str = "ids", bytes_col: str = "decoded"
) -> DataFrame:
    """Add a column of bytes decoded from token ids, which may contain partial UTF-8 characters.

    The result is null if the list is null or contains a null or unknown id.
    """
    ranks_bc = df.sparkSession.sparkContext.broadcast(ranks)
    decoded = map_texts(
        lambda: TreeDecoder(ranks_bc.value).decode_lists, col(ids_col), "binary"
    )
    return df.withColumn(bytes_col, decoded)


class TreeDecoder:
    """Per-task BPE decoder."""

    def __init__(self, ranks: Ranks) -> None:
        self._spellings = np.full(max(ranks.values()) + 2, None, object)
        self._spellings[list(ranks.values())] = np.array(list(ranks), object)
        self._known = np.not_equal(self._spellings, None)

    def decode_lists(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        ids, offsets = flatten_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy().clip(-1, len(self._known) - 1)
        decoded = (
            self._concatenate(row) if is_valid and self._known[row].all() else None
            for row, is_valid in zip(
                np.split(ids, offsets[1:-1]), id_lists.is_valid().to_pylist()
            )
        )
        return pa.array(decoded, pa.binary(), size=len(id_lists))

    def _concatenate(self, ids: np.ndarray) -> bytes:
        if len(ids) <= _LEAF_IDS:
            return b"".join(self._spellings[ids].tolist())
        middle = len(ids) // 2
        return self._concatenate(ids[:middle]) + self._concatenate(ids[middle:])


class TreeEncoder:
    """Per-task BPE encoder."""

    def __init__(self, ranks: Ranks, pattern: str = SPLIT_PATTERN) -> None:
        self._ranks = ranks
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._pattern = regex.compile(pattern)
        self._memo: dict[bytes, TokenIds] = {}

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. A piece found in the vocabulary maps to a single token."""

        def encode_text(text: str) -> list[int]:
            ids: list[int] = []
            for match in self._pattern.finditer(text):
                piece = match[0].encode()
                ids += (
                    (self._ranks[piece],)
                    if piece in self._ranks
                    else self.reduce(piece)
                )
            return ids

        encoded = map(encode_text, texts.to_numpy(zero_copy_only=False))
        return pa.array(encoded, pa.list_(pa.int32()), size=len(texts))

    def reduce(self, data: bytes) -> TokenIds:
        """Recursively encode each half of a byte string and join the results."""
        if len(data) <= _LEAF_BYTES:
            return self._merge(data)
        middle = len(data) // 2
        left, right = data[:middle], data[middle:]
        return self.join(
            self._memo.get(left) or self._remember(left, self.reduce(left)),
            self._memo.get(right) or self._remember(right, self.reduce(right)),
        )

    def join(self, left: TokenIds, right: TokenIds) -> TokenIds:
        """Combine the encodings of two byte strings into the encoding of their concatenation."""
        if not left or not right or self._stable(left[-1], right[0]):
            return left + right
        n_left = n_right = 1
        while True:
            boundary_ids = left[-n_left:] + right[:n_right]
            window = self._merge(
                b"".join([self._spellings[token] for token in boundary_ids])
            )
            left_stable = n_left >= len(left) or self._stable(
                left[-n_left - 1], window[0]
            )
            right_stable = n_right >= len(right) or self._stable(
                window[-1], right[n_right]
            )
            if left_stable and right_stable:
                return left[:-n_left] + window + right[n_right:]
            n_left *= 1 if left_stable else 2
            n_right *= 1 if right_stable else 2

    def _stable(self, left_id: int, right_id: int) -> bool:
        data = self._spellings[left_id] + self._spellings[right_id]
        return (self._memo.get(data) or self._merge(data)) == (left_id, right_id)

    def _merge(self, data: bytes) -> TokenIds:
        return self._memo.get(data) or self._remember(
            data, merge_by_rank(data, self._ranks)
        )

    def _remember(self, data: bytes, ids: TokenIds) -> TokenIds:
        if len(data) <= _MAX_CACHE_KEY_BYTES:
            if len(self._memo) >= _MAX_CACHE_ENTRIES:
                self._memo.clear()
            self._memo[data] = ids
        return ids


def merge_by_rank(data: bytes, ranks: Ranks) -> TokenIds:
    """Encode a leaf or window by repeatedly merging the lowest-ranked adjacent pair.

    Ties resolve to the leftmost pair.
    """
    size = len(data)
    end_by_start = {start: start + 1 for start in range(size)}
    start_by_end = list(range(-1, size))
    pairs = (
        (ranks.get(data[start : start + 2]), start, start + 2)
        for start in range(size - 1)
    )
    heap = sorted(pair for pair in pairs if pair[0] is not None)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = end_by_start.get(start)
        if end_by_start.get(middle) != end:
            continue
        del end_by_start[middle]
        end_by_start[start], start_by_end[end] = end, start
        for lo, hi in ((start_by_end[start], end), (start, end_by_start.get(end))):
            if lo >= 0 and hi and (rank := ranks.get(data[lo:hi])) is not None:
                heapq.heappush(heap, (rank, lo, hi))
    return tuple([ranks[data[start:end]] for start, end in end_by_start.items()])
