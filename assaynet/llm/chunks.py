"""Tokenise each distinct word of a batch once.

Byte-level BPE splits text into pre-tokens with :data:`SPLIT_PATTERN` and never merges across their
boundaries. Most boundaries can be detected from adjacent bytes, without running the regex. The
resulting chunks repeat often, and encoding them separately gives the same ids as the whole text.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from assaynet.llm.arrays import (
    to_binary_array,
    get_byte_buffers,
    flatten_lists,
    to_list_array,
)

# The pre-tokenisation pattern of GPT-2 and derived tokenisers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_IS_WORD_TERMINATOR = np.isin(_BYTES, list(f"{string.punctuation}\n".encode()))
# UTF-8 leading bytes of characters that cannot be whitespace.
_IS_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F) | (_BYTES > 0xC2) & (
    (_BYTES < 0xE1) | (_BYTES > 0xE3)
)


def vocabulary_path(filename: str) -> str:
    """Return the path of a file under the ``TOKENIZER_DIR`` environment variable's directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encode_by_chunks(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the token ids of each text, applying ``encode`` only to the distinct chunks."""
    data, text_offsets = get_byte_buffers(texts)
    is_boundary = _find_safe_boundaries(data)
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    first_chunk_indices = np.searchsorted(chunk_offsets, text_offsets)
    chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
    ids, id_offsets = flatten_lists(
        encode(chunks.dictionary.cast(pa.string())).take(chunks.indices)
    )
    return to_list_array(ids, id_offsets[first_chunk_indices])


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes guaranteed to start a pre-token, with one extra entry for the end.

    A pre-token starts at a space before a visible character, at punctuation or a line feed after a
    letter, and after a single line feed between visible characters.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_visible = _IS_VISIBLE[data]
    is_boundary[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[1:-1] |= _IS_LETTER[data[:-1]] & _IS_WORD_TERMINATOR[data[1:]]
    is_boundary[2:-1] |= is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
    return is_boundary
