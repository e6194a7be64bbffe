"""Token ids in raw binary shards, with constant-time access by document key.

A store is a directory with the following layout:

``tokens/*.bin``   concatenated token ids of whole documents, in key order, as little-endian uint16,
                   or uint32 if the vocabulary requires it
``index/*.mph``    one file per hash bucket: the pilots of a minimal perfect hash, followed by one
                   entry per slot with the key's fingerprint, shard, offset and length
``manifest.json``  the token dtype, shards and bucket sizes; written last, so a missing manifest
                   indicates an incomplete store

Fetching a document takes three reads: a pilot, an index entry and the token ids. Writes are atomic
(temporary file, then rename) and idempotent, so task retries after executor loss are safe. The file
system must be accessible to both Spark and PyArrow, e.g. HDFS, S3, GCS or a shared mount.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod, struct, xxhash64

from assaynet.llm import perfect_hash
from assaynet.llm.arrays import to_binary_array, flatten_lists, sizes_to_offsets
from assaynet.llm.expressions import text_of
from assaynet.llm.frames import scratch, iter_slices
from assaynet.llm.tokenizer_files import BatchTokenizer

SHARD_TOKENS = 32 << 20
BUCKET_KEYS = 100_000

_INDEX_ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<u4"), ("offset", "<u4"), ("length", "<u4")]
)
_BUCKET_PREFIX = "bucket:"
_READ_TOKENS = 2 << 20
# Larger slices have a lower proportion of distinct chunks to encode.
_SLICE_BYTES = 16 << 20


@dataclass(frozen=True)
class TokenStore:
    """Reader for an existing token store, holding its path and manifest metadata."""

    path: str
    dtype: str
    end_id: int
    shard_names: list[str]
    shard_tokens: list[int]
    bucket_keys: list[int]

    @classmethod
    def open(cls, path: str) -> TokenStore:
        """Open a complete store by reading its manifest."""
        with _open_input_file(f"{path}/manifest.json") as manifest_file:
            return cls(path, **json.loads(manifest_file.read()))

    @cached_property
    def shard_starts(self) -> np.ndarray:
        """The global token offset of each shard, followed by the total token count."""
        return sizes_to_offsets(np.array(self.shard_tokens, np.int64))

    def get(self, key: int | str) -> np.ndarray | None:
        """Return a document's token ids, including the end id, or None if the key is unknown.

        Does not require a Spark session.
        """
        bucket = _hash_key(f"{_BUCKET_PREFIX}{key}") % len(self.bucket_keys)
        n_keys = self.bucket_keys[bucket]
        fingerprint = np.array([_hash_key(str(key))])
        if not n_keys:
            return None
        with _open_input_file(_index_file(self.path, bucket)) as index_file:
            (group,) = perfect_hash.assign_groups(fingerprint, n_keys)
            pilot = _read_array(index_file, perfect_hash.PILOT_DTYPE, group, 1)
            (slot,) = perfect_hash.compute_slots(fingerprint, pilot, n_keys)
            (entry,) = _read_array(
                index_file, _INDEX_ENTRY_DTYPE, slot, 1, skip=_pilot_bytes(n_keys)
            )
        if entry["fingerprint"] != fingerprint[0]:
            return None
        with self._open_shard(entry["shard"]) as shard_file:
            return _read_array(
                shard_file, np.dtype(self.dtype), entry["offset"], entry["length"]
            )

    def fetch(self, keys_df: DataFrame, key_col: str = "doc_id") -> DataFrame:
        """Look up keys in bulk, returning one row per distinct key found in the store.

        ``start`` is the document's global token offset and ``n_tokens`` its length. ``ids`` holds
        its token ids as little-endian uint32. Only keys and offsets are shuffled, never token ids.
        """
        key = col("key")
        distinct_keys_df = (
            keys_df.select(col(key_col).alias("key")).filter(key.isNotNull()).distinct()
        )
        key_field = f"key {distinct_keys_df.schema[0].dataType.simpleString()}"
        return (
            distinct_keys_df.withColumns(_hashes(key, len(self.bucket_keys)))
            .groupBy("bucket")
            .applyInArrow(
                lambda rows: self._locate(rows),
                f"{key_field}, shard bigint, offset bigint, length bigint",
            )
            .repartition(max(len(self.shard_names), 1), "shard")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                self._read_ids,
                f"{key_field}, start bigint, n_tokens bigint, ids binary",
            )
            .withColumnRenamed("key", key_col)
        )

    def _locate(self, rows: pa.Table) -> pa.Table:
        bucket = rows["bucket"][0].as_py()
        fingerprints = rows["fingerprint"].to_numpy()
        entries, found = np.zeros(len(rows), _INDEX_ENTRY_DTYPE), np.zeros(
            len(rows), bool
        )
        if n_keys := self.bucket_keys[bucket]:
            with _open_input_file(_index_file(self.path, bucket)) as index_file:
                pilots = _read_array(
                    index_file,
                    perfect_hash.PILOT_DTYPE,
                    0,
                    perfect_hash.pilot_count(n_keys),
                )
                hash_table = _read_array(
                    index_file, _INDEX_ENTRY_DTYPE, 0, n_keys, skip=_pilot_bytes(n_keys)
                )
            key_pilots = pilots[perfect_hash.assign_groups(fingerprints, n_keys)]
            entries = hash_table[
                perfect_hash.compute_slots(fingerprints, key_pilots, n_keys)
            ]
            found = entries["fingerprint"] == fingerprints
        locations = {
            name: entries[name].astype(np.int64)
            for name in ("shard", "offset", "length")
        }
        return pa.table({"key": rows["key"], **locations}).filter(found)

    def _read_ids(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            lengths = batch["length"].to_numpy()
            boundaries = np.flatnonzero(
                np.diff(shard_ids) | np.diff(np.cumsum(lengths) // _READ_TOKENS)
            )
            for rows in np.split(np.arange(len(batch)), boundaries + 1):
                shard_id = shard_ids[rows[0]]
                offsets = batch["offset"].to_numpy()[rows]
                with self._open_shard(shard_id) as shard_file:
                    spans = zip(offsets, lengths[rows])
                    ids = [
                        _read_array(shard_file, np.dtype(self.dtype), *span)
                        for span in spans
                    ]
                columns = {
                    "key": batch["key"].take(rows),
                    "start": self.shard_starts[shard_id] + offsets,
                    "n_tokens": lengths[rows],
                    "ids": to_binary_array(
                        np.concatenate(ids, dtype="<u4"),
                        sizes_to_offsets(lengths[rows]),
                    ),
                }
                yield pa.record_batch(columns)

    def _open_shard(self, shard_id: int) -> pa.NativeFile:
        return _open_input_file(f"{self.path}/tokens/{self.shard_names[shard_id]}")


def write_tokens(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    key_col: str = "doc_id",
    text_col: str = "text",
    shard_tokens: int = SHARD_TOKENS,
    bucket_keys: int = BUCKET_KEYS,
) -> TokenStore:
    """Tokenize each document, append ``end_id``, and write a new store in ascending key order.

    Keys are integers or strings. A null or empty text is stored as the end id alone. All rows are
    written, null keys first, but only the first row of each non-null key is indexed. Raises
    ``FileExistsError`` if ``path`` already exists.
    """
    file_system, fs_path = fs.FileSystem.from_uri(_as_uri(path))
    if file_system.get_file_info(fs_path).type != fs.FileType.NotFound:
        raise FileExistsError(path)
    if not 0 <= end_id < 1 << 32:
        raise ValueError("the end id must fit in 32 bits without a sign")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    dtype = (
        "<u2" if max(BatchTokenizer(tokenizer_json).max_id, end_id) < 1 << 16 else "<u4"
    )
    tokenizer_json_bc = docs_df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        writer = _ShardWriter(path, TaskContext.get().partitionId())
        for batch in batches:
            tokenizer = tokenizer or BatchTokenizer(tokenizer_json_bc.value)
            for row_slice in iter_slices(
                batch["text"], min(_SLICE_BYTES, shard_tokens)
            ):
                ids, offsets = flatten_lists(tokenizer.encode(batch["text"][row_slice]))
                terminated_ids = np.insert(
                    ids.to_numpy().astype(dtype), offsets[1:], end_id
                )
                yield writer.append(
                    batch["key"][row_slice], terminated_ids, np.diff(offsets) + 1
                )
                if writer.size >= shard_tokens:
                    writer.finish_shard()
        writer.finish_shard()

    # The text hash breaks ties within a key and lets a skewed key span multiple partitions.
    sort_cols = ("key", xxhash64("text"))
    texts_df = docs_df.select(
        col(key_col).alias("key"), text_of(text_col).alias("text")
    )
    key_field = f"key {texts_df.schema[0].dataType.simpleString()}"
    with scratch(docs_df.sparkSession, "token-places") as materialize:
        locations_df = materialize(
            texts_df.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .mapInArrow(
                write_shards, f"{key_field}, shard string, offset bigint, length bigint"
            )
        )
        shard_sizes = dict(
            sorted(locations_df.groupBy("shard").sum("length").collect())
        )
        bucket_sizes = _write_index(locations_df, path, list(shard_sizes), bucket_keys)
    store = TokenStore(
        path, dtype, end_id, list(shard_sizes), list(shard_sizes.values()), bucket_sizes
    )
    manifest = {name: value for name, value in asdict(store).items() if name != "path"}
    _write_atomically(f"{path}/manifest.json", [json.dumps(manifest).encode()])
    return store


class _ShardWriter:
    """Writes the shards of one partition, named so that all shards sort in key order."""

    def __init__(self, path: str, partition_id: int) -> None:
        self._path, self._partition = path, partition_id
        self._number, self._parts, self.size = 0, [], 0

    @property
    def _name(self) -> str:
        return f"{self._partition:08d}-{self._number:06d}.bin"

    def append(
        self, keys: pa.Array, ids: np.ndarray, lengths: np.ndarray
    ) -> pa.RecordBatch:
        """Buffer documents in the current shard and return their locations."""
        offsets = self.size + sizes_to_offsets(lengths)[:-1]
        self._parts.append(ids)
        self.size += len(ids)
        shard_names = pa.repeat(self._name, len(keys))
        return pa.record_batch(
            {"key": keys, "shard": shard_names, "offset": offsets, "length": lengths}
        )

    def finish_shard(self) -> None:
        """Flush the current shard and start a new one. Does nothing if the shard is empty."""
        if self._parts:
            _write_atomically(f"{self._path}/tokens/{self._name}", self._parts)
            self._number, self._parts, self.size = self._number + 1, [], 0


def _write_index(
    locations_df: DataFrame, path: str, shard_names: list[str], bucket_keys: int
) -> list[int]:
    """Write one perfect hash per bucket of about ``bucket_keys`` keys; return the bucket sizes."""
    n_buckets = locations_df.count() // bucket_keys + 1
    shard_names_bc = locations_df.sparkSession.sparkContext.broadcast(
        np.array(shard_names, "S")
    )

    def write_bucket(rows: pa.Table) -> pa.Table:
        bucket = rows["bucket"][0].as_py()
        fingerprints = rows["fingerprint"].to_numpy()
        pilots = perfect_hash.find_pilots(fingerprints)
        key_pilots = pilots[perfect_hash.assign_groups(fingerprints, len(rows))]
        slots = perfect_hash.compute_slots(fingerprints, key_pilots, len(rows))
        entries = np.zeros(len(rows), _INDEX_ENTRY_DTYPE)
        for name in ("fingerprint", "offset", "length"):
            entries[name][slots] = rows[name].to_numpy()
        key_shards = rows["shard"].to_numpy().astype("S")
        entries["shard"][slots] = np.searchsorted(shard_names_bc.value, key_shards)
        _write_atomically(_index_file(path, bucket), [pilots, entries.tobytes()])
        return pa.table({"bucket": [bucket], "n_keys": [len(rows)]})

    bucket_sizes = dict(
        locations_df.filter(col("key").isNotNull())
        .groupBy("key")
        .agg(F.min(struct("shard", "offset", "length")).alias("first"))
        .select("key", "first.*")
        .withColumns(_hashes(col("key"), n_buckets))
        .drop("key")
        .groupBy("bucket")
        .applyInArrow(write_bucket, "bucket bigint, n_keys bigint")
        .collect()
    )
    return [bucket_sizes.get(bucket, 0) for bucket in range(n_buckets)]


def _hashes(key: Column, n_buckets: int) -> dict[str, Column]:
    """Return the fingerprint and bucket columns for a key.

    The two hashes are independent, so fingerprint collisions only matter within a bucket.
    """
    key_str = key.cast("string")
    bucket = pmod(xxhash64(concat(lit(_BUCKET_PREFIX), key_str)), lit(n_buckets))
    return {"fingerprint": xxhash64(key_str), "bucket": bucket}


def _hash_key(key_str: str) -> int:
    """Hash a string to the same value as Spark's ``xxhash64``."""
    return int.from_bytes(xxhash.xxh64_digest(key_str.encode(), seed=42), signed=True)


def _pilot_bytes(n_keys: int) -> int:
    return perfect_hash.pilot_count(n_keys) * perfect_hash.PILOT_DTYPE.itemsize


def _index_file(path: str, bucket: int) -> str:
    return f"{path}/index/{bucket:08d}.mph"


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, skip: int = 0
) -> np.ndarray:
    data = file.read_at(int(count) * dtype.itemsize, skip + int(start) * dtype.itemsize)
    return np.frombuffer(data, dtype, count)


def _as_uri(path: str) -> str:
    return path if ":/" in path else Path(path).absolute().as_uri()


def _open_input_file(path: str) -> pa.NativeFile:
    file_system, fs_path = fs.FileSystem.from_uri(_as_uri(path))
    return file_system.open_input_file(fs_path)


def _write_atomically(path: str, parts: Iterable[bytes | np.ndarray]) -> None:
    file_system, fs_path = fs.FileSystem.from_uri(_as_uri(path))
    parent_dir = fs_path.rpartition("/")[0]
    tmp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(tmp_path) as stream:
        for part in parts:
            stream.write(part)
    file_system.move(tmp_path, fs_path)
