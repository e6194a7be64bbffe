"""Pack a labelled DataFrame into dense shards once, for reuse by iterative jobs.

Rows are hash-partitioned by key, so each shard is a random sample of bounded size whose content
depends only on the data, not on the cluster or file layout. Validation rows go to separate shards
and do not affect the training shards. Each shard is one cached DataFrame row that stores its
matrices as bytes. A pass therefore needs no row shuffle or per-value conversion, and shards on a
lost executor are recomputed from lineage.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    isnotnull,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from assaynet.model.run import TRAIN_PART, VALID_PART
from assaynet.model.settings import DEFAULT_SETTINGS, TrainingSettings
from assaynet.operators.batches import as_matrix
from assaynet.operators.groups import with_row_key
from assaynet.operators.splitting import TRAIN, VALID
from assaynet.runtime import cached

# Reject settings that would put more than this many feature values (400 MB) in one shard.
_MAX_SHARD_READINGS = 50_000_000
_MAX_SHARDS_PER_TASK = 16

# Limits on the number of values and partial results received by a single task or collect.
_MAX_GATHERED_NUMBERS = 8_000_000
_MAX_FAN_IN = 1024

_PACKED = "number int, round int, features binary, labels binary, parts binary"
_PARTIAL = pa.schema({"slot": pa.int32(), "origin": pa.int32(), "numbers": pa.binary()})


class Shard(NamedTuple):
    """The rows of one shard. ``parts`` holds each row's split or fold ID."""

    number: int
    features: np.ndarray
    labels: np.ndarray
    parts: np.ndarray


class ShardLayout(NamedTuple):
    """The number of training shards, validation shards and rounds per epoch.

    Shard n belongs to round ``n % rounds``, and validation shards are numbered last.
    """

    learning: int
    validation: int
    rounds: int

    @classmethod
    def of(cls, rows: Mapping[int, int], settings: TrainingSettings) -> ShardLayout:
        """Compute the layout from per-part row counts, using the same rule for any table size."""
        n_valid = rows.get(VALID_PART, 0)
        n_train_shards = max(
            1, math.ceil((sum(rows.values()) - n_valid) / settings.shard_rows)
        )
        n_valid_shards = math.ceil(n_valid / settings.shard_rows)
        return cls(
            n_train_shards, n_valid_shards, min(n_train_shards, settings.merge_rounds)
        )

    @property
    def total(self) -> int:
        return self.learning + self.validation


@dataclass(frozen=True)
class ShardedDataset:
    """The cached shards, the number of ``rows`` in each part, and a ``digest`` of the content."""

    packed: DataFrame
    layout: ShardLayout
    width: int
    rows: dict[int, int]
    digest: str

    def total(
        self,
        map_fn: Callable[[Shard], Sequence[np.ndarray]],
        size: int,
        round_: int | None = None,
    ) -> list[np.ndarray]:
        """Apply ``map_fn`` to every shard, or to one round's shards, and sum the resulting vectors.
        ``size`` is the combined length of the vectors returned for one shard.

        Partial results are summed in shard order by a tree aggregation whose shape is fixed by the
        number of shards, so the totals are bitwise identical on any cluster.
        """
        width = self.width

        def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in range(batch.num_rows):
                    shard = _unpack_shard(batch, index, width)
                    with np.errstate(all="ignore"):
                        vectors = dict(enumerate(map_fn(shard)))
                    yield from _build_partials_table(shard.number, vectors).to_batches()

        def merge_partials(key: tuple, group: pa.Table) -> pa.Table:
            return _build_partials_table(key[0].as_py(), _sum_by_slot(group))

        schema = from_arrow_schema(_PARTIAL)
        fan_in = max(2, min(_MAX_FAN_IN, _MAX_GATHERED_NUMBERS // max(size, 1)))
        packed_df = (
            self.packed if round_ is None else self.packed.where(col("round") == round_)
        )
        partials_df = packed_df.mapInArrow(map_shards, schema)
        n_partials = self.layout.total
        while n_partials > fan_in:
            partials_df = partials_df.groupBy(
                expr(f"origin div {fan_in}")
            ).applyInArrow(merge_partials, schema)
            n_partials = math.ceil(n_partials / fan_in)
        return list(_sum_by_slot(partials_df.toArrow()).values())


def split_to_part_id() -> Column:
    """Map ``split`` to its part ID, or to null if it is neither train nor valid."""
    return when(col("split") == TRAIN, TRAIN_PART).when(
        col("split") == VALID, VALID_PART
    )


@contextmanager
def sharded(
    examples: DataFrame,
    width: int,
    key: Sequence[str] = (),
    part: Column | None = None,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> Iterator[ShardedDataset]:
    """Pack usable examples into shards that stay cached until the context exits.

    ``key`` lists the columns that identify a row. Without a key, rows are hashed by content, and
    frequent duplicates are numbered so that they also spread across shards. ``part`` defaults to
    :func:`split_to_part_id`, and rows with a null part are dropped.
    """
    part = split_to_part_id() if part is None else part
    df = examples.select(*key, "label", "features", part.cast("int").alias("part"))
    df = df.where(isnotnull("part"))
    sizes, digest = _count_and_checksum(df)
    if min(sum(sizes.values()), settings.shard_rows) * width > _MAX_SHARD_READINGS:
        raise ValueError(
            f"{settings.shard_rows} rows of {width} features are too many for a shard"
        )
    layout = ShardLayout.of(sizes, settings)
    if not key:
        df = with_row_key(df, max_alike=settings.shard_rows // 100 + 1)
        key = ["row_key"]

    def pack_shard(group: pa.Table) -> pa.Table:
        group, shard_number = group.sort_by("draw"), group["shard"][0].as_py()
        return pa.table(
            {
                "number": pa.array([shard_number], pa.int32()),
                "round": pa.array([shard_number % layout.rounds], pa.int32()),
                "features": [as_matrix(group["features"], width).tobytes()],
                "labels": [group["label"].to_numpy().tobytes()],
                "parts": [group["part"].to_numpy().tobytes()],
            }
        )

    row_hash = xxhash64(lit("shard"), *key)
    shard = when(
        col("part") != VALID_PART, pmod(row_hash, lit(layout.learning))
    ).otherwise(layout.learning + pmod(row_hash, lit(layout.validation or 1)))
    # Assign consecutive shards to each task so that it has work in every round.
    cores = examples.sparkSession.sparkContext.defaultParallelism
    parallelism = min(cores, math.ceil(layout.total / layout.rounds))
    n_tasks = max(parallelism, math.ceil(layout.total / _MAX_SHARDS_PER_TASK))
    assigned_df = df.select(
        shard.alias("shard"),
        row_hash.alias("draw"),
        col("features").cast("array<double>"),
        col("label").cast("int"),
        "part",
    ).withColumn("task", expr(f"int(shard * {n_tasks} div {layout.total})"))
    grouped = assigned_df.repartitionById(n_tasks, "task").groupBy("task", "shard")
    with cached(grouped.applyInArrow(pack_shard, _PACKED)) as packed_df:
        yield ShardedDataset(packed_df, layout, width, sizes, digest)


def _count_and_checksum(rows: DataFrame) -> tuple[dict[int, int], str]:
    """Return the row count per part and an order-independent checksum of all rows."""
    row_hash = xxhash64(*rows.columns)
    totals_df = rows.groupBy("part").agg(
        count("*"), bit_xor(row_hash), F.sum(shiftright(row_hash, 44))
    )
    part_stats = sorted(tuple(row) for row in totals_df.collect())
    return {part: size for part, size, *_ in part_stats}, repr(part_stats)


def _unpack_shard(batch: pa.RecordBatch, index: int, width: int) -> Shard:
    def read_array(name: str, dtype: type) -> np.ndarray:
        return np.frombuffer(batch[name][index].as_buffer(), dtype)

    features = read_array("features", np.float64).reshape(-1, width)
    shard_number = batch["number"][index].as_py()
    return Shard(
        shard_number,
        features,
        read_array("labels", np.int32),
        read_array("parts", np.int32),
    )


def _build_partials_table(origin: int, vectors: dict[int, np.ndarray]) -> pa.Table:
    buffers = [np.asarray(vector, np.float64).tobytes() for vector in vectors.values()]
    return pa.table([list(vectors), [origin] * len(vectors), buffers], schema=_PARTIAL)


def _sum_by_slot(partials: pa.Table) -> dict[int, np.ndarray]:
    ordered = partials.sort_by([("slot", "ascending"), ("origin", "ascending")])
    totals = {}
    for slot, buffer in zip(
        ordered["slot"].to_pylist(), ordered["numbers"].to_pylist()
    ):
        totals[slot] = totals.get(slot, 0.0) + np.frombuffer(buffer)
    return totals
