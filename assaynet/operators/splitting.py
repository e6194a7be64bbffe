"""Seeded, exact-size sampling for validation splits, folds, samples and per-epoch shuffles.

Each row is assigned a hash of the seed and its unique key, so results are independent of row order
and partitioning. Sampling exactly k rows of a class means selecting its k smallest hashes. A few
histogram passes over the keys find the k-th smallest, and each row's hash is then compared with
that cutoff. The rows themselves are never sorted or shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, shiftright, when, xxhash64

from assaynet import defaults
from assaynet.functions.labels import lookup
from assaynet.operators.running import GroupOrder, running_sum
from assaynet.runtime import cached, collect_bounded

TRAIN = "train"
VALID = "valid"

# Each pass splits into 2 ** 12 buckets. Buckets of up to _LAST_PASS_ROWS rows need one final pass.
_BITS_PER_PASS = 12
_LAST_PASS_ROWS = 50_000
_MAX_HISTOGRAM_ROWS = 4_000_000

ClassSizes = Mapping[int, int]


def draw(key: Sequence[str], seed: int) -> Column:
    """Return a pseudo-random 64-bit hash of the seed and the row key."""
    return xxhash64(lit(seed).cast("long"), *key)


def allocate_validation_counts(sizes: ClassSizes, valid_share: float) -> dict[int, int]:
    """Allocate ``valid_share`` of all rows, rounded up, to classes by the largest remainder method.

    Ties go to the lower class label.
    """
    if not 0 < valid_share < 1:
        raise ValueError(
            f"the validation share must lie between 0 and 1, not {valid_share}"
        )
    total = sum(sizes.values())
    n_valid = _ceil_fraction(total, valid_share)
    if 1 in sizes.values():
        raise ValueError(
            f"a class of one row cannot be split; the class sizes are {dict(sizes)}"
        )
    if min(n_valid, total - n_valid) < len(sizes):
        raise ValueError(
            f"splits of {total - n_valid} and {n_valid} rows are too small for the {len(sizes)} "
            "classes"
        )
    counts = {label: size * n_valid // total for label, size in sizes.items()}
    labels_by_remainder = sorted(
        sizes, key=lambda label: (-(sizes[label] * n_valid % total), label)
    )
    for label in labels_by_remainder[: n_valid - sum(counts.values())]:
        counts[label] += 1
    return counts


def stratified_split(
    df: DataFrame,
    key: Sequence[str],
    valid_share: float = defaults.VALIDATION_FRACTION,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Add ``split``, holding out exactly :func:`allocate_validation_counts` rows per ``label``."""

    def get_cutoff_ranks(sizes: ClassSizes) -> dict[int, list[int]]:
        return {
            label: [count]
            for label, count in allocate_validation_counts(sizes, valid_share).items()
        }

    part, _ = _bucketize_by_rank(df, draw(key, seed), get_cutoff_ranks)
    return df.withColumn("split", when(part == 0, VALID).otherwise(TRAIN))


def stratified_folds(
    df: DataFrame, key: Sequence[str], folds: int, seed: int = defaults.SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column. Within a ``label``, fold sizes differ by at most 1."""
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {folds}")

    def get_cutoff_ranks(sizes: ClassSizes) -> dict[int, list[int]]:
        return {
            label: [n * i // folds for i in range(1, folds)]
            for label, n in sizes.items()
        }

    part, _ = _bucketize_by_rank(df, draw(key, seed), get_cutoff_ranks)
    return df.withColumn("fold", part)


def stratified_sample(
    df: DataFrame, key: Sequence[str], fraction: float, seed: int = defaults.SEED
) -> DataFrame:
    """Sample ``fraction`` of each ``label``, rounded up; ``class_rows`` is the full class size."""
    if not 0 < fraction <= 1:
        raise ValueError(
            f"the sampled share must be above 0 and at most 1, not {fraction}"
        )

    def get_cutoff_ranks(sizes: ClassSizes) -> dict[int, list[int]]:
        return {
            label: [_ceil_fraction(size, fraction)] for label, size in sizes.items()
        }

    part, sizes = _bucketize_by_rank(df, draw(key, seed), get_cutoff_ranks)
    return df.where(part == 0).withColumn(
        "class_rows", lookup("label", sizes).cast("long")
    )


def shuffle_per_epoch(
    df: DataFrame, key: Sequence[str], epochs: int, seed: int = defaults.SEED
) -> DataFrame:
    """Reshuffle the keys for each ``epoch``; ``place`` is the contiguous, zero-based position."""
    epoch_keys_df = df.select(explode(lit(list(range(epochs)))).alias("epoch"), *key)
    return with_shuffle_position(epoch_keys_df, key, seed)


def with_shuffle_position(
    df: DataFrame, key: Sequence[str], seed: int = defaults.SEED
) -> DataFrame:
    """Add ``place``, each row's position in the shuffled order of its ``epoch``."""
    hashed_df = df.withColumn("_draw", draw(["epoch", *key], seed))
    order = GroupOrder.by_hash(hashed_df, ["epoch"], "_draw")
    ranked_df = order.accumulate(hashed_df, turn=running_sum(lit(1)))
    return ranked_df.select(*df.columns, (col("turn") - 1).alias("place"))


def _ceil_fraction(count: int, fraction: float) -> int:
    """Return ``ceil(fraction * count)`` using exact arithmetic, so 0.07 of 100 is 7, not 8."""
    return math.ceil(Fraction(str(fraction)) * count)


class _RankSearch(NamedTuple):
    """Search state for the ``rank``-th smallest hash among a class's ``rows`` in one bucket."""

    label: int
    rank: int
    bucket: int = 0
    rows: int = 0

    def narrowed(self, histogram: pd.DataFrame) -> _RankSearch:
        """Narrow the search to the sub-bucket that contains the target rank."""
        cum_counts = histogram["count"].cumsum().to_numpy()
        index = np.searchsorted(cum_counts, self.rank)
        bucket = int(histogram["bucket"].iloc[index])
        n_rows = int(histogram["count"].iloc[index])
        return _RankSearch(
            self.label, self.rank - int(cum_counts[index]) + n_rows, bucket, n_rows
        )


def _bucketize_by_rank(
    df: DataFrame,
    row_hash: Column,
    ranks_fn: Callable[[ClassSizes], Mapping[int, Sequence[int]]],
) -> tuple[Column, ClassSizes]:
    """Split each class, ordered by hash, after the cutoff ranks returned by ``ranks_fn``.

    Returns a column with the number of cutoffs preceding each row, and the class sizes.
    """
    with cached(df.select("label", row_hash.alias("draw"))) as hashed_df:
        shift = 64 - _BITS_PER_PASS
        histograms = _collect_histograms(hashed_df, shift)
        sizes = {
            label: int(histogram["count"].sum())
            for label, histogram in histograms.items()
        }
        ranks = ranks_fn(sizes)
        searches = [
            _RankSearch(label, rank).narrowed(histograms[label])
            for label in ranks
            for rank in ranks[label]
            if rank
        ]
        while shift and searches:
            searches, shift = _refine_searches(hashed_df, searches, shift)
    if any(search.rank != search.rows for search in searches):
        raise ValueError("an exact draw needs a key that is unique")

    part_by_label = {label: lit(list(ranks[label]).count(0)) for label in ranks}
    for search in searches:
        part_by_label[search.label] += (row_hash > search.bucket).cast("int")
    return lookup("label", part_by_label).cast("int"), sizes


def _refine_searches(
    hashed_df: DataFrame, searches: list[_RankSearch], shift: int
) -> tuple[list[_RankSearch], int]:
    """Subdivide the buckets that contain a target hash. At shift 0, a bucket is the hash itself."""
    is_last_pass = max(search.rows for search in searches) <= _LAST_PASS_ROWS
    bits = shift if is_last_pass else min(shift, _BITS_PER_PASS)
    bucket = shiftright("draw", shift)
    in_target_bucket = lit(False)
    for search in searches:
        in_target_bucket |= (col("label") == search.label) & (bucket == search.bucket)
    histograms = _collect_histograms(hashed_df.where(in_target_bucket), shift - bits)
    refined = []
    for search in searches:
        histogram = histograms[search.label]
        bucket_mask = histogram["bucket"].to_numpy() >> bits == search.bucket
        refined.append(search.narrowed(histogram[bucket_mask]))
    return refined, shift - bits


def _collect_histograms(hashed_df: DataFrame, shift: int) -> dict[int, pd.DataFrame]:
    """Collect each class's row counts per hash bucket, sorted by bucket."""
    counts_df = hashed_df.groupBy(
        "label", shiftright("draw", shift).alias("bucket")
    ).count()
    table = collect_bounded(
        counts_df, _MAX_HISTOGRAM_ROWS, "the histogram over all classes"
    )
    if table["label"].null_count:
        raise ValueError("rows without a label cannot be stratified")
    by_label = table.sort_by("bucket").to_pandas().groupby("label")
    return {int(label): histogram for label, histogram in by_label}
