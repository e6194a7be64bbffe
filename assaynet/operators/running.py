"""Skew-tolerant running sums, minima and maxima within groups of any size.

A window processes each group in one task, which fails when one group holds much of the table. Such
groups are split into blocks by ranges of the order column instead. Per-block aggregates give each
block the result of all preceding blocks, so the window only has to span one block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    greatest,
    least,
    shiftright,
    struct,
)

from assaynet.functions.scalars import ColumnOrName
from assaynet.runtime import shuffle_partitions

# Groups up to this size use a plain window.
BLOCK_ROWS = 100_000

# Above this many large groups, their keys are not broadcast and every group is split into blocks.
_MAX_LARGE_GROUPS = 10_000

_BLOCKS_PER_PARTITION = 4
_SAMPLES_PER_BLOCK = 50
_BLOCK = "_block"


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over a group's rows, from its first row up to the window bound ``end``."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    end: int


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def running_sum(value: ColumnOrName) -> WindowAggregate:
    """Define a cumulative sum up to and including the current row."""
    return WindowAggregate(value, F.sum, _null_safe_add, Window.currentRow)


def running_max(value: ColumnOrName) -> WindowAggregate:
    """Define a cumulative maximum up to and including the current row."""
    return WindowAggregate(value, F.max, greatest, Window.currentRow)


def running_min(value: ColumnOrName) -> WindowAggregate:
    """Define a cumulative minimum up to and including the current row."""
    return WindowAggregate(value, F.min, least, Window.currentRow)


def preceding_min(value: ColumnOrName) -> WindowAggregate:
    """Define a cumulative minimum that excludes the current row."""
    return WindowAggregate(value, F.min, least, -1)


def group_sum(value: ColumnOrName) -> WindowAggregate:
    """Define a sum over the whole group, repeated on each row."""
    return WindowAggregate(value, F.sum, _null_safe_add, Window.unboundedFollowing)


def group_max(value: ColumnOrName) -> WindowAggregate:
    """Define a maximum over the whole group, repeated on each row."""
    return WindowAggregate(value, F.max, greatest, Window.unboundedFollowing)


@dataclass(frozen=True)
class GroupOrder:
    """A grouping by ``keys``, ordered by a numeric column that is unique within each group.

    ``cut`` adds a block ID that is non-decreasing in the order column. It is None if a size check
    showed that every group fits in one task. ``large`` holds the oversized groups' keys, if known.
    """

    keys: Sequence[str]
    order: str
    cut: Callable[[DataFrame], DataFrame] | None = None
    large: DataFrame | None = None

    @classmethod
    def by_quantiles(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_col: str,
        block_rows: int = BLOCK_ROWS,
    ) -> GroupOrder:
        """Split at sampled quantiles of ``order_col`` if any group's count exceeds ``block_rows``.

        Sampling only affects how evenly the blocks are sized, never the results.
        """
        group_sizes = df.groupBy(*keys).count()
        max_size, n_rows = group_sizes.agg(F.max("count"), F.sum("count")).first()
        if not max_size or max_size <= block_rows:
            return cls(keys, order_col)
        n_blocks = min(math.ceil(n_rows / block_rows), _max_block_count(df))
        position = col(order_col).cast("double").alias("_position")
        sample = df.select(position).sample(
            min(1.0, n_blocks * _SAMPLES_PER_BLOCK / n_rows), 0
        )
        bucketizer = QuantileDiscretizer(
            numBuckets=n_blocks,
            inputCol="_position",
            outputCol=_BLOCK,
            relativeError=0.1 / n_blocks,
        ).fit(sample)
        return cls(
            keys,
            order_col,
            lambda input_df: bucketizer.transform(input_df.select("*", position)),
        )

    @classmethod
    def by_span(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_col: str,
        block_rows: int = BLOCK_ROWS,
    ) -> GroupOrder:
        """Split an integer ``order_col`` into ranges of ``block_rows`` if any group is oversized."""
        oversized = df.groupBy(*keys).count().filter(col("count") > block_rows)
        collected = oversized.limit(_MAX_LARGE_GROUPS + 1).toArrow()
        if not collected.num_rows:
            return cls(keys, order_col)
        can_broadcast = collected.num_rows <= _MAX_LARGE_GROUPS
        large_groups = (
            broadcast(df.sparkSession.createDataFrame(collected))
            if can_broadcast
            else None
        )
        block_id = floor(col(order_col) / block_rows)
        return cls(
            keys,
            order_col,
            lambda input_df: input_df.withColumn(_BLOCK, block_id),
            large_groups,
        )

    @classmethod
    def by_hash(cls, df: DataFrame, keys: Sequence[str], order_col: str) -> GroupOrder:
        """Split a 64-bit hash column on its leading bits, giving even blocks without a scan."""
        block_id = shiftright(order_col, 64 - _max_block_count(df).bit_length())
        return cls(
            keys, order_col, lambda input_df: input_df.withColumn(_BLOCK, block_id)
        )

    def separate(self, df: DataFrame) -> list[tuple[DataFrame, GroupOrder]]:
        """Return (DataFrame, ordering) pairs so that only large groups, if known, use blocks."""
        if self.large is None or not self.keys:
            return [(df, self)]
        join_condition = [df[key].eqNullSafe(self.large[key]) for key in self.keys]
        return [
            (
                df.join(self.large, join_condition, "left_anti"),
                GroupOrder(self.keys, self.order),
            ),
            (df.join(self.large, join_condition, "left_semi"), self),
        ]

    def accumulate(self, df: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add one column per window aggregate. Nulls are ignored, as in standard aggregates."""
        if self.cut is None:
            return df.withColumns(
                {
                    name: _aggregate_over_window(
                        agg, agg.value, self.keys, self.order, agg.end
                    )
                    for name, agg in aggregates.items()
                }
            )
        # A struct join key lets null keys match and lets the window reuse the join's partitioning.
        blocks = self.cut(df).withColumn("_part", struct(*self.keys, _BLOCK))
        result_cols = []
        for name, agg in aggregates.items():
            result = col(f"_carried_{name}")
            if agg.end != Window.unboundedFollowing:
                within_block = _aggregate_over_window(
                    agg, agg.value, ["_part"], self.order, agg.end
                )
                result = agg.combine(result, within_block)
            result_cols.append(result.alias(name))
        joined = blocks.join(self._carried(blocks, aggregates), "_part")
        return joined.select(*df.columns, *result_cols)

    def _carried(
        self, blocks: DataFrame, aggregates: dict[str, WindowAggregate]
    ) -> DataFrame:
        """Compute each block's carry-in: the aggregate of preceding blocks or the whole group."""
        block_aggs = blocks.groupBy("_part").agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        keys = [f"_part.{key}" for key in self.keys]
        carry_cols = []
        for name, agg in aggregates.items():
            end = agg.end if agg.end == Window.unboundedFollowing else -1
            value = _aggregate_over_window(agg, name, keys, f"_part.{_BLOCK}", end)
            carry_cols.append(value.alias(f"_carried_{name}"))
        return block_aggs.select("_part", *carry_cols)


def _aggregate_over_window(
    agg: WindowAggregate,
    value: ColumnOrName,
    keys: Sequence[str],
    order_col: str,
    end: int,
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, end)
    )
    return agg.aggregate(value).over(window)


def _max_block_count(df: DataFrame) -> int:
    """Return the block limit. More blocks would add per-block aggregates but no parallelism."""
    return _BLOCKS_PER_PARTITION * shuffle_partitions(df.sparkSession)
