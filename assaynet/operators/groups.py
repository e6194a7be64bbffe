"""Per-key operations that handle data skew from hot keys or heavily duplicated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_last,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    transform,
    xxhash64,
)

from assaynet.functions.scalars import ColumnOrName
from assaynet.runtime import BROADCAST_ROWS, shuffle_partitions, new_scratch_path
from assaynet.sources.storage import write_table

# Maximum number of duplicates of one row that a single task enumerates.
COPIES_PER_TASK = 100_000

_LOOKUP_SALTS = 1024


def top_n_per_group(
    frame: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    place: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per group, with a 1-based row number in column ``place``.

    The per-group limit is applied within each input partition before the shuffle. Spark does this
    automatically for small limits; for larger ones it is done explicitly.
    """

    def take_top_n(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn(place, row_number).filter(col(place) <= limit)

    if not by:
        # The global limit leaves only the top rows, all in a single partition.
        return take_top_n(frame.orderBy(*order_by).limit(limit), [spark_partition_id()])
    if limit > int(
        frame.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        frame = take_top_n(frame, [*by, spark_partition_id()])
    return take_top_n(frame, by)


def latest_per_key(
    frame: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by ``recency_cols``, treating nulls as oldest."""
    order_by = [desc_nulls_last(name) for name in recency_cols]
    return top_n_per_group(frame, keys, order_by, 1, place="_place").drop("_place")


def content_hash(frame: DataFrame) -> Column:
    """Hash all columns of each row. Spark's hash skips nulls, so null positions are hashed too."""
    null_flags = [
        transform(name, isnull) if dtype.startswith("array") else isnull(name)
        for name, dtype in frame.dtypes
    ]
    return xxhash64(*frame.columns, *null_flags)


def with_row_key(
    frame: DataFrame, max_alike: int = 1, *, hashed: bool = False
) -> DataFrame:
    """Add ``row_key``, a 64-bit surrogate key that is independent of file layout and row order.

    The key is the row's :func:`content_hash`. If more than ``max_alike`` rows are identical, each
    is rehashed with its duplicate index. Duplicates are detected by counting hashes, then numbered
    once and materialized. Other rows are not shuffled unless there are too many duplicate hashes
    to broadcast.

    Set ``hashed`` if ``row_key`` already holds the content hash, to avoid recomputing it.
    """
    keyed_df = frame if hashed else frame.withColumn("row_key", content_hash(frame))
    duplicate_counts_df = (
        keyed_df.groupBy("row_key").count().filter(col("count") > max_alike)
    )
    is_rare = (col("count") <= COPIES_PER_TASK).alias("is_rare")
    collected_keys = (
        duplicate_counts_df.select("row_key", is_rare)
        .limit(BROADCAST_ROWS + 1)
        .toArrow()
    )
    if not collected_keys.num_rows:
        return keyed_df
    duplicate_keys_df = duplicate_counts_df.select("row_key")
    all_rare = False
    if collected_keys.num_rows <= BROADCAST_ROWS:
        duplicate_keys_df = broadcast(
            frame.sparkSession.createDataFrame(collected_keys.select(["row_key"]))
        )
        all_rare = all(collected_keys["is_rare"].to_pylist())
    duplicates_df = number_copies(
        keyed_df.join(duplicate_keys_df, "row_key", "left_semi"), all_rare=all_rare
    )
    rekeyed_df = duplicates_df.withColumn("row_key", xxhash64("row_key", "copy")).drop(
        "copy"
    )
    materialized_df = write_table(
        rekeyed_df, new_scratch_path(frame.sparkSession, "copies")
    )
    return (
        keyed_df.join(duplicate_keys_df, "row_key", "left_anti")
        .unionByName(materialized_df)
        .select(*keyed_df.columns)
    )


def number_copies(
    frame: DataFrame, copies_per_task: int = COPIES_PER_TASK, *, all_rare: bool = False
) -> DataFrame:
    """Add ``copy``, a 0-based index within each set of identical rows.

    Duplicates are counted map-side, and heavily duplicated rows are re-expanded across many tasks.
    Set ``all_rare`` to skip that repartition when no row has more than ``copies_per_task`` copies.
    """
    n_copies = col("_copies")
    chunk_start = col("_first")
    counts_df = frame.groupBy(*frame.columns).agg(count("*").alias("_copies"))
    chunk_starts = sequence(lit(0), n_copies - 1, lit(copies_per_task))
    chunks_df = counts_df.withColumn("_first", explode(chunk_starts))
    if not all_rare:
        chunks_df = chunks_df.repartition(
            shuffle_partitions(frame.sparkSession), *frame.columns, chunk_start
        )
    copy_indices = sequence(
        chunk_start, least(chunk_start + copies_per_task, n_copies) - 1
    )
    return chunks_df.select(*frame.columns, explode(copy_indices).alias("copy"))


def salted_left_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    fact_id_col: str,
    source_df: DataFrame | None = None,
) -> DataFrame:
    """Left-join a lookup table that has one row per ``key`` but is too large to broadcast.

    Facts are salted by ``fact_id_col``, and each lookup row is replicated only for the salts its
    key uses. This spreads a hot key across many tasks, while a rare key needs just one copy. If
    ``facts_df`` is expensive to compute, pass its upstream ``source_df`` to derive the salts from.
    """
    salt = pmod(xxhash64(fact_id_col), lit(_LOOKUP_SALTS)).alias("_salt")
    salted_lookup_df = (
        (facts_df if source_df is None else source_df)
        .select(key, salt)
        .distinct()
        .join(lookup_df, key)
    )
    return (
        facts_df.select("*", salt)
        .join(salted_lookup_df, [key, "_salt"], "left")
        .drop("_salt")
    )
