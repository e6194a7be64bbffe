"""Per-site fine-tuning of a base network using exact row-by-row SGD.

Sites train in parallel, but updates within a site are sequential. To bound task memory and
duration, a large site's rows are split into consecutive segments of limited size. Single-segment
sites finish in one job. Each subsequent job trains the remaining sites on one segment and
checkpoints their parameters, so losing an executor recomputes at most one segment. The largest site
still determines the total runtime; if exact row order does not matter, use
:mod:`assaynet.operators.training` to distribute a site across the cluster.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, try_divide, when
from pyspark.sql.pandas.types import from_arrow_schema

from assaynet.model import Network, TrainingSettings, learning
from assaynet.operators.batches import as_matrix
from assaynet.operators.examples import filter_valid_examples
from assaynet.operators.running import GroupOrder, running_sum
from assaynet.operators.splitting import TRAIN, VALID
from assaynet.runtime import broadcast_if_small, shuffle_partitions, new_scratch_path
from assaynet.sources.storage import write_table

SEGMENT_ROWS = 100_000

# Three epochs in ``row_id`` order, with one update per row.
PER_ROW_SGD_SETTINGS = TrainingSettings(epochs=3, batch_size=1, stopping=None)

_STATE_SCHEMA = pa.schema(
    {
        "site_id": pa.int64(),
        "n_train": pa.int64(),
        "loss_sum": pa.float64(),
        "parameters": pa.list_(pa.float64()),
    }
)
_LOSSES_SCHEMA = pa.schema(
    {
        "site_id": pa.int64(),
        "rows": pa.int64(),
        "before": pa.float64(),
        "after": pa.float64(),
    }
)


@dataclass(frozen=True)
class SiteTuningResult:
    """Per-site ``parameters`` as (site_id, layer, src, dst, value) rows, and a loss ``report``."""

    parameters: DataFrame
    report: DataFrame


def fine_tune_per_site(
    examples_df: DataFrame,
    network: Network,
    settings: TrainingSettings = PER_ROW_SGD_SETTINGS,
    segment_rows: int = SEGMENT_ROWS,
) -> SiteTuningResult:
    """Train a copy of ``network`` on each site's training rows, in ``row_id`` order.

    The report contains each site's weighted training loss for the last epoch and its validation
    loss before and after fine-tuning. Rows with a null ``site_id`` and sites with no training rows
    are excluded.
    """
    scratch_dir = new_scratch_path(examples_df.sparkSession, "site-tuning")
    df = filter_valid_examples(examples_df, network.classes).where(isnotnull("site_id"))
    df = df.select("site_id", "row_id", "split", "label", "features")
    counts_df = df.groupBy("site_id", "split").count()
    max_rows, max_train_rows = counts_df.agg(
        F.max("count"), F.max(when(col("split") == TRAIN, col("count")))
    ).first()
    if (max_rows or 0) > segment_rows:
        df = _write_segments(df, segment_rows, f"{scratch_dir}/rows")
    else:
        df = df.withColumn("segment", lit(0))

    n_segments = math.ceil((max_train_rows or 1) / segment_rows)
    state_df = _train(
        df.where(col("split") == TRAIN), n_segments, network, settings, scratch_dir
    )
    losses_df = _validate(df.where(col("split") == VALID), state_df, network)
    report_df = state_df.join(losses_df, "site_id", "left").select(
        "site_id",
        "n_train",
        coalesce("rows", lit(0)).alias("n_valid"),
        (col("loss_sum") / col("n_train")).alias("train_loss"),
        try_divide("before", "rows").alias("val_loss_before"),
        try_divide("after", "rows").alias("val_loss_after"),
    )
    return SiteTuningResult(_explode_parameters(state_df, network), report_df)


def _write_segments(df: DataFrame, segment_rows: int, path: str) -> DataFrame:
    """Write rows partitioned by split and segment, so each job reads only the segment it needs."""
    group_order = GroupOrder.by_quantiles(
        df, ["site_id", "split"], "row_id", segment_rows
    )
    ranked_df = group_order.accumulate(df, turn=running_sum(lit(1)))
    segment = expr(f"int((turn - 1) div {segment_rows})").alias("segment")
    segmented_df = ranked_df.select(*df.columns, segment).hint(
        "rebalance", "split", "segment"
    )
    return write_table(segmented_df, path, partition_by=["split", "segment"])


def _train(
    df: DataFrame,
    n_segments: int,
    network: Network,
    settings: TrainingSettings,
    scratch_dir: str,
) -> DataFrame:
    """Run all training epochs and return each site's final state."""
    state_df = df.sparkSession.createDataFrame(_STATE_SCHEMA.empty_table())
    if n_segments == 1:
        return write_table(
            _train_segment(df, state_df, network, settings), f"{scratch_dir}/state"
        )
    large_site_ids_df = broadcast_if_small(
        df.where("segment = 1").select("site_id").distinct()
    )
    small_sites_df = df.where("segment = 0").join(
        large_site_ids_df, "site_id", "left_anti"
    )
    small_site_state_df = write_table(
        _train_segment(small_sites_df, state_df, network, settings),
        f"{scratch_dir}/state",
    )
    single_epoch_settings = replace(settings, epochs=1)
    for job_idx in range(n_segments * settings.epochs):
        segment_df = df.where(col("segment") == job_idx % n_segments)
        if job_idx % n_segments == 0:
            segment_df = segment_df.join(large_site_ids_df, "site_id", "left_semi")
        next_state_df = _train_segment(
            segment_df, state_df, network, single_epoch_settings
        )
        state_df = write_table(next_state_df, f"{scratch_dir}/state-{job_idx}")
    return small_site_state_df.union(state_df)


def _train_segment(
    df: DataFrame, state_df: DataFrame, network: Network, settings: TrainingSettings
) -> DataFrame:
    """Train each site on one segment for ``settings.epochs`` epochs and return its new state."""

    def update_state(segment: pa.Table, state: pa.Table) -> pa.Table:
        if not segment.num_rows:
            return state
        segment = segment.sort_by("row_id")
        features = as_matrix(segment["features"], network.inputs)
        labels = segment["label"]
        site_network = (
            _network_from_state(state, network) if state.num_rows else network
        )
        for _ in range(settings.epochs):
            site_network, loss = learning.run_sgd_epoch(
                site_network, features, labels.to_numpy(), settings
            )
        n_train = segment.num_rows
        if segment["segment"][0].as_py() > 0:
            n_train = n_train + state["n_train"][0].as_py()
            loss = loss + state["loss_sum"][0].as_py()
        return pa.table(
            [segment["site_id"][:1], [n_train], [loss], [site_network.values]],
            schema=_STATE_SCHEMA,
        )

    return _cogroup_with_state(df, state_df, ["site_id"]).applyInArrow(
        update_state, state_df.schema
    )


def _validate(df: DataFrame, state_df: DataFrame, network: Network) -> DataFrame:
    """Sum each site's loss for the base and fine-tuned networks, scoring segments in parallel."""

    def compute_losses(segment: pa.Table, state: pa.Table) -> pa.Table:
        if not state.num_rows:
            return _LOSSES_SCHEMA.empty_table()
        features = as_matrix(segment["features"], network.inputs)
        loss_before, loss_after = (
            learning.clipped_losses(
                model.probabilities(features), segment["label"].to_numpy()
            ).sum()
            for model in (network, _network_from_state(state, network))
        )
        return pa.table(
            [state["site_id"], [segment.num_rows], [loss_before], [loss_after]],
            schema=_LOSSES_SCHEMA,
        )

    keys = ["site_id", "segment"]
    segment_state_df = (
        df.select(*[col(key).alias(key) for key in keys])
        .distinct()
        .join(state_df, "site_id")
    )
    losses_df = _cogroup_with_state(df, segment_state_df, keys).applyInArrow(
        compute_losses, from_arrow_schema(_LOSSES_SCHEMA)
    )
    return losses_df.groupBy("site_id").agg(
        *[F.sum(name).alias(name) for name in _LOSSES_SCHEMA.names[1:]]
    )


def _cogroup_with_state(df: DataFrame, state_df: DataFrame, keys: list[str]):
    """Cogroup rows with their state using a fixed partition count.

    Adaptive query execution sizes partitions by bytes, so it would coalesce these small but
    compute-heavy partitions.
    """
    n_partitions = shuffle_partitions(df.sparkSession)
    left, right = (
        side.repartition(n_partitions, *keys).groupBy(*keys) for side in (df, state_df)
    )
    return left.cogroup(right)


def _network_from_state(state: pa.Table, base_network: Network) -> Network:
    return base_network.with_values(np.array(state["parameters"][0].values))


def _explode_parameters(state_df: DataFrame, network: Network) -> DataFrame:
    def to_parameter_rows(state: pa.Table) -> pa.Table:
        params = _network_from_state(state, network).to_arrow()
        return params.add_column(
            0, "site_id", pa.repeat(state["site_id"][0], params.num_rows)
        )

    schema = "site_id bigint, layer int, src int, dst int, value double"
    return state_df.groupBy("site_id").applyInArrow(to_parameter_rows, schema)
