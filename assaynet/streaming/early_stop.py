"""Monitor streaming training logs and emit an early stopping decision and reason for each run.

A late-arriving epoch can move a run's stop epoch earlier or later, so the state stores validation
losses rather than just counters. Only losses up to :meth:`StoppingLimits.horizon` can affect the
decision, which keeps the state small no matter how long a run keeps logging.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import shiftright
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from assaynet.model.settings import DEFAULT_LIMITS, StoppingLimits, StoppingDecision
from assaynet.sources.keyed_table import KeyedTable
from assaynet.streaming.launch import start, state_on_disk

# Accessing a state entry takes milliseconds, so up to 2 ** 6 runs with adjacent ids share one.
_COHORT_BITS = 6

_EPOCH_DTYPE = np.dtype([("run_id", "<i8"), ("epoch", "<i4"), ("val_loss", "<f8")])
_STATE_SCHEMA = "revision bigint, epochs binary"
_DECISIONS_SCHEMA = "run_id bigint, revision bigint, stop_epoch int, reason string, checkpoint_epoch int"


def decision_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table of each run's latest decision. ``revision`` increases with every update."""
    return KeyedTable(
        spark, f"{output_path}/decisions", _DECISIONS_SCHEMA, ["run_id"], ["revision"]
    )


def follow_runs(
    log: DataFrame,
    output_path: str,
    limits: StoppingLimits = DEFAULT_LIMITS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain one stopping decision per run, updating it whenever the run logs an epoch.

    Duplicates and epochs beyond the horizon are dropped before the shuffle, so a run that logs
    heavily does not cause task skew.
    """

    def prefilter_epochs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            pd.DataFrame(_filter_relevant_epochs(limits, _to_epoch_records(pdf)))
            for pdf in frames
        )

    def upsert_decisions(batch_df: DataFrame, _batch_id: int) -> None:
        decision_table(batch_df.sparkSession, output_path).merge(batch_df)

    epochs_df = log.select(*_EPOCH_DTYPE.names)
    decisions_df = (
        epochs_df.mapInPandas(prefilter_epochs, epochs_df.schema)
        .withColumn("cohort", shiftright("run_id", _COHORT_BITS))
        .groupBy("cohort")
        .applyInPandasWithState(
            partial(_update_cohort_state, limits),
            _DECISIONS_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    writer = decisions_df.writeStream.outputMode("update").foreachBatch(
        upsert_decisions
    )
    with state_on_disk(log.sparkSession):
        return start(writer, output_path, interval)


def _update_cohort_state(
    limits: StoppingLimits,
    _cohort: tuple,
    frames: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Merge new epochs into a cohort's state and recompute the decision for each updated run."""
    revision, epoch_bytes = state.getOption or (0, b"")
    records, updated_run_ids = np.frombuffer(epoch_bytes, _EPOCH_DTYPE), set()
    for pdf in frames:
        records = _filter_relevant_epochs(
            limits, np.concatenate([records, _to_epoch_records(pdf)])
        )
        updated_run_ids.update(pdf["run_id"])
    state.update((revision + 1, records.tobytes()))
    decisions = [
        (
            int(run["run_id"][0]),
            revision + 1,
            *limits.judge(run["epoch"], run["val_loss"]),
        )
        for run in _group_epochs_by_run(records)
        if run["run_id"][0] in updated_run_ids
    ]
    yield pd.DataFrame(
        decisions,
        columns=["run_id", "revision", *StoppingDecision._fields],
        dtype=object,
    )


def _to_epoch_records(pdf: pd.DataFrame) -> np.ndarray:
    return np.asarray(
        np.rec.fromarrays(
            [pdf[name] for name in _EPOCH_DTYPE.names], dtype=_EPOCH_DTYPE
        )
    )


def _group_epochs_by_run(records: np.ndarray) -> list[np.ndarray]:
    """Return one array per run, sorted and deduplicated by epoch."""
    records = records[np.lexsort((records["epoch"], records["run_id"]))]
    is_run_start, is_new_epoch = np.ones((2, len(records)), bool)
    is_run_start[1:] = records["run_id"][1:] != records["run_id"][:-1]
    is_new_epoch[1:] = is_run_start[1:] | (
        records["epoch"][1:] != records["epoch"][:-1]
    )
    return np.split(records[is_new_epoch], np.flatnonzero(is_run_start[is_new_epoch]))[
        1:
    ]


def _filter_relevant_epochs(limits: StoppingLimits, records: np.ndarray) -> np.ndarray:
    """Return the deduplicated epochs that can affect their run's stopping decision."""
    relevant_epochs = [
        run[: limits.horizon(run["epoch"], run["val_loss"])]
        for run in _group_epochs_by_run(records)
    ]
    return np.concatenate(relevant_epochs) if relevant_epochs else records
