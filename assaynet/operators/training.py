"""Distributed, class-weighted stochastic gradient descent with early stopping.

Each update depends on the one before, so one sequence of updates cannot be spread over a cluster.
Instead an epoch has several rounds. In each, some of the shards learn side by side from their own
rows, reshuffled each epoch, and the next round starts from their changes averaged by row count
(iterative parameter mixing: McDonald, Hall and Mann, 2010). Every row is learned once per epoch.

One pass over the shards does two things at once: it validates the networks that the previous pass
produced, and it learns the next ones. Any number of runs share that pass.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from assaynet.model import Epoch, Network, Run, learning
from assaynet.operators.shards import ShardLayout, Shard, ShardedDataset
from assaynet.sources.run_journal import RunJournal

_log = logging.getLogger(__name__)

_HISTORY_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["run_id", "epoch", "attempt"], pa.int32()),
        **dict.fromkeys(["n_train", "n_valid"], pa.int64()),
        **dict.fromkeys(
            ["train_loss", "val_loss", "train_acc", "val_acc"], pa.float64()
        ),
        "is_checkpoint": pa.bool_(),
        "stop_reason": pa.string(),
    }
)


class _PendingEpoch(NamedTuple):
    """An epoch that has been trained but not yet validated."""

    network: Network
    train_loss: float


class _PassTotals(NamedTuple):
    """Totals for one pass: three metrics for the pending epoch, and the current training loss."""

    train_correct: float = 0.0
    valid_correct: float = 0.0
    valid_loss: float = 0.0
    learning_loss: float = 0.0


@dataclass(frozen=True)
class _RunPassState:
    """A run's state in a pass that validates the ``pending`` epoch and trains the next ``epoch``.

    Either may be None. ``network`` and ``sums`` reflect the rounds completed so far.
    """

    run: Run
    pending: _PendingEpoch | None
    epoch: int | None
    network: Network
    sums: _PassTotals = _PassTotals()

    @classmethod
    def next_for(cls, run: Run, pending: _PendingEpoch | None = None) -> _RunPassState:
        epoch = len(run.history) + bool(pending)
        network = (pending or run).network
        return cls(
            run, pending, epoch if epoch < run.settings.epochs else None, network
        )

    def work(self, shard: Shard) -> np.ndarray:
        """Compute a shard's metric sums, training row count and weighted update on an executor."""
        scaler = self.run.scaler
        settings = self.run.settings
        features = scaler.apply(shard.features) if scaler else shard.features
        valid_mask = shard.parts == self.run.holdout
        sums = _PassTotals()
        network = self.network
        train_idx = np.flatnonzero(~valid_mask)
        if self.pending:
            probabilities = self.pending.network.probabilities(features)
            correct = probabilities.argmax(axis=1) == shard.labels
            losses = learning.clipped_losses(
                probabilities[valid_mask], shard.labels[valid_mask]
            )
            sums = _PassTotals(
                correct[train_idx].sum(), correct[valid_mask].sum(), losses.sum()
            )
        if self.epoch is not None:
            rng = np.random.default_rng([settings.seed, self.epoch, shard.number])
            order = rng.permutation(train_idx)
            network, loss = learning.run_sgd_epoch(
                network, features[order], shard.labels[order], settings
            )
            sums = sums._replace(learning_loss=loss)
        return np.r_[
            sums,
            len(train_idx),
            len(train_idx) * (network.values - self.network.values),
        ]

    def merged(self, totals: np.ndarray) -> _RunPassState:
        """Return the state after applying one round's aggregated ``totals``."""
        sums, (n_rows,), weighted_update = np.split(
            totals, [len(self.sums), len(self.sums) + 1]
        )
        network = self.network.with_values(
            self.network.values + weighted_update / max(n_rows, 1)
        )
        return replace(
            self, network=network, sums=_PassTotals(*(sums + self.sums).tolist())
        )

    def settled(self, shards: ShardedDataset) -> tuple[Run, _PendingEpoch]:
        """Finish the pass: return the run with its pending epoch recorded, and the new epoch."""
        run, (n_train, n_valid) = self.run, _split_sizes(shards, self.run)
        if self.pending:
            epoch = Epoch(
                epoch=len(run.history),
                attempt=run.attempt,
                n_train=n_train,
                n_valid=n_valid,
                train_loss=self.pending.train_loss,
                val_loss=self.sums.valid_loss / n_valid if n_valid else None,
                train_acc=self.sums.train_correct / n_train,
                val_acc=self.sums.valid_correct / n_valid if n_valid else None,
            )
            run = run.advanced(self.pending.network, epoch)
        return run, _PendingEpoch(self.network, self.sums.learning_loss / n_train)


def train(
    shards: ShardedDataset, runs: Sequence[Run], journal_path: str | None = None
) -> list[Run]:
    """Train new runs together until each stops early or reaches its epoch limit.

    If ``journal_path`` is set, progress and checkpoints are written there incrementally, in one
    directory per run, and a run with saved progress resumes from it. A resumed run produces the
    same result as an uninterrupted one.
    """
    runs, journals = list(runs), {}
    for index, run in enumerate(runs):
        _require_trainable(shards, run)
        if journal_path:
            run_dir = f"{journal_path}/{run.identity(shards.digest)}"
            journals[index] = RunJournal(shards.packed.sparkSession, run_dir)
            runs[index] = journals[index].restore(run)

    states = {
        index: _RunPassState.next_for(run)
        for index, run in enumerate(runs)
        if not run.finished
    }
    while states:
        for index, (run, pending) in zip(
            list(states), _run_pass(shards, list(states.values()))
        ):
            if run is not runs[index]:
                runs[index] = run
                _log.info("run %d: %s", index, run.history[-1])
                if journals:
                    journals[index].record(run)
            if run.finished:
                del states[index]
            else:
                states[index] = _RunPassState.next_for(run, pending)
    return runs


def train_one_epoch(shards: ShardedDataset, run: Run, epoch: int) -> Network:
    """Train one epoch without validation and return the network; ``epoch`` seeds the shuffle."""
    _require_trainable(shards, run)
    [(_, pending)] = _run_pass(shards, [_RunPassState(run, None, epoch, run.network)])
    return pending.network


def history_table(spark: SparkSession, runs: Sequence[Run]) -> DataFrame:
    """Return one row per run and epoch, marking checkpoint and stop epochs. Run IDs start at 0."""
    rows = [
        {
            "run_id": run_id,
            **record._asdict(),
            "is_checkpoint": record.epoch == run.verdict.checkpoint_epoch,
            "stop_reason": (
                run.verdict.reason if record.epoch == run.verdict.stop_epoch else None
            ),
        }
        for run_id, run in enumerate(runs)
        for record in run.history
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _HISTORY_SCHEMA)).coalesce(
        1
    )


def _run_pass(
    shards: ShardedDataset, stints: Sequence[_RunPassState]
) -> list[tuple[Run, _PendingEpoch]]:
    n_params = sum(len(state.network.values) for state in stints)
    for round_ in range(shards.layout.rounds):
        if totals := shards.total(partial(_process_shard, stints), n_params, round_):
            stints = [state.merged(total) for state, total in zip(stints, totals)]
    return [state.settled(shards) for state in stints]


def _process_shard(stints: Sequence[_RunPassState], shard: Shard) -> list[np.ndarray]:
    return [state.work(shard) for state in stints]


def _split_sizes(shards: ShardedDataset, run: Run) -> tuple[int, int]:
    n_valid = shards.rows.get(run.holdout, 0)
    return sum(shards.rows.values()) - n_valid, n_valid


def _require_trainable(shards: ShardedDataset, run: Run) -> None:
    run.network.require_inputs(shards.width)
    if not _split_sizes(shards, run)[0]:
        raise ValueError("there are no usable training rows")
    if ShardLayout.of(shards.rows, run.settings) != shards.layout:
        raise ValueError(
            "the shards were packed for another shard_rows or merge_rounds"
        )
