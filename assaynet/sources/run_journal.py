"""Persist training progress so that an interrupted run can resume."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from assaynet.model import Epoch, Run
from assaynet.sources.model_store import save_model
from assaynet.sources.storage import (
    read_small_table,
    list_path_numbers,
    write_small_table,
)


@dataclass(frozen=True)
class RunJournal:
    """Per-epoch state of one run, in a directory named by run identity to isolate it from others.

    ``epoch-<n>.parquet`` holds the parameters, checkpoint and history after epoch n, and
    ``checkpoint`` is a loadable model from the latest significant improvement.
    """

    spark: SparkSession
    folder: str

    def record(self, run: Run) -> None:
        """Persist the run's state after its latest epoch."""
        if run.at_checkpoint:
            save_model(self.spark, run.model, f"{self.folder}/checkpoint")
        state = {
            "parameters": [run.network.values],
            "checkpoint": [run.checkpoint and run.checkpoint.values],
            "history": [[epoch._asdict() for epoch in run.history]],
        }
        write_small_table(self.spark, pa.table(state), self._path(len(run.history) - 1))

    def restore(self, run: Run) -> Run:
        """Restore a new run from the latest fully written epoch within its epoch limit, if any."""
        saved_epochs = list_path_numbers(
            self.spark, f"{self.folder}/epoch-", ".parquet"
        )
        for epoch in (epoch for epoch in saved_epochs if epoch < run.settings.epochs):
            table = read_small_table(self.spark, self._path(epoch))
            if table is None:
                continue
            state = table.to_pylist()[0]
            history = tuple(Epoch(**record) for record in state["history"])
            network, checkpoint = (
                values and run.network.with_values(np.array(values))
                for values in (state["parameters"], state["checkpoint"])
            )
            attempt = history[-1].attempt + 1
            return replace(
                run,
                network=network,
                checkpoint=checkpoint,
                history=history,
                attempt=attempt,
            )
        return run

    def _path(self, epoch: int) -> str:
        return f"{self.folder}/epoch-{epoch}.parquet"
