"""Training run state and per-epoch metrics."""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from assaynet.model.classifier import Classifier
from assaynet.model.network import Network
from assaynet.model.scaler import Scaler
from assaynet.model.settings import TrainingSettings, StoppingDecision

# Each row has a split ID ("part"): one of these two, or its fold index during cross-validation.
TRAIN_PART = 0
VALID_PART = -1


class Epoch(NamedTuple):
    """Metrics for one completed epoch.

    ``train_loss`` is class-weighted and accumulated during parameter updates. The other metrics are
    unweighted and computed after the epoch, so the two losses are not comparable. ``attempt``
    increments on every restart. Validation metrics are None if there are no validation rows.
    """

    epoch: int
    attempt: int
    n_train: int
    n_valid: int
    train_loss: float
    val_loss: float | None
    train_acc: float
    val_acc: float | None

    @property
    def comparable_loss(self) -> float:
        """The validation loss as a sort key; a missing or NaN loss sorts last."""
        return (
            math.inf
            if self.val_loss is None or math.isnan(self.val_loss)
            else self.val_loss
        )


@dataclass(frozen=True, eq=False)
class Run:
    """The state of a training run after the epochs in ``history``.

    Rows whose split ID is ``holdout`` are used for validation and all others for training. If
    ``scaler`` is set, it is applied to the rows first.
    """

    settings: TrainingSettings
    network: Network
    scaler: Scaler | None = None
    holdout: int = VALID_PART
    history: tuple[Epoch, ...] = ()
    checkpoint: Network | None = None
    attempt: int = 1

    @classmethod
    def fresh(
        cls, settings: TrainingSettings, inputs: int, classes: int = 2, **kwargs
    ) -> Run:
        """Create a run with an untrained network initialized from ``settings.seed``."""
        network = Network.initial(
            (inputs, *settings.hidden_layers, classes), settings.seed
        )
        return cls(settings, network, **kwargs)

    @cached_property
    def verdict(self) -> StoppingDecision:
        """The early-stopping decision for the current history."""
        if self.settings.stopping is None:
            return StoppingDecision(None, None, None)
        losses = [epoch.val_loss for epoch in self.history]
        return self.settings.stopping.judge(range(len(losses)), losses)

    @property
    def finished(self) -> bool:
        return (
            self.verdict.reason is not None or len(self.history) >= self.settings.epochs
        )

    @property
    def at_checkpoint(self) -> bool:
        """Whether the latest epoch significantly improved the validation loss."""
        return self.verdict.checkpoint_epoch == len(self.history) - 1

    @property
    def model(self) -> Classifier:
        """The classifier from the checkpoint, or from the latest parameters if there is none."""
        return Classifier(self.checkpoint or self.network, self.scaler)

    @property
    def model_epoch(self) -> Epoch:
        """The metrics for the epoch that produced :attr:`model`."""
        checkpoint_epoch = self.verdict.checkpoint_epoch
        return self.history[-1 if checkpoint_epoch is None else checkpoint_epoch]

    def advanced(self, network: Network, epoch: Epoch) -> Run:
        """Return the run state after ``epoch``, checkpointing on a significant improvement."""
        run = replace(self, network=network, history=(*self.history, epoch))
        return replace(run, checkpoint=network) if run.at_checkpoint else run

    def identity(self, data_digest: str) -> str:
        """Fingerprint a new run's settings, model, holdout and data, ignoring the epoch limit."""
        hash_inputs = (
            replace(self.settings, epochs=1),
            self.model.digest(),
            self.holdout,
            data_digest,
        )
        return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()[:20]
