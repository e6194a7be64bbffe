"""Training settings and early-stopping limits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from assaynet import defaults


class StoppingDecision(NamedTuple):
    """A run's stop epoch, stop reason and epoch to restore. Each is None if not applicable."""

    stop_epoch: int | None
    reason: str | None
    checkpoint_epoch: int | None


@dataclass(frozen=True)
class StoppingLimits:
    """Early-stopping criteria based on validation loss.

    An epoch's *improvement* is the best previous loss minus its own loss. A positive improvement
    above ``min_improvement`` is *significant*: the epoch becomes the checkpoint and never stops the
    run. Any other positive improvement is *tiny*. After an epoch with no significant improvement,
    the first matching rule stops the run:

    ``tiny``        the improvement is tiny, and at least ``max_tiny_improvements`` tiny
                    improvements have occurred since the checkpoint, including this one
    ``patience``    ``patience`` epochs have passed since the checkpoint
    ``excellent``   the best loss is below ``excellence_threshold``
    ``good``        the best loss is below ``performance_threshold`` at ``min_epochs`` or later
    ``max_epochs``  the epoch is ``absolute_max_epochs`` or later
    ``invalid``     the loss is missing or not finite
    """

    patience: int = 5
    min_improvement: float = 0.005
    min_epochs: int = 20
    performance_threshold: float = 0.25
    excellence_threshold: float = 0.15
    max_tiny_improvements: int = 10
    absolute_max_epochs: int = 80

    def judge(
        self, epochs: Sequence[int], val_losses: Sequence[float | None]
    ) -> StoppingDecision:
        """Evaluate the stopping rules on one run's history, which must be sorted by epoch."""
        epochs = np.asarray(epochs, dtype=int)
        losses = np.asarray(val_losses, dtype=float)
        best_loss, is_significant, is_tiny = self._classify(losses)

        def count_since_checkpoint(flags: np.ndarray) -> np.ndarray:
            totals = np.cumsum(flags)
            return totals - np.maximum.accumulate(totals * is_significant)

        rules = stopping_rules(
            self,
            epoch=epochs,
            best_loss=best_loss,
            is_tiny=is_tiny,
            is_invalid=~np.isfinite(losses),
            patience_counter=count_since_checkpoint(~is_significant),
            tiny_counter=count_since_checkpoint(is_tiny),
        )
        reasons = np.select([is_significant, *rules.values()], ["", *rules], default="")
        stop_idx = next(iter(np.flatnonzero(reasons != "")), None)
        checkpoint_epoch = max(
            epochs[:stop_idx][is_significant[:stop_idx]].tolist(), default=None
        )
        if stop_idx is None:
            return StoppingDecision(None, None, checkpoint_epoch)
        return StoppingDecision(
            int(epochs[stop_idx]), str(reasons[stop_idx]), checkpoint_epoch
        )

    def horizon(self, epochs: np.ndarray, val_losses: np.ndarray) -> int:
        """Return how many known epochs can affect the decision, allowing for late-arriving epochs.

        A late-arriving epoch can only lower the best previous loss, so it never makes another epoch
        significant. The run is therefore guaranteed to stop by the first non-significant epoch at
        or after ``absolute_max_epochs``.
        """
        _, is_significant, _ = self._classify(val_losses)
        stop_indices = np.flatnonzero(
            ~is_significant & (epochs >= self.absolute_max_epochs)
        )
        return stop_indices[0] + 1 if len(stop_indices) else len(epochs)

    def _classify(
        self, losses: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the running best loss and masks for significant and tiny improvements."""
        is_finite = np.isfinite(losses)
        running_min = np.minimum.accumulate(
            np.r_[np.inf, np.where(is_finite, losses, np.inf)]
        )
        improvements = np.subtract(
            running_min[:-1], losses, out=np.zeros_like(losses), where=is_finite
        )
        is_significant = improvements > max(self.min_improvement, 0.0)
        return running_min[1:], is_significant, (improvements > 0) & ~is_significant


def stopping_rules(
    limits, *, epoch, best_loss, is_tiny, is_invalid, patience_counter, tiny_counter
) -> dict:
    """Return the condition for each stopping rule, in order of precedence.

    The operands are NumPy arrays during training and Spark columns during log replay, so both code
    paths share one definition.
    """
    return {
        "tiny": is_tiny & (tiny_counter >= limits.max_tiny_improvements),
        "patience": patience_counter >= limits.patience,
        "excellent": best_loss < limits.excellence_threshold,
        "good": (epoch >= limits.min_epochs)
        & (best_loss < limits.performance_threshold),
        "max_epochs": epoch >= limits.absolute_max_epochs,
        "invalid": is_invalid,
    }


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters and sharding settings for training one network.

    ``epochs`` is a hard limit, and ``stopping=None`` disables early stopping. ``learning_rate``
    applies per row and each update covers ``batch_size`` rows, so lower one if you raise the other
    substantially.

    Training rows are split into shards of about ``shard_rows`` rows to bound task memory. Each
    epoch processes the shards in up to ``merge_rounds`` rounds. Shards within a round train in
    parallel, and the next round starts from their averaged parameters. Up to
    ``shard_rows * merge_rounds`` rows, an epoch therefore makes as much progress as a sequential
    pass; additional rows reduce the noise in the updates. More rounds allow more progress per
    epoch, at the cost of one Spark job each.
    """

    hidden_layers: tuple[int, ...] = defaults.HIDDEN_LAYERS
    epochs: int = defaults.EPOCHS
    learning_rate: float = defaults.LEARNING_RATE
    class_weight: float = defaults.CLASS_WEIGHT
    seed: int = defaults.SEED
    stopping: StoppingLimits | None = StoppingLimits()
    batch_size: int = 32
    shard_rows: int = 50_000
    merge_rounds: int = 8

    def __post_init__(self) -> None:
        object.__setattr__(self, "hidden_layers", tuple(self.hidden_layers))
        float_fields = ("learning_rate", "class_weight")
        for name in (
            *float_fields,
            "epochs",
            "batch_size",
            "shard_rows",
            "merge_rounds",
        ):
            if not (value := getattr(self, name)) > 0:
                raise ValueError(f"{name} must be positive, not {value}")


DEFAULT_LIMITS = StoppingLimits()
DEFAULT_SETTINGS = TrainingSettings()
