"""An immutable model that bundles everything needed to classify a specimen."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np

from assaynet import defaults
from assaynet.model.network import Network
from assaynet.model.scaler import Scaler


@dataclass(frozen=True, eq=False)
class Classifier:
    """A network with its scaler, feature names and decision threshold.

    Expects raw features if a scaler is set, and pre-scaled features otherwise.
    """

    network: Network
    scaler: Scaler | None = None
    feature_names: tuple[str, ...] | None = None
    threshold: float = defaults.THRESHOLD

    def __post_init__(self) -> None:
        if self.scaler is not None:
            self.network.require_inputs(self.scaler.width)
        if self.feature_names is not None:
            self.network.require_inputs(len(self.feature_names))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return class probabilities for each row of a feature matrix.

        Rows that overflow are recomputed in extended precision, which has a wider range.
        """
        result = self._forward(features)
        overflowed = np.isnan(result[:, 0])
        if overflowed.any():
            result[overflowed] = self._forward(
                features[overflowed].astype(np.longdouble)
            )
        return result

    def _forward(self, features: np.ndarray) -> np.ndarray:
        return self.network.probabilities(
            self.scaler.apply(features) if self.scaler else features
        )

    def digest(self) -> str:
        """Return a SHA-256 content hash. Equal digests mean equal models."""
        ranges = self.scaler and (self.scaler.lo.tolist(), self.scaler.hi.tolist())
        names = list(self.feature_names or ())
        metadata = repr(
            (self.network.architecture, ranges, names, float(self.threshold))
        )
        return hashlib.sha256(
            metadata.encode() + self.network.values.tobytes()
        ).hexdigest()
