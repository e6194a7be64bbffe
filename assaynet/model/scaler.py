"""Min-max feature scaling."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from assaynet.model.network import ModelError


@dataclass(frozen=True, eq=False)
class Scaler:
    """A fitted min-max scaler that maps ``x`` to ``(x - lo) / (hi - lo)`` without clipping.

    A zero range is replaced by 1. A feature that had no finite values during fitting has NaN bounds
    and scales to NaN.
    """

    lo: np.ndarray
    hi: np.ndarray

    @classmethod
    def from_arrow(cls, ranges: pa.Table) -> Scaler:
        """Build a scaler from a table with exactly one ``(pos, lo, hi)`` row per feature."""
        ranges = ranges.sort_by("pos")
        if not ranges.num_rows or ranges["pos"].to_pylist() != list(
            range(ranges.num_rows)
        ):
            raise ModelError("a scaler needs exactly one range per feature position")
        return cls(ranges["lo"].to_numpy(), ranges["hi"].to_numpy())

    @property
    def width(self) -> int:
        return len(self.lo)

    @property
    def span(self) -> np.ndarray:
        """The divisor for each feature: ``hi - lo``, or 1 if the range is zero."""
        return np.where(self.hi == self.lo, 1.0, self.hi - self.lo)

    def apply(self, features: np.ndarray) -> np.ndarray:
        """Scale a feature matrix."""
        return (features - self.lo) / self.span
