"""A minimal network and small, linearly separable datasets for tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from assaynet.model import Network

EXAMPLES_SCHEMA = "row_id bigint, split string, label int, features array<double>"

NETWORK = Network.from_layers(
    weights=[
        [[0.5, -0.25], [0.25, 0.75]],
        [[1, -0.5], [-0.5, 1]],
        [[1, -1], [-0.5, 0.5]],
    ],
    biases=[[0, 0.125], [0.125, 0], [0, 0]],
)

# The last row gives equal class scores and a pre-activation of exactly 0 in the first hidden unit.
ROWS = [([1.0, 0.0], 0), ([0.0, 1.0], 1), ([0.5, 0.5], 1), ([0.0, 0.0], 0)]
EXPECTED_SCORES = [0.222700139, 0.679178699, 0.392336830, 0.5]


def create_separable_examples(
    spark: SparkSession, num_rows: int, seed: int = 0
) -> DataFrame:
    """Create examples labeled by the second feature, holding out every fifth for validation."""
    features = np.random.default_rng(seed).random((num_rows, 2))
    columns = {
        "row_id": np.arange(num_rows),
        "split": np.where(np.arange(num_rows) % 5, "train", "valid"),
        "label": (features[:, 1] > 0.6).astype(np.int32),
        "features": features.tolist(),
    }
    return spark.createDataFrame(pa.table(columns))


def raw_lines(num_rows: int) -> list[str]:
    """Generate synthetic CSV upload lines with three features; the second determines the label."""
    features = np.random.default_rng(1).random((num_rows, 2))
    return [
        f"{n},{'M' if b > 0.6 else 'B'},{a * 1000:.2f},{b - 3:.4f},40"
        for n, (a, b) in enumerate(features)
    ]
