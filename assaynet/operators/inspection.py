"""Inspection of a network's per-unit activations over a DataFrame."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    concat,
    expr,
    inline,
    lit,
    try_divide,
    when,
)

from assaynet.functions.scalars import ColumnOrName
from assaynet.functions.vectors import is_complete
from assaynet.model import Network
from assaynet.operators.batches import as_matrix, map_vectors, summarise_partitions

INPUT_LAYER = -1


def affine(network: Network, layer: int, inputs: ColumnOrName = "features") -> Column:
    """Compute one layer's pre-activations: the weighted inputs plus bias for each unit."""
    bias, weights = network.layers[layer]
    return map_vectors(lambda rows: rows @ weights + bias, inputs, len(weights))


def trace_activations(
    df: DataFrame, network: Network, key_cols: Sequence[str]
) -> DataFrame:
    """Return the pre-activation ``z`` and ``activation`` of every unit for each complete row.

    Layer -1 is the input layer: its activations are the features and its ``z`` is null.
    """
    layers, units = _unit_positions(network.sizes, INPUT_LAYER)

    def compute_states(features: np.ndarray) -> np.ndarray:
        pre_activations, activations = zip(*network.propagate(features))
        return np.hstack([features, *activations, *pre_activations])

    states = df.filter(is_complete("features", network.inputs)).select(
        *key_cols,
        map_vectors(compute_states, "features", network.inputs).alias("state"),
    )
    null_padding = array_repeat(lit(None).cast("double"), network.inputs)
    per_unit = arrays_zip(
        _array_literal(layers).alias("layer"),
        _array_literal(units).alias("unit"),
        concat(null_padding, F.slice("state", len(units) + 1, len(units))).alias("z"),
        F.slice("state", 1, len(units)).alias("activation"),
    )
    return states.select(*key_cols, inline(per_unit))


def hidden_unit_activity(df: DataFrame, network: Network) -> DataFrame:
    """Compute activation statistics for each hidden unit over the complete rows.

    A dead unit (one that never activates) has zero gradient, so it cannot recover in training.
    """
    layers, units = _unit_positions(network.sizes[1:-1], 0)

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> pa.Table:
        row_counts, active_counts = np.zeros((2, len(units)), np.int64)
        sums, maxima = np.zeros((2, len(units)))
        for batch in batches:
            row_counts += batch.num_rows
            states = network.propagate(as_matrix(batch["features"], network.inputs))
            for layer, (_, activation) in enumerate(states[:-1]):
                mask = layers == layer
                active_counts[mask] += np.count_nonzero(activation, axis=0)
                sums[mask] += activation.sum(axis=0)
                maxima[mask] = np.maximum(
                    maxima[mask], activation.max(axis=0, initial=0.0)
                )
        return pa.table(
            dict(
                layer=layers,
                unit=units,
                rows=row_counts,
                active=active_counts,
                total=sums,
                peak=maxima,
            )
        )

    complete_df = df.filter(is_complete("features", network.inputs)).select("features")
    n_rows, n_active = F.sum("rows"), F.sum("active")
    return (
        summarise_partitions(complete_df, aggregate_partition)
        .groupBy("layer", "unit")
        .agg(
            n_rows.alias("n_rows"),
            n_active.alias("n_active"),
            try_divide(F.sum("total"), n_rows).alias("mean_activation"),
            when(n_rows > 0, F.max("peak")).alias("max_activation"),
            (n_active == 0).alias("is_dead"),
        )
    )


def _unit_positions(sizes: Sequence[int], first_layer: int) -> np.ndarray:
    """Return the layer indices and unit indices of all units in layers of the given sizes."""
    pairs = [
        (layer, unit)
        for layer, size in enumerate(sizes, first_layer)
        for unit in range(size)
    ]
    return np.array(pairs, np.int32).reshape(-1, 2).T


def _array_literal(numbers: np.ndarray) -> Column:
    return expr(f"array({', '.join(map(str, numbers))})")
