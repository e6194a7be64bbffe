"""Save and load models, using one directory per model.

A model directory contains three Parquet tables, all overwritten on every save:

``parameters.parquet``  layer, src (-1 for a bias), dst, value
``features.parquet``    pos, name, lo, hi; the bounds are null for a model without a scaler
``manifest.parquet``    architecture, threshold, has_scaler, and a digest of the whole model
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from assaynet.model import Classifier, ModelError, Network, Scaler
from assaynet.model.network import BIAS_INDEX, MAX_PARAMETERS
from assaynet.runtime import collect_bounded
from assaynet.sources.storage import read_small_table, write_small_table, write_table

_PARAMETER_KEY = ["layer", "src", "dst"]
_MODEL_TABLES = ("parameters", "features", "manifest")


def save_model(spark: SparkSession, model: Classifier, path: str) -> None:
    """Save a model to ``path``, overwriting any existing model."""
    n_features = model.network.inputs
    scaler = model.scaler
    nulls = [None] * n_features
    features = {
        "pos": pa.array(range(n_features), pa.int32()),
        "name": pa.array(model.feature_names or nulls, pa.string()),
        "lo": pa.array(scaler.lo if scaler else nulls, pa.float64()),
        "hi": pa.array(scaler.hi if scaler else nulls, pa.float64()),
    }
    tables = model.network.to_arrow(), pa.table(features), _manifest(model)
    for name, table in zip(_MODEL_TABLES, tables):
        write_small_table(spark, table, f"{path}/{name}.parquet")


def save_model_tables(
    parameters_df: DataFrame, features_df: DataFrame, model: Classifier, path: str
) -> None:
    """Write a model's existing DataFrames with Spark, in the same format as :func:`save_model`.

    The DataFrames must match ``model``. Its digest is stored in the manifest, so any mismatch
    causes loading to fail.
    """
    tables = parameters_df.select(*_PARAMETER_KEY, "value"), features_df.select(
        "pos", "name", "lo", "hi"
    )
    for name, table in zip(_MODEL_TABLES, tables):
        write_table(table, f"{path}/{name}.parquet")
    write_small_table(
        parameters_df.sparkSession, _manifest(model), f"{path}/manifest.parquet"
    )


def load_model(spark: SparkSession, path: str) -> Classifier:
    """Load a model from ``path``, raising ``ModelError`` if it is corrupt or partially saved."""
    tables = [
        read_small_table(spark, f"{path}/{name}.parquet") for name in _MODEL_TABLES
    ]
    if any(table is None for table in tables):
        raise ModelError(f"{path} holds no complete model")
    parameters, features, manifest = tables
    [manifest] = manifest.to_pylist()
    feature_names = features.sort_by("pos")["name"]
    model = Classifier(
        network_from_parameter_rows(parameters, path),
        Scaler.from_arrow(features) if manifest["has_scaler"] else None,
        None if feature_names.null_count else tuple(feature_names.to_pylist()),
        manifest["threshold"],
    )
    if model.digest() != manifest["digest"]:
        raise ModelError(f"the tables in {path} do not belong to the same save")
    return model


def network_from_parameter_rows(parameters: pa.Table, name: str) -> Network:
    """Build a network from parameter rows, inferring its layers; raise ``ModelError`` if invalid."""
    if (
        parameters.filter(
            (pc.field("src") >= BIAS_INDEX) & (pc.field("dst") >= 0)
        ).num_rows
        < parameters.num_rows
    ):
        raise ModelError(f"model '{name}' has parameters that belong to no unit")
    if not parameters.num_rows:
        raise ModelError(f"model '{name}' has no parameters")
    parameters = parameters.sort_by(
        [(column, "ascending") for column in _PARAMETER_KEY]
    )
    layer_bounds = (
        parameters.group_by("layer")
        .aggregate([("src", "max"), ("dst", "max")])
        .sort_by("layer")
    )
    max_indices = [
        layer_bounds["src_max"][0].as_py(),
        *layer_bounds["dst_max"].to_pylist(),
    ]
    try:
        network = Network(
            tuple(index + 1 for index in max_indices), parameters["value"].to_numpy()
        )
    except ModelError as error:
        raise ModelError(f"model '{name}' is unusable: {error}") from None
    expected = network.to_arrow()
    if not all(
        np.array_equal(parameters[column], expected[column])
        for column in _PARAMETER_KEY
    ):
        raise ModelError(
            f"the layers of model '{name}' are incomplete or do not fit together"
        )
    if not np.isfinite(network.values).all():
        raise ModelError(f"model '{name}' has parameters that are not finite")
    return network


def load_network(parameters_df: DataFrame) -> Network:
    """Load a single network from a DataFrame of (layer, src, dst, value) rows."""
    parameters = collect_bounded(
        parameters_df.select(*_PARAMETER_KEY, "value"), MAX_PARAMETERS, "the network"
    )
    return network_from_parameter_rows(parameters, "unnamed")


def read_model_values(spark: SparkSession, path: str) -> DataFrame:
    """Read a model's parameters and scaler bounds as (kind, layer, src, dst, value) audit rows.

    ``kind`` is ``weight`` or ``bias`` for parameters and ``lo`` or ``hi`` for scaler bounds. Scaler
    rows store the feature position in ``src`` and -1 in ``layer`` and ``dst``.
    """
    parameter_reader = spark.read.schema("layer int, src int, dst int, value double")
    feature_reader = spark.read.schema("pos int, lo double, hi double")
    kind_col = when(col("src") == BIAS_INDEX, "bias").otherwise("weight").alias("kind")
    parameters_df = parameter_reader.parquet(f"{path}/parameters.parquet").select(
        kind_col, *_PARAMETER_KEY, "value"
    )
    bounds_df = feature_reader.parquet(f"{path}/features.parquet").unpivot(
        "pos", None, "kind", "value"
    )
    return parameters_df.union(
        bounds_df.dropna().select("kind", lit(-1), "pos", lit(-1), "value")
    )


def _manifest(model: Classifier) -> pa.Table:
    manifest = {
        "architecture": [model.network.architecture],
        "threshold": [float(model.threshold)],
        "has_scaler": [model.scaler is not None],
        "digest": [model.digest()],
    }
    return pa.table(manifest)
