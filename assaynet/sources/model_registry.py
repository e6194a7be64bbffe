"""Load models from a registry's parameter and scaler tables by ``model_name``."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from assaynet.model import Classifier, Network, Scaler
from assaynet.model.network import MAX_PARAMETERS
from assaynet.runtime import collect_bounded
from assaynet.sources.model_store import network_from_parameter_rows, save_model_tables
from assaynet.sources.tables import feature_names, read_table


def load_networks(parameters_df: DataFrame, names: Sequence[str]) -> dict[str, Network]:
    """Load the named networks from a registry's parameter table with one bounded collect."""
    return {
        name: network_from_parameter_rows(rows, name)
        for name, rows in _collect_by_model(parameters_df, names)
    }


def load_scalers(scalers_df: DataFrame, names: Sequence[str]) -> dict[str, Scaler]:
    """Load the named scalers from a registry's scaler table with one bounded collect."""
    return {
        name: Scaler.from_arrow(rows)
        for name, rows in _collect_by_model(scalers_df, names)
    }


def load_registered_network(spark: SparkSession, data_dir: str, name: str) -> Network:
    """Load a network from the registry in ``data_dir``. It expects scaled features."""
    return load_networks(read_table(spark, data_dir, "model_params"), [name])[name]


def load_registered_scaler(spark: SparkSession, data_dir: str, name: str) -> Scaler:
    """Load a model's scaler from the registry in ``data_dir``."""
    return load_scalers(read_table(spark, data_dir, "model_scalers"), [name])[name]


def load_registered_models(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> dict[str, Classifier]:
    """Load models with their scalers from the registry in ``data_dir``. They expect raw features."""
    networks = load_networks(read_table(spark, data_dir, "model_params"), names)
    scalers = load_scalers(read_table(spark, data_dir, "model_scalers"), names)
    return {
        name: Classifier(network, scalers[name], tuple(feature_names(network.inputs)))
        for name, network in networks.items()
    }


def load_registered_model(spark: SparkSession, data_dir: str, name: str) -> Classifier:
    """Load a single model with :func:`load_registered_models`."""
    return load_registered_models(spark, data_dir, [name])[name]


def export_models(
    spark: SparkSession, data_dir: str, targets: Sequence[tuple[str, str]]
) -> None:
    """Export a registered model for each (name, path) target, raising if any model is invalid."""
    models = load_registered_models(
        spark, data_dir, sorted({name for name, _ in targets})
    )
    for name, path in targets:
        parameters_df, scaler_df = (
            read_table(spark, data_dir, table_name).filter(col("model_name") == name)
            for table_name in ("model_params", "model_scalers")
        )
        features_df = scaler_df.withColumn(
            "name", get(lit(list(models[name].feature_names)), "pos")
        )
        save_model_tables(parameters_df, features_df, models[name], path)


def _collect_by_model(
    df: DataFrame, names: Sequence[str]
) -> list[tuple[str, pa.Table]]:
    filtered_df = df.filter(col("model_name").isin(*names))
    rows = collect_bounded(
        filtered_df, MAX_PARAMETERS, f"the registry's selection {list(names)}"
    )
    return [(name, rows.filter(pc.field("model_name") == name)) for name in names]
