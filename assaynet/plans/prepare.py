"""Convert raw uploads into encoded, scaled and stratified training and validation files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, lit, struct, when

from assaynet import defaults
from assaynet.functions.labels import encode_label
from assaynet.functions.vectors import assemble_vector, expand_vector
from assaynet.model import Scaler
from assaynet.operators import profiling, scaling
from assaynet.operators.groups import content_hash, with_row_key
from assaynet.operators.splitting import TRAIN, VALID, stratified_split
from assaynet.runtime import cached
from assaynet.sources import prepared_csv, raw_csv
from assaynet.sources.storage import write_table
from assaynet.sources.tables import feature_names

_TALLY_SCHEMA = "split string, label int, n bigint, lo double, hi double"


@dataclass(frozen=True)
class PreparationResult:
    """The stored results of :func:`prepare_dataset`."""

    rows: DataFrame
    report: DataFrame
    quarantine: DataFrame


def prepare_dataset(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    feature_count: int = defaults.FEATURE_COUNT,
    valid_share: float = defaults.VALIDATION_FRACTION,
    seed: int = defaults.SEED,
    *,
    allow_missing: bool = True,
    fit_on_train: bool = False,
) -> PreparationResult:
    """Prepare the headerless CSV files under ``input_path``. Writes:

    ``splits``      one directory of CSV files per split, with a header and without the id
    ``rows``        the same rows with their ids, to trace a specimen to its split
    ``scaler``      each feature's range
    ``quarantine``  rejected lines, each with its source file and rejection reason
    ``report``      shape, class counts and scaled range per split, plus quarantine counts

    Lines with a missing feature value are rejected only if ``allow_missing`` is false.
    """
    features = feature_names(feature_count)
    lines_df = raw_csv.parse_lines(raw_csv.read_lines(spark, input_path), feature_count)
    lines_df = raw_csv.flag_untrainable(lines_df, allow_missing=allow_missing)
    with cached(
        _label_and_hash_lines(raw_csv.drop_accepted_text(lines_df), features)
    ) as parsed_df:
        quarantine_df = write_table(
            raw_csv.filter_rejected(parsed_df, "file_name"), f"{output_path}/quarantine"
        )
        accepted_df = raw_csv.filter_accepted(parsed_df).select(
            "row_key", "id", "label", *features
        )
        keyed_df = with_row_key(accepted_df, hashed=True)
        scaled_df = split_and_scale(
            keyed_df,
            ["row_key"],
            features,
            output_path,
            valid_share,
            seed,
            fit_on_train,
            accepted_df,
        )
        output_df = scaled_df.select(
            "id", "split", col("label").alias("diagnosis"), *features
        )
        observation = Observation()
        prepared_df = write_table(
            output_df.observe(observation, *_split_metric_columns(features)),
            f"{output_path}/rows",
        )
    prepared_csv.write_splits(prepared_df, features, output_path)
    report_df = write_table(
        _build_report(observation, features, quarantine_df), f"{output_path}/report"
    )
    return PreparationResult(prepared_df, report_df, quarantine_df)


def split_and_scale(
    labelled: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    output_path: str,
    valid_share: float = defaults.VALIDATION_FRACTION,
    seed: int = defaults.SEED,
    fit_on_train: bool = False,
    source_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``split`` to a labelled table, scale its features, and save their ranges to ``scaler``.

    The scaler is fitted on all rows, or only on the training split if ``fit_on_train`` is set. The
    latter avoids data leakage, but scaled validation values may fall outside [0, 1]. If the keys
    are expensive to compute, pass the upstream ``source_df`` to use when fitting on all rows.
    """
    split_df = stratified_split(labelled, key, valid_share, seed)
    full_df = labelled if source_df is None else source_df
    fit_df = split_df.filter(col("split") == TRAIN) if fit_on_train else full_df
    ranges_df = scaling.feature_ranges(fit_df, assemble_vector(features), len(features))
    stored_ranges_df = write_table(ranges_df, f"{output_path}/scaler")
    return scaling.scale_columns(
        split_df, features, scaling.to_scaler(stored_ranges_df)
    )


def load_prepared_scaler(spark: SparkSession, output_path: str) -> Scaler:
    """Load the scaler saved with a prepared dataset."""
    return scaling.to_scaler(spark.read.parquet(f"{output_path}/scaler"))


def _label_and_hash_lines(lines_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Encode labels, hash rows and expand features once, so later passes only select columns."""
    labelled_df = lines_df.withColumn("label", encode_label("diagnosis"))
    row_key = content_hash(labelled_df.select("id", "label", "features")).alias(
        "row_key"
    )
    feature_cols = expand_vector("features", features)
    return labelled_df.select(
        "file_name", "line", "reason", row_key, "id", "label", *feature_cols
    )


def _split_metric_columns(features: Sequence[str]) -> list[Column]:
    """Build row count and scaled range metrics per split and class, to observe during the write."""
    # least and greatest need at least two arguments. Both ignore nulls, so the null literal only
    # pads the argument list when there is a single feature.
    row_min = least(*features, lit(None))
    row_max = greatest(*features, lit(None))
    metric_cols = []
    for split, label in product((TRAIN, VALID), defaults.LABEL_CODES.values()):
        in_group = (col("split") == split) & (col("diagnosis") == label)
        group_metrics = struct(
            lit(split).alias("split"),
            lit(label).alias("label"),
            count_if(in_group).alias("n"),
            F.min(when(in_group, row_min)).alias("lo"),
            F.max(when(in_group, row_max)).alias("hi"),
        )
        metric_cols.append(group_metrics.alias(f"{split}_{label}"))
    return metric_cols


def _build_report(
    observation: Observation, features: Sequence[str], quarantine_df: DataFrame
) -> DataFrame:
    observed_metrics = pa.Table.from_pylist(
        [row.asDict() for row in observation.get.values()]
    )
    split_stats_df = profiling.class_counts(
        quarantine_df.sparkSession.createDataFrame(observed_metrics, _TALLY_SCHEMA)
        .filter("n > 0")
        .coalesce(1),
        ["split"],
        F.min("lo").alias("scaled_min"),
        F.max("hi").alias("scaled_max"),
        weight="n",
    )
    quarantine_counts_df = quarantine_df.selectExpr(
        "struct(count(*) AS n_quarantined, count_if(reason = 'unmapped') AS n_unmapped)"
    )
    return (
        split_stats_df.withColumn("n_columns", lit(1 + len(features)))
        .withColumn("left_out", quarantine_counts_df.scalar())
        .select("*", "left_out.*")
        .drop("n_other", "left_out")
    )
