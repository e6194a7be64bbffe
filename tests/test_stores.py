"""Tests for model persistence, keyed tables and the shared scratch directory."""

import shutil
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from assaynet import runtime
from assaynet.model import Classifier, ModelError, Network, Scaler
from assaynet.sources import keyed_table, model_registry, model_store, storage
from assaynet.sources.keyed_table import KeyedTable
from tests import toy
from tests.comparison import to_tuples

MODEL_WITH_ALL_FIELDS = Classifier(
    toy.NETWORK, Scaler(np.array([0.1, 5]), np.array([0.3, 5])), ("a", "b"), 0.3
)


@pytest.mark.parametrize("sizes", [(2, 2), (2, 3, 2), (2, 4, 3, 3, 5)])
def test_model_of_any_depth_round_trips_exactly(spark, tmp_path, sizes):
    model = replace(MODEL_WITH_ALL_FIELDS, network=Network.initial(sizes))
    model_store.save_model(spark, model, str(tmp_path))
    loaded = model_store.load_model(spark, str(tmp_path))
    assert loaded.network.sizes == sizes
    assert (loaded.feature_names, loaded.threshold) == (("a", "b"), 0.3)
    assert np.array_equal(loaded.network.values, model.network.values)
    assert np.array_equal([loaded.scaler.lo, loaded.scaler.hi], [[0.1, 5], [0.3, 5]])
    assert spark.read.parquet(f"{tmp_path}/parameters.parquet").count() == len(
        model.network.values
    )


def test_save_fully_overwrites_previous_model(spark, tmp_path):
    minimal_model = Classifier(Network.initial((1, 2)))
    for model in (MODEL_WITH_ALL_FIELDS, minimal_model):
        model_store.save_model(spark, model, str(tmp_path))
    loaded = model_store.load_model(spark, str(tmp_path))
    assert (loaded.scaler, loaded.feature_names, loaded.digest()) == (
        None,
        None,
        minimal_model.digest(),
    )


def test_load_rejects_missing_truncated_or_partially_overwritten_model(spark, tmp_path):
    for name in ("truncated", "mixed"):
        model_store.save_model(spark, MODEL_WITH_ALL_FIELDS, str(tmp_path / name))
    manifest = tmp_path / "truncated" / "manifest.parquet"
    manifest.write_bytes(manifest.read_bytes()[:-20])
    other_model = replace(
        MODEL_WITH_ALL_FIELDS, network=Network.initial(toy.NETWORK.sizes)
    )
    model_store.save_model(spark, other_model, str(tmp_path / "other"))
    for file in (tmp_path / "other").glob("*parameters*"):
        shutil.copy(file, tmp_path / "mixed")
    for name in ("missing", "truncated", "mixed"):
        with pytest.raises(ModelError):
            model_store.load_model(spark, str(tmp_path / name))


@pytest.mark.parametrize(
    "name",
    [
        "unknown",
        "lost_cell",
        "lost_layer",
        "only_biases",
        "unchained",
        "one_output",
        "diverged",
    ],
)
def test_rejects_invalid_registry_models(spark, odd_rows, name):
    with pytest.raises(ModelError, match=name):
        model_registry.load_registered_network(spark, odd_rows, name)


def test_exported_registry_model_can_be_loaded_and_overwritten(
    spark, lab_tables, tmp_path
):
    path = str(tmp_path)
    model_registry.export_models(spark, lab_tables, [("compact", path)])
    registered = model_registry.load_registered_model(spark, lab_tables, "compact")
    assert model_store.load_model(spark, path).digest() == registered.digest()
    assert len(model_store.read_model_values(spark, path).inputFiles()) == 2
    model_store.save_model(spark, MODEL_WITH_ALL_FIELDS, path)
    assert (
        model_store.load_model(spark, path).digest() == MODEL_WITH_ALL_FIELDS.digest()
    )


def test_rejects_invalid_parameter_indices_and_oversized_files(
    spark, tmp_path, monkeypatch
):
    parameter_rows = toy.NETWORK.to_arrow()
    invalid_row = pa.table([[0], [-2], [0], [1.0]], schema=parameter_rows.schema)
    with pytest.raises(ModelError, match="no unit"):
        model_store.network_from_parameter_rows(
            pa.concat_tables([parameter_rows, invalid_row]), "stray"
        )
    model_store.save_model(spark, MODEL_WITH_ALL_FIELDS, str(tmp_path))
    monkeypatch.setattr(storage, "MAX_SMALL_TABLE_BYTES", 100)
    with pytest.raises(ValueError, match="more than 100 bytes"):
        model_store.load_model(spark, str(tmp_path))


def test_merge_keeps_latest_row_per_key_with_late_and_duplicate_batches(
    spark, tmp_path
):
    schema = "key int, time int, value string"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], ["time"])
    assert table.read().isEmpty()
    first_batch = [(1, 5, "a"), (1, 4, "older"), (2, None, "b")]
    late_batch = [(1, 3, "late"), (2, 0, None)]
    batches = [
        first_batch,
        late_batch,
        [],
        first_batch,
        [(3, 1, "c")],
        [(1, 6, "d")],
        first_batch,
    ]
    seen_rows = []
    for batch in batches:
        table.merge(spark.createDataFrame(batch, schema))
        seen_rows = sorted(
            seen_rows + batch, key=lambda row: -1 if row[1] is None else row[1]
        )
        assert sorted(to_tuples(table.read())) == sorted(
            {row[0]: row for row in seen_rows}.values()
        )
    superseded_dirs = table.superseded_folders()
    active_files = table.read().inputFiles()
    assert superseded_dirs and not any(
        f"{folder}/" in file for folder in superseded_dirs for file in active_files
    )


def test_small_merges_do_not_rewrite_table_or_list_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "stored_paths", None)
    table = KeyedTable(spark, str(tmp_path), "key bigint, time int", ["key"], ["time"])
    for time, n_keys in enumerate([5000, 40, 40, 40]):
        table.merge(spark.range(n_keys).selectExpr("id AS key", f"{time} AS time"))
        assert spark.read.parquet(f"{tmp_path}/version={time + 1}").count() == n_keys
    assert dict(table.read().groupBy("time").count().collect()) == {0: 4960, 3: 40}


def test_compaction_bounds_part_count_and_rows_rewritten_per_merge():
    buckets = {bucket: [] for bucket in range(8)}
    for version in range(1, 3000):
        parts_to_compact = keyed_table._select_parts_to_compact(
            buckets, dict.fromkeys(buckets, 1)
        )
        assert sum(part.rows for part in parts_to_compact) <= 16 * 8 + version
        for bucket, parts in buckets.items():
            n_rows = 1 + sum(part.rows for part in parts if part in parts_to_compact)
            parts[:] = [
                *sorted({*parts} - parts_to_compact),
                keyed_table._Part(bucket, version, n_rows),
            ]
            assert len(parts) <= 16


def test_uncommitted_merge_is_ignored_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key int, time int", ["key"], ["time"])
    table.merge(spark.createDataFrame([(1, 1)], table.schema))
    (tmp_path / "version=2").mkdir()
    (tmp_path / "version=2" / "part-0.parquet").write_bytes(b"PAR1")
    assert to_tuples(table.read()) == [(1, 1)]
    table.merge(spark.createDataFrame([(1, 2)], table.schema))
    assert to_tuples(table.read()) == [(1, 2)]


def test_overwrite_archives_previous_files_and_excludes_them_from_reads(
    spark, tmp_path
):
    (tmp_path / "batch=0").mkdir()
    (tmp_path / "batch=0" / "notes.txt").write_text("mine")
    for n_rows in (5, 2):
        storage.write_table(spark.range(n_rows), f"{tmp_path}/batch=0")
    assert sorted(to_tuples(spark.read.parquet(str(tmp_path)))) == [(0, 0), (1, 0)]
    archive_dir = tmp_path / storage.SUPERSEDED
    [notes_file], [success_marker] = archive_dir.glob("*/notes.txt"), archive_dir.glob(
        "*/_SUCCESS"
    )
    assert (
        notes_file.read_text() == "mine"
        and spark.read.parquet(str(success_marker.parent)).count() == 5
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first, second = (runtime.new_scratch_path(spark, "job") for _ in range(2))
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "job")


def test_repartitions_only_inputs_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    single_partition_df, multi_partition_df = (
        spark.range(100, numPartitions=n) for n in (1, 3 * parallelism)
    )
    assert (
        runtime.repartition_if_small(single_partition_df).rdd.getNumPartitions()
        == parallelism
    )
    assert runtime.repartition_if_small(multi_partition_df) is multi_partition_df


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert runtime.collect_bounded(spark.range(3), 3, "the range").num_rows == 3
    with pytest.raises(ValueError, match="the range"):
        runtime.collect_bounded(spark.range(4), 3, "the range")
