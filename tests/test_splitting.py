"""Tests that splits, samples and shuffles are exact, seeded and independent of partitioning."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, lit, nullifzero

from assaynet.operators import splitting
from tests.comparison import to_tuples


def labelled(spark, *class_sizes):
    labels = np.repeat(range(len(class_sizes)), class_sizes).tolist()
    return spark.createDataFrame(list(enumerate(labels)), "row_id bigint, label int")


@pytest.mark.parametrize(
    ("sizes", "share", "quotas"),
    [
        ((6, 4), 0.2, (1, 1)),
        ((341, 58), 0.2, (68, 12)),
        ((357, 212), 0.2, (72, 42)),
        ((7, 7), 0.2, (2, 1)),
        ((100,), 0.07, (7,)),
        ((98, 2), 0.2, (20, 0)),
        ((), 0.2, ()),
    ],
)
def test_validation_counts_match_known_values(sizes, share, quotas):
    assert splitting.allocate_validation_counts(dict(enumerate(sizes)), share) == dict(
        enumerate(quotas)
    )


@given(st.lists(st.integers(5, 10**12), min_size=1, max_size=6))
@settings(deadline=None)
def test_validation_counts_sum_to_total_and_preserve_class_proportions(sizes):
    validation_counts = splitting.allocate_validation_counts(
        dict(enumerate(sizes)), 0.2
    )
    n_valid = -(-sum(sizes) // 5)
    assert sum(validation_counts.values()) == n_valid
    for label, size in enumerate(sizes):
        assert abs(validation_counts[label] * sum(sizes) - size * n_valid) < sum(sizes)


@pytest.mark.parametrize(
    ("sizes", "share"), [((9, 1), 0.2), ((2, 2), 0.2), ((5, 5), 0.9), ((9,), 1)]
)
def test_rejects_infeasible_splits(sizes, share):
    with pytest.raises(ValueError):
        splitting.allocate_validation_counts(dict(enumerate(sizes)), share)


@pytest.mark.parametrize("many_passes", [False, True])
def test_split_assigns_lowest_random_values_per_class_to_validation(
    spark, monkeypatch, many_passes
):
    if many_passes:
        monkeypatch.setattr(splitting, "_BITS_PER_PASS", 2)
        monkeypatch.setattr(splitting, "_LAST_PASS_ROWS", 5)
    split_df = splitting.stratified_split(labelled(spark, 341, 58, 2), ["row_id"])
    rows = sorted(
        to_tuples(split_df.select("label", splitting.draw(["row_id"], 42), "split"))
    )
    for label, (n_valid, size) in enumerate([(69, 341), (12, 58), (0, 2)]):
        expected = ["valid"] * n_valid + ["train"] * (size - n_valid)
        assert [row[2] for row in rows if row[0] == label] == expected


def test_split_depends_on_seed_but_not_on_row_order_or_partitioning(spark):
    df = labelled(spark, 200, 100)

    def collect_split(input_df, seed=42):
        return sorted(
            to_tuples(splitting.stratified_split(input_df, ["row_id"], seed=seed))
        )

    assert (
        collect_split(df)
        == collect_split(df.orderBy(desc("row_id")).repartition(7))
        != collect_split(df, 1)
    )


def test_split_rejects_duplicate_keys_and_null_labels(spark):
    df = labelled(spark, 20, 20)
    with pytest.raises(ValueError, match="unique"):
        splitting.stratified_split(df.withColumn("row_id", lit(1)), ["row_id"])
    with pytest.raises(ValueError, match="without a label"):
        splitting.stratified_split(
            df.withColumn("label", nullifzero("label")), ["row_id"]
        )


def test_fold_sizes_differ_by_at_most_one_within_a_class(spark):
    folds_df = splitting.stratified_folds(labelled(spark, 103, 17, 2), ["row_id"], 5)
    counts = Counter(to_tuples(folds_df.select("label", "fold")))
    for label, class_size in enumerate([103, 17, 2]):
        fold_sizes = [counts[label, fold] for fold in range(5)]
        assert sum(fold_sizes) == class_size and max(fold_sizes) - min(fold_sizes) <= 1


def test_stratified_sample_rounds_up_per_class_counts(spark):
    sample_df = splitting.stratified_sample(
        labelled(spark, 101, 30, 1), ["row_id"], 0.1
    )
    counts = Counter(to_tuples(sample_df.select("label", "class_rows")))
    assert counts == {(0, 101): 11, (1, 30): 3, (2, 1): 1}


def test_empty_input_returns_empty_split_and_sample(spark):
    empty_df = labelled(spark, 3).filter("false")
    assert splitting.stratified_split(empty_df, ["row_id"]).isEmpty()
    assert splitting.stratified_sample(empty_df, ["row_id"], 0.1).isEmpty()


def test_epoch_shuffles_are_uncorrelated_deterministic_permutations(spark):
    df, n_rows = labelled(spark, 2000), 2000
    rows = sorted(to_tuples(splitting.shuffle_per_epoch(df, ["row_id"], 3)))
    assert rows == sorted(
        to_tuples(splitting.shuffle_per_epoch(df.repartition(5), ["row_id"], 3))
    )
    positions = np.array([position for _, _, position in rows]).reshape(3, n_rows)
    assert (np.sort(positions) == np.arange(n_rows)).all()
    correlations = np.corrcoef([*positions, np.arange(n_rows)]) - np.eye(4)
    assert np.abs(correlations).max() < 5 / math.sqrt(n_rows)
