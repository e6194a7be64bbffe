"""Physical plan properties that determine whether a query scales."""

import re

import pytest

from assaynet.model import Classifier
from assaynet.operators import evaluation, groups, scoring, stopping
from assaynet.operators.samples import predict_with_labels
from assaynet.queries import histories, networks, outputs, preparation, samples, scores
from assaynet.sources.tables import read_table
from tests import toy

NATIVE_QUERIES = [
    preparation.validate_raw_files,
    preparation.unmapped_labels,
    preparation.split_summary,
    preparation.epoch_shuffle,
    outputs.softmax,
    outputs.multiclass_confusion,
    scores.weighted_log_loss,
    scores.threshold_backtest,
    scores.roc_curve,
    scores.score_calibration,
    scores.approx_best_threshold,
    histories.early_stop_decision,
    histories.patience_tradeoff,
    networks.read_model,
    samples.scaled_range,
]
EXPECTED_SHUFFLE_COUNTS = {
    preparation.minmax_transform: 0,
    preparation.stratified_split: 0,
    networks.network_score: 0,
    networks.network_trace: 0,
    networks.network_gradients: 1,
    scores.threshold_sweep: 1,
    scores.best_threshold: 1,
    histories.early_stop_decision: 2,
    histories.learning_curve: 1,
}


@pytest.fixture
def plan_of(spark, lab_tables, capsys):
    def explain(query, mode="simple"):
        query(spark, lab_tables).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_queries_use_no_python_udfs_or_cross_joins(plan_of, query):
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan_of(query))


@pytest.mark.parametrize("query", EXPECTED_SHUFFLE_COUNTS)
def test_number_of_shuffles(plan_of, query):
    assert (
        len(re.findall(r"- Exchange ", plan_of(query)))
        == EXPECTED_SHUFFLE_COUNTS[query]
    )


@pytest.mark.parametrize(
    "query",
    [
        scores.prediction_preview,
        scores.worst_errors,
        samples.evaluate_confirmed_samples,
    ],
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        networks.validate,
        networks.dense_layer,
        networks.network_trace,
        networks.compare_stored_models,
        samples.model_swap_impact,
    ],
)
def test_python_udfs_are_evaluated_in_one_pass(plan_of, query):
    assert plan_of(query).count("ArrowEvalPython") == 1


def test_filtering_on_score_does_not_recompute_it(spark, capsys):
    predictions_df = scoring.predict(
        toy.create_separable_examples(spark, 10), Classifier(toy.NETWORK)
    )
    evaluation.quality_gates(predictions_df).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    sweep_plan = plan_of(scores.threshold_sweep, "formatted")
    assert (
        "In(label, [0,1])" in sweep_plan
        and "struct<run_id:bigint,label:int,score:double>" in sweep_plan
    )
    assert "EqualTo(split,train)" in plan_of(networks.network_gradients, "formatted")
    split_plan = plan_of(preparation.stratified_split, "formatted")
    assert "struct<row_id:bigint,diagnosis:string>" in split_plan


def test_predict_with_labels_scores_messages_once(plan_of):
    def query(spark, tables_dir):
        input_dfs = (
            read_table(spark, tables_dir, name)
            for name in ("incoming_samples", "diagnosis_reports")
        )
        return predict_with_labels(*input_dfs, Classifier(toy.NETWORK))

    assert plan_of(query).count("ArrowEvalPython") == 1


def test_outlier_epoch_number_does_not_change_exchange_count(plan_of):
    def count_exchanges(epoch):
        def query(spark, tables_dir):
            log_df = read_table(spark, tables_dir, "epoch_log")
            return stopping.get_stop_decisions(
                stopping.replay_early_stopping(log_df.replace(3, epoch, "epoch"))
            )

        return plan_of(query).count("Exchange")

    assert count_exchanges(200_000) == count_exchanges(3)


def test_learning_curve_uses_one_sort_and_no_aggregate(plan_of):
    plan = plan_of(histories.learning_curve)
    assert plan.count("- Sort ") == 1 and "Aggregate" not in plan


def test_with_row_key_shuffles_only_duplicate_rows(plan_of):
    def query(spark, tables_dir):
        return groups.with_row_key(
            read_table(spark, tables_dir, "specimens").drop("row_id")
        )

    plan = plan_of(query)
    assert "- Exchange " not in plan and plan.count("BroadcastHashJoin") == 1
