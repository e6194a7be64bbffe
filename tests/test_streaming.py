"""Tests for streaming jobs with restarts, late data and batches replayed after a crash."""

from datetime import date, datetime, timedelta
from functools import partial
from math import inf, nan

import pytest

from assaynet.model import Classifier, StoppingLimits
from assaynet.operators import stopping
from assaynet.sources.tables import read_table_stream, read_table
from assaynet.streaming import (
    early_stop,
    gates,
    ingest,
    online_training,
    outcomes,
    ranges,
    scores,
)
from tests import brute_force, odd_tables, toy
from tests.comparison import assert_same_rows, to_tuples

MODEL = Classifier(toy.NETWORK)
LOW, HIGH = [1.0, 0.0], [0.0, 1.0]

# The two weeks after this date span the start of daylight saving time in the session time zone.
START = datetime(2025, 3, 1)


class StreamingJobHarness:
    """Writes input files for a streaming job and restarts the job for each delivery."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.folder = base_dir
        self.output = str(base_dir / "out")
        self.deliveries = 0

    def deliver(self, job, **rows_by_table):
        self.deliveries += 1
        streams = []
        for name, rows in rows_by_table.items():
            odd_tables.write_rows(
                self.folder / name / f"{self.deliveries}.parquet", name, rows
            )
            streams.append(read_table_stream(self.spark, str(self.folder / name), name))
        query = job(*streams, output_path=self.output)
        query.awaitTermination()
        return query

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash after the output was written."""
        commits_dir = self.folder / "out" / "progress" / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


@pytest.fixture
def landing(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


def make_message(message_id, sample_id, features, day_offset=0):
    return message_id, sample_id, 1, None, START + timedelta(day_offset), features


def report(report_id, sample_id, diagnosis, day_offset=0):
    return report_id, sample_id, START + timedelta(day_offset), diagnosis


def test_each_input_row_is_scored_exactly_once(spark, landing):
    job = partial(scores.score_arrivals, model=MODEL)
    landing.deliver(
        job, incoming_samples=[make_message(1, 7, LOW), make_message(2, 8, [1.0])]
    )
    landing.forget_last_commit()
    landing.deliver(
        job, incoming_samples=[make_message(1, 7, LOW), make_message(3, 9, HIGH)]
    )
    scores_df = scores.read_scores(spark, landing.output).drop("score")
    assert_same_rows(
        to_tuples(scores_df), [(1, 7, 0), (1, 7, 0), (2, 8, None), (3, 9, 1)]
    )


def test_ingest_upserts_whole_rows_and_quarantines_malformed_lines(spark, landing):
    def make_raw_lines(*numbered_lines):
        return [(line_id, "a.csv", START, text) for line_id, text in numbered_lines]

    # All lines, including the corrupted ones, are synthetic test data.
    job = partial(ingest.ingest_lines, feature_count=2)
    landing.deliver(
        job, raw_lines=make_raw_lines((2, "7,B,1,2"), (5, "8,M,3,4"), (6, "8,B,oops,4"))
    )
    landing.forget_last_commit()
    landing.deliver(
        job, raw_lines=make_raw_lines((3, "7,?,NA,9"), (1, "8,B,0,0"), (4, ""))
    )
    specimens_df = ingest.specimen_table(spark, landing.output, 2).read()
    assert_same_rows(
        to_tuples(specimens_df), [(7, 3, None, None, 9.0), (8, 5, 1, 3.0, 4.0)]
    )
    quarantined_df = spark.read.parquet(f"{landing.output}/quarantine")
    assert_same_rows(
        to_tuples(quarantined_df.select("line_id", "file_name", "reason")),
        [(6, "a.csv", "bad_number"), (4, "a.csv", "blank")],
    )


def test_feature_ranges_persist_across_restart(spark, landing):
    job = partial(ranges.track_ranges, feature_count=2)
    table = ranges.range_table(spark, landing.output)
    landing.deliver(
        job,
        incoming_samples=[make_message(1, 1, [5.0, nan]), make_message(2, 1, [-99.0])],
    )
    assert to_tuples(table.read().drop("n_values")) == [(0, 5.0, 5.0)]
    landing.forget_last_commit()
    landing.deliver(
        job,
        incoming_samples=[
            make_message(3, 1, [2.0, inf]),
            make_message(4, 1, [None, 3.0]),
        ],
    )
    assert_same_rows(to_tuples(table.read()), [(0, 2, 2.0, 5.0), (1, 1, 3.0, 3.0)])


def test_late_scores_update_their_windows_and_batch_replay_is_idempotent(
    spark, landing
):
    midnight = datetime(2025, 3, 10)
    job = gates.watch_gates
    false_negative = (1, 5, 1, midnight, 1, 0.4)
    later_score = (2, 6, 1, datetime(2025, 6, 1), 0, 0.1)
    landing.deliver(
        job, score_log=[false_negative, later_score, (3, 5, 1, midnight, 1, nan)]
    )
    landing.forget_last_commit()
    landing.deliver(
        job,
        score_log=[
            false_negative,
            (4, 5, 1, midnight - timedelta(microseconds=1), 1, 0.9),
        ],
    )
    periods_df = gates.read_periods(spark, landing.output, max_misses=1).filter(
        "run_id = 5"
    )
    expected = {
        3: (1, 0, False),
        **dict.fromkeys(range(4, 10), (1, 2, True)),
        10: (0, 2, True),
    }
    assert_same_rows(
        to_tuples(periods_df.select("first_day", "tp", "fn", "too_many_misses")),
        [(date(2025, 3, day), *counts) for day, counts in expected.items()],
    )


def test_late_epoch_can_trigger_or_revert_early_stop(spark, landing):
    def make_epoch_log(run_id, losses):
        return [
            (run_id, epoch, None, loss, None, None, START)
            for epoch, loss in losses.items()
        ]

    def read_decisions():
        table = early_stop.decision_table(spark, landing.output)
        return sorted(to_tuples(table.read().drop("revision")))

    job = partial(early_stop.follow_runs, limits=StoppingLimits(patience=2))
    first_batch = (
        make_epoch_log(1, {0: 0.9, 1: 0.9, 3: 0.9})
        + make_epoch_log(2, {0: 0.9, 2: 0.5})
        + make_epoch_log(-(2**62), {4: None})
    )
    landing.deliver(job, epoch_log=first_batch * 2)
    unchanged_decision = (-(2**62), 4, "invalid", None)
    assert read_decisions() == [
        unchanged_decision,
        (1, 3, "patience", 0),
        (2, None, None, 2),
    ]
    landing.forget_last_commit()
    landing.deliver(
        job, epoch_log=make_epoch_log(1, {2: 0.5, 3: 0.9}) + make_epoch_log(2, {1: nan})
    )
    assert read_decisions() == [
        unchanged_decision,
        (1, None, None, 2),
        (2, 1, "invalid", 0),
    ]


def test_streaming_decisions_match_batch_replay(spark, landing, odd_rows):
    log_df = read_table(spark, odd_rows, "epoch_log")
    limits = StoppingLimits(absolute_max_epochs=6)
    for batch_index in range(2):
        rows = to_tuples(log_df)[batch_index::2]
        landing.deliver(partial(early_stop.follow_runs, limits=limits), epoch_log=rows)
    streamed_df = (
        early_stop.decision_table(spark, landing.output).read().drop("revision")
    )
    replayed_df = stopping.get_stop_decisions(
        stopping.replay_early_stopping(log_df, limits=limits)
    ).select(*streamed_df.columns)
    assert_same_rows(to_tuples(streamed_df), to_tuples(replayed_df))


def test_outcome_join_emits_each_pair_once_regardless_of_arrival_order(spark, landing):
    job = partial(outcomes.match_outcomes, model=MODEL)
    messages = [
        make_message(1, 7, LOW),
        make_message(2, 8, HIGH),
        make_message(3, 7, None),
    ]
    reports = [report(1, 7, "M", 14), report(2, 9, "B"), report(3, 7, "B", 14.00001)]
    landing.deliver(job, incoming_samples=messages * 3, diagnosis_reports=reports)
    landing.forget_last_commit()
    landing.deliver(
        job,
        incoming_samples=[
            *messages,
            make_message(4, 9, HIGH, 14),
            make_message(5, 9, HIGH, 14.00001),
        ],
        diagnosis_reports=[
            *reports,
            report(4, 8, "M"),
            report(5, 8, "m"),
            report(6, None, "B"),
        ],
    )
    pairs_df = outcomes.read_pairs(spark, landing.output).select(
        "message_id", "report_id", "outcome"
    )
    expected = [(1, 1, "false_negative"), (2, 4, "correct"), (4, 2, "false_positive")]
    assert_same_rows(to_tuples(pairs_df), expected)
    alerts_df = outcomes.read_alerts(spark, landing.output).select(*pairs_df.columns)
    assert to_tuples(alerts_df) == expected[:1]


def test_outcome_join_uses_no_state_store_and_prunes_history_partitions(spark, landing):
    job = partial(outcomes.match_outcomes, model=MODEL)
    messages = [make_message(day, day, LOW, day) for day in (0, 400)]
    landing.deliver(job, incoming_samples=messages, diagnosis_reports=[])
    for file in max((landing.folder / "out" / "history").glob("*/bucket=*")).glob(
        "*.parquet"
    ):
        file.write_bytes(b"damaged on purpose, so that reading it would fail")
    query = landing.deliver(
        job, incoming_samples=[], diagnosis_reports=[report(1, 0, "B", 3)]
    )
    assert outcomes.read_pairs(spark, landing.output).count() == 1
    assert not query.lastProgress.stateOperators


def test_quality_gates_use_no_state_store_over_twenty_batches(spark, landing):
    input_dir = landing.folder / "score_log"
    for batch_index in range(20):
        row = (batch_index, 5, 1, START, 1, 0.9)
        odd_tables.write_rows(input_dir / f"{batch_index}.parquet", "score_log", [row])
    stream_df = read_table_stream(spark, str(input_dir), "score_log", files_per_batch=1)
    query = gates.watch_gates(stream_df, landing.output)
    query.awaitTermination()
    assert [progress.stateOperators for progress in query.recentProgress] == [[]] * 20
    periods_df = gates.read_periods(spark, landing.output)
    assert (
        to_tuples(periods_df.select("tp")) == [(20,)] * 7
        and len(periods_df.inputFiles()) <= 8
    )


def test_online_training_processes_each_batch_exactly_once(spark, landing):
    batches = [toy.ROWS[:2], [([nan, 0.0], 1)], toy.ROWS[2:]]
    input_dir = str(landing.folder / "examples")
    assert online_training.load_latest_model(spark, landing.output) is None
    for batch in batches:
        batch_df = spark.createDataFrame(batch, "features array<double>, label int")
        batch_df.write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(batch_df.schema).parquet(input_dir)
        online_training.train_online(
            stream_df, MODEL, landing.output
        ).awaitTermination()
        landing.forget_last_commit()
    params = brute_force.to_parameter_map(toy.NETWORK)
    for batch in batches[::2]:
        params = brute_force.apply_gradient_step(params, batch, 0.001)
    model, n_trained_rows = online_training.load_latest_model(spark, landing.output)
    assert n_trained_rows == 4 and brute_force.to_parameter_map(
        model.network
    ) == pytest.approx(params, rel=1e-9)
