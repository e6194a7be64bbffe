"""End-to-end tests for the CLI commands."""

import shutil
from datetime import datetime

import pytest

from assaynet.cli import main
from assaynet.model import Classifier
from assaynet.sources.model_store import load_model, save_model
from assaynet.streaming import early_stop, gates, ingest, outcomes, ranges
from assaynet.streaming.scores import read_scores
from tests import odd_tables, toy


def test_prepare_train_tune_and_score(spark, tmp_path, capsys):
    def run_cli(command):
        main(command.replace("@", f"{tmp_path}/").split())
        return capsys.readouterr().out

    (tmp_path / "upload.csv").write_text("\n".join(toy.raw_lines(300)))
    assert "|valid|75 " in run_cli(
        "prepare @upload.csv @p --features 3 --valid-share 0.25"
    )
    validation_path = "@p/splits/split=valid"
    options = (
        "--hidden 8 4 --learning-rate 0.05 --batch-size 2 --patience 1 --prepared @p"
    )
    assert "patience" in run_cli(
        f"train @p/splits/split=train {validation_path} @t {options}"
    )
    assert load_model(spark, f"{tmp_path}/t/model").network.architecture == "3-8-4-2"
    assert "| 0.25 " in run_cli(
        f"evaluate @t/model {validation_path} @e --threshold 0.25 --preview 0"
    )
    assert "| 0.45 " in run_cli(
        f"tune @t/model {validation_path} @e --thresholds 1 0.45"
    )

    incoming_sample = (1, 7, 1, None, datetime(2025, 1, 1), [500.0, -2.05, 40.0])
    odd_tables.write_rows(
        tmp_path / "arrivals" / "0.parquet", "incoming_samples", [incoming_sample]
    )
    run_cli("score @t/model @arrivals @s")
    assert read_scores(spark, f"{tmp_path}/s").first().prediction == 1

    predict_command = "predict @t/model --features 3"
    assert "prediction 1" in run_cli(
        f"{predict_command} --no-diagnosis --record 7,500,-2.05,40"
    )
    assert "|0         |300 " in run_cli(
        f"{predict_command} --threshold 1 --csv @upload.csv @c"
    )
    run_cli(
        f"train {validation_path} {validation_path} @r --row-by-row --no-early-stopping --epochs 1"
    )
    assert spark.read.parquet(f"{tmp_path}/r/turns").count() == 75


@pytest.mark.parametrize(
    ("command", "table", "stored"),
    [
        ("ingest", "raw_lines", lambda *args: ingest.specimen_table(*args).read()),
        (
            "track-ranges",
            "incoming_samples",
            lambda *args: ranges.range_table(*args).read(),
        ),
        ("watch-gates", "score_log", gates.read_periods),
        (
            "follow-runs",
            "epoch_log",
            lambda *args: early_stop.decision_table(*args).read(),
        ),
    ],
)
def test_streaming_command_processes_available_files(
    spark, odd_rows, tmp_path, command, table, stored
):
    (tmp_path / "arrivals").mkdir()
    shutil.copy(f"{odd_rows}/{table}.parquet", tmp_path / "arrivals")
    main([command, f"{tmp_path}/arrivals", f"{tmp_path}/out"])
    assert not stored(spark, f"{tmp_path}/out").isEmpty()


def test_false_negative_triggers_alert(spark, tmp_path):
    day = datetime(2025, 1, 1)
    input_rows = {
        "incoming_samples": (1, 7, 1, None, day, [1.0, 0.0]),
        "diagnosis_reports": (1, 7, day, "M"),
    }
    for table, row in input_rows.items():
        odd_tables.write_rows(tmp_path / table / "0.parquet", table, [row])
    save_model(spark, Classifier(toy.NETWORK), f"{tmp_path}/model")
    main(
        [
            "match-outcomes",
            *(f"{tmp_path}/{name}/" for name in ("model", *input_rows, "out")),
        ]
    )
    assert outcomes.read_alerts(spark, f"{tmp_path}/out").first().sample_id == 7


def test_runs_query_by_name(spark, odd_rows, tmp_path):
    main(["query", "table_overview", odd_rows, "--output", f"{tmp_path}/overview"])
    assert spark.read.parquet(f"{tmp_path}/overview").count() == 32


def test_missing_model_exits_with_error_message_instead_of_traceback(
    spark, tmp_path, capsys
):
    with pytest.raises(SystemExit, match="1"):
        main(["evaluate", f"{tmp_path}/none", str(tmp_path), f"{tmp_path}/out"])
    assert "holds no complete model" in capsys.readouterr().err
