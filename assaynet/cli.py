"""The command line: one subcommand per job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from assaynet import defaults
from assaynet.model import StoppingLimits, TrainingSettings
from assaynet.model.settings import DEFAULT_SETTINGS
from assaynet.operators.histories import downsample_history
from assaynet.plans import end_to_end, evaluate, prepare, score_files, train
from assaynet.queries import (
    histories,
    networks,
    outputs,
    preparation,
    samples,
    scores,
    training,
)
from assaynet.sources.model_store import load_model
from assaynet.sources.tables import read_table_stream
from assaynet.streaming.early_stop import follow_runs
from assaynet.streaming.gates import read_periods, watch_gates
from assaynet.streaming.ingest import ingest_lines
from assaynet.streaming.outcomes import match_outcomes
from assaynet.streaming.ranges import track_ranges
from assaynet.streaming.scores import score_arrivals

_QUERY_MODULES = (preparation, outputs, scores, histories, networks, training, samples)
_MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command on the active session, or on a new one."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("assaynet").setLevel(logging.INFO)
    try:
        options.command(SparkSession.builder.appName("assaynet").getOrCreate(), options)
    except (ValueError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")
    except KeyboardInterrupt:
        parser.exit(130, "Interrupted. Run the same command again to continue.\n")


def _prepare(spark: SparkSession, options: Namespace) -> None:
    """Turn raw headerless CSV files into scaled training and validation files."""
    result = prepare.prepare_dataset(
        spark,
        options.input,
        options.output,
        options.features,
        options.valid_share,
        options.seed,
        allow_missing=not options.drop_incomplete,
        fit_on_train=options.fit_on_train,
    )
    _show(result.report)


def _train(spark: SparkSession, options: Namespace) -> None:
    """Train a network on prepared files and save it."""
    result = train.train_from_files(
        spark,
        options.train,
        options.valid,
        options.output,
        _build_training_settings(options),
        classes=options.classes,
        scaler=options.prepared
        and prepare.load_prepared_scaler(spark, options.prepared),
        exact=options.row_by_row,
    )
    _show(downsample_history(result.history).drop("run_id").orderBy("epoch"))
    _show(
        result.history.filter("is_checkpoint OR stop_reason IS NOT NULL").orderBy(
            "epoch"
        )
    )


def _evaluate(spark: SparkSession, options: Namespace) -> None:
    """Report a saved model's diagnostic metrics on prepared files."""
    result = evaluate.evaluate_model(
        spark,
        options.model,
        options.data,
        options.output,
        options.threshold,
        options.preview,
    )
    _show_evaluation(result)


def _tune(spark: SparkSession, options: Namespace) -> None:
    """Try several decision thresholds for a saved model and report at the best."""
    result = evaluate.tune_model(
        spark,
        options.model,
        options.data,
        options.output,
        options.thresholds,
        options.preview,
    )
    _show(result.sweep.orderBy("pos"))
    _show_evaluation(result.evaluation)


def _release(spark: SparkSession, options: Namespace) -> None:
    """Prepare, train and tune in one go."""
    result = end_to_end.prepare_train_tune(
        spark,
        options.input,
        options.output,
        options.features,
        options.valid_share,
        _build_training_settings(options),
        options.thresholds,
    )
    _show(result.sweep.orderBy("pos"))
    print(f"The model is in {result.model_path}")


def _predict(spark: SparkSession, options: Namespace) -> None:
    """Score raw CSV files, or a single record, with a saved model. No diagnosis is needed."""
    layout = score_files.LineLayout(options.features, labelled=not options.no_diagnosis)
    if options.record is not None:
        row = score_files.score_record(
            spark, options.model, options.record, layout, options.threshold
        )
        print(f"id {row.id}: score {row.score}, prediction {row.prediction}")
        return
    result = score_files.score_raw_csv(
        spark, options.model, *options.csv, layout, options.threshold
    )
    _show(result.scores.groupBy("prediction").count())
    _show(result.quarantine.groupBy("reason").count())


def _score(spark: SparkSession, options: Namespace) -> None:
    """Stream: score measurements with a saved model."""
    messages = read_table_stream(spark, options.messages, "incoming_samples")
    _run_stream(score_arrivals, options, messages, load_model(spark, options.model))


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Stream: load uploaded lines into a typed table, applying corrections."""
    _run_stream(
        ingest_lines, options, read_table_stream(spark, options.lines, "raw_lines")
    )


def _track_ranges(spark: SparkSession, options: Namespace) -> None:
    """Stream: keep each feature's range up to date."""
    _run_stream(
        track_ranges,
        options,
        read_table_stream(spark, options.messages, "incoming_samples"),
    )


def _watch_gates(spark: SparkSession, options: Namespace) -> None:
    """Stream: check each deployed run's quality gates over sliding weeks."""
    _run_stream(
        watch_gates, options, read_table_stream(spark, options.scores, "score_log")
    )
    failing = read_periods(spark, options.output).filter(
        "too_many_misses OR low_sensitivity"
    )
    _show(failing.orderBy("first_day", "run_id", ascending=False))


def _follow_runs(spark: SparkSession, options: Namespace) -> None:
    """Stream: say which training runs should stop, and why."""
    _run_stream(
        follow_runs, options, read_table_stream(spark, options.epochs, "epoch_log")
    )


def _match_outcomes(spark: SparkSession, options: Namespace) -> None:
    """Stream: match predictions with diagnoses and raise missed cases."""
    messages = read_table_stream(spark, options.messages, "incoming_samples")
    reports = read_table_stream(spark, options.reports, "diagnosis_reports")
    model = load_model(spark, options.model)
    _run_stream(match_outcomes, options, messages, reports, model)


def _run_stream(
    job: Callable[..., StreamingQuery], options: Namespace, *inputs
) -> None:
    job(*inputs, options.output, interval=options.interval).awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query over a folder of laboratory tables."""
    result = _discover_queries()[options.name](spark, options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _show(frame: DataFrame) -> None:
    frame.show(_MAX_DISPLAY_ROWS, truncate=False)


def _show_evaluation(result: evaluate.Evaluation) -> None:
    _show(result.preview.drop("position").orderBy("example"))
    _show(result.preview_summary)
    result.report.show(vertical=True, truncate=False)


def _build_training_settings(options: Namespace) -> TrainingSettings:
    limits = None
    epochs = defaults.EPOCHS_WITHOUT_EARLY_STOPPING
    if not options.no_early_stopping:
        chosen = {name: getattr(options, name) for name in asdict(StoppingLimits())}
        limits = StoppingLimits(**chosen)
        epochs = defaults.EPOCHS
    return TrainingSettings(
        hidden_layers=options.hidden,
        epochs=epochs if options.epochs is None else options.epochs,
        learning_rate=options.learning_rate,
        class_weight=options.class_weight,
        seed=options.seed,
        stopping=limits,
        batch_size=options.batch_size,
        shard_rows=options.shard_rows,
        merge_rounds=options.merge_rounds,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("assaynet", description="Specimen classifiers on Spark.")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *paths: str) -> ArgumentParser:
        name = command.__name__.lstrip("_").replace("_", "-")
        purpose = command.__doc__
        subparser = commands.add_parser(name, help=purpose, description=purpose)
        subparser.set_defaults(command=command)
        for path in paths:
            subparser.add_argument(path, type=_path, help=f"{path} path")
        return subparser

    preparing = add(_prepare, "input", "output")
    _add_preparation_options(preparing)
    preparing.add_argument(
        "--drop-incomplete", action="store_true", help="reject lines with gaps"
    )
    preparing.add_argument(
        "--fit-on-train", action="store_true", help="scale by training rows"
    )

    fitting = add(_train, "train", "valid", "output")
    _add_training_options(fitting)
    _add_option(fitting, "classes", 2, "number of classes")
    fitting.add_argument(
        "--prepared", help="output of 'prepare', whose scaler the model gets"
    )
    fitting.add_argument(
        "--row-by-row",
        action="store_true",
        help="one exact sequence of updates, which is slow",
    )

    evaluating, tuning = (
        add(command, "model", "data", "output") for command in (_evaluate, _tune)
    )
    predicting = add(_predict, "model")
    _add_prediction_options(predicting)
    for subparser in (evaluating, predicting):
        subparser.add_argument(
            "--threshold", type=float, help="default: the model's own"
        )

    releasing = add(_release, "input", "output")
    _add_preparation_options(releasing)
    _add_training_options(releasing)

    for subparser in (preparing, fitting, releasing):
        _add_option(subparser, "seed", defaults.SEED, "seed of all random draws")
    for subparser in (evaluating, tuning):
        _add_option(subparser, "preview", defaults.PREVIEW_SIZE, "predictions to list")
    for subparser in (tuning, releasing):
        _add_option(subparser, "thresholds", defaults.THRESHOLDS, "thresholds to try")

    for subparser in (
        add(_watch_gates, "scores", "output"),
        add(_match_outcomes, "model", "messages", "reports", "output"),
        add(_score, "model", "messages", "output"),
        add(_ingest, "lines", "output"),
        add(_track_ranges, "messages", "output"),
        add(_follow_runs, "epochs", "output"),
    ):
        subparser.add_argument(
            "--interval", help="keep running, for example every '1 minute'"
        )

    _add_query_options(add(_query))
    return parser


def _path(text: str) -> str:
    return text.rstrip("/") or text


def _add_query_options(parser: ArgumentParser) -> None:
    purposes = {
        name: query.__doc__.splitlines()[0]
        for name, query in _discover_queries().items()
    }
    parser.add_argument(
        "name", choices=purposes, metavar="name", help="one of the queries below"
    )
    parser.add_argument("tables", type=_path, help="folder of <table>.parquet")
    parser.add_argument("--output", help="write the whole result to this new folder")
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {purpose}" for name, purpose in purposes.items()
    )


def _add_prediction_options(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--csv", nargs=2, type=_path, metavar=("INPUT", "OUTPUT"), help="paths"
    )
    source.add_argument("--record", help="one line, as it would stand in a file")
    parser.add_argument(
        "--no-diagnosis", action="store_true", help="lines lack that field"
    )
    _add_option(parser, "features", defaults.FEATURE_COUNT, "readings per line")


def _add_preparation_options(parser: ArgumentParser) -> None:
    _add_option(parser, "features", defaults.FEATURE_COUNT, "readings per line")
    _add_option(
        parser, "valid_share", defaults.VALIDATION_FRACTION, "share of rows held out"
    )


def _add_training_options(parser: ArgumentParser) -> None:
    budgets = f"{defaults.EPOCHS}, or {defaults.EPOCHS_WITHOUT_EARLY_STOPPING} without early stopping"
    _add_option(parser, "hidden", defaults.HIDDEN_LAYERS, "units of each hidden layer")
    parser.add_argument("--epochs", type=int, help=f"budget (default: {budgets})")
    _add_option(parser, "learning_rate", defaults.LEARNING_RATE, "rate per row")
    _add_option(parser, "class_weight", defaults.CLASS_WEIGHT, "weight of class 1")
    _add_option(parser, "batch_size", DEFAULT_SETTINGS.batch_size, "rows per update")
    _add_option(
        parser,
        "shard_rows",
        DEFAULT_SETTINGS.shard_rows,
        "rows that a task learns in turn",
    )
    _add_option(
        parser,
        "merge_rounds",
        DEFAULT_SETTINGS.merge_rounds,
        "shard averages per epoch",
    )
    parser.add_argument(
        "--no-early-stopping", action="store_true", help="spend the whole budget"
    )
    for name, default in asdict(StoppingLimits()).items():
        _add_option(parser, name, default, "stopping limit")


def _add_option(
    parser: ArgumentParser, name: str, default: float | tuple, purpose: str
) -> None:
    """An option that takes a value, or a list of values, of the same type as its default."""
    is_list = isinstance(default, tuple)
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=type(default[0] if is_list else default),
        nargs="+" if is_list else None,
        default=default,
        metavar="N",
        help=f"{purpose} (default: {default})",
    )
