"""Generate small laboratory tables with nulls, NaN, ties, duplicates and key skew.

All content, including the deliberately malformed lines, is synthetic test data.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from assaynet.model import Network
from assaynet.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
}
_DIAGNOSES = ["B"] * 8 + ["M"] * 5 + [None, "", "m", " M", "NA", "Ｂ"]
_SITES = [1, 1, 2, 3, 4, None]
_ARCHITECTURES = {
    "current": (30, 6, 4, 2),
    "warmup": (30, 6, 4, 2),
    "candidate": (30, 5, 4, 3, 2),
    "compact": (30, 3, 2),
    "broad": (30, 9, 2, 2),
    "three_grades": (30, 4, 3),
    "linear": (30, 2),
    "Linear ": (30, 2),
    "narrow": (10, 3, 2),
}


def write(output_dir: Path, rows: int = 300) -> str:
    """Write all tables to ``output_dir``. With ``rows=0``, only the model registry is populated."""
    for name in SCHEMAS:
        write_rows(
            output_dir / f"{name}.parquet",
            name,
            _ROW_GENERATORS[name](random.Random(name), rows),
        )
    return str(output_dir)


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a Parquet file using the schema of ``table_name``."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema({name: _ARROW_TYPES[data_type] for name, data_type in fields})
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def _random_timestamp(draw: random.Random) -> datetime:
    """Return a timestamp near midnight, a month boundary or the daylight saving time gap."""
    day = datetime(2025, 3, 9) + timedelta(
        days=draw.choice([-40, -14, -8, 0, 0, 1, 14, 23])
    )
    return day + draw.choice(
        [timedelta(0), timedelta(microseconds=-1), timedelta(hours=2.5)]
    )


def _random_features(draw: random.Random, n_features: int) -> list[float | None]:
    values = [round(draw.random(), 3) for _ in range(n_features)]
    if n_features > 3:
        values[3] = 0.0
        if draw.random() < 0.2:
            values[draw.randrange(n_features)] = draw.choice([None, NAN, INF, -INF])
    return [0.0] * n_features if draw.random() < 0.1 else values


def _add_duplicates_and_shuffle(draw: random.Random, rows: list[tuple]) -> list[tuple]:
    with_duplicates = (
        rows + draw.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)
    )
    return draw.sample(with_duplicates, len(with_duplicates))


def _generate_raw_lines(draw: random.Random, rows: int) -> list[tuple]:
    edge_case_ids = [
        " 7 ",
        '"8"',
        "+9",
        "-1",
        "1.0",
        "",
        "x",
        str(2**63 - 1),
        str(2**63),
    ]
    edge_case_diagnoses = [
        '"B"',
        '"a, b"',
        '"say ""M"""',
        '""',
        "B ",
        "NA",
        "back\\slash",
        '5" slide',
    ]
    edge_case_numbers = ["", "NA", "NaN", " 2 ", '"3.5"', "1E-3", ".5", "5.", "-0"]
    invalid_numbers = [
        "nan",
        "inf",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1_0",
        '"1,5"',
        "1 2",
        ".",
    ]
    lines = ["", "   ", ",", "," * 31, "1;B;" + ";".join("1" * 30)][:rows]
    while len(lines) < rows:
        fields = [str(draw.randrange(40)), draw.choice("BBM")]
        fields += [
            f"{draw.random():.3f}"
            for _ in range(draw.choice([30] * 12 + [29, 31, 3000]))
        ]
        for pos, choices in (
            (0, edge_case_ids),
            (1, edge_case_diagnoses),
            (9, edge_case_numbers),
            (-1, invalid_numbers),
        ):
            if draw.random() < 0.2:
                fields[pos] = draw.choice(choices)
        lines.append(",".join(fields))
    file_names = ["a.csv", "A.csv", "relevé (2).csv"]
    lines = _add_duplicates_and_shuffle(draw, lines)
    return [
        (n, draw.choice(file_names), _random_timestamp(draw), line)
        for n, line in enumerate(lines)
    ]


def _generate_specimens(draw: random.Random, rows: int) -> list[tuple]:
    return [
        (n, draw.choice([n, 1, None]), draw.choice(_SITES), draw.choice(_DIAGNOSES))
        + (*_random_features(draw, 29), draw.choice([None, NAN]))
        for n in range(rows)
    ]


def _generate_prepared_samples(draw: random.Random, rows: int) -> list[tuple]:
    return [
        (n, draw.choice(_SITES), draw.choice(["train", "train", "valid"]))
        + (draw.choice([0, 0, 0, 0, 1, 1, 1, None, -1, 2]), *_random_features(draw, 30))
        for n in draw.sample(range(-rows, rows), rows)
    ]


def _generate_graded_samples(draw: random.Random, rows: int) -> list[tuple]:
    return [
        (n, draw.choice(["train", "valid"]), draw.choice([0, 1, 2, 3, 9, None]))
        + tuple(_random_features(draw, 12))
        for n in range(rows)
    ]


def _generate_model_params(draw: random.Random, _rows: int) -> list[tuple]:
    def generate_params(name: str, layer_sizes: tuple[int, ...]) -> list[tuple]:
        initial_params = Network.initial(layer_sizes).to_arrow().to_pylist()
        return [
            (name, p["layer"], p["src"], p["dst"], draw.gauss(0.02, 0.4))
            for p in initial_params
        ]

    params = [
        param
        for name, layer_sizes in _ARCHITECTURES.items()
        for param in generate_params(name, layer_sizes)
    ]
    params += generate_params("lost_cell", (30, 3, 2))[1:]
    params += [
        param for param in generate_params("lost_layer", (30, 3, 3, 2)) if param[1] != 1
    ]
    params += [
        param for param in generate_params("only_biases", (30, 2)) if param[2] == -1
    ]
    params += [
        param
        for param in generate_params("unchained", (30, 3, 2))
        if param[1:3] != (1, 2)
    ]
    params += [
        param for param in generate_params("one_output", (30, 2)) if param[3] == 0
    ]
    return params + [
        (*param[:4], NAN) for param in generate_params("diverged", (30, 2))
    ]


def _generate_model_scalers(draw: random.Random, _rows: int) -> list[tuple]:
    return [
        (name, pos, 0.1, 0.1 if pos == 3 else draw.uniform(0.8, 1.2))
        for name, layer_sizes in _ARCHITECTURES.items()
        for pos in range(layer_sizes[0])
    ]


def _generate_training_runs(draw: random.Random, rows: int) -> list[tuple]:
    setting_choices = [
        [None, [], [8], [None], [16, None, 4]],
        [None, 10],
        [None, 0.01],
        [None, NAN, INF, 1.0, 5.0],
        [None, 0, 1, 3, 50],
        [None, NAN, 0.0, -0.1, 0.05],
        [None, 0, 4],
        [None, NAN, 0.6, 0.95],
        [None, NAN, 0.4],
        [None, 1, 2],
        [None, 6],
    ]
    return [
        (
            run_id,
            draw.choice(["a", "a", "A", "a ", None]),
            _random_timestamp(draw),
            *map(draw.choice, setting_choices),
        )
        for run_id in range(rows // 6)
    ]


def _generate_epoch_log(draw: random.Random, rows: int) -> list[tuple]:
    log = []
    for run_id in range(rows // 5):
        loss = draw.choice([0.9, 0.3])
        for epoch in range(300 if run_id == 0 else draw.choice([1, 8, 30])):
            loss = round(loss - draw.choice([0.02, 0.006, 0.005, 0.001, 0, -0.004]), 3)
            logged_loss = (
                draw.choice([None, NAN, INF, -INF]) if draw.random() < 0.04 else loss
            )
            if draw.random() < 0.9:
                log.append(
                    (
                        run_id,
                        epoch,
                        draw.choice([loss, NAN]),
                        logged_loss,
                        None,
                        0.5,
                        _random_timestamp(draw),
                    )
                )
    return _add_duplicates_and_shuffle(draw, log)


def _generate_score_log(draw: random.Random, rows: int) -> list[tuple]:
    edge_case_scores = [
        None,
        NAN,
        INF,
        -0.1,
        55.0,
        -0.0,
        0.0,
        1.0,
        0.3,
        0.4,
        0.5,
        0.6,
        0.7,
    ]
    log = []
    for _ in range(rows * 4):
        run_id = draw.choice([0, 0, 0, 0, 1, 2, 3, 4, 5, 6, 7, 999])
        label = draw.choice([0, 0, 0, 1, 1, None, -1, 2])
        score = draw.choice(edge_case_scores) if draw.random() < 0.4 else draw.random()
        label = {1: 1, 2: 0, 3: None}.get(run_id, label)
        score = {4: 0.5, 5: float(label == 0)}.get(run_id, score)
        log.append(
            (
                draw.randrange(60),
                run_id,
                draw.choice(_SITES),
                _random_timestamp(draw),
                label,
                score,
            )
        )
    return _add_duplicates_and_shuffle(draw, log)


def _generate_class_outputs(draw: random.Random, rows: int) -> list[tuple]:
    def generate_vector(
        valid_values: list[float], invalid_values: list[float | None]
    ) -> list[float | None]:
        length = draw.choice([0, 1, 1, 2, 2, 3, 5, 300])
        pools = [
            invalid_values if draw.random() < 0.3 / length else valid_values
            for _ in range(length)
        ]
        return [draw.choice(pool) for pool in pools]

    outputs = []
    for n in range(rows):
        logits = generate_vector(
            [0.0, -0.0, 1.5, -2.0, 1000.0, -1000.0], [None, NAN, INF, -INF]
        )
        probabilities = generate_vector(
            [0.0, 1.0, 0.5, 0.25, 0.7], [None, NAN, INF, -0.1, 1.1]
        )
        vectors = draw.choice(
            [(logits, None), (None, probabilities)] * 4 + [(None, None)]
        )
        label = draw.choice([0, 0, 1, 1, 2, -1, None])
        outputs.append((n, draw.choice([1, 1, 2, 3]), label, *vectors))
    return outputs


def _generate_incoming_samples(draw: random.Random, rows: int) -> list[tuple]:
    messages = []
    for n in range(rows):
        n_features = draw.choice([30] * 12 + [0, 29, 600, None]) if n else 30
        features = None if n_features is None else _random_features(draw, n_features)
        sample_id = draw.choice([0, draw.randrange(80), draw.randrange(80)])
        measured_at = draw.choice(
            [None, _random_timestamp(draw), _random_timestamp(draw)]
        )
        messages.append(
            (
                n,
                sample_id,
                draw.choice(_SITES),
                measured_at,
                _random_timestamp(draw),
                features,
            )
        )
    return _add_duplicates_and_shuffle(draw, messages)


def _generate_diagnosis_reports(draw: random.Random, rows: int) -> list[tuple]:
    sample_ids = [None, 0, 0, 0, *range(20, 100)]
    reports = [
        (n, draw.choice(sample_ids), _random_timestamp(draw), draw.choice(_DIAGNOSES))
        for n in range(rows)
    ]
    return _add_duplicates_and_shuffle(draw, reports)


_ROW_GENERATORS = {
    "raw_lines": _generate_raw_lines,
    "specimens": _generate_specimens,
    "prepared_samples": _generate_prepared_samples,
    "graded_samples": _generate_graded_samples,
    "model_params": _generate_model_params,
    "model_scalers": _generate_model_scalers,
    "training_runs": _generate_training_runs,
    "epoch_log": _generate_epoch_log,
    "score_log": _generate_score_log,
    "class_outputs": _generate_class_outputs,
    "incoming_samples": _generate_incoming_samples,
    "diagnosis_reports": _generate_diagnosis_reports,
}
