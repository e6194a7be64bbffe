"""Query plans, outputs and edge-case input handling for dataset preparation."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit

from assaynet.functions.labels import encode_label
from assaynet.functions.vectors import expand_vector
from assaynet.operators import groups, profiling
from assaynet.plans import prepare
from assaynet.sources import raw_csv
from assaynet.sources.storage import write_table
from assaynet.sources.tables import feature_names
from tests import toy
from tests.comparison import assert_same_rows, to_tuples, get_plan_nodes
from tests.test_plans import upload

FEATURES = feature_names(3)

# Synthetic input with duplicates, missing values and malformed lines.
LINES = [
    *toy.raw_lines(40),
    *toy.raw_lines(3) * 4,
    *["7,M,1,,2", "7,M,,1,2", "7,B,1,,2", "8,B,NA,NaN,", "9,M,-0.0,0,1", "9,M,0.0,0,1"]
    * 2,
    *["", "", ",B,1,2,3", "10,,1,2,3", "11,m,1,2,3", "12,B,1,2"],
]


@pytest.fixture(scope="module")
def uploads(tmp_path_factory):
    return upload(tmp_path_factory.mktemp("uploads"), LINES[::2], LINES[1::2])


@pytest.fixture(scope="module")
def plans(spark, uploads, tmp_path_factory):
    """Capture the query plan nodes of each table written by one preparation run."""
    nodes_by_table = {}

    def capture_plan_and_write(df, path):
        nodes_by_table[path.rpartition("/")[2].partition("-")[0]] = get_plan_nodes(df)
        return write_table(df, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(prepare, "write_table", capture_plan_and_write)
        patch.setattr(groups, "write_table", capture_plan_and_write)
        prepare.prepare_dataset(
            spark, uploads, str(tmp_path_factory.mktemp("prepared")), 3
        )
    return nodes_by_table


@pytest.mark.parametrize("table", ["copies", "scaler", "rows"])
def test_downstream_plans_do_not_hash_or_unpack_feature_arrays(plans, table):
    assert not [
        node for node in plans[table] if "features#" in node and "xxhash64(id" in node
    ]
    assert not [
        node for node in plans[table] if "InMemory" in node and "features#" in node
    ]


def test_duplicates_are_numbered_in_one_scan_and_one_shuffle(plans):
    node_types = [node.split()[0] for node in plans["copies"]]
    assert (
        node_types.count("InMemoryRelation") == 1
        and "RepartitionByExpression" not in node_types
    )


def test_scaler_fit_does_not_join_or_read_numbered_duplicates(plans):
    assert not [
        node for node in plans["scaler"] if node.startswith(("Join", "Relation"))
    ]


def test_report_does_not_rescan_rows(plans):
    assert not [node for node in plans["report"] if "feature_0" in node]


@pytest.mark.parametrize(
    "lines",
    [
        LINES,
        [],
        ["", "1,X,1,2,3"],
        ["1,B,,,"] * 5,
        ["1,B,1,2,3"] * 48 + ["2,M,0,,9"] * 2,
    ],
    ids=[
        "awkward",
        "empty",
        "all_left_out",
        "no_readings",
        "class_absent_from_a_split",
    ],
)
def test_report_matches_stored_rows(spark, tmp_path, lines):
    result = prepare.prepare_dataset(
        spark, upload(tmp_path / "in", lines), f"{tmp_path}/out", 3
    )
    reasons = [reason for (reason,) in to_tuples(result.quarantine.select("reason"))]
    expected_df = profiling.class_counts(
        result.rows.withColumnRenamed("diagnosis", "label"),
        ["split"],
        F.min(least(*FEATURES)).alias("scaled_min"),
        F.max(greatest(*FEATURES)).alias("scaled_max"),
    ).withColumns(
        {
            "n_columns": lit(4),
            "n_quarantined": lit(len(reasons)).cast("long"),
            "n_unmapped": lit(reasons.count("unmapped")).cast("long"),
        }
    )
    assert result.report.dtypes == expected_df.drop("n_other").dtypes
    assert_same_rows(to_tuples(result.report), to_tuples(expected_df.drop("n_other")))


def test_report_supports_single_feature(spark, tmp_path):
    input_path = upload(tmp_path / "in", [f"{n},B,{n % 2}" for n in range(20)])
    report_df = prepare.prepare_dataset(spark, input_path, f"{tmp_path}/out", 1).report
    train_stats_df = report_df.filter("split = 'train'").select(
        "n_rows", "scaled_min", "scaled_max"
    )
    assert to_tuples(train_stats_df) == [(16, 0, 1)]


@pytest.mark.parametrize("fit_on_train", [False, True])
def test_edge_case_lines_are_split_and_scaled_by_content(
    spark, uploads, tmp_path, fit_on_train
):
    lines_df = raw_csv.parse_lines(raw_csv.read_lines(spark, uploads), 3)
    lines_df = raw_csv.filter_accepted(
        raw_csv.flag_untrainable(lines_df, allow_missing=True)
    )
    content_df = lines_df.select(
        "id", encode_label("diagnosis").alias("label"), "features"
    )
    keyed_df = groups.with_row_key(content_df).select(
        "*", *expand_vector("features", FEATURES)
    )
    expected_df = prepare.split_and_scale(
        keyed_df, ["row_key"], FEATURES, f"{tmp_path}/plain", fit_on_train=fit_on_train
    )

    output = f"{tmp_path}/out"
    result = prepare.prepare_dataset(
        spark, uploads, output, 3, fit_on_train=fit_on_train
    )
    assert (result.rows.count(), result.quarantine.count()) == (len(LINES) - 6, 6)
    assert_same_rows(
        to_tuples(result.rows),
        to_tuples(expected_df.select("id", "split", "label", *FEATURES)),
    )
    assert_same_rows(
        *(
            to_tuples(spark.read.parquet(f"{tmp_path}/{name}/scaler"))
            for name in ("out", "plain")
        )
    )
