"""Tests for reading raw and prepared CSV files. The malformed lines are synthetic."""

from math import inf, nan

import pytest

from assaynet.sources import prepared_csv, raw_csv
from tests.comparison import assert_same_rows, to_tuples

WELL_FORMED = {
    "1,B,1.5,2": (1, "B", 1.5, 2.0),
    ' 2 ,M, -3e2 ," .5"': (2, "M", -300.0, 0.5),
    '"3","unclear, ""repeat""",NA,NaN': (3, 'unclear, "repeat"', None, None),
    "4,,,": (4, None, None, None),
    '5,"",""," NA "': (5, None, None, None),
    "6, m ,1.,+1E-400": (6, " m ", 1.0, 0.0),
    "-7,NA, ,0": (-7, "NA", None, 0.0),
    '+8,5" \\ #,1,1': (8, '5" \\ #', 1.0, 1.0),
    f"{2**63 - 1},bénin,1,1": (2**63 - 1, "bénin", 1.0, 1.0),
}
MALFORMED = {
    "": "blank",
    "   ": "blank",
    "1;B;1;2": "wrong_width",
    "1,B,1": "wrong_width",
    "1,B,1,2,": "wrong_width",
    '1,"B,1,2': "wrong_width",
    "1,B" + ",1" * 50_000: "wrong_width",
    "id,diagnosis,feature_0,feature_1": "bad_id",
    "1.0,B,1,2": "bad_id",
    ",B,1,2": "bad_id",
    f"{2**63},B,1,2": "bad_id",
    "١,B,1,2": "bad_id",
    **{
        f"1,B,1,{text}": "bad_number"
        for text in '"1,5"|1.2.3|1d|0x1p3|inf|Infinity|nan|-1e999|1 µm|e5'.split("|")
    },
}


def test_parses_valid_lines_and_quarantines_malformed_lines_with_reason(
    spark, tmp_path
):
    file_name = "relevé (2)+50%.csv"
    (tmp_path / "in").mkdir()
    lines = [*WELL_FORMED, *MALFORMED, *WELL_FORMED]
    (tmp_path / "in" / file_name).write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    df = raw_csv.read_raw_csv(spark, f"{tmp_path}/in", str(tmp_path), feature_count=2)
    assert df.columns == ["id", "diagnosis", "feature_0", "feature_1"]
    assert_same_rows(to_tuples(df), [*WELL_FORMED.values()] * 2)
    quarantined = spark.read.parquet(f"{tmp_path}/lines/status=quarantined")
    quarantined = to_tuples(quarantined.select("file_name", "line", "reason"))
    assert_same_rows(quarantined, [(file_name, *entry) for entry in MALFORMED.items()])
    assert all(file.endswith(".parquet") for file in df.inputFiles())


def test_parses_very_wide_lines(spark):
    lines_df = spark.createDataFrame(
        [('1,"' + 'a""' * 5000 + '"' + ",1.5" * 1500,)], "line string"
    )
    row = (
        raw_csv.parse_lines(lines_df, 1500)
        .selectExpr("reason", "features[1499]")
        .first()
    )
    assert tuple(row) == (None, 1.5)


def test_export_preserves_precision_and_overwrites_previous_export(spark, tmp_path):
    schema = "id int, split string, diagnosis int, a double, b double"
    path = str(tmp_path)
    (tmp_path / "notes.txt").write_text("not part of any export")
    stale_df = spark.createDataFrame([(0, "old", 0, 0.0, 0.0)], schema)
    rows = [
        (1, "train", 1, 0.1 + 0.2, 5e-324),
        (2, "valid", None, nan, None),
        (3, "valid", -1, -inf, 1e22),
    ]
    for df in (stale_df, spark.createDataFrame(rows, schema)):
        prepared_csv.write_splits(df, ["a", "b"], path)
    result_df = prepared_csv.read_splits(spark, path, ["a", "b"])
    assert (tmp_path / "notes.txt").exists()
    assert sorted(to_tuples(result_df), key=repr) == [
        (-1, -inf, 1e22, "valid"),
        (1, 0.1 + 0.2, 5e-324, "train"),
        (None, None, None, "valid"),
    ]


def test_label_column_is_resolved_by_name_and_accepts_float_format(spark, tmp_path):
    (tmp_path / "a.csv").write_text("z,mean radius,diagnosis\n1,NA,1.0\ninf,NaN,0.5\n")
    df, feature_cols = prepared_csv.read_prepared_csv(spark, str(tmp_path))
    assert feature_cols == ["z", "mean radius"]
    assert_same_rows(to_tuples(df), [(1.0, nan, 1), (inf, nan, None)])


def test_rejects_files_without_diagnosis_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("label,x\n1,2\n")
    with pytest.raises(ValueError, match="diagnosis"):
        prepared_csv.read_prepared_csv(spark, str(tmp_path))


@pytest.mark.parametrize("second", ["x,diagnosis\n1,0\n", "diagnosis,x\n1,oops\n"])
def test_raises_on_header_mismatch_or_malformed_number(spark, tmp_path, second):
    (tmp_path / "a.csv").write_text("diagnosis,x\n1,2\n")
    (tmp_path / "b.csv").write_text(second)
    df, _ = prepared_csv.read_prepared_csv(spark, str(tmp_path))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        df.collect()
