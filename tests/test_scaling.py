"""Min-max scaling with missing values, constant features and out-of-range values."""

from math import inf, nan

import numpy as np

from assaynet.functions.vectors import assemble_vector
from assaynet.operators import scaling
from tests.comparison import to_tuples

FEATURE_COLUMNS = ["plain", "constant", "signed", "absent"]
SCHEMA = ", ".join(f"{name} double" for name in FEATURE_COLUMNS)
ROWS = [
    (10.0, 5.0, -2.0, None),
    (20.0, 5.0, None, nan),
    (30.0, 5.0, 2.0, inf),
    (50.0, 5.0, nan, None),
]


def test_scaler_ignores_missing_values_and_does_not_clip(spark):
    scaler = scaling.fit_scaler(
        spark.createDataFrame(ROWS, SCHEMA), assemble_vector(FEATURE_COLUMNS), 4
    )
    df = spark.createDataFrame([*ROWS, (60.0, 7.0, 0.0, 1.0)], SCHEMA)
    expected = [
        (0.0, 0.0, 0.0, None),
        (0.25, 0.0, None, None),
        (0.5, 0.0, 1.0, None),
        (1.0, 0.0, None, None),
        (1.25, 2.0, 0.5, None),
    ]
    assert to_tuples(scaling.scale_columns(df, FEATURE_COLUMNS, scaler)) == expected
    vectors_df = df.select(assemble_vector(FEATURE_COLUMNS).alias("v")).select(
        scaling.scale_vector("v", scaler)
    )
    assert [tuple(vector) for (vector,) in to_tuples(vectors_df)] == expected
    np.testing.assert_equal(
        scaler.apply(np.array([[60.0, 7, 0, 1]])), [[1.25, 2, 0.5, nan]]
    )


def test_fold_scalers_exclude_held_out_fold(spark):
    rows = [(0, [1.0]), (0, [100.0]), (1, [2.0]), (2, [3.0]), (2, [-5.0])]
    df = spark.createDataFrame(rows, "fold int, features array<double>")
    ranges = [(*scaler.lo, *scaler.hi) for scaler in scaling.fit_fold_scalers(df, 1, 3)]
    assert ranges == [(-5, 3), (-5, 100), (1, 100)]
