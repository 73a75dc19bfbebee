"""Edge case tests for scalar column expressions."""

import math

import pytest
from pyspark.sql.functions import col, explode, lit

from nextread.functions import numeric
from nextread.functions.arrays import pad_array

NAN, INF = math.nan, math.inf


@pytest.mark.parametrize(
    ("function", "values", "expected"),
    [
        (numeric.finite, [1.5, NAN, INF, -INF, None], [1.5, None, None, None, None]),
        (numeric.sigmoid, [-2000.0, 0.0, 2000.0], [0.0, 0.5, 1.0]),
        (
            numeric.softplus,
            [-2000.0, -50.0, 0.0, 2000.0],
            [0.0, math.exp(-50), math.log(2), 2000.0],
        ),
        (numeric.log1p_clipped, [-3.0, math.e - 1, INF, None], [0.0, 1.0, 0.0, 0.0]),
        (
            numeric.clean_probability,
            [0.3, 0.0, -1.0, 2.0, NAN, -INF, None],
            [0.3, 0.0001, 0.0001, 1.0, 1.0, 1.0, 1.0],
        ),
        (
            numeric.denoised,
            [0.1 + 0.2, 2**-10, -(2**-10), 4e-10],
            [0.3, 0.000976563, -0.000976563, 0.0],
        ),
        (
            lambda x: numeric.min_max_scale(x, 2, 4, 9.0),
            [1.0, 3.0, None],
            [-0.5, 0.5, None],
        ),
        (lambda x: numeric.min_max_scale(x, 2, 2, 9.0), [2.0, None], [9.0, None]),
        (
            lambda x: numeric.days_between(x, lit(0)),
            [-1.0, 0.0, 86_399_999.0, 86_400_000.0],
            [-1, 0, 0, 1],
        ),
    ],
)
def test_numeric_functions_handle_edge_cases(spark, function, values, expected):
    df = spark.range(1).select(explode(lit(values)).alias("x"))
    actual = [row[0] for row in df.select(function(col("x"))).collect()]
    assert actual == [
        None if value is None else pytest.approx(value, rel=1e-15, abs=0)
        for value in expected
    ]


def test_pad_array_adds_leading_or_trailing_zeros(spark):
    df = spark.createDataFrame([([7, 8],), (None,), ([1, 2, 3],)], "ids array<bigint>")
    padded = df.select(
        pad_array("ids", 3, in_front=True), pad_array("ids", 3, in_front=False)
    ).collect()
    assert padded == [
        ([0, 7, 8], [7, 8, 0]),
        ([0, 0, 0], [0, 0, 0]),
        ([1, 2, 3], [1, 2, 3]),
    ]
