"""Tests for column expressions."""

import math
from statistics import NormalDist

import pytest
from pyspark.sql.functions import array_size, col

from erapanel.functions.eras import era_number
from erapanel.functions.missing import (
    all_present,
    finite_or_null,
    is_present,
    nan_to_null,
)
from erapanel.functions.normal import with_normal_quantiles
from erapanel.functions.parsing import (
    parse_csv_numbers,
    parse_json_matrix,
    parse_number,
)
from erapanel.functions.stats import pearson, signed_power
from erapanel.runtime.limits import create_local_df
from tests.support import assert_same_rows, table_to_rows, settings


def test_normal_quantile_is_accurate_in_center_and_extreme_tails(spark):
    n = 10.0**12
    lower_counts = [
        0.5,
        7.5,
        *(10.0**power for power in range(2, 12)),
        0.0749 * n,
        0.0751 * n,
        n / 2,
    ]
    expected = [(below, NormalDist().inv_cdf(below / n)) for below in lower_counts]
    expected += [(n - below, -z) for below, z in expected] + [(None, None)]
    df = create_local_df(spark, [row[:1] for row in expected], "below double")
    result = with_normal_quantiles(df, z=("below", f"{n}D - below"))
    assert dict(table_to_rows(result)) == pytest.approx(dict(expected), abs=1e-12)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_accepts_only_ascii_decimals_and_infinities(spark, ansi):
    valid = {
        "1": 1,
        " 2.5\t\r": 2.5,
        "2.": 2,
        ".5": 0.5,
        "+4": 4,
        "30E-1": 3,
        "-INF": -math.inf,
    }
    invalid = [
        "abc",
        "",
        "NaN",
        "1d",
        "2f",
        "1,000",
        "0x3",
        "３",
        "−1",
        ".",
        "1 0",
        "1\n",
        "infin",
    ]
    expected = [*valid.items(), *((text, None) for text in [*invalid, None])]
    df = create_local_df(spark, [row[:1] for row in expected], "text string")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_same_rows(df.select("text", parse_number(col("text"))), expected)


def test_parses_long_strings_without_truncation(spark):
    line = ",".join(["1.5"] * 100_000)
    matrix = "[" + ",".join(["[1,2]"] * 100_000) + "]"
    df = create_local_df(
        spark, [(line, matrix), (line + "x", matrix[:-1])], "line string, body string"
    )
    parsed_cols = parse_csv_numbers(col("line")), parse_json_matrix(col("body"))
    assert table_to_rows(df.select(*map(array_size, parsed_cols))) == [
        (100_000, 100_000),
        (None, None),
    ]


def test_nan_and_null_are_both_missing(spark):
    rows = [(1.0, 1), (math.nan, 1), (None, 1), (math.inf, None)]
    df = create_local_df(spark, rows, "a double, b int")
    missing = (None, False, False)
    result = df.select(nan_to_null("a"), is_present("a"), all_present(["a", "b"]))
    assert table_to_rows(result) == [
        (1, True, True),
        missing,
        missing,
        (math.inf, True, False),
    ]
    assert table_to_rows(df.select(finite_or_null("a"))) == [
        (1,),
        (None,),
        (None,),
        (None,),
    ]


def test_era_number_parses_only_valid_labels(spark):
    expected = [
        ("0007", 7),
        ("10000", 10000),
        ("X", None),
        ("12", None),
        ("0001\n", None),
    ]
    df = create_local_df(spark, [row[:1] for row in expected], "era string")
    assert table_to_rows(df.select("era", era_number())) == expected


def test_signed_power_preserves_sign(spark):
    df = create_local_df(spark, [(-4.0,), (0.0,), (9.0,)], "x double")
    result = df.select(signed_power(col("x")), signed_power(col("x"), 2))
    assert table_to_rows(result) == [(-8, -16), (0, 0), (27, 81)]


def test_pearson_is_null_for_constant_column(spark):
    df = spark.range(100, numPartitions=7).selectExpr("double(id) AS x", "0.1D AS flat")
    x = col("x")
    assert_same_rows(df.agg(pearson(x, col("flat")), pearson(x, -x)), [(None, -1)])
