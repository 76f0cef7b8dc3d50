"""Tests for era downsampling, embargoes, column selection and numeric coercion."""

import math

import numpy as np
import pytest

from erapanel.operators import columns, eras
from erapanel.operators.preparation import prepare_train, prepare_validation
from erapanel.runtime.limits import create_local_df
from tests.support import table_to_rows


def panel(spark, labels):
    rows = [
        (
            f"{era}-{i}",
            era if isinstance(era, str | None) else f"{era:04d}",
            "validation",
            0.5,
        )
        for era in labels
        for i in range(2)
    ]
    return create_local_df(
        spark, rows, "id string, era string, data_type string, target double"
    )


def numbers(df):
    return [int(era) for era in eras.list_eras(df)]


def test_downsampling_selects_whole_eras_by_position(spark):
    sampled_df = eras.downsample_eras(
        panel(spark, [21, 2, 3, "X", 5, 8, 9, None, 11, 12, 20])
    )
    assert (numbers(sampled_df), sampled_df.count()) == ([2, 9, 21], 6)


def test_embargoed_eras_count_toward_downsampling_positions(spark):
    train_df = panel(spark, range(1, 7))
    validation_df = panel(spark, range(7, 17))
    assert numbers(prepare_train(train_df, [])) == [1, 5]
    assert numbers(prepare_validation(validation_df, train_df, [])) == [11, 15]


def test_embargo_starts_at_last_sampled_training_era(spark):
    train_df = panel(spark, range(1, 9))
    validation_df = panel(spark, range(9, 17))
    assert numbers(prepare_validation(validation_df, train_df, [])) == [9, 13]
    assert numbers(prepare_validation(validation_df, train_df, [], train_step=1)) == [
        13
    ]


def test_embargo_counts_calendar_eras_and_keeps_non_numeric_labels(spark):
    filtered_df = eras.embargo_eras(
        panel(spark, [5, 6, 9, 10, "X", None]), 5, length=4, start=1
    )
    assert {era for (era,) in table_to_rows(filtered_df.select("era"))} == {
        "0005",
        "0010",
        "X",
        None,
    }


def test_era_labels_support_more_than_four_digits(spark):
    assert eras.era_range(9998, 4) == ["9998", "9999", "10000", "10001"]
    assert eras.last_era(panel(spark, [9999, 10000])) == 10000


def test_select_every_nth_rejects_zero_step():
    with pytest.raises(ValueError, match="step"):
        eras.select_every_nth(["0001"], 0)


def test_selects_feature_columns_by_name_or_exclusion(spark):
    schema = "id string, my_feature int, Feature_b int, era string, feature_a int"
    df = create_local_df(spark, [("k", 1, 2, "0001", None)], schema)
    assert columns.select_features_like(df).columns == ["id", "my_feature", "feature_a"]
    assert table_to_rows(columns.feature_matrix(df)) == [
        ("k", "0001", [1.0, 2.0, None])
    ]
    with pytest.raises(ValueError, match="lacks the columns feature_b"):
        columns.select_feature_set(df, ["feature_b"], keep=["id"])


def test_coerce_numeric_converts_invalid_values_to_null(spark):
    df = create_local_df(
        spark, [("1e3", math.nan, 3), ("1d", 0.5, None)], "a string, b double, c int"
    )
    assert table_to_rows(columns.coerce_numeric(df)) == [
        (1000.0, None, 3.0),
        (None, 0.5, None),
    ]
