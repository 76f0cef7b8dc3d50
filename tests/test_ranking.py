"""Tests that ranks are exact for any group size and oversized groups are split across tasks."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from erapanel.operators import ranking
from erapanel.operators.groups import BY_ERA, Groups
from erapanel.operators.ranking import with_ranks
from erapanel.operators.transforms import era_gaussianize, era_rank
from erapanel.runtime.limits import (
    BROADCAST_ROW_LIMIT,
    GROUP_ROW_LIMIT,
    create_local_df,
)
from erapanel.runtime.workspace import materialize
from tests.support import assert_same_rows, table_to_rows, settings


@pytest.fixture(scope="module")
def values() -> pd.DataFrame:
    rng = np.random.default_rng(1)
    values_by_era = {
        "smooth": rng.normal(size=900),
        "narrow": 0.5 + 1e-13 * rng.normal(size=300),
        "tied": np.where(rng.random(400) < 0.7, 0.0, rng.integers(-3, 4, 400)),
        "gaps": np.where(rng.random(200) < 0.5, np.nan, rng.random(200)),
        "zeros": [0.0, -0.0] * 40,
        "missing": [np.nan] * 60,
        "single": [1e300],
        None: rng.random(90),
    }
    rows = [
        (era, x, rng.integers(1, 4)) for era, xs in values_by_era.items() for x in xs
    ]
    return pd.DataFrame(rows, columns=["era", "x", "copies"]).reset_index()


def expected_ranks(pdf: pd.DataFrame) -> list[tuple]:
    groups = pdf.groupby("era", dropna=False)["x"]
    ranks = groups.rank().astype(object).where(pdf["x"].notna(), None)
    return list(set(zip(pdf["index"], ranks, groups.transform("count"))))


def test_ranks_match_pandas(either, values):
    ranked_df = with_ranks(
        either.createDataFrame(values).replace(np.nan, None), BY_ERA, "x"
    )
    assert_same_rows(
        ranked_df.select("index", "x_rank", "x_count"), expected_ranks(values)
    )


def test_masked_column_is_ranked_over_its_own_non_null_values(either, values):
    df = either.createDataFrame(values).replace(np.nan, None)
    ranked_df = with_ranks(
        df.selectExpr("*", "if(copies > 1, x, NULL) AS y"), BY_ERA, ("x", "y")
    )
    masked_pdf = values.assign(x=values["x"].where(values["copies"] > 1))
    assert_same_rows(
        ranked_df.select("index", "y_rank", "y_count"), expected_ranks(masked_pdf)
    )


def test_weighted_ranks_match_ranks_of_repeated_rows(either, values):
    df = either.createDataFrame(values).replace(np.nan, None)
    ranked_df = with_ranks(df, BY_ERA, "x", weight="copies").select(
        "index", "x_rank", "x_count"
    )
    repeated_pdf = values.loc[values.index.repeat(values["copies"])].reset_index(
        drop=True
    )
    assert_same_rows(ranked_df, expected_ranks(repeated_pdf))


def test_ranks_are_exact_with_size_based_broadcast_disabled(cramped, values):
    df = cramped.createDataFrame(values).replace(np.nan, None)
    with settings(
        cramped,
        {BROADCAST_ROW_LIMIT.setting: 1, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        ranked_df = with_ranks(df, BY_ERA, "x").select("index", "x_rank", "x_count")
        assert_same_rows(ranked_df, expected_ranks(values))


@pytest.mark.parametrize(
    "value", ["double(hash(id))", "1D", "double(id % 2)", "double(NULL)"]
)
def test_oversized_era_does_not_cause_partition_skew(spark, value):
    df = spark.range(120_000, numPartitions=24).selectExpr(
        "'0001' AS era", f"{value} AS x"
    )
    conf = {
        GROUP_ROW_LIMIT.setting: 4000,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf):
        ranked_df = with_ranks(df, BY_ERA, "x").withColumn("task", spark_partition_id())
        task_stats = table_to_rows(
            ranked_df.groupBy("task").agg(count("*"), F.sum("x_rank"))
        )
    assert max(row_count for _, row_count, _ in task_stats) <= 120_000 / 6


def test_unit_ranks_and_normal_scores_match_hand_computed_values(spark):
    rows = [("0001", x) for x in (1.0, 2.0, 2.0, 3.0, 4.0, float("nan"))]
    df = create_local_df(spark, rows, "era string, prediction double")
    result = (
        df.transform(era_rank)
        .transform(era_gaussianize)
        .select("unit_rank", "gaussian")
    )
    expected = [
        (0.1, -1.281552),
        *[(0.4, -0.253347)] * 2,
        (0.7, 0.524401),
        (0.9, 1.281552),
    ]
    assert_same_rows(result, [*expected, (None, None)], tolerance=1e-6)


def test_group_is_oversized_if_it_exceeds_row_limit_or_causes_straggler(spark):
    def has_oversized_group(*sizes: int) -> bool:
        counts_df = create_local_df(
            spark, list(enumerate(sizes)), "era int, count bigint"
        )
        return Groups.from_sizes(counts_df, BY_ERA).oversized

    assert not has_oversized_group(50_000, 10)
    assert not has_oversized_group(*[900_000] * 1000)
    assert has_oversized_group(*[1_100_000] * 1000)
    assert has_oversized_group(900_000, 10) == (
        spark.sparkContext.defaultParallelism > 1
    )


def test_only_oversized_groups_are_materialized_and_sliced(spark, values, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(ranking, "materialize", materialize_spy)
    with settings(spark, {GROUP_ROW_LIMIT.setting: 250}):
        df = spark.createDataFrame(values).replace(np.nan, None)
        groups = Groups.of(df, BY_ERA)
        ranked_df = with_ranks(df, groups, "x").select("index", "x_rank", "x_count")
    assert_same_rows(ranked_df, expected_ranks(values))
    sizes = values["era"].value_counts(dropna=False)
    assert [table.count() for table in materialized_dfs] == [
        sizes[sizes > groups.task_rows].sum()
    ]


def test_partition_count_scales_with_row_count(spark, capsys):
    groups = Groups(
        BY_ERA, count=50_000, largest=10**6, rows=9 * 10**9, limit=10**6, cores=8
    )
    groups.gather(spark.range(1).toDF("era")).explain()
    assert "9000)" in capsys.readouterr().out


@pytest.mark.parametrize(
    "largest, cores, partitions",
    [(5_000, 8, 400), (500_000, 8, 200), (200_000, 1_000, 100), (3_000_000, 8, 100)],
)
def test_reducing_partition_size_never_makes_a_group_oversized(
    largest, cores, partitions
):
    groups = Groups(
        ("era",), 50_000, largest, rows=100_000_000, limit=1_000_000, cores=cores
    )
    assert groups.tightened().least_partitions == partitions
    assert groups.tightened().oversized == groups.oversized
