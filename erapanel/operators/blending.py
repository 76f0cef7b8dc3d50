"""Compare and blend the predictions of multiple experiments.

Inputs have one row per `experiment` and `id`. The number of rows per id is therefore bounded by the
number of experiments, so grouping or joining by id cannot cause data skew.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    map_from_entries,
    posexplode,
    struct,
)

from erapanel.functions.lookup import name_at, index_pairs
from erapanel.functions.stats import TOLERANCE, pearson
from erapanel.operators.folds import best_candidate
from erapanel.operators.groups import BY_EXPERIMENT_AND_ERA, Grouping, Groups
from erapanel.operators.metrics import per_era_corr
from erapanel.operators.ranking import with_ranks
from erapanel.operators.transforms import unit_rank
from erapanel.runtime.limits import create_local_df
from erapanel.runtime.workspace import materialize, scratch_scope

_PAIR_COLUMNS = ["experiment_a", "experiment_b"]


def filter_common_observations(
    df: DataFrame, n_experiments: int, same_target: bool = False
) -> DataFrame:
    """Keep the observations for which every experiment has a prediction and a target."""
    window = Window.partitionBy("era", "id")
    is_common = count("*").over(window) == n_experiments
    if same_target:
        is_common &= F.min("target").over(window) == F.max("target").over(window)
    scored_df = df.na.drop(subset=["prediction", "target"])
    return scored_df.withColumn("_keep", is_common).filter("_keep").drop("_keep")


def average_ranks(df: DataFrame, by: Grouping = BY_EXPERIMENT_AND_ERA) -> DataFrame:
    """Blend predictions by averaging each observation's unit ranks across experiments."""
    scored_df = df.select("experiment", "era", "id", "prediction").na.drop(
        subset=["prediction"]
    )
    return (
        with_ranks(scored_df, by, "prediction")
        .groupBy("era", "id")
        .agg(
            count("*").alias("n_models"),
            avg(unit_rank("prediction")).alias("prediction"),
        )
    )


def meta_blend_corr(
    df: DataFrame, weights: Sequence[float], by: Grouping = BY_EXPERIMENT_AND_ERA
) -> DataFrame:
    """Compute per-era CORR of the prediction/meta model rank blend at each prediction `weight`."""
    groups = Groups.of(df, by)
    value_cols = ["prediction", "meta_model", "target"]
    weight_array = lit(sorted({float(w) for w in weights}))
    weight = col("weight")
    blend = weight * col("prediction_rank") + (1 - weight) * col("meta_model_rank")
    valid_df = df.select(*groups.keys, *value_cols).na.drop(subset=value_cols)
    blended_df = (
        with_ranks(valid_df, groups, "prediction", "meta_model")
        .select("*", posexplode(weight_array).alias("_blend", "weight"))
        .withColumn("prediction", blend)
    )
    # Group by blend index rather than weight. Spark normalizes floating-point keys, which would
    # trigger another shuffle and discard the partitioning that was sized for these rows.
    scores_df = per_era_corr(
        blended_df, groups.repeated("_blend", len(weights)).tightened()
    )
    return scores_df.select(weight_array[col("_blend")].alias("weight"), "*").drop(
        "_blend"
    )


def rank_agreement(
    df: DataFrame, experiments: Sequence[str], by: Grouping = BY_EXPERIMENT_AND_ERA
) -> DataFrame:
    """Summarize the per-era rank correlation of each experiment pair over their common rows."""
    groups = Groups.of(df, by)
    n_other_experiments = max(len(experiments) - 1, 0)
    pair_groups = replace(
        groups,
        keys=(*_PAIR_COLUMNS, "era"),
        count=groups.count * n_other_experiments // 2,
        rows=groups.rows * n_other_experiments // 2,
        is_large=None,
    )

    def build_join_side(alias: str) -> DataFrame:
        renames = {"experiment": f"experiment_{alias}", "prediction": alias}
        renamed_df = df.na.drop(subset=["prediction"]).withColumnsRenamed(renames)
        return renamed_df.select("era", "id", *renames.values())

    is_ordered = col("experiment_a") < col("experiment_b")
    joined_df = (
        build_join_side("a")
        .join(build_join_side("b"), ["era", "id"])
        .filter(is_ordered)
        .drop("id")
    )
    per_era_df = (
        with_ranks(joined_df, pair_groups, "a", "b")
        .groupBy(*pair_groups.keys)
        .agg(pearson(col("a_rank"), col("b_rank")).alias("agreement"))
    )
    name_cols = (
        name_at(experiments, idx).alias(name)
        for idx, name in zip(("row", "col"), _PAIR_COLUMNS)
    )
    pairs_df = (
        index_pairs(df.sparkSession, len(experiments))
        .select(*name_cols)
        .filter(is_ordered)
    )
    return (
        per_era_df.unionByName(pairs_df, allowMissingColumns=True)
        .groupBy(*_PAIR_COLUMNS)
        .agg(
            count("agreement").alias("n_eras"),
            avg("agreement").alias("mean_agreement"),
            F.min("agreement").alias("min_agreement"),
        )
    )


@scratch_scope()
def forward_selection(
    df: DataFrame, steps: int, by: Grouping = BY_EXPERIMENT_AND_ERA
) -> DataFrame:
    """Build a rank-sum ensemble by greedily adding the experiment that maximizes mean CORR.

    `df` is the output of `filter_common_observations`. Experiments are selected with replacement.
    Ranks are materialized once, and each step then evaluates all experiments in a single pass.
    Returns the columns `step`, `experiment` and `corr_mean`.
    """
    groups = Groups.of(df, by)
    rank_entry = struct("experiment", "prediction_rank")
    ranks = materialize(
        with_ranks(df, groups, "prediction")
        .groupBy("era", "id", "target")
        .agg(map_from_entries(collect_list(rank_entry)).alias("ranks"))
        .drop("id")
    )
    selected, rank_sum = [], lit(0.0)
    for step in range(1, steps + 1):
        best = _select_next_member(ranks, rank_sum, groups)
        if best is None:
            break
        selected.append((step, best["experiment"], best["mean"]))
        rank_sum += col("ranks")[best["experiment"]]
    return create_local_df(
        df.sparkSession, selected, "step int, experiment string, corr_mean double"
    )


@scratch_scope()
def _select_next_member(
    ranks: DataFrame, members: Column, groups: Groups
) -> Row | None:
    candidates_df = ranks.select(
        "era",
        "target",
        members.alias("members"),
        explode("ranks").alias("experiment", "own"),
    )
    scores_df = per_era_corr(
        candidates_df.withColumn("prediction", expr("members + own")), groups
    )
    means_df = scores_df.groupBy("experiment").agg(avg("score").alias("mean"))
    return (
        best_candidate(means_df, -col("mean"), "experiment", TOLERANCE)
        .filter("best")
        .first()
    )
