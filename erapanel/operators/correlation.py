"""Single-pass correlations between the columns of a wide table, without shuffling input rows."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least, lit, try_divide, when

from erapanel.functions.lookup import name_at, index_pairs
from erapanel.functions.stats import correlation
from erapanel.runtime.batches import partial_summaries
from erapanel.runtime.limits import collect_bounded, create_local_df

_MOMENTS_SCHEMA = "a int, b int, n long, mean_a double, mean_b double, aa double, bb double, ab double"

# Variation this small relative to the values is treated as rounding error in a constant column.
_VARIANCE_TOLERANCE = 1e-14


def _centered_moments(
    leading: int, pieces: Iterator[np.ndarray]
) -> Iterator[list[np.ndarray]]:
    """Yield each column pair's moments over pairwise-complete rows, using matrix products.

    Values are shifted by those of a reference row that most pairs include, which keeps the sums
    numerically stable however far a column's values are from zero.
    """
    origin, sums = np.nan, 0.0
    for batch in pieces:
        present = ~np.isnan(batch)
        ref_idx = (present * present.sum(axis=0)).argmax(axis=1, keepdims=True)
        origin = np.where(
            np.isnan(origin), np.take_along_axis(batch, ref_idx, axis=1), origin
        )
        mask = present.astype(float)
        x = np.where(present, batch - origin, 0.0)
        xx = x * x
        factors = [(mask, mask), (x, mask), (mask, x), (xx, mask), (mask, xx), (x, x)]
        sums += np.stack([left[:leading] @ right.T for left, right in factors])

    a, b = np.triu_indices(leading, m=len(origin))
    n, sum_a, sum_b, sum_aa, sum_bb, sum_ab = sums[:, a, b]
    origin, shift_a, shift_b = np.nan_to_num(origin[:, 0]), *(
        [sum_a, sum_b] / np.maximum(n, 1)
    )
    aa = sum_aa - sum_a * shift_a
    bb = sum_bb - sum_b * shift_b
    ab = sum_ab - sum_a * shift_b
    aa = aa * (aa > _VARIANCE_TOLERANCE * sum_aa)
    bb = bb * (bb > _VARIANCE_TOLERANCE * sum_bb)
    yield [a, b, n, origin[a] + shift_a, origin[b] + shift_b, aa, bb, ab]


def pairwise_correlations(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    leading: int | None = None,
) -> DataFrame:
    """Compute `n_rows` and `pearson` for each group and pair of column indices `a <= b`.

    Each pair uses the rows in which both its columns are present (pairwise deletion), and its
    correlation is null if either column is constant over those rows. If set, `leading` restricts
    `a` to the first `leading` columns.
    """
    compute_moments = partial(_centered_moments, leading or len(columns))
    n = F.col("n")
    window = Window.partitionBy(*by, "a", "b")

    def mean_offset(mean: str) -> Column:
        return F.col(mean) - try_divide(
            F.sum(n * F.col(mean)).over(window), F.sum(n).over(window)
        )

    def comoment(x: str, y: str) -> Column:
        return expr(f"sum({x}{y} + n * off_{x} * off_{y})")

    def sum_of_squares(x: str) -> Column:
        mean = f"if(n > 0, mean_{x}, NULL)"
        means_differ = (
            f"max({mean}) - min({mean}) > {_VARIANCE_TOLERANCE} * abs(max({mean}))"
        )
        return when(expr(f"max({x}{x}) > 0 OR {means_differ}"), comoment(x, x))

    return (
        partial_summaries(df, by, columns, compute_moments, _MOMENTS_SCHEMA)
        .withColumns({"off_a": mean_offset("mean_a"), "off_b": mean_offset("mean_b")})
        .groupBy(*by, "a", "b")
        .agg(
            F.sum(n).alias("n_rows"),
            correlation(
                comoment("a", "b"), sum_of_squares("a"), sum_of_squares("b")
            ).alias("pearson"),
        )
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `pairwise_correlations` for every ordered pair of column names `col_a`, `col_b`."""
    return (
        index_pairs(df.sparkSession, len(columns))
        .withColumns({"a": least("row", "col"), "b": greatest("row", "col")})
        .join(pairwise_correlations(df, columns), ["a", "b"], "left")
        .select(
            name_at(columns, "row").alias("col_a"),
            name_at(columns, "col").alias("col_b"),
            coalesce("n_rows", lit(0)).alias("n_rows"),
            "pearson",
        )
    )


def group_correlated_features(
    df: DataFrame, features: Sequence[str], threshold: float
) -> DataFrame:
    """Group features into connected components, with an edge where |correlation| >= `threshold`.

    The graph has one node per column, so its size depends on the schema, not on the row count.
    """
    names = sorted(features)
    is_edge = (F.col("a") < F.col("b")) & (F.abs("pearson") >= threshold)
    edges_df = pairwise_correlations(df, names).filter(is_edge).select("a", "b")
    a, b = (
        col.to_numpy()
        for col in collect_bounded(edges_df, len(names) ** 2, "links").columns
    )
    src = np.concatenate([a, b])
    dst = np.concatenate([b, a])
    labels = np.arange(len(names))
    while (labels[a] != labels[b]).any():
        np.minimum.at(labels, src, labels[dst])
    sizes = np.bincount(labels)
    degrees = np.bincount(src, minlength=len(names))
    return create_local_df(
        df.sparkSession,
        [
            (name, names[label], sizes[label], n)
            for name, label, n in zip(names, labels, degrees)
        ],
        "feature string, group_name string, group_size bigint, n_links bigint",
    )
