"""Mix data sources to target weights using hierarchical token budget allocation.

Documents are grouped into a tree, by default by domain, language and source. The token budget is
allocated top-down, with each node splitting its budget among its children by weight. If a child
reaches its capacity, the shortfall is redistributed to its siblings; only what they cannot cover
goes to the siblings of its ancestors. Each leaf then samples its documents in seeded random order,
over multiple epochs if needed, until its budget is met.
"""

import functools
import math
import operator
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    count,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    shiftrightunsigned,
    size,
    try_divide,
    when,
    xxhash64,
)

from erapanel.llm.corpus import documents, lookup_documents, text_or_empty, split_words
from erapanel.llm.staging import join_summary, stores_result
from erapanel.runtime.workspace import materialize

ANY = "*"
UNKNOWN = "unknown"

# Approximate documents per slice of a leaf's random order. Only one slice per leaf is sorted.
SLICE_DOCUMENTS = 2048


@dataclass(frozen=True)
class Mixture:
    """Configuration for a data mixture.

    `levels` maps each level of the tree, from the top down, to the SQL expression for a document's
    label at that level; null labels become `UNKNOWN`. `weights` maps paths such as `("web", "en")`
    to a node's weight relative to its siblings. `ANY` is a wildcard, and the matching path with the
    fewest wildcards takes precedence. Unmatched nodes have weight 1, and weight 0 excludes a node.

    `tokens` is the total budget and defaults to the corpus token count. No document is sampled more
    than `max_epochs` times, even if that leaves the budget unmet.
    """

    levels: Mapping[str, str] = field(
        default_factory=lambda: {"domain": "domain", "lang": "lang", "source": "source"}
    )
    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self):
        if not all(
            math.isfinite(weight) and weight >= 0 for weight in self.weights.values()
        ):
            raise ValueError("Weights must be finite and not negative.")
        if not all(0 < len(path) <= len(self.levels) for path in self.weights):
            raise ValueError(
                "A weight's path needs one label for each level down to its node."
            )
        if self.max_epochs < 1 or (self.tokens or 0) < 0:
            raise ValueError(
                "A mix needs at least one epoch and a budget that is not negative."
            )

    def weight(self, path: Column, depth: int) -> Column:
        """Return the weight of the node identified by the first `depth` labels of `path`."""
        weight = lit(1.0)
        for pattern in sorted(self.weights, key=lambda pattern: -pattern.count(ANY)):
            if len(pattern) == depth:
                conditions = (
                    path[i] == label for i, label in enumerate(pattern) if label != ANY
                )
                is_match = functools.reduce(operator.and_, conditions, lit(True))
                weight = when(is_match, float(self.weights[pattern])).otherwise(weight)
        return weight


def allocate_leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a `budget` column to rows of `path` and `leaf_tokens`, dropping leaves with no capacity.

    The budgets sum exactly to the mixture's budget, or to the total leaf capacity if that is lower.
    """
    depths = range(1, len(mixture.levels) + 1)
    target_tokens = (
        F.sum("leaf_tokens") if mixture.tokens is None else lit(mixture.tokens)
    )
    has_positive_weight = functools.reduce(
        operator.and_, (mixture.weight(col("path"), depth) > 0 for depth in depths)
    )
    capacity = F.sum(
        when(has_positive_weight, col("leaf_tokens") * mixture.max_epochs).otherwise(0)
    )

    def group_by_node(depth: int):
        return leaves.groupBy(F.slice("path", 1, depth).alias("node"))

    budgets = group_by_node(0).agg(least(target_tokens, capacity).alias("budget"))
    for depth in depths:
        children = (
            group_by_node(depth)
            .agg(capacity.alias("capacity"))
            .filter("capacity > 0")
            .withColumn("parent", F.slice("node", 1, depth - 1))
            .withColumn("weight", mixture.weight(col("node"), depth))
        )
        budgets = _split_parent_budget(
            children.join(budgets.withColumnRenamed("node", "parent"), "parent")
        )
    return leaves.join(budgets.withColumnRenamed("node", "path"), "path")


def _split_parent_budget(children: DataFrame) -> DataFrame:
    """Split each parent's `budget` among its children by `weight`, capped at their `capacity`.

    Sorting by capacity per unit of weight puts saturated children first, so one cumulative sum
    identifies them all. The other children share the remaining budget.
    """
    parent_window = Window.partitionBy("parent")
    ordered_window = parent_window.orderBy(col("capacity") / col("weight"), "node")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    capacity = col("capacity")
    weight = col("weight")
    budget = col("budget")

    remaining_budget = budget - F.sum(capacity).over(running_window) + capacity
    remaining_weight = (
        F.sum(weight).over(parent_window) - F.sum(weight).over(running_window) + weight
    )
    children = children.withColumn(
        "dry", capacity * remaining_weight <= remaining_budget * weight
    )

    unsaturated_weight = when(col("dry"), 0.0).otherwise(weight)
    unsaturated_budget = budget - F.sum(when(col("dry"), capacity).otherwise(0)).over(
        parent_window
    )
    cumulative_fraction = try_divide(
        F.sum(unsaturated_weight).over(running_window),
        F.sum(unsaturated_weight).over(parent_window),
    )
    children = children.withColumn(
        "reach", F.round(unsaturated_budget * cumulative_fraction).cast("bigint")
    )
    allocation = least(col("reach") - lag("reach", 1, 0).over(ordered_window), capacity)
    return children.select(
        "node", when(col("dry"), capacity).otherwise(allocation).alias("budget")
    )


@stores_result
def plan_mix(
    docs: DataFrame, mixture: Mixture, *, n_tokens: Column | None = None
) -> DataFrame:
    """Build a sampling plan with one row per document and epoch in which it is sampled.

    Returns `doc_id`, the labels, a zero-based `epoch`, `n_tokens`, `tokens_taken`, and `draw`, the
    sort key for a leaf's documents within an epoch. Only a leaf's last document can be partially
    taken. `n_tokens` is the document length expression and defaults to the word count.

    Documents without tokens are never sampled, an empty corpus returns no rows, and ids are handled
    as in `documents`. The sample depends on the seed, but not on row order or partitioning.
    """
    if n_tokens is None:
        n_tokens = size(split_words(text_or_empty()))
    labels = (expr(label).cast("string") for label in mixture.levels.values())
    path = array(*(coalesce(label, lit(UNKNOWN)) for label in labels))
    docs_with_counts = documents(
        docs, path.alias("path"), n_tokens.cast("bigint").alias("n_tokens")
    )
    token_counts = materialize(docs_with_counts.drop("text")).filter("n_tokens > 0")
    leaves = token_counts.groupBy("path").agg(
        F.sum("n_tokens").alias("leaf_tokens"),
        ceil(count("*") / SLICE_DOCUMENTS).alias("n_slices"),
    )
    leaf_plans = allocate_leaf_budgets(materialize(leaves), mixture).select(
        "path",
        "n_slices",
        expr("int(budget DIV leaf_tokens)").alias("whole_epochs"),
        expr("budget % leaf_tokens").alias("wanted"),
    )

    def build_sort_key(epoch_col: str) -> Column:
        return xxhash64(lit(mixture.seed), epoch_col, "doc_id").alias("draw")

    sampled = _take_prefix(
        join_summary(token_counts, leaf_plans, "path").select(
            "*", build_sort_key("whole_epochs")
        )
    )
    tokens_per_epoch = concat(array_repeat("n_tokens", "whole_epochs"), array("taken"))
    return (
        sampled.select("*", posexplode(tokens_per_epoch).alias("epoch", "tokens_taken"))
        .filter("tokens_taken > 0")
        .select(
            "doc_id",
            *(col("path")[i].alias(name) for i, name in enumerate(mixture.levels)),
            "epoch",
            "n_tokens",
            "tokens_taken",
            build_sort_key("epoch"),
        )
    )


def _take_prefix(rows: DataFrame) -> DataFrame:
    """Add `taken`, a row's token count within its leaf's first `wanted` tokens in `draw` order.

    To avoid sorting a whole leaf, per-slice token totals locate the slice where the prefix ends.
    """
    normalized_hash = shiftrightunsigned(col("draw").bitwiseXOR(-(2**63)), 12) / 2**52
    rows = rows.withColumn("slice", floor(normalized_hash * col("n_slices")))

    def sum_preceding(
        value_col: str, partition_cols: list[str], *order_cols: str
    ) -> Column:
        return F.sum(value_col).over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        ) - col(value_col)

    slices = rows.groupBy("path", "slice").agg(F.sum("n_tokens").alias("slice_tokens"))
    slices = slices.withColumn(
        "offset", sum_preceding("slice_tokens", ["path"], "slice")
    )
    rows = join_summary(rows, slices, ["path", "slice"])
    slice_budget = col("wanted") - col("offset")
    is_boundary_slice = (slice_budget > 0) & (slice_budget < col("slice_tokens"))
    row_budget = slice_budget - sum_preceding(
        "n_tokens", ["path", "slice"], "draw", "doc_id"
    )
    rows = (
        rows.filter(~is_boundary_slice)
        .withColumn("room", slice_budget)
        .unionByName(rows.filter(is_boundary_slice).withColumn("room", row_budget))
    )
    return rows.withColumn("taken", greatest(least("room", "n_tokens"), lit(0)))


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the documents sampled by `plan_mix`, untruncated and once per sampled epoch."""
    return lookup_documents(docs, plan_mix(docs, mixture))
