"""Filter URLs by explicit rules, then by a tree of path templates learned from labelled pages.

Each host has a tree with one level per path segment. Numbers and hex keys in a segment are replaced
with placeholders up front. Then, level by level, branches whose labels do not differ significantly
from their parent's are merged into `*`, and significant branches are merged with others that have
a similar bad-label rate. Merged branches combine their subtrees. A URL is blocked if the smoothed
fraction of bad pages in its template reaches a threshold.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    floor,
    format_string,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    try_divide,
    when,
)

from erapanel.llm.corpus import ascii_lower, text_or_empty
from erapanel.llm.staging import join_summary, broadcast_if_small, stores_result
from erapanel.llm.url_rules import ALLOW, BLOCK, UrlRules, apply_rules
from erapanel.runtime.workspace import materialize

_SHAPE_COLUMNS = ("host", "segments", "n_labels", "n_bad")
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_PLACEHOLDER_PATTERNS = {
    r"\b(?=[a-fA-F]*[0-9])[0-9a-fA-F]{8}[0-9a-fA-F-]*\b": "<key>",
    r"[0-9]+": "<n>",
}


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and scoring path templates.

    A branch is significant if it has at least `min_labels` labels and its bad-label rate is more
    than `min_z` standard errors from its parent's. Significant branches are merged if their rates
    fall in the same one of `bands` equal-width bins. A node's purity is its bad-label rate after
    adding `smoothing` pseudo-counts at its parent's purity excluding that node, or at `prior` for a
    host. A purity of `block_at` or more blocks the URL. Everything after the first `depth - 1` path
    segments is treated as one final segment.
    """

    min_labels: int = 5
    min_z: float = 3.0
    bands: int = 4
    smoothing: float = 2.0
    prior: float = 0.1
    block_at: float = 0.7
    depth: int = 8

    def __post_init__(self):
        if min(self.smoothing, self.bands, self.depth) <= 0:
            raise ValueError("smoothing, bands and depth must be above 0.")


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first `://` up to `/`, `?` or `#`; empty if none."""
    return ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Return the text after the host, up to `?` or `#`."""
    return regexp_extract(url, _HOST_AND_PATH, 2)


def _split_path(path: Column, depth: int) -> Column:
    for pattern, placeholder in _PLACEHOLDER_PATTERNS.items():
        path = regexp_replace(path, pattern, placeholder)
    return split(substr(path, lit(2)), "/", depth)


def _label_sums(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in ("n_labels", "n_bad")]


def _build_node(template: Column, prior: Column, settings: TreeSettings) -> Column:
    """Build a node struct from the row's label counts. `evidence` includes the pseudo-counts."""
    smoothed_count = col("n_labels") + settings.smoothing
    purity = (col("n_bad") + settings.smoothing * prior) / smoothed_count
    fields = (
        template.alias("template"),
        purity.alias("purity"),
        smoothed_count.alias("evidence"),
    )
    return struct(*fields).alias("node")


def path_templates(
    shapes: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Add the `template` and its `purity` to a table of `host`, `segments`, `n_labels`, `n_bad`."""
    hosts_df = shapes.groupBy("host").agg(*_label_sums())
    roots_df = hosts_df.select(
        "host", _build_node(col("host"), lit(settings.prior), settings)
    )
    shapes = join_summary(shapes, roots_df, "host").select(*_SHAPE_COLUMNS, "node.*")
    resolved_df = shapes.limit(0)
    for level in range(shapes.agg(F.max(size("segments"))).first()[0] or 0):
        shapes = _descend_one_level(
            shapes.withColumn("segment", col("segments")[level]), settings
        )
        is_deeper = size("segments") > level + 1
        resolved_df = resolved_df.unionByName(shapes.filter(~is_deeper))
        shapes = shapes.filter(is_deeper)
    return resolved_df


@stores_result
def _descend_one_level(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Move each path from its current `template` to the child node its `segment` is merged into."""
    parent_columns = ["template", "purity", "evidence"]
    branches_df = materialize(
        shapes.groupBy(*parent_columns, "segment").agg(*_label_sums())
    )
    branches_df = join_summary(
        branches_df,
        branches_df.groupBy("template").agg(*_label_sums("all_")),
        "template",
    )

    bad_rate = try_divide("n_bad", "n_labels")
    parent_rate = try_divide("all_n_bad", "all_n_labels")
    # Variance of the rate in a random sample of the parent's labels, drawn without replacement.
    variance = (
        parent_rate
        * (1 - parent_rate)
        * try_divide(
            col("all_n_labels") - col("n_labels"),
            col("all_n_labels") * 1.0 * col("n_labels"),
        )
    )
    is_significant = (col("n_labels") >= settings.min_labels) & (
        (bad_rate - parent_rate) ** 2 > settings.min_z**2 * variance
    )
    band = least(floor(bad_rate * settings.bands), lit(settings.bands - 1))
    branches_df = branches_df.withColumn(
        "band", when(is_significant, band).otherwise(-1)
    )

    first, last = F.min("segment"), F.max("segment")
    name = when(first == last, first).otherwise(format_string("{%s..%s}", first, last))
    merged_df = branches_df.groupBy(*parent_columns, "band").agg(
        *_label_sums(), name.alias("name")
    )
    template = concat_ws(
        "/", "template", when(col("band") < 0, "*").otherwise(col("name"))
    )
    leave_one_out_prior = expr("(purity * evidence - n_bad) / (evidence - n_labels)")
    children_df = merged_df.select(
        "template", "band", _build_node(template, leave_one_out_prior, settings)
    )
    transitions_df = join_summary(
        branches_df.select("template", "band", "segment"),
        children_df,
        ["template", "band"],
    )
    return join_summary(shapes, transitions_df, ["template", "segment"]).select(
        *_SHAPE_COLUMNS, "node.*"
    )


@stores_result
def judge_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: UrlRules = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity`.

    `is_bad` is the label for each row of `pages`, or null if unknown. The longest matching rule sets
    the verdict as in `apply_rules`, falling back to the URL's template. A `url` that is null or lacks
    `://` has an empty host and path. Every row is classified and contributes its label, including
    duplicates and rows without an id. An empty input returns no rows.
    """
    path = extract_path(text_or_empty("url"))
    urls_df = materialize(
        pages.select(
            "page_id",
            extract_host(text_or_empty("url")).alias("host"),
            path.alias("path"),
            _split_path(path, settings.depth).alias("segments"),
            is_bad.alias("is_bad"),
        )
    )
    shapes = urls_df.groupBy("host", "segments").agg(
        count("is_bad").alias("n_labels"), count_if("is_bad").alias("n_bad")
    )
    templates_df = broadcast_if_small(path_templates(materialize(shapes), settings))
    template_verdict = when(col("purity") >= settings.block_at, BLOCK).otherwise(ALLOW)
    return (
        apply_rules(urls_df, rules)
        .join(templates_df, ["host", "segments"])
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            coalesce("verdict", template_verdict).alias("verdict"),
            "template",
            "purity",
        )
    )
