"""Match URLs against allowlists and blocklists of any size using equi-joins.

Each URL is looked up by every domain suffix of its host, combined with its path truncated to each
prefix length in that domain's rules. A host with a million rules and a million pages therefore
costs a few lookups per page, and a page is never joined to a rule that does not match it.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnotnull,
    least,
    left,
    length,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from erapanel.llm.corpus import ascii_lower
from erapanel.llm.staging import join_summary, literal_table
from erapanel.runtime.workspace import materialize

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for paths starting with `path` on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}."
            )


# A short list of rules, or a DataFrame with the fields of `UrlRule` as its columns.
UrlRules = Sequence[UrlRule] | DataFrame


def apply_rules(urls_df: DataFrame, rules: UrlRules) -> DataFrame:
    """Add the longest matching `rule` and its `verdict` to materialized `host` and `path` rows.

    Both are null if no rule matches. Block rules win ties on length, and duplicate rules count once.
    Rule hosts are ASCII-lowercased, and a null rule path defaults to `/`. A rule with no host or an
    unknown verdict raises `ValueError`, since skipping it could let blocked pages through.
    """
    rules_df = _build_rule_table(urls_df.sparkSession, rules)
    urls_df = urls_df.drop("rule", "verdict")
    max_labels = rules_df.agg(F.max(_count_host_labels(col("domain")))).first()[0] or 1
    depths = sequence(lit(1), least(_count_host_labels(col("host")), lit(max_labels)))
    domains = transform(
        depths, lambda n: call_function("substring_index", col("host"), lit("."), -n)
    )
    prefix_lengths_df = rules_df.groupBy("domain").agg(
        collect_set(length("prefix")).alias("lengths")
    )
    lookup_keys_df = (
        join_summary(
            urls_df.select("host", "path", explode(domains).alias("domain")),
            prefix_lengths_df,
            "domain",
        )
        .withColumn("length", explode("lengths"))
        .filter(col("length") <= length("path"))
        .select("host", "path", "domain", left("path", "length").alias("prefix"))
    )
    rule = concat("domain", "prefix")
    precedence = struct(
        -length(rule), col("verdict") != BLOCK, rule.alias("rule"), "verdict"
    )
    best_matches_df = (
        join_summary(lookup_keys_df, rules_df, ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(F.min(precedence).alias("first"))
        .select("host", "path", "first.rule", "first.verdict")
    )
    return join_summary(urls_df, best_matches_df, ["host", "path"], "left")


def _count_host_labels(host: Column) -> Column:
    return size(split(host, r"\."))


def _build_rule_table(spark: SparkSession, rules: UrlRules) -> DataFrame:
    """Validate the rules and deduplicate them to one `verdict` per `domain` and path `prefix`."""
    if not isinstance(rules, DataFrame):
        rows = [asdict(rule) for rule in rules]
        rules = literal_table(spark, rows, "verdict string, host string, path string")
    rules = rules.select("verdict", "host", "path")
    is_valid = col("verdict").isin(ALLOW, BLOCK) & isnotnull("host")
    if invalid := rules.filter(~is_valid.eqNullSafe(True)).take(1):
        raise ValueError(
            f"A rule needs a host and a verdict of {ALLOW} or {BLOCK}: {invalid[0]}"
        )
    domain = ascii_lower(col("host"))
    prefix = coalesce("path", lit("/"))
    verdict = when(bool_or(col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    return materialize(
        rules.groupBy(domain.alias("domain"), prefix.alias("prefix")).agg(
            verdict.alias("verdict")
        )
    )
