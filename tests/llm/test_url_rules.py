"""Test URL rule matching against a brute-force reference. All URLs are synthetic."""

import random

import pytest

from erapanel.llm.url_rules import ALLOW, BLOCK, apply_rules
from erapanel.runtime.limits import create_local_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows

RULES = "verdict string, host string, path string"
URLS = "host string, path string"


def random_host_and_path(rng: random.Random, max_parts: int) -> tuple[str, str]:
    host = ".".join(rng.choices(["a", "b", "ab", "é", ""], k=rng.randint(1, max_parts)))
    return host, "/" + "".join(rng.choices("xX/😀", k=rng.randint(0, max_parts)))


def find_matching_rule(host: str, path: str, rules: list[tuple]) -> tuple:
    matches = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return min(
        matches, key=lambda r: (-len(r[0]), r[1] != BLOCK, r[0]), default=(None, None)
    )


def test_apply_rules_selects_longest_match(unbroadcast):
    rng = random.Random(1)
    rules = [
        (rng.choice([ALLOW, BLOCK]), *random_host_and_path(rng, 3)) for _ in range(80)
    ]
    urls = [
        ("", ""),
        ("a." * 20_000 + "b", "/x"),
        *(random_host_and_path(rng, 5) for _ in range(1500)),
    ]
    expected = [(*url, *find_matching_rule(*url, rules)) for url in urls]
    assert {verdict for *_, verdict in expected} == {ALLOW, BLOCK, None}
    input_dfs = create_local_df(unbroadcast, urls, URLS), create_local_df(
        unbroadcast, rules, RULES
    )
    assert_same_rows(apply_rules(*input_dfs), expected)


def test_handles_skewed_host_with_many_rules_and_pages(spark):
    pages_df = spark.range(300_000).selectExpr(
        "'www.hot.test' AS host", "'/' || id || '/a' AS path"
    )
    rules_df = spark.range(0, 600_000, 2).selectExpr(
        "'block' AS verdict", "'hot.test' AS host", "'/' || id || '/' AS path"
    )
    verdict_counts_df = apply_rules(pages_df, rules_df).groupBy("verdict").count()
    assert dict(verdict_counts_df.collect()) == {BLOCK: 150_000, None: 150_000}


def test_duplicate_and_conflicting_rules_yield_single_block_verdict(spark):
    rules = [(ALLOW, "a.test", "/"), (BLOCK, "A.test", None), (BLOCK, "A.test", None)]
    urls_df = with_conflicting_columns(spark.range(1)).selectExpr(
        "'a.test' AS host", "'/x' AS path", "rule"
    )
    result_df = apply_rules(urls_df, create_local_df(spark, rules, RULES))
    assert_same_rows(result_df, [("a.test", "/x", "a.test/", BLOCK)])


@pytest.mark.parametrize(
    "rule", [("deny", "test", "/"), (None, "test", "/"), (BLOCK, None, "/")]
)
def test_invalid_rule_raises(spark, rule):
    with pytest.raises(ValueError, match="A rule needs"):
        apply_rules(
            create_local_df(spark, [], URLS), create_local_df(spark, [rule], RULES)
        )
