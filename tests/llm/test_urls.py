"""Tests for URL classification with rules and the template tree. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col

from erapanel.llm.queries import URL_RULES
from erapanel.llm.urls import TreeSettings, judge_urls
from erapanel.runtime.limits import create_local_df
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows

SCHEMA = "page_id bigint, url string, bad boolean"

EXPECTED_BY_URL = {
    "http://WWW.Example.NET/en/1?x=/de/": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/1#top": ("example.net", "/EN/1", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
    "http://example.com/de": ("example.com", "/de", None, "allow"),
    "http://example.net?to=http://a.net/": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "http://intranet/": ("intranet", "/", None, "allow"),
    "://É.org/fr/\nx": ("É.org", "/fr/\nx", "org/fr/", "allow"),
    "http://a.test" + "/x" * 20_000: ("a.test", "/x" * 20_000, None, "allow"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_applies_longest_matching_rule_to_every_row(spark):
    rows = [(n, url, None) for n, url in enumerate(EXPECTED_BY_URL)]
    rows += [rows[0], (None, *rows[1][1:])]
    pages_df = with_conflicting_columns(create_local_df(spark, rows, SCHEMA))
    result_df = judge_urls(pages_df, col("bad"), URL_RULES, TreeSettings(depth=2))
    expected = [(page_id, *EXPECTED_BY_URL[url]) for page_id, url, _ in rows]
    assert_same_rows(result_df.drop("template", "purity"), expected)


@pytest.fixture(scope="module")
def judged(unbroadcast) -> dict:
    labelled = [
        *((f"site.test/news/{n}.html", n % 20 == 0) for n in range(60)),
        *((f"site.test/sport/{n}.html", False) for n in range(60)),
        *((f"site.test/tag/{'x' * n}", n % 20 > 0) for n in range(1, 41)),
        *((f"site.test/search/{'y' * n}", True) for n in range(1, 41)),
        *((f"other.test/tag/{'x' * n}", False) for n in range(1, 41)),
        *((f"spam.org/{n:08x}-beef", True) for n in range(30)),
        ("once.test/a/b", True),
    ]
    unlabelled = (
        "site.test/news/777.html site.test/tag/new site.test/about other.test/tag/new"
    )
    unlabelled += " spam.org/offer spam.org/fr/ new.test/"
    urls = [*labelled, *((url, None) for url in unlabelled.split())]
    rows = [(n, f"https://{url}", is_bad) for n, (url, is_bad) in enumerate(urls)]
    result_df = judge_urls(
        create_local_df(unbroadcast, rows, SCHEMA), col("bad"), URL_RULES
    )
    return {row.host + row.path: row for row in result_df.collect()}


def test_unlabelled_urls_inherit_verdict_from_host_template(judged):
    for url in ("site.test/tag/new", "spam.org/offer"):
        assert judged[url].verdict == "block"
    for url in (
        "site.test/news/777.html",
        "site.test/about",
        "other.test/tag/new",
        "new.test/",
    ):
        assert judged[url].verdict == "allow"


def test_similarly_labelled_branches_merge_and_variable_segments_become_wildcards(
    judged,
):
    assert judged["site.test/tag/new"].template == "site.test/{search..tag}/*"
    assert judged["site.test/news/777.html"].template == "site.test/{news..sport}/*"
    assert judged["other.test/tag/new"].template == "other.test/*/*"


def test_bad_page_is_counted_once_regardless_of_path_depth(judged):
    assert judged["once.test/a/b"].purity == pytest.approx((1 + 2 * 0.1) / (1 + 2))
    assert judged["once.test/a/b"].verdict == "allow"


def test_rule_overrides_template_tree(judged):
    assert (
        judged["spam.org/fr/"].purity > 0.9
        and judged["spam.org/fr/"].verdict == "allow"
    )


def test_empty_input_returns_no_rows(spark):
    assert judge_urls(create_local_df(spark, [], SCHEMA), col("bad")).collect() == []
