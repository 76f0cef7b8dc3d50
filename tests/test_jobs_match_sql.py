"""Tests that every job with a reference SQL statement returns the same rows as that statement.

Each job runs on the sample tables, on synthetic edge-case tables whose eras are treated as too
large for a single task, and on empty tables.
"""

import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from erapanel.catalog import JOBS
from tests import made_up
from tests.support import assert_matches_sql


def _get_sql_statement(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


SQL_STATEMENTS = {
    name: statement for name in JOBS if (statement := _get_sql_statement(name))
}
JOBS_REQUIRING_LIVE_ROUND = ("refresh_live_features", "score_live_round")


@pytest.fixture(scope="module")
def comparisons(
    request, spark, cramped, sample_dir, odd_dir, odd_tables, tmp_path_factory
):
    """Run all selected comparisons concurrently, since small jobs leave most cores idle."""
    static_tables = ("stored_models", "feature_manifests")
    empty_tables = {
        name: table if name in static_tables else table[:0]
        for name, table in odd_tables.items()
    }
    inputs = {
        "sample": (spark, sample_dir),
        "odd": (cramped, odd_dir),
        "empty": (spark, made_up.write(tmp_path_factory.mktemp("empty"), empty_tables)),
    }

    def compare(name: str, tables: str) -> None:
        session, data_dir = inputs[tables]
        assert_matches_sql(
            JOBS[name](session, data_dir), data_dir, SQL_STATEMENTS[name]
        )

    selected_cases = [
        i.callspec.params for i in request.session.items if i.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_job_matches_sql(comparisons, name, tables):
    if tables == "empty" and name in JOBS_REQUIRING_LIVE_ROUND:
        with pytest.raises(LookupError, match="no live rows"):
            comparisons[name, tables].result()
    else:
        comparisons[name, tables].result()
