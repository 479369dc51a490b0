"""Test that every named query expressible in SQL matches its DuckDB reference result."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql
from tillstream.plans import catalog, crosscheck

STATEMENTS = crosscheck.load_statements()
# These queries sum floats rather than integer cents, so summation order affects the last digits.
STATISTICAL_QUERIES = {"price_elasticity", "sales_spikes"}


def get_tolerance(name):
    return 1e-9 if name in STATISTICAL_QUERIES else 1e-14


@pytest.fixture(scope="module")
def started(spark, request):
    """Yield futures for the selected queries, run concurrently since small jobs are mostly idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "started" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {}
        for case in selected_cases:
            name, data_dir = case["name"], request.getfixturevalue(case["data_dir"])
            futures[name, data_dir] = pool.submit(
                catalog.discover_queries()[name], spark, data_dir
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(started, data_dir, name):
    result_df = started[name, data_dir].result()
    assert_matches_sql(result_df, STATEMENTS[name], data_dir, get_tolerance(name))


def test_every_named_query_is_documented():
    query_docs = (
        Path(__file__)
        .parents[1]
        .joinpath("docs/queries.md")
        .read_text(encoding="utf-8")
    )
    assert re.findall(r"(?m)^\| `(\w+)`", query_docs) == list(
        catalog.discover_queries()
    )
