"""Test every query that has a SQL equivalent against its reference SQL."""

from importlib import import_module

import pytest

from tests.support import assert_matches_sql, pair_queries_with_sql


def collect_query_cases(*topics):
    module_names = [f"tallyhouse.queries.{topic}" for topic in topics]
    module_pairs = [
        (import_module(name), import_module(f"{name}_sql")) for name in module_names
    ]
    return [case for pair in module_pairs for case in pair_queries_with_sql(*pair)]


QUERY_CASES = collect_query_cases(
    "increments", "models", "loading", "merging", "audits", "reports", "steps"
)


@pytest.mark.parametrize("dataset", ["retail", "odd", "empty"])
@pytest.mark.parametrize(("query", "sql"), QUERY_CASES)
def test_query_matches_reference_sql(query_results, datasets, query, sql, dataset):
    assert_matches_sql(query_results[query, dataset].result(), sql, datasets[dataset])
