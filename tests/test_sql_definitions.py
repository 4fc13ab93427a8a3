"""Test that every query with a SQL definition matches the result of running that SQL in DuckDB."""

import pyarrow as pa
import pytest

from newslens.plans.catalog import all_queries, load_sql_definition
from tests.support import assert_same_rows, rows, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if load_sql_definition(query)
}
ORDERED_QUERIES = {
    "live_hourly_volume",
    "live_language_counts",
    "live_sentiment_counts",
    "sentiment_by_source",
    "sentiment_distribution",
    "sentiment_matrix",
    "sentiment_trend",
    "top_languages",
    "top_sources",
    "volume_per_minute",
}
# The edge-case tables are too small to contain a volume spike.
EDGE_CASE_QUERIES = [
    name for name in QUERIES_WITH_SQL if name != "explain_volume_spikes"
]


def column_types(table: pa.Table) -> list[tuple]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def check(actual: pa.Table, query_name: str, data_dir: str) -> None:
    expected = run_sql(data_dir, load_sql_definition(QUERIES_WITH_SQL[query_name]))
    assert column_types(actual) == column_types(expected)
    assert_same_rows(rows(actual), rows(expected))
    assert actual.num_rows > 0
    if query_name in ORDERED_QUERIES:
        assert [row[:2] for row in rows(actual)] == [row[:2] for row in rows(expected)]


class TestRealisticTables:
    data = "sample_dir"

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query(self, results, sample_dir, name):
        check(results[name].result(), name, sample_dir)


class TestAwkwardTablesWithHotKeysSplit:
    data = "awkward_dir"
    forces_large_data_paths = True

    @pytest.mark.parametrize("name", EDGE_CASE_QUERIES)
    def test_query(self, results, awkward_dir, name):
        check(results[name].result(), name, awkward_dir)
