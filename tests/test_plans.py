"""Test physical plans for column pruning, predicate pushdown, shuffles and Python UDFs."""

import pytest

from newslens.operators import skew
from newslens.plans.catalog import all_queries
from tests.support import physical_plan

QUERIES = all_queries()


@pytest.fixture
def plan(spark, sample_dir, monkeypatch):
    """Return a function that plans a query as if its inputs were large enough to skip repartitioning."""
    monkeypatch.setattr(skew, "_SMALLEST_SPLIT", 0)
    return lambda name: physical_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name", ["parse_events", "explode_feed_items", "match_search_terms"]
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan, name):
    assert "Exchange" not in plan(name) and "Python" not in plan(name)


@pytest.mark.parametrize("name", ["top_languages", "top_sources", "latest_articles"])
def test_top_n_avoids_global_sort(plan, name):
    assert "TakeOrderedAndProject" in plan(name) and "rangepartitioning" not in plan(
        name
    )


@pytest.mark.parametrize(
    "name", ["extreme_headlines", "sentiment_drivers", "sample_for_review"]
)
def test_top_n_per_group_applies_limit_before_shuffle(plan, name):
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in plan(name).splitlines()
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_sources", "source:string"),
        ("volume_per_minute", "event_time:timestamp"),
        ("sentiment_matrix", "sentiment:string,event_time:timestamp"),
        ("fill_unknown_country", "source:string,source_country:string"),
    ],
)
def test_reports_prune_unused_columns(plan, name, columns):
    assert f"ReadSchema: struct<{columns}>" in plan(name)


def test_english_filter_is_pushed_down_to_scan(plan):
    assert "EqualTo(detected_lang,en)" in plan("approx_score_quantiles")


@pytest.mark.parametrize("name", ["source_overlap", "daily_top_sources"])
def test_queries_avoid_cartesian_and_nested_loop_joins(plan, name):
    assert "CartesianProduct" not in plan(name) and "NestedLoop" not in plan(name)


def test_syndicated_headlines_are_shuffled_once(plan):
    plan_text = plan("syndicated_headlines")
    assert (
        plan_text.count("Exchange") == plan_text.count("FileScan") == 1
        and "Expand" not in plan_text
    )
    assert "partial_count" in plan_text.partition("Exchange")[2]
