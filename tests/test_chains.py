"""Tests for the monitor's end-to-end jobs."""

import pytest
from newslens.plans.catalog import all_queries, load_sql_definition
from tests.support import assert_same_rows, collect_records, rows, run_sql

QUERIES = all_queries()


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_redelivery_publishes_each_missing_url_once_in_feed_order(spark, request, data):
    data_dir = request.getfixturevalue(data)
    fetched, parsed = (
        collect_records(run_sql(data_dir, load_sql_definition(QUERIES[name])))
        for name in ("ingest_feed_to_topic", "parse_events")
    )
    topic_urls = {message["url"] for message in parsed}
    fields = "url", "title", "source", "source_country", "published_at"
    missing = [
        tuple(map(event.get, fields))
        for event in fetched
        if event["url"] not in topic_urls
    ]
    delivered = sorted(
        rows(QUERIES["redeliver_missing_articles"](spark, data_dir)),
        key=lambda row: row[5:7],
    )
    assert missing
    assert_same_rows([row[:5] for row in delivered], missing)
    offsets = [
        max(message["msg_offset"] for message in parsed),
        *(row[7] for row in delivered),
    ]
    assert offsets == sorted(set(offsets))
