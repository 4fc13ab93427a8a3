"""Test that write volume scales with batch size, not with the size of the target table."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from newslens.schemas import ENRICHED_ARTICLE_SCHEMA, MESSAGE_SCHEMA
from newslens.streaming import merges
from tests.streams import StreamHarness, message
from tests.support import article, assert_same_rows, at


def rows_written(harness: StreamHarness, start_query, batch) -> int:
    existing_files = set(Path(harness.output).rglob("*.parquet"))
    harness.run(start_query, batch)
    new_files = set(Path(harness.output).rglob("*.parquet")) - existing_files
    return sum(pq.read_metadata(file).num_rows for file in new_files)


@pytest.mark.parametrize("day_size", [100, 1_000])
def test_upsert_write_volume_is_independent_of_daily_row_count(
    spark, tmp_path, few_tasks, day_size
):
    harness = StreamHarness(spark, tmp_path, MESSAGE_SCHEMA)

    def start_query():
        return merges.start_article_upsert(
            harness.stream, harness.output, harness.checkpoint, segment=50
        )

    harness.run(
        start_query, [message(n, 1, article_id=f"a{n}") for n in range(day_size)]
    )
    batch = [
        message(day_size, 2, article_id="new"),
        message(day_size + 1, 2, article_id="a7"),
    ]
    assert rows_written(harness, start_query, batch) == 50 + 1
    assert merges.read_current_articles(spark, harness.output).count() == day_size + 1


def test_source_tone_writes_only_changes_between_compactions(
    spark, tmp_path, few_tasks
):
    harness = StreamHarness(spark, tmp_path, ENRICHED_ARTICLE_SCHEMA)

    def make_scored_article(source: str, hours: int, score: float) -> dict:
        return article(source=source, sentiment_score=score, event_time=at(hours=hours))

    def start_query():
        paths = harness.output, harness.checkpoint
        return merges.start_source_tone(harness.stream, *paths, compact_every=2)

    harness.run(start_query, [make_scored_article(f"s{n}", 0, 1.0) for n in range(100)])
    assert rows_written(harness, start_query, [make_scored_article("s0", 1, -1.0)]) == 1
    harness.run(start_query, [make_scored_article("s1", 2, -1.0)])
    harness.repeat_last_batch(start_query)
    assert spark.read.parquet(f"{harness.output}/current").count() == 100
    assert rows_written(harness, start_query, [make_scored_article("s0", 3, -1.0)]) == 1
    changed = [
        ("s0", 3, 0.9 * 0.8 - 0.1, 2, at(hours=3)),
        ("s1", 2, 0.8, 1, at(hours=2)),
    ]
    unchanged = [(f"s{n}", 1, 1.0, 0, at()) for n in range(2, 100)]
    assert_same_rows(
        merges.read_source_tone(spark, harness.output), changed + unchanged
    )
