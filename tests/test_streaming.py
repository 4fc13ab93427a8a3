"""Test streaming jobs with out-of-order batches, restarts, batch retries and failures."""

import json
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from newslens.operators.themes import Watchlist
from newslens.operators.wire import decode_envelope, parse_events
from newslens.plans import inputs
from newslens.plans.catalog import all_queries
from newslens.schemas import (
    ENRICHED_ARTICLE_SCHEMA,
    FEED_ENTRY_SCHEMA,
    FEED_RESPONSE_SCHEMA,
    MESSAGE_SCHEMA,
    WATCH_TERM_SCHEMA,
)
from newslens.sources.topic import FolderTopic
from newslens.streaming import bursts, emerging, ingest, live, merges
from newslens.streaming.replay import Replay, run_replay
from tests.streams import StreamHarness, message, state_rows
from tests.support import (
    article,
    assert_same_rows,
    at,
    make_df,
    rows,
    read_table_records,
)

QUERIES = all_queries()

ORDER_INDEPENDENT_JOBS = {
    "update_hourly_rollup": (merges.start_hourly_rollup, merges.read_hourly_rollup),
    "upsert_articles_by_id": (
        merges.start_article_upsert,
        merges.read_current_articles,
    ),
    "stream_sliding_tone": (live.start_sliding_tone, live.read_sliding_tone),
    "stream_source_bursts": (bursts.start_source_bursts, bursts.read_bursts),
    "live_sentiment_counts": (live.SENTIMENT_COUNTS.start, live.SENTIMENT_COUNTS.read),
}


def test_replay_delivers_every_row_once_in_ordered_batches(spark, awkward_dir):
    replay = Replay(inputs.messages(spark, awkward_dir), "msg_timestamp")
    batches = []
    writer = replay.stream().writeStream.foreachBatch(
        lambda batch_df, _: batches.append(rows(batch_df))
    )
    run_replay(writer.start, replay)
    timestamps = [[row[2] for row in batch] for batch in batches]
    assert (
        len(batches) == 3
        and max(timestamps[0]) < min(timestamps[1])
        and max(timestamps[1]) < min(timestamps[2])
    )
    assert_same_rows(inputs.messages(spark, awkward_dir), sum(batches, []))


def test_feed_ingest_deduplicates_urls_across_restarts_and_batch_retries(
    spark, tmp_path
):
    def make_response(poll_id: int, *items: tuple) -> tuple:
        articles = [{"url": url, "title": title} for url, title in items]
        return poll_id, at(hours=poll_id), 200, json.dumps({"articles": articles})

    harness = StreamHarness(spark, tmp_path, FEED_RESPONSE_SCHEMA)
    topic = FolderTopic(harness.output)

    def start_query():
        return ingest.start_feed_ingest(harness.stream, topic, harness.checkpoint)

    failed_response = (3, at(), 503, None)
    harness.run(
        start_query,
        [
            make_response(2, ("a", "later")),
            make_response(1, ("a", "first"), ("a", "second")),
        ],
    )
    query = harness.run(
        start_query, [failed_response, make_response(4, ("a", "again"), ("b", "new"))]
    )
    harness.repeat_last_batch(start_query)
    harness.run(start_query, [make_response(0, ("b", "late"), ("c", "last"))])
    published_df = parse_events(topic.read(spark)).select("url", "title")
    assert_same_rows(published_df, [("a", "first"), ("b", "new"), ("c", "last")])
    assert query.recentProgress[0]["observedMetrics"]["responses"]["skipped"] == 1


def test_url_deduplication_state_expires_after_horizon(spark, tmp_path):
    def make_entries(*hours: float) -> list[dict]:
        return [
            {"entry_id": int(h * 10), "url": "a", "fetched_at": at(hours=h)}
            for h in hours
        ]

    harness = StreamHarness(spark, tmp_path, FEED_ENTRY_SCHEMA)

    def start_query():
        return ingest.start_dedupe_with_horizon(
            harness.stream, harness.output, harness.checkpoint
        )

    harness.run(
        start_query,
        make_entries(0, 20),
        make_entries(25, 25.1, 50.1, 50.2, 60, 76),
        make_entries(101),
    )
    harness.repeat_last_batch(start_query)
    emitted_df = ingest.read_deduplicated(spark, harness.output).select("entry_id")
    assert_same_rows(emitted_df, [(0,), (251,), (502,), (760,)])


def test_upsert_keeps_one_row_per_article_and_ignores_older_versions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, MESSAGE_SCHEMA)

    def start_query():
        return merges.start_article_upsert(
            harness.stream, harness.output, harness.checkpoint
        )

    harness.run(
        start_query,
        [message(1, 50, article_id="a", title="first", source="s")],
        [message(2, 99, article_id="a", title="newest")],
        [message(3, 0, article_id="a", title="oldest", source="s")],
    )
    harness.repeat_last_batch(start_query)
    assert spark.read.parquet(harness.output).count() == 1
    current_df = merges.read_current_articles(spark, harness.output)
    assert rows(current_df) == [("a", "newest", None, None, at(), at(hours=99), 3)]


def test_alert_is_withdrawn_when_later_rows_lower_negative_ratio(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, ENRICHED_ARTICLE_SCHEMA)
    watchlist = Watchlist(make_df(spark, [("power", "wind")], WATCH_TERM_SCHEMA))

    def start_query():
        return merges.start_negative_alerts(
            harness.stream, watchlist, harness.output, harness.checkpoint
        )

    harness.run(
        start_query,
        [article(title="wind", sentiment="negative")] * 2 + [article(title="Wind!")],
    )
    assert_same_rows(
        merges.read_alerts(spark, harness.output), [("power", at(), 3, 2, 2 / 3)]
    )
    harness.run(start_query, [article(title="wind", event_time=at(minutes=59))])
    assert merges.read_alerts(spark, harness.output).isEmpty()
    assert rows(merges.read_alerts(spark, harness.output, "withdrawn")) == [
        ("power", at(), 4, 2, 0.5)
    ]


def test_source_tone_updates_incrementally_and_emits_only_changed_sources(
    spark, tmp_path
):
    def make_scored_article(source: str, hours: int, score: float) -> dict:
        return article(source=source, sentiment_score=score, event_time=at(hours=hours))

    harness = StreamHarness(spark, tmp_path, ENRICHED_ARTICLE_SCHEMA)

    def start_query():
        return merges.start_source_tone(
            harness.stream, harness.output, harness.checkpoint
        )

    harness.run(
        start_query,
        [
            make_scored_article("a", 0, 1.0),
            make_scored_article("a", 1, -1.0),
            make_scored_article("b", 1, 0.5),
        ],
        [make_scored_article("a", 2, -0.05)],
    )
    harness.repeat_last_batch(start_query)
    expected = [
        ("a", 3, 0.9 * 0.8 - 0.005, 2, at(hours=2)),
        ("b", 1, 0.5, 0, at(hours=1)),
    ]
    assert_same_rows(merges.read_source_tone(spark, harness.output), expected)
    changes_df = spark.read.parquet(f"{harness.output}/changes").select(
        "batch_id", "source"
    )
    assert_same_rows(changes_df, [(0, "a"), (0, "b"), (1, "a")])


def test_emerging_term_is_emitted_once_on_reaching_five_distinct_sources(
    spark, tmp_path
):
    def make_messages(title: str, hours: float, sources: str) -> list[tuple]:
        return [message(0, hours, title=title, source=source) for source in sources]

    harness = StreamHarness(spark, tmp_path, MESSAGE_SCHEMA)

    def start_query():
        return emerging.start_emerging_terms(
            harness.stream, harness.output, harness.checkpoint
        )

    harness.run(
        start_query,
        [
            (0, None, at()),
            *make_messages("early", 23, "abcde"),
            *make_messages("fast slow", 24, "abcdd"),
        ],
    )
    assert emerging.read_emerging_terms(spark, harness.output).isEmpty()
    harness.run(start_query, make_messages("fast", 30, "ef"))
    harness.repeat_last_batch(start_query)
    harness.run(start_query, make_messages("fast slow", 30.1, "ghijk"))
    terms_df = emerging.read_emerging_terms(spark, harness.output)
    assert rows(terms_df) == [("fast", at(hours=24), at(hours=30))]


def test_closed_hourly_windows_are_written_once_and_evicted_from_state(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, MESSAGE_SCHEMA)

    def start_query():
        return live.start_closed_hours(
            decode_envelope(harness.stream), harness.output, harness.checkpoint
        )

    batches = (
        [message(0, 0), message(1, 1.9)],
        [message(2, 0.5), message(3, 2)],
        [message(4, 0.6)],
    )
    query = harness.run(start_query, *batches)
    assert rows(live.read_closed_hours(spark, harness.output)) == [
        (at(), at(hours=1), 2)
    ]
    assert state_rows(query) == 2


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_closed_hourly_windows_drop_only_late_messages(spark, request, data):
    data_dir = request.getfixturevalue(data)
    messages = sorted(
        read_table_records(data_dir, "topic_messages"),
        key=lambda row: row["msg_offset"],
    )
    total_counts, on_time_counts, max_timestamp = Counter(), Counter(), at(days=-999)
    for timestamp in (row["msg_timestamp"] for row in messages):
        hour = timestamp.replace(minute=0, second=0, microsecond=0)
        total_counts[hour] += 1
        on_time_counts[hour] += max_timestamp - timestamp < timedelta(hours=1)
        max_timestamp = max(max_timestamp, timestamp)
    closed_hours = {
        hour for hour in total_counts if max_timestamp - hour >= timedelta(hours=2)
    }
    output_rows = rows(QUERIES["stream_closed_hourly_windows"](spark, data_dir))
    hours = [window_start for window_start, _, _ in output_rows]
    assert (
        len(set(hours)) == len(hours)
        and closed_hours & set(+on_time_counts) <= set(hours) <= closed_hours
    )
    assert all(
        on_time_counts[hour] <= count <= total_counts[hour]
        for hour, _, count in output_rows
    )


def articles_published_at(*minutes: int) -> list[dict]:
    return [article(source="a", event_time=at(minutes=minute)) for minute in minutes]


def test_late_row_merges_bursts_across_midnight_without_rewriting_older_partitions(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, ENRICHED_ARTICLE_SCHEMA)
    midnight = 2 * 24 * 60

    def start_query():
        return bursts.start_source_bursts(
            harness.stream, harness.output, harness.checkpoint
        )

    harness.run(start_query, articles_published_at(0, midnight - 20, midnight + 40))
    first_day_files = set(Path(harness.output, "day=2026-03-02").iterdir())
    harness.run(start_query, articles_published_at(midnight + 10))
    harness.repeat_last_batch(start_query)
    merged_burst = ("a", at(minutes=midnight - 20), at(minutes=midnight + 40), 3, 0)
    assert_same_rows(
        bursts.read_bursts(spark, harness.output),
        [("a", at(), at(), 1, 0), merged_burst],
    )
    assert set(Path(harness.output, "day=2026-03-02").iterdir()) == first_day_files


def test_final_bursts_are_appended_and_evicted_from_state(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, ENRICHED_ARTICLE_SCHEMA)

    def start_query():
        return bursts.start_final_bursts(
            harness.stream, harness.output, harness.checkpoint
        )

    query = harness.run(
        start_query, articles_published_at(0, 60), articles_published_at(30, 600)
    )
    final_bursts_df = bursts.read_final_bursts(spark, harness.output)
    assert (
        rows(final_bursts_df) == [("a", at(), at(minutes=60), 3, 0)]
        and state_rows(query) == 1
    )
    assert (
        bursts.count_dropped_late_rows(
            harness.run(start_query, articles_published_at(1))
        )
        == 1
    )


def test_live_counts_print_all_rows_and_previous_snapshot_stays_readable(
    spark, tmp_path, capsys
):
    harness = StreamHarness(spark, tmp_path, ENRICHED_ARTICLE_SCHEMA)
    count_job = live.LANGUAGE_COUNTS
    query = count_job.start(
        harness.stream, harness.output, harness.checkpoint, show=True
    )
    harness.add([article(detected_lang=f"l{n}") for n in range(300)])
    query.processAllAvailable()
    previous_df = count_job.read(spark, harness.output)
    harness.add([article(detected_lang="l7")])
    query.processAllAvailable()
    query.stop()
    assert previous_df.count() == 300 and rows(count_job.read(spark, harness.output))[
        0
    ] == ("l7", 2)
    assert capsys.readouterr().out.count("\t1\n") == 599


def day_of_messages(day: int) -> list[tuple]:
    return [
        message(
            100 * day + n,
            24 * day + 1,
            article_id=f"{day}-{n}",
            title=f"word{day}",
            source=f"s{n}",
        )
        for n in range(20)
    ]


def day_of_articles(day: int) -> list[dict]:
    return [
        article(source=f"s{n}", event_time=at(days=day, hours=n)) for n in range(20)
    ]


BATCH_SCALING_JOBS = {
    "upsert": (merges.start_article_upsert, MESSAGE_SCHEMA, day_of_messages, 2),
    "emerging": (emerging.start_emerging_terms, MESSAGE_SCHEMA, day_of_messages, -1),
    "bursts": (bursts.start_source_bursts, ENRICHED_ARTICLE_SCHEMA, day_of_articles, 2),
}


@pytest.mark.parametrize("name", BATCH_SCALING_JOBS)
def test_small_batch_io_does_not_grow_with_history_size(
    spark, tmp_path, monkeypatch, name
):
    start_job, schema, make_daily_rows, repeated_day = BATCH_SCALING_JOBS[name]
    read_files = []
    original_parquet = DataFrameReader.parquet

    def track_parquet_reads(reader, *paths, **options):
        df = original_parquet(reader, *paths, **options)
        read_files.extend(df.inputFiles())
        return df

    def measure_batch_io(days: int) -> tuple[int, int]:
        harness = StreamHarness(spark, tmp_path / str(days), schema)

        def start_query():
            return start_job(harness.stream, harness.output, harness.checkpoint)

        harness.run(
            start_query, [row for day in range(days) for row in make_daily_rows(day)]
        )
        existing_files = set(Path(harness.output).rglob("*.parquet"))
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameReader, "parquet", track_parquet_reads)
            harness.run(start_query, make_daily_rows(range(days)[repeated_day])[:1])
        scanned_files = {
            path
            for path in existing_files
            if any(file.endswith(str(path)) for file in read_files)
        }
        return len(scanned_files), sum(not path.exists() for path in existing_files)

    short_history_io = measure_batch_io(3)
    long_history_io = measure_batch_io(30)
    assert (
        short_history_io[0] > 0
        and long_history_io[0] <= short_history_io[0]
        and long_history_io[1] <= short_history_io[1]
    )


def test_replay_emits_all_batches_when_timestamps_are_identical(spark):
    for order_by in "event_time", None:
        replay, batch_sizes = (
            Replay(make_df(spark, [article()] * 5, ENRICHED_ARTICLE_SCHEMA), order_by),
            [],
        )
        writer = replay.stream().writeStream.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
        run_replay(writer.start, replay)
        assert sorted(batch_sizes) == [0, 0, 5]
