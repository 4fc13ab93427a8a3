"""Tests for the feed-topic streaming join: output, buffered state, skew and crash recovery."""

import random
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from newslens.operators import skew
from newslens.schemas import FEED_ENTRY_SCHEMA, MESSAGE_SCHEMA
from newslens.streaming import delivery, tail
from tests.streams import StreamHarness, message
from tests.support import assert_same_rows, at, rows


class DeliveryStreamHarness:
    """Feed and topic streams that tests populate with batches of (id, hours, url) rows."""

    def __init__(self, spark, base_dir: Path) -> None:
        self.spark = spark
        self.feed = StreamHarness(spark, base_dir / "feed", FEED_ENTRY_SCHEMA)
        self.topic = StreamHarness(spark, base_dir / "topic", MESSAGE_SCHEMA)
        self.places = self.topic.output, self.topic.checkpoint

    def start(self, **options):
        streams = self.feed.stream, self.topic.stream
        return delivery.start_delivery_join(*streams, *self.places, **options)

    def add(self, entries=(), messages=()) -> None:
        if entries:
            self.feed.add(
                [(entry_id, at(hours=hours), url) for entry_id, hours, url in entries]
            )
        if messages:
            self.topic.add(
                [message(offset, hours, url=url) for offset, hours, url in messages]
            )

    def run(self, entries=(), messages=()) -> None:
        self.add(entries, messages)
        self.start(trigger={"availableNow": True}).awaitTermination()

    def close(self) -> None:
        delivery.close_delivery_join(self.spark, *self.places)

    def reported(self):
        return delivery.read_deliveries(self.spark, self.topic.output).drop(
            "msg_partition"
        )

    def held(self):
        return delivery.read_buffered_events(self.spark, self.topic.checkpoint).select(
            "side", "url"
        )


@pytest.fixture
def streams(spark, tmp_path):
    return DeliveryStreamHarness(spark, tmp_path)


def brute_force(entries, messages) -> list[tuple]:
    expected = []
    for entry_id, fetched_at, url in entries:
        matches = [
            (entry_id, offset, url, (sent_at - fetched_at) * 3600.0)
            for offset, sent_at, sent_url in messages
            if sent_url == url and 0 <= sent_at - fetched_at <= 1
        ]
        if url:
            expected += matches or [(entry_id, None, url, None)]
    return expected


def test_emits_unmatched_entries_mid_stream_and_buffers_pending_rows_once(streams):
    streams.close()
    streams.run(
        [(1, 0.5, "a"), (2, 0, "b"), (3, 9, "c")],
        [(10, 1.5, "a"), (11, 1.51, "a"), (12, 9, "z")],
    )
    expected = [(1, 10, "a", 3600.0), (2, None, "b", None)]
    assert_same_rows(streams.reported(), expected)
    assert_same_rows(streams.held(), [("feed", "c"), ("topic", "z")])
    # This late entry must still be emitted even though its message was evicted from state.
    streams.run([(4, 1, "a")])
    streams.close()
    streams.close()
    assert_same_rows(
        streams.reported(), [*expected, (3, None, "c", None), (4, None, "a", None)]
    )


def test_out_of_order_batches_with_restarts_match_brute_force(
    streams, large_data_paths, monkeypatch
):
    monkeypatch.setattr(tail, "MAX_FOLDERS", 1)
    rng = random.Random(7)
    urls = [None, "", *["busy"] * 12, *(f"calm-{i}" for i in range(25))]
    # Quarter-hour timestamps create ties and put many pairs exactly on the deadline or a period boundary.
    entries, messages = (
        [(i, rng.randrange(-16, 16) / 4, rng.choice(urls)) for i in range(250)]
        for _ in range(2)
    )
    batches = [([], []) for _ in range(4)]
    for side, events in enumerate([entries, messages]):
        for row in events:
            batches[int((row[1] + 4 + rng.random()) / 2.25)][side].append(row)
    for batch in batches:
        streams.run(*batch)
    streams.close()
    assert_same_rows(streams.reported(), brute_force(entries, messages))


@pytest.mark.parametrize("busy", ["feed", "topic"])
def test_hot_key_appearing_mid_stream_is_spread_across_tasks(
    streams, monkeypatch, busy
):
    monkeypatch.setattr(skew, "TILE_ROWS", 10)
    num_entries, num_messages = (400, 1) if busy == "feed" else (1, 400)
    streams.run([(-1, 0, "calm")])
    streams.run(
        [(n, 0.25, "a") for n in range(num_entries)],
        [(n, 0.5, "a") for n in range(num_messages)],
    )
    rows_per_task = [
        count
        for _, count in rows(streams.reported().groupBy(F.input_file_name()).count())
    ]
    assert (
        sum(rows_per_task) == 400
        and len(rows_per_task) >= 5
        and max(rows_per_task) < 400 / 3
    )
    assert streams.held().count() == 402


def test_output_is_exactly_once_after_crash_and_batch_replay(streams, monkeypatch):
    entries = [(1, 0, "a"), (2, 0, "b"), (3, 5, "c")]
    messages = [(10, 1, "a"), (11, 5, "c")]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(tail.folders, "write_text", lambda *_: 1 / 0)
        streams.run(entries, messages)
    streams.run()
    streams.topic.repeat_last_batch(streams.start)
    streams.run(messages=[(12, 6, "c")])
    assert_same_rows(
        streams.reported(), brute_force(entries, [*messages, (12, 6, "c")])
    )


def test_running_join_removes_expired_state_directories(streams):
    query = streams.start()
    for day in range(2):
        streams.add([(day, 24 * day, "a")], [(day, 24 * day, "a")])
        query.processAllAvailable()
    query.stop()
    state_dir = Path(streams.topic.checkpoint, "tail")
    state_df = streams.spark.read.option("recursiveFileLookup", True).parquet(
        f"{state_dir}/rows"
    )
    assert_same_rows(state_df.select("entry_id", "msg_offset"), [(1, None), (None, 1)])
    assert len(list(state_dir.glob("states/[0-9]*"))) == 1


def test_deadline_must_be_positive(streams):
    with pytest.raises(ValueError, match="deadline"):
        streams.start(deadline=timedelta(0))
