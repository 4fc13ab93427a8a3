"""Test table, topic and database I/O and the exactly-once streaming sinks."""

import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from newslens.schemas import (
    BINARY,
    INT,
    LONG,
    MESSAGE_SCHEMA,
    PARTITIONED_MESSAGE_SCHEMA,
    TIMESTAMP,
    struct_schema,
)
from newslens.sources import folders, scratch, sinks, versions
from newslens.sources.lexicon import read_lexicon
from newslens.sources.sinks import AppendWriter, MergeWriter
from newslens.sources.topic import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tests.support import START, assert_same_rows, at, make_df, rows

COUNTS_SCHEMA = struct_schema(n=LONG, part=INT)


def add_up(stored, changes):
    return stored.unionByName(changes).groupBy("part").agg(F.sum("n").alias("n"))


def read_counts(spark, table_path: Path):
    return spark.read.parquet(str(table_path)).select("n", "part")


def test_batch_writes_are_idempotent(spark, tmp_path):
    batches = [
        make_df(spark, batch, COUNTS_SCHEMA)
        for batch in ([(1, 0), (1, 1)], [(5, 1), (7, 2)])
    ]
    for batch_id in (0, 1, 1, 0):
        AppendWriter(str(tmp_path / "log"))(batches[batch_id], batch_id)
        MergeWriter(str(tmp_path / "sums"), "part", add_up)(batches[batch_id], batch_id)
    assert_same_rows(
        read_counts(spark, tmp_path / "log"), [(1, 0), (1, 1), (5, 1), (7, 2)]
    )
    assert_same_rows(read_counts(spark, tmp_path / "sums"), [(1, 0), (6, 1), (7, 2)])


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    writer = MergeWriter(str(tmp_path), "part", add_up)
    writer(make_df(spark, [(1, 0), (1, 1)], COUNTS_SCHEMA), 0)
    unaffected_files = set(Path(tmp_path, "part=0").iterdir())
    writer(make_df(spark, [(1, 1)], COUNTS_SCHEMA), 1)
    assert set(Path(tmp_path, "part=0").iterdir()) == unaffected_files
    assert [path.name for path in Path(tmp_path, "_batches").glob("*/[!.]*")] == [
        "1.done"
    ]


def test_append_retry_completes_partial_write_without_duplicates(
    spark, tmp_path, monkeypatch
):
    batch_df = make_df(spark, [(1, 0), (2, 1)], COUNTS_SCHEMA)
    original_move = folders.move

    def fail_on_second_partition(session, source, target):
        if "part=1" in source:
            raise OSError("lost")
        original_move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(folders, "move", fail_on_second_partition)
        AppendWriter(str(tmp_path), "part")(batch_df, 0)
    AppendWriter(str(tmp_path), "part")(batch_df, 0)
    assert_same_rows(read_counts(spark, tmp_path), [(1, 0), (2, 1)])


def test_merge_retry_after_commit_marker_failure_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    batch_df = make_df(spark, [(1, 0)], COUNTS_SCHEMA)
    original_touch = folders.touch

    def fail_on_commit_marker(session, path):
        if path.endswith("done"):
            raise OSError("lost")
        original_touch(session, path)

    MergeWriter(str(tmp_path), "part", add_up)(batch_df, 0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(sinks.folders, "touch", fail_on_commit_marker)
        MergeWriter(str(tmp_path), "part", add_up)(batch_df, 1)
    MergeWriter(str(tmp_path), "part", add_up)(batch_df, 1)
    assert rows(read_counts(spark, tmp_path)) == [(2, 0)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        scoped_df = scratch.materialize(spark.range(3))
        files = outer_df.inputFiles()[0], scoped_df.inputFiles()[0]
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)
    assert [folders.exists(spark, file) for file in files] == [True, False]


@pytest.mark.parametrize(
    "master", ["local", "local[4]", "local-cluster[2,1,512]", "yarn"]
)
def test_checkpoint_dir_is_required_outside_local_mode(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    if master in ("local", "local[4]"):
        assert scratch.shared_folder(session) == scratch.shared_folder(session)
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.shared_folder(session)


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediates(spark):
    intermediate_files = []

    def build_result():
        intermediate_df = scratch.materialize(spark.range(3))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id > 0")

    result_df = scratch.materialize_with_cleanup(spark, build_result)
    assert (
        result_df.count() == 2
        and intermediate_files
        and not any(folders.exists(spark, file) for file in intermediate_files)
    )
    file = result_df.inputFiles()[0]
    scratch.release(result_df)
    assert not folders.exists(spark, file)


def test_existing_path_cannot_be_claimed_for_cleanup(spark, tmp_path):
    with pytest.raises(FileExistsError):
        folders.OwnedPaths().claim(spark, str(tmp_path))


def test_read_latest_returns_last_complete_version(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        versions.read_latest(spark, str(tmp_path), COUNTS_SCHEMA)
    for n in range(11):
        versions.write_version(make_df(spark, [(n, 0)], COUNTS_SCHEMA), str(tmp_path))
    Path(tmp_path, "version=12").mkdir()
    assert rows(versions.read_latest(spark, str(tmp_path), COUNTS_SCHEMA)) == [(10, 0)]


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    scratch_df = scratch.materialize(spark.range(3))
    scratch_df.write.parquet(str(tmp_path / "kept"))
    scratch_file = scratch_df.inputFiles()[0]
    permanent_df = spark.read.parquet(str(tmp_path / "kept"))
    scratch.release(scratch_df, permanent_df, scratch_df)
    assert not folders.exists(spark, scratch_file) and permanent_df.count() == 3


def test_folder_topic_assigns_unique_increasing_offsets(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))

    def make_batch(value: bytes):
        return make_df(spark, [(None, value, START)] * 20, MESSAGE_SCHEMA).repartition(
            11
        )

    topic.publish(make_batch(b"0"))
    writer = topic.writer()
    for batch_id in 1, 2, 2:
        writer(make_batch(b"%d" % batch_id), batch_id)
    topic.publish(make_batch(b"3"))
    messages = sorted(rows(topic.read(spark).drop("msg_partition")))
    assert len({offset for offset, _, _ in messages}) == 80
    assert [value for _, value, _ in messages] == [b"%d" % (n // 20) for n in range(80)]


def test_read_lexicon_adds_boosters_and_negators_to_text_lexicon(spark, tmp_path):
    Path(tmp_path, "words.txt").write_text(
        "Good\t2.0\t0.5\t[1, 3]\ngood\t1.0\nno\t-1.2\nbroken\n\n"
    )
    entries = rows(read_lexicon(spark, str(tmp_path / "words.txt")))
    assert [entry for entry in entries if entry[1] == "valence"] == [
        ("good", "valence", 1.5)
    ]
    assert {("no", "negator", -0.74), ("slightly", "booster", -0.293)} <= set(entries)
    assert len({entry[0] for entry in entries}) == len(entries)


def test_open_topic_resolves_paths_and_kafka_uris():
    assert open_topic("/data/topic") == FolderTopic("/data/topic")
    assert open_topic("kafka://a:9092,b:9092") == KafkaTopic(
        "a:9092,b:9092", "articles"
    )
    options = open_topic(
        "kafka://a:9092", 500, {"kafka.security.protocol": "SSL"}
    ).read_options()
    assert (options["maxOffsetsPerTrigger"], options["kafka.security.protocol"]) == (
        "500",
        "SSL",
    )
    topic = open_topic("kafka://a:9092/news")
    servers = {"kafka.bootstrap.servers": "a:9092"}
    assert topic.read_options() == {
        **servers,
        "subscribe": "news",
        "startingOffsets": "earliest",
    }
    assert topic.write_options() == {**servers, "topic": "news"}


def test_kafka_records_convert_to_messages_and_back_without_key(spark):
    schema = struct_schema(
        key=BINARY, value=BINARY, partition=INT, offset=LONG, timestamp=TIMESTAMP
    )
    messages_df = from_kafka_records(
        make_df(spark, [(None, b"{}", 3, 7, START)], schema)
    )
    assert messages_df.schema == PARTITIONED_MESSAGE_SCHEMA and rows(messages_df) == [
        (7, b"{}", START, 3)
    ]
    assert to_kafka_records(messages_df).columns == ["value"]
