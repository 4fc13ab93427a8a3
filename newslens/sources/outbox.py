"""Outbox for publishing messages with delivery receipts and crash recovery."""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslens.schemas import MESSAGE_SCHEMA, MESSAGE_ID_COLUMNS
from newslens.sources import folders
from newslens.sources.scratch import materialize, release
from newslens.sources.sinks import AppendWriter
from newslens.sources.tables import write_table
from newslens.sources.topic import Topic

_READY, _DONE = ".ready", ".done"


@dataclass(frozen=True)
class Outbox:
    """Publishes messages to `topic` and appends their delivery receipts to the `report` table.

    Messages are first staged in a hidden directory under `report`, with a bookmark of the topic's
    end position. Once staged, each is written once to both the topic and the report, either by the
    current call or by the next `send` or `flush`. The topic is only read from the bookmark onwards.
    Not safe for concurrent jobs.
    """

    topic: Topic
    report: str

    def send(self, messages: DataFrame) -> int:
        """Publish `messages` and return their count. `msg_value` must be unique.

        Columns outside the message schema are written to the report, along with each message's
        partition and offset.
        """
        spark = messages.sparkSession
        owned_paths = folders.OwnedPaths()
        self.flush(spark)
        entry_id = uuid.uuid4().hex
        write_table(messages, owned_paths.claim(spark, f"{self._folder}/{entry_id}"))
        count = self._stored(spark, entry_id).count()
        if count:
            bookmark = json.dumps(self.topic.bookmark(spark))
            folders.write_text(spark, f"{self._folder}/{entry_id}{_READY}", bookmark)
            self._deliver(spark, entry_id, is_resumed=False)
        owned_paths.remove_all(spark)
        return count

    def pending(self, spark: SparkSession) -> list[str]:
        """Return the IDs of staged entries whose receipts are not yet committed to the report."""
        names = set(folders.names(spark, self._folder))
        entry_ids = (
            name.removesuffix(_READY) for name in names if name.endswith(_READY)
        )
        return [entry_id for entry_id in entry_ids if entry_id + _DONE not in names]

    def flush(self, spark: SparkSession) -> None:
        """Resume delivery of any entries left pending by an earlier run."""
        for entry_id in self.pending(spark):
            self._deliver(spark, entry_id, is_resumed=True)

    @property
    def _folder(self) -> str:
        return f"{self.report}/_outbox"

    def _stored(self, spark: SparkSession, entry_id: str) -> DataFrame:
        return spark.read.parquet(f"{self._folder}/{entry_id}")

    def _deliver(self, spark: SparkSession, entry_id: str, is_resumed: bool) -> None:
        staged = self._stored(spark, entry_id)
        bookmark = json.loads(
            folders.read_text(spark, f"{self._folder}/{entry_id}{_READY}")
        )

        def read_delivered() -> DataFrame:
            # The broker may have stored duplicates, so report the lowest (partition, offset).
            grouped = self.topic.read_since(spark, bookmark).groupBy("msg_value")
            return grouped.agg(F.min(F.struct(*MESSAGE_ID_COLUMNS)).alias("id")).select(
                "msg_value", "id.*"
            )

        unsent = (
            staged.join(read_delivered(), "msg_value", "left_anti")
            if is_resumed
            else staged
        )
        sorted_messages = unsent.select(
            *MESSAGE_SCHEMA.fieldNames()
        ).sortWithinPartitions("msg_offset")
        self.topic.writer(entry_id)(sorted_messages, 0)

        metadata = staged.drop("msg_offset", "msg_timestamp")
        receipts = materialize(
            metadata.join(read_delivered(), "msg_value", "left").drop("msg_value")
        )
        if missing_count := receipts.filter("msg_offset is null").count():
            raise RuntimeError(
                f"{missing_count} messages are not on the topic yet; run the job again"
            )
        AppendWriter(self.report, name=entry_id)(receipts, 0)
        folders.touch(spark, f"{self._folder}/{entry_id}{_DONE}")
        release(receipts)
