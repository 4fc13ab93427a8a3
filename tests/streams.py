"""Helpers for driving streaming jobs batch by batch."""

import json
from pathlib import Path

from newslens.sources.tables import stream_table, write_table
from tests.support import at, make_df


class StreamHarness:
    """A streaming source fed by the test, with output and checkpoint paths for the job."""

    def __init__(self, spark, base_dir: Path, schema) -> None:
        self.spark = spark
        self.schema = schema
        self.path = str(base_dir / "inbox")
        self.output = str(base_dir / "output")
        self.checkpoint = str(base_dir / "checkpoint")
        self.stream = stream_table(spark, self.path, schema)

    def add(self, batch) -> None:
        write_table(
            make_df(self.spark, batch, self.schema).coalesce(1),
            self.path,
            mode="append",
        )

    def run(self, start_query, *batches):
        """Process each batch in a new run of the query to exercise checkpoint recovery."""
        for batch in batches:
            self.add(batch)
            query = start_query()
            query.processAllAvailable()
            query.stop()
        return query

    def repeat_last_batch(self, start_query) -> None:
        """Replay the last batch, simulating a crash between the sink write and the commit."""
        commits_dir = Path(self.checkpoint, "commits")
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for file in commits_dir.iterdir():
            if file.name.lstrip(".").split(".")[0] == str(last_batch_id):
                file.unlink()
        query = start_query()
        query.processAllAvailable()
        query.stop()
        assert Path(commits_dir, str(last_batch_id)).exists()


def message(offset: int, hours: float, **payload) -> tuple:
    return offset, json.dumps(payload).encode(), at(hours=hours)


def state_rows(query) -> int:
    return query.lastProgress["stateOperators"][0]["numRowsTotal"]
