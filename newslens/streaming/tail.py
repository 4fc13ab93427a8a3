"""A Parquet-backed buffer of recent stream rows that each micro-batch can be joined with.

Keyed state pins a key to one task for the life of a checkpoint. A table does not, so each batch
can redistribute only the keys that are currently hot.
"""

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newslens.sources import folders
from newslens.sources.tables import create_empty_df, write_table

# Each batch adds one folder. At this limit, the unexpired rows are compacted into a single folder.
MAX_FOLDERS = 32
MIN_TIMESTAMP = -(2**63)


@dataclass(frozen=True)
class BufferSnapshot:
    """The buffer state after `batch`, retaining rows from `cutoff` on. Times are in microseconds.

    `clocks` holds the latest timestamp of each input, and `parts` the latest in each folder.
    """

    batch: int = -1
    cutoff: int = MIN_TIMESTAMP
    clocks: dict[str, int] = field(default_factory=dict)
    parts: dict[str, int] = field(default_factory=dict)


def is_retained(cutoff: int) -> Column:
    """Return a predicate matching rows whose `time` is non-null and at or after `cutoff`."""
    return F.col("time").isNotNull() & (F.col("time") >= cutoff)


class StateBuffer:
    """A single-writer row buffer under `base_dir`. `schema` must have an integer `time` column.

    A batch is committed only once its snapshot is written, so a crash leaves the buffer unchanged.
    Folders whose rows have all expired are no longer read, and the run that wrote them deletes them.
    """

    def __init__(self, base_dir: str, schema: StructType) -> None:
        self._rows = f"{base_dir}/rows"
        self._states = f"{base_dir}/states"
        self._schema = schema
        self._owned: dict[str, folders.OwnedPaths] = {}

    def state(self, spark: SparkSession) -> BufferSnapshot:
        """Return the snapshot of the last committed batch, or an empty one if there is none."""
        batch_ids = [
            int(name) for name in folders.names(spark, self._states) if name.isdigit()
        ]
        if not batch_ids:
            return BufferSnapshot()
        return BufferSnapshot(
            **json.loads(folders.read_text(spark, f"{self._states}/{max(batch_ids)}"))
        )

    def read(self, spark: SparkSession, state: BufferSnapshot) -> DataFrame:
        """Read the rows retained in `state`, each exactly once."""
        if not state.parts:
            return create_empty_df(spark, self._schema)
        paths = [f"{self._rows}/{name}" for name in state.parts]
        return (
            spark.read.schema(self._schema)
            .parquet(*paths)
            .filter(is_retained(state.cutoff))
        )

    def advance(
        self,
        previous: BufferSnapshot,
        batch: int,
        new_df: DataFrame,
        max_times: dict[str, int],
        cutoff: int,
    ) -> None:
        """Append `new_df` as `batch` and expire rows before `cutoff`.

        No row in `new_df` may be later than `max_times`, the latest timestamp of each input.
        """
        spark = new_df.sparkSession
        parts = {
            name: max_time
            for name, max_time in previous.parts.items()
            if max_time >= cutoff
        }
        if len(parts) >= MAX_FOLDERS:
            new_df, parts = new_df.unionByName(self.read(spark, previous)), {}
        if max_times:
            name = f"{batch}.{uuid.uuid4().hex}"
            retained_df = new_df.filter(is_retained(cutoff)).hint("rebalance")
            write_table(retained_df, self._claim(spark, f"{self._rows}/{name}"))
            parts[name] = max(max_times.values())
        snapshot_path = self._claim(spark, f"{self._states}/{batch}")
        snapshot = BufferSnapshot(batch, cutoff, max_times, parts)
        folders.write_text(spark, snapshot_path, json.dumps(asdict(snapshot)))

        active_paths = {snapshot_path, *(f"{self._rows}/{name}" for name in parts)}
        for path in self._owned.keys() - active_paths:
            self._owned.pop(path).remove_all(spark)

    def _claim(self, spark: SparkSession, path: str) -> str:
        return self._owned.setdefault(path, folders.OwnedPaths()).claim(spark, path)
