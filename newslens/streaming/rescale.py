"""Migrate a stateful query to a checkpoint with a different number of state partitions.

The partition count of an existing checkpoint cannot change, so a new checkpoint is seeded instead.
Its first batch runs the old state through the query's own stateful operator, and that batch's
offset is then rewritten to the old query's last committed offset. The old checkpoint is unchanged.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from newslens.session import SHUFFLE_PARTITIONS_KEY, session_settings
from newslens.sources import folders
from newslens.sources.scratch import scratch_path, scratch_scope
from newslens.sources.tables import stream_table, write_table
from newslens.streaming.queries import (
    NO_EMPTY_BATCH_SETTINGS,
    SEEDING_MARKER,
    AVAILABLE_NOW_TRIGGER,
)

# A Spark offset log entry has a version line, a batch metadata line, then one line per source.
_HEADER_LINES = 2


def seed_checkpoint(
    old_checkpoint: str,
    new_checkpoint: str,
    num_partitions: int,
    state: DataFrame,
    restore_state: Callable[[DataFrame], DataFrame],
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Seed `new_checkpoint` from `old_checkpoint` so a stopped query resumes with `num_partitions`.

    `restore_state` must rebuild the query's state when applied to a stream of the rows of `state`.
    The query must have a single source and must have committed its last batch. A non-empty target
    directory is rejected. If seeding is interrupted, queries refuse to start from the checkpoint.
    """
    spark = state.sparkSession
    seed_paths = folders.OwnedPaths()
    source_offset = _read_source_offset(spark, old_checkpoint)
    if folders.names(spark, new_checkpoint):
        raise FileExistsError(f"{new_checkpoint} is in use; give a new folder")
    marker_paths = folders.OwnedPaths()
    folders.touch(
        spark, marker_paths.claim(spark, f"{new_checkpoint}/{SEEDING_MARKER}")
    )
    sources_dir, offset_file = (
        seed_paths.claim(spark, f"{new_checkpoint}/{subpath}")
        for subpath in ("sources", "offsets/0")
    )

    seed_settings = {
        **(settings or {}),
        **NO_EMPTY_BATCH_SETTINGS,
        SHUFFLE_PARTITIONS_KEY: str(num_partitions),
    }
    with scratch_scope(spark), session_settings(spark, seed_settings):
        state_path = scratch_path(spark, "state")
        write_table(state, state_path)
        writer = restore_state(
            stream_table(spark, state_path, state.schema)
        ).writeStream.format("noop")
        writer = writer.outputMode(output_mode).trigger(**AVAILABLE_NOW_TRIGGER)
        writer.option("checkpointLocation", new_checkpoint).start().awaitTermination()

    header = folders.read_text(spark, offset_file).splitlines()[:_HEADER_LINES]
    seed_paths.remove_all(spark)
    folders.write_text(spark, offset_file, "\n".join([*header, source_offset]))
    if folders.exists(spark, f"{old_checkpoint}/sources"):
        folders.copy(spark, f"{old_checkpoint}/sources", sources_dir)
    marker_paths.remove_all(spark)


def _read_source_offset(spark: SparkSession, checkpoint: str) -> str:
    """Return the last committed source offset, as serialized in Spark's offset log."""
    log_listings = (
        folders.names(spark, f"{checkpoint}/{log}") for log in ("offsets", "commits")
    )
    last_started, last_committed = (
        max(map(int, filter(str.isdigit, names)), default=None)
        for names in log_listings
    )
    if last_committed is None or last_started != last_committed:
        # The uncommitted batch may already be written, and only its own checkpoint can detect that.
        raise RuntimeError(
            f"{checkpoint} has not finished its last batch; run it until it has"
        )
    offset_lines = folders.read_text(
        spark, f"{checkpoint}/offsets/{last_committed}"
    ).splitlines()
    if len(offset_lines) != _HEADER_LINES + 1:
        raise ValueError("only a query with one source can be moved")
    return offset_lines[-1]
