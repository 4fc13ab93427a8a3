"""Read and write raw feed responses in the landing directory, one record per poll."""

from pyspark.sql import DataFrame, SparkSession

from newslens.schemas import FEED_RESPONSE_SCHEMA
from newslens.sources import folders

# Keep microseconds: by default Spark writes JSON timestamps in milliseconds but reads either.
_JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_feed(
    spark: SparkSession,
    path: str,
    file_format: str = "json",
    streaming: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Recursively read feed responses from a directory of JSON Lines or Parquet files.

    When streaming, `max_files` limits the number of files per micro-batch.
    """
    if streaming:
        folders.create(spark, path)
    reader = (spark.readStream if streaming else spark.read).format(file_format)
    if streaming and max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return (
        reader.schema(FEED_RESPONSE_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(path)
    )


def land_responses(responses: DataFrame, path: str) -> None:
    """Write responses to a new directory as JSON Lines, matching the poller's output format."""
    records = responses.select(*FEED_RESPONSE_SCHEMA.fieldNames())
    records.write.json(path, timestampFormat=_JSON_TIME_FORMAT)
