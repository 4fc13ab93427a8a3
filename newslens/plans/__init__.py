"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

The data directory holds the tables listed in `newslens.schemas.TABLE_SCHEMAS`. Queries treat it as
read-only and write any output to a new path under `spark.checkpoint.dir`. Streaming jobs run by
replaying a table in micro-batches.

Queries that can be expressed in plain SQL have a `.sql` file of the same name in their package.
"""
