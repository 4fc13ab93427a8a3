"""Wrappers for JVM APIs that PySpark does not expose. Only this module accesses the JVM directly.

These helpers require a classic session and do not work with Spark Connect.
"""

from pyspark.sql import DataFrame, SparkSession


def get_java_class(spark: SparkSession, name: str):
    """Return a public Java class, such as Hadoop's `Path` or JDBC's `DriverManager`."""
    return getattr(spark._jvm, name)


def get_hadoop_conf(spark: SparkSession):
    """Return the Hadoop configuration with the session's settings applied."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, in bytes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
