"""Helpers for building inputs and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import regex
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newslens.schemas import ENRICHED_ARTICLE_SCHEMA, MESSAGE_SCHEMA, TABLE_SCHEMAS
from newslens.sources.tables import table_path

START = datetime(2026, 3, 2)
# Each example runs a Spark job, so use a few examples with many rows each.
FEW_EXAMPLES = settings(
    max_examples=8, deadline=None, suppress_health_check=list(HealthCheck)
)


def at(**offset: float) -> datetime:
    """Return the UTC timestamp at the given offset from Monday 2 March 2026."""
    return START + timedelta(**offset)


def arrow_table(records: Iterable[Mapping | Sequence], schema: StructType) -> pa.Table:
    """Build an Arrow table, treating naive timestamps as UTC and missing keys as null."""
    names = schema.fieldNames()
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(names, row)) for row in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(spark: SparkSession, records: Iterable, schema: StructType) -> DataFrame:
    """Build a DataFrame from records with the given schema."""
    return spark.createDataFrame(arrow_table(records, schema), schema)


def article(**overrides: object) -> dict:
    """Build an enriched article record, defaulting to English and neutral sentiment."""
    return {
        "detected_lang": "en",
        "sentiment": "neutral",
        "event_time": START,
        **overrides,
    }


def make_articles_df(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame of enriched articles."""
    return make_df(spark, records, ENRICHED_ARTICLE_SCHEMA)


def make_messages_df(
    spark: SparkSession, payloads: Iterable[bytes | str | None]
) -> DataFrame:
    """Build a DataFrame with one message per payload, timestamped one second apart."""
    encoded = (
        value.encode() if isinstance(value, str) else value for value in payloads
    )
    return make_df(
        spark,
        [(i, value, at(seconds=i)) for i, value in enumerate(encoded)],
        MESSAGE_SCHEMA,
    )


def write_data_folder(data_dir: Path, tables: Mapping[str, Iterable]) -> str:
    """Write all of the monitor's tables as Parquet. Those missing from `tables` are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), table_path(str(data_dir), name)
        )
    return str(data_dir)


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and normalizing timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        tuple(map(_normalize_value, row))
        for row in zip(*(c.to_pylist() for c in table.columns))
    ]


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries keyed by column name."""
    names = result.columns if isinstance(result, DataFrame) else result.column_names
    return [dict(zip(names, row)) for row in rows(result)]


def read_table_records(data_dir: str, name: str) -> list[dict]:
    """Read a table from `data_dir` as dictionaries, without using Spark."""
    return collect_records(pq.read_table(table_path(data_dir, name)))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [math.inf if math.isnan(v) else v for v in row if isinstance(v, float)]
    return non_floats, [isinstance(value, float) for value in row], floats


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, within float tolerance."""
    actual = sorted(
        rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def words_of(text: str | None) -> list[str]:
    """Tokenize `text` into lowercase words without using Spark."""
    return [word.lower() for word in regex.findall(r"[\p{L}\p{Nd}]+", text or "")]


def exact_pagerank(edges: list[tuple]) -> dict:
    """Compute PageRank for (source, target, weight) edges by solving the linear system."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[nodes.index(target), nodes.index(source)] += weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    system = np.eye(len(nodes)) - 0.85 * transitions / transitions.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes))))
    )


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan for `df` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
