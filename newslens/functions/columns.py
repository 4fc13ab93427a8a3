"""Small helpers for writing column expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def is_non_empty(column: ColumnOrName) -> Column:
    """Return whether a string is neither null nor empty. Whitespace counts as non-empty."""
    column = as_column(column)
    return column.isNotNull() & (column != "")


def coalesce_non_empty(*columns: ColumnOrName, default: str | None = None) -> Column:
    """Return the first of `columns` that is neither null nor empty, else `default`."""
    values = [F.nullif(as_column(column), F.lit("")) for column in columns]
    return F.coalesce(*values, F.lit(default).cast("string"))


def bit_mask(position: ColumnOrName) -> Column:
    """Return a 64-bit mask with only the bit at `position` (modulo 64) set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(position, 64).cast("int")
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row even if downstream steps filter on it.

    Catalyst inlines a projected expression into each filter that it pushes down, which would
    parse a payload several times. A generator acts as a barrier to predicate pushdown.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))
