"""Helpers for column references, SQL literals and common column expressions."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    isnull,
    lit,
    struct,
    xxhash64,
)

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Format a SQL string literal, escaping quotes, backslashes and placeholder characters."""
    return (
        "'" + re.sub(r"[\\'${}]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"
    )


def sql_double_literal(value: float | None) -> str:
    """Format a double as a SQL expression without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def sql_array_literal(values: Sequence[Any], element_type: str) -> str:
    """Format a constant array as a single SQL expression rather than one per element."""
    return f"from_json({sql_string_literal(json.dumps(list(values)))}, 'array<{element_type}>')"


def array_literal(values: Sequence[Any], element_type: str) -> Column:
    """Return the `sql_array_literal` expression as a Column."""
    return expr(sql_array_literal(values, element_type))


def unpivot_metrics(metrics: Mapping[str, Column], name: str, value: str) -> Column:
    """Return a generator expression that unpivots named metrics into one row per metric."""
    pairs = (struct(lit(k).alias(name), v.alias(value)) for k, v in metrics.items())
    return inline(array(*pairs))


def row_hash(columns: Sequence[str]) -> Column:
    """Compute a 64-bit hash of `columns`. Spark's hash skips nulls, so null flags are included."""
    return xxhash64(*columns, *(isnull(name) for name in columns))


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    The optimizer inlines a plain projection into every filter that references it. It cannot inline
    a generator, so the value is produced by exploding a single-element array.
    """
    return df.withColumn(name, explode(array(value)))
