"""Describe table schemas and normalize column names."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame

from millrace.frames import create_local_df
from millrace.functions.columns import quoted


def describe_schema(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, type, nullability and comment."""
    rows = [
        (
            field.name,
            field.dataType.simpleString().upper(),
            "NULLABLE" if field.nullable else "REQUIRED",
            field.metadata.get("comment"),
        )
        for field in df.schema
    ]
    schema = "name string, field_type string, mode string, description string"
    return create_local_df(df.sparkSession, rows, schema)


def _normalize_name(name: str) -> str:
    return re.sub("[ -]", "_", name.lower())


def normalize_names(names: Sequence[str]) -> list[str]:
    """Lowercase names and replace spaces and hyphens with underscores. Raise on collisions."""
    normalized = list(map(_normalize_name, names))
    counts = Counter(normalized)
    collisions = [
        old for old, new in zip(names, normalized, strict=True) if counts[new] > 1
    ]
    if collisions:
        raise ValueError(f"these columns would share a standard name: {collisions}")
    return normalized


def normalize_columns_query(table: str, names: Sequence[str]) -> str:
    """Build a view query that renames a table's columns using `normalize_names`."""
    pairs = zip(names, normalize_names(names), strict=True)
    select_list = ", ".join(f"{quoted(old)} AS {quoted(new)}" for old, new in pairs)
    return f"SELECT {select_list} FROM {table}"


def sanitize_identifier(name: str) -> str:
    """Sanitize a name derived from data for use in catalog identifiers and paths.

    Valid lowercase identifiers are unchanged. Other names get a hash suffix to avoid collisions.
    """
    if re.fullmatch(r"[a-z][a-z0-9_]{0,99}", name):
        return name
    slug = re.sub(r"[^a-z0-9]+", "_", name.lower())[:80].strip("_")
    return f"{slug or 'unnamed'}_{hashlib.sha256(name.encode()).hexdigest()[:10]}"


def sanitize_column_names(headers: Sequence[str]) -> list[str]:
    """Sanitize headers into unique column names, normalizing first unless they would collide."""
    normalized = list(map(_normalize_name, headers))
    counts = Counter(normalized)
    pairs = zip(headers, normalized, strict=True)
    return [
        sanitize_identifier(name if counts[name] == 1 else header)
        for header, name in pairs
    ]
