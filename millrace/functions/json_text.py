"""Strict JSON parsing and lossless JSON serialization."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
)

from millrace.functions.columns import ColumnLike, with_column_evaluated_once

# By default, Spark's text writers truncate timestamps to milliseconds and use the session timezone.
LOSSLESS_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# An ISO 8601 timestamp with a UTC offset; fractional seconds are optional.
ISO_TIMESTAMP_PATTERN = (
    r"\A[+-]?\d{4,6}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:\d\d)\z"
)


def to_json_object(*columns: ColumnLike) -> Column:
    """Serialize columns to a JSON object, keeping nulls and writing ISO 8601 UTC timestamps."""
    return to_json(
        struct(*columns), {**LOSSLESS_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset, returning null if invalid."""
    return when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def with_parsed_json(
    df: DataFrame,
    output_col: str,
    text: ColumnLike,
    fields_ddl: str,
    *,
    allow_nan: bool = False,
) -> DataFrame:
    """Parse `text` into the struct `output_col`, which is null unless `text` is one JSON object.

    A type mismatch with `fields_ddl` nulls the whole struct; missing keys are null and unknown keys
    are ignored. `from_json` alone stops after the first value and keeps partial results, so the
    text is parsed as the first element of an array whose second element must be a sentinel. The
    wrapper and sentinel use a random key, so input cannot close the array and forge the sentinel.
    """
    options = {
        "columnNameOfCorruptRecord": "corrupt",
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": str(allow_nan).lower(),
    }
    sentinel_key = f"end_{secrets.token_hex(8)}"
    wrapped = concat(
        lit(f'{{"{sentinel_key}":['), text, lit(f',{{"{sentinel_key}":true}}]}}')
    )
    schema = f"{sentinel_key} array<struct<{fields_ddl}, {sentinel_key} boolean>>, corrupt string"
    items = col(output_col)[sentinel_key]
    is_object = col(output_col)["corrupt"].isNull() & get(items, 1)[sentinel_key]
    parsed = with_column_evaluated_once(
        df, output_col, from_json(wrapped, schema, options)
    )
    return with_column_evaluated_once(
        parsed, output_col, when(is_object, get(items, 0).dropFields(sentinel_key))
    )
