"""Serialize and parse JSON messages. A message is a `body` column plus any envelope columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import DoubleType, StructType, TimestampType

from millrace.functions.json_text import (
    parse_iso_timestamp,
    to_json_object,
    with_parsed_json,
)
from millrace.functions.numeric import finite

BODY = "body"
IS_VALID = "is_valid"


def to_messages(df: DataFrame, schema: str, envelope: Sequence[str] = ()) -> DataFrame:
    """Serialize each row as its `envelope` columns and a JSON body of the fields in `schema`."""
    return df.select(
        *envelope, to_json_object(*StructType.fromDDL(schema).names).alias(BODY)
    )


def parse_messages(messages_df: DataFrame, schema: str) -> DataFrame:
    """Parse each body into the fields of `schema` and add `is_valid`. Keep only invalid bodies.

    A body is valid if it is a single JSON object whose non-null fields match their declared types;
    string fields accept any value. Missing keys become null and unknown keys are ignored.
    """
    target_schema = StructType.fromDDL(schema)
    # Read timestamps as strings first, because the JSON reader would accept numbers as timestamps.
    json_schema = ", ".join(
        f"{f.name} {'string' if f.dataType == TimestampType() else f.dataType.simpleString()}"
        for f in target_schema
    )
    payload = col("_sent")
    is_valid, fields = payload.isNotNull(), []
    for field in target_schema:
        value = payload[field.name]
        if field.dataType == TimestampType():
            is_valid &= value.isNull() | parse_iso_timestamp(value).isNotNull()
            value = parse_iso_timestamp(value)
        elif field.dataType == DoubleType():
            value = finite(value)
        fields.append(value.alias(field.name))
    return with_parsed_json(messages_df, "_sent", BODY, json_schema).select(
        *messages_df.drop(BODY).columns,
        *fields,
        is_valid.alias(IS_VALID),
        when(~is_valid, col(BODY)).alias(BODY),
    )


def select_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the envelope and parsed fields of the valid messages from `parse_messages`."""
    return parsed_df.filter(IS_VALID).drop(IS_VALID, BODY)


def select_invalid_messages(parsed_df: DataFrame, envelope: Sequence[str]) -> DataFrame:
    """Return the envelope and raw body of the invalid messages from `parse_messages`."""
    return parsed_df.filter(~col(IS_VALID)).select(*envelope, BODY)


def read_messages(messages_df: DataFrame, schema: str) -> DataFrame:
    """Parse messages and keep the valid ones."""
    return select_valid_rows(parse_messages(messages_df, schema))
