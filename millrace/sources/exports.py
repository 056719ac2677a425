"""Read CSV exports with a header and quoted fields that may contain commas, quotes and newlines.

Files with multiline records are not splittable, so a single task streams each file through Python's
CSV reader and emits chunks of records. All later steps, including field count validation, type
inference and casting, run on those chunks in the JVM.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    bit_and,
    bool_or,
    coalesce,
    col,
    explode,
    forall,
    get,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.frames import collect_bounded
from millrace.functions import text
from millrace.functions.columns import with_column_evaluated_once
from millrace.session import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_RECORDS = 5_000
# Column limit across all exports; their metadata is collected to the driver to define tables.
MAX_COLUMNS = 10_000

# Inferable types in order of preference, mapped to their Spark types.
FIELD_TYPES = {
    "INTEGER": "bigint",
    "FLOAT": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "STRING": "string",
}

_TYPE_BITS = {name: 1 << index for index, name in enumerate(FIELD_TYPES)}
_CHUNK_SCHEMA = """
    file_path string, table_name string, header array<string>,
    records_before bigint, records array<array<string>>"""


@dataclass(frozen=True)
class ExportColumn:
    """A mapping from a source `header` to a target column `name` and Spark type."""

    header: str
    name: str
    type_name: str


def _iter_file_chunks(content: bytes, size: int) -> Iterator[dict[str, object]]:
    """Yield chunks of up to `size` records. A file with a header yields at least one chunk."""
    lines = io.TextIOWrapper(
        io.BytesIO(content), "utf-8-sig", errors="replace", newline=""
    )
    records = filter(None, csv.reader(lines))
    header = next(records, None)
    record_offset = 0
    while header:
        chunk = list(islice(records, size))
        yield {"header": header, "records_before": record_offset, "records": chunk}
        if len(chunk) < size:
            return
        record_offset += size


def _read_chunks(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, size: int
) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    buffer, buffered_records = [], 0
    for batch in batches:
        for export in batch.to_pylist():
            for chunk in _iter_file_chunks(export.pop("file_bytes"), size):
                buffer.append(export | chunk)
                buffered_records += 1 + len(chunk["records"])
                if buffered_records >= size:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_records = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def read_export_chunks(
    exports_df: DataFrame, chunk_records: int = CHUNK_RECORDS
) -> DataFrame:
    """Parse each export's `file_bytes` into chunks of records and repartition them evenly.

    Empty lines are ignored. Every chunk includes its file's header.
    """
    schema = StructType.fromDDL(_CHUNK_SCHEMA)
    map_fn = partial(_read_chunks, schema=to_arrow_schema(schema), size=chunk_records)
    chunks_df = exports_df.select("file_path", "table_name", "file_bytes").mapInArrow(
        map_fn, schema
    )
    return chunks_df.repartition("file_path", "records_before")


def _matches_header_length(record: Column) -> Column:
    return F.size(record) == F.size("header")


def get_rejected_records(chunks_df: DataFrame) -> DataFrame:
    """Return records whose field count differs from the header's, numbered from 1 per file."""
    records_df = chunks_df.select("*", posexplode("records").alias("place", "fields"))
    return records_df.where(~_matches_header_length(col("fields"))).select(
        "table_name",
        "file_path",
        (col("records_before") + col("place") + 1).alias("record_no"),
        F.size("header").alias("expected_fields"),
        "fields",
    )


def parse_typed_records(
    chunks_df: DataFrame, columns: Sequence[ExportColumn]
) -> DataFrame:
    """Parse records with a valid field count into `columns`. Empty or invalid values become null.

    Columns are resolved by header name once per chunk, so column order may vary between files.
    """
    field_indices = array(
        *(array_position("header", column.header) - 1 for column in columns)
    )
    records_df = (
        chunks_df.withColumns(
            {"places": field_indices.cast("array<int>"), "width": F.size("header")}
        )
        .select("places", "width", explode("records").alias("fields"))
        .where(F.size("fields") == col("width"))
    )
    values = (
        text.parse_field(get("fields", get("places", i)), column.type_name).alias(
            column.name
        )
        for i, column in enumerate(columns)
    )
    return records_df.select(*values)


def _compatible_type_mask(values: Column) -> Column:
    """Return a bitmask of the `FIELD_TYPES` compatible with all of the untrimmed values.

    Each check short-circuits on the first mismatch, so most values are tested against one pattern.
    """

    def all_match(pattern: str, type_name: str = "string") -> Column:
        return forall(
            values,
            lambda v: v.rlike(rf"\A{pattern}\z") & v.try_cast(type_name).isNotNull(),
        )

    def build_mask(*names: str) -> int:
        return sum(_TYPE_BITS[name] for name in {*names, "STRING"})

    return (
        when(F.size(values) == 0, build_mask(*FIELD_TYPES))
        .when(all_match(text.INTEGER_PATTERN, "long"), build_mask("INTEGER", "FLOAT"))
        .when(all_match(text.DECIMAL_PATTERN), build_mask("FLOAT"))
        .when(all_match("(?i:true|false)"), build_mask("BOOLEAN"))
        .when(all_match(text.DATE_PATTERN, "date"), build_mask("DATE"))
        .otherwise(build_mask())
    )


def infer_schemas(chunks_df: DataFrame) -> DataFrame:
    """Infer each table's schema, giving each column the first type compatible with all its values.

    Scans every accepted record without sampling. Columns with no values default to STRING.
    """

    def build_column_struct(name: Column, index: Column) -> Column:
        values = array_remove(
            transform("accepted", lambda fields: get(fields, index)), ""
        )
        return struct(
            name.alias("column_name"), index.alias("place"), values.alias("values")
        )

    column_stats_df = (
        with_column_evaluated_once(
            chunks_df, "accepted", F.filter("records", _matches_header_length)
        )
        .select("table_name", inline(transform("header", build_column_struct)))
        .groupBy("table_name", "column_name")
        .agg(
            (F.min("place") + 1).cast("long").alias("ordinal"),
            bit_and(_compatible_type_mask(col("values"))).alias("fitting"),
            bool_or(F.size("values") > 0).alias("has_values"),
        )
    )
    candidate_types = (
        when(col("has_values") & (col("fitting").bitwiseAND(bit) != 0), name)
        for name, bit in _TYPE_BITS.items()
    )
    return column_stats_df.select(
        "table_name",
        "column_name",
        "ordinal",
        text.normalize_column_name("column_name").alias("clean_name"),
        coalesce(*candidate_types, lit("STRING")).alias("field_type"),
        lit("NULLABLE").alias("field_mode"),
    )


def collect_header_names(chunks_df: DataFrame) -> list[str]:
    """Collect the distinct header names, ordered by their earliest position in any file."""
    names_df = chunks_df.select(posexplode("header").alias("place", "name"))
    positions_df = (
        names_df.groupBy("name")
        .agg(F.min("place").alias("place"))
        .select("place", "name")
    )
    return [
        name
        for _, name in sorted(
            collect_bounded(positions_df, MAX_COLUMNS, "column names")
        )
    ]


def collect_inferred_columns(chunks_df: DataFrame) -> dict[str, list[tuple[str, str]]]:
    """Collect the `infer_schemas` result as ordered (header, Spark type) pairs per table."""
    schema_rows = collect_bounded(
        infer_schemas(chunks_df), MAX_COLUMNS, "columns in all exports"
    )
    schemas: dict[str, list[tuple[str, str]]] = {}
    for row in sorted(schema_rows, key=lambda row: (row.ordinal, row.column_name)):
        schemas.setdefault(row.table_name, []).append(
            (row.column_name, FIELD_TYPES[row.field_type])
        )
    return schemas
