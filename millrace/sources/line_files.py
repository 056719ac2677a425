"""Read CSV files with one record per line, preserving line numbers.

A single task splits each file into blocks of complete lines and tracks line offsets. The blocks are
then repartitioned, so the fields of a large file are parsed in parallel in the JVM.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_size,
    col,
    forall,
    get,
    lower,
    posexplode_outer,
    split,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.functions.columns import with_column_evaluated_once
from millrace.functions.text import split_csv_line
from millrace.session import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_CHARS = 1 << 20

_BLOCK_SCHEMA = "file_path string, header string, lines_before bigint, text string"


def _iter_file_blocks(content: bytes, size: int) -> Iterator[dict[str, object]]:
    """Yield at least one block per file, using the first non-empty line as the header."""
    lines = io.TextIOWrapper(
        io.BytesIO(content), "utf-8-sig", errors="replace", newline="\n"
    )
    stripped_lines = (line.removesuffix("\n").removesuffix("\r") for line in lines)
    line_offset, header = next(
        ((line_no, line) for line_no, line in enumerate(stripped_lines, 1) if line),
        (0, ""),
    )
    text = lines.read(size) + lines.readline()
    while True:
        yield {"header": header, "lines_before": line_offset, "text": text}
        line_offset += text.count("\n")
        if not (text := lines.read(size) + lines.readline()):
            return


def _read_blocks(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, size: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_chars = [], 0
    for batch in batches:
        for path, content in zip(
            batch["file_path"].to_pylist(), batch["file_bytes"], strict=True
        ):
            for block in _iter_file_blocks(content.as_py(), size):
                buffer.append({"file_path": path, **block})
                buffered_chars += len(path) + len(block["text"])
                if buffered_chars >= size:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def read_line_blocks(files_df: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Split each file's `file_bytes` into blocks of lines, starting after the header."""
    schema = StructType.fromDDL(_BLOCK_SCHEMA)
    map_fn = partial(_read_blocks, schema=to_arrow_schema(schema), size=block_chars)
    blocks_df = files_df.select("file_path", "file_bytes").mapInArrow(map_fn, schema)
    return blocks_df.repartition("file_path", "lines_before")


def parse_numbered_records(
    blocks_df: DataFrame, required_fields: Sequence[str]
) -> DataFrame:
    """Parse each non-empty line into `line_no`, `line`, `fits_header` and the `required_fields`.

    A file's header must contain each required field exactly once, ignoring order and case. Files
    with an invalid header produce one row per block with a null `line_no`.
    """

    def appears_once(name: str) -> Column:
        return F.size("names") - F.size(array_remove("names", name.lower())) == 1

    field_indices = array(
        *(array_position("names", name.lower()) - 1 for name in required_fields)
    )
    indexed_df = with_column_evaluated_once(
        blocks_df, "names", split_csv_line(lower("header"))
    ).withColumns(
        {
            "is_usable": forall(
                array(*map(appears_once, required_fields)), lambda x: x
            ),
            "places": field_indices.cast("array<int>"),
        }
    )
    raw_lines = when(col("is_usable"), split("text", r"\r?\n|\r\z"))
    lines_df = indexed_df.select(
        "*", posexplode_outer(raw_lines).alias("place", "line")
    )
    records_df = with_column_evaluated_once(
        lines_df.where(~col("line").eqNullSafe("")), "fields", split_csv_line("line")
    )
    return records_df.select(
        *blocks_df.drop("header", "lines_before", "text").columns,
        (col("lines_before") + col("place") + 1).alias("line_no"),
        "line",
        (array_size("fields") == F.size("names")).alias("fits_header"),
        *(
            get("fields", col("places")[i]).alias(name)
            for i, name in enumerate(required_fields)
        ),
    )
