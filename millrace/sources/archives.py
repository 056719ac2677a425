"""Read CSV files with one record per line from ZIP archives.

Spark cannot read ZIP archives, so decompression runs in Python. Each member is streamed as blocks
of complete lines, which are then repartitioned, so a large archive is limited to a single task only
during decompression. Splitting, cleaning and casting run in the JVM.
"""

from __future__ import annotations

import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Iterator, Mapping
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    get,
    lit,
    split,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.functions.columns import with_column_evaluated_once
from millrace.functions.text import WHITESPACE, clean_csv_line, split_csv_line
from millrace.session import register_pickle_by_value

register_pickle_by_value(__name__)

OK, BAD_ZIP, NO_CSV = "ok", "bad_zip", "no_csv"
BLOCK_CHARS = 1 << 20

_BLOCK_FIELDS = (
    "status string, member_name string, header string, block_no int, text string"
)
# Patterns for lines that are empty after `clean_csv_line`, keyed by `delete_quotes`.
_BLANK_LINE_PATTERNS = {False: r",?", True: r'"*,?'}
# Standard library exceptions for truncated, corrupt, encrypted or unsupported archives.
_ARCHIVE_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _iter_member_blocks(
    content: bytes, suffix: str, blank: str, size: int
) -> Iterator[dict[str, Any]]:
    """Yield at least one row with the archive's status and, if readable, its header and text."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        member = next(
            (m for m in archive.infolist() if m.filename.endswith(suffix)), None
        )
        if member is not None:
            # The checksum is only verified at EOF, so read it all first to avoid yielding bad data.
            with archive.open(member) as stream:
                while stream.read(size):
                    pass
    except _ARCHIVE_READ_ERRORS:
        yield {"status": BAD_ZIP}
        return
    if member is None:
        yield {"status": NO_CSV}
        return

    with io.TextIOWrapper(
        archive.open(member), "utf-8", errors="ignore", newline="\n"
    ) as lines:
        header = next(
            (x for x in lines if not re.fullmatch(blank, x.strip(WHITESPACE))), ""
        )
        metadata = {"status": OK, "member_name": member.filename, "header": header}
        block_no = 0
        while (text := lines.read(size) + lines.readline()) or block_no == 0:
            yield {**metadata, "block_no": block_no, "text": text}
            block_no += 1


def _unzip_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, blank: str, size: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_chars = [], 0
    for batch in batches:
        for archive in batch.to_pylist():
            content = archive.pop("file_bytes")
            suffix = archive.pop("member_suffix")
            for block in _iter_member_blocks(content, suffix, blank, size):
                buffer.append(archive | block)
                buffered_chars += len(archive["file_path"]) + len(block.get("text", ""))
                if buffered_chars >= size:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def read_zipped_blocks(
    archives_df: DataFrame, *, delete_quotes: bool, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Unzip the first member that ends in `member_suffix` from each archive's `file_bytes`.

    Each archive produces at least one row with its passthrough columns and a `status`. Unreadable
    archives do not fail the job. Invalid UTF-8 bytes are dropped.
    """
    passthrough_schema = archives_df.drop("file_bytes", "member_suffix").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(_BLOCK_FIELDS)])
    map_fn = partial(
        _unzip_batches,
        schema=to_arrow_schema(schema),
        blank=_BLANK_LINE_PATTERNS[delete_quotes],
        size=block_chars,
    )
    return archives_df.mapInArrow(map_fn, schema).repartition("file_path", "block_no")


def split_records(
    blocks_df: DataFrame, columns: Mapping[str, str], *, delete_quotes: bool
) -> DataFrame:
    """Return one row per non-empty data line, plus a sentinel row with a null `line` per block.

    `columns` maps output names to header names; positions are resolved from each file's header.
    Values are strings, or null if the line has too few fields. `surplus_fields` is the line's field
    count minus the header's, so it is negative for short lines.
    """

    def split_fields(line: Column) -> Column:
        return split(line, ",") if delete_quotes else split_csv_line(line)

    passthrough_columns = blocks_df.drop("header", "block_no", "text").columns
    header_names = split_fields(clean_csv_line("header", delete_quotes=delete_quotes))
    field_indices = {
        f"_at_{name}": (array_position("names", header) - 1).cast("int")
        for name, header in columns.items()
    }
    indexed_df = with_column_evaluated_once(
        blocks_df, "names", header_names
    ).withColumns({"width": array_size("names"), **field_indices})
    raw_lines = array_append(split(coalesce("text", lit("")), "\n"), None)
    lines_df = with_column_evaluated_once(
        indexed_df.select(
            *passthrough_columns,
            "width",
            *field_indices,
            explode(raw_lines).alias("line"),
        ),
        "line",
        clean_csv_line("line", delete_quotes=delete_quotes),
    ).where(~col("line").eqNullSafe(""))
    values = (get("fields", col(f"_at_{name}")).alias(name) for name in columns)
    return with_column_evaluated_once(
        lines_df, "fields", split_fields(col("line"))
    ).select(
        *passthrough_columns,
        "line",
        (array_size("fields") - col("width")).alias("surplus_fields"),
        *values,
    )
