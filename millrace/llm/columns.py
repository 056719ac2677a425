"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    greatest,
    inline,
    length,
    lit,
    log2,
    lower,
    octet_length,
    sequence,
    size,
    transform,
    translate,
    when,
    xxhash64,
)

from millrace.functions.columns import ColumnLike, as_column, quoted


def null_to_empty(text: ColumnLike) -> Column:
    """Replace nulls with the empty string."""
    return coalesce(as_column(text), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, using the much faster `lower` when the text is all ASCII."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the cumulative sum or maximum of an array of non-negative numbers.

    Uses a Hillis-Steele scan, doubling the stride each round. This is O(n log n), whereas
    appending to an array in `aggregate` would be O(n^2).
    """

    def scan_step(totals: Column, round_index: Column) -> Column:
        stride = F.pow(2, round_index).cast("int")
        return transform(
            totals,
            lambda total, i: combine(total, coalesce(get(totals, i - stride), lit(0))),
        )

    def scan(items: Column) -> Column:
        rounds = sequence(lit(0), log2(greatest(size(items), lit(1))).cast("int"))
        return aggregate(rounds, items, scan_step)

    return bind_once(values, scan)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    The struct passes through a generator, which prevents the optimizer from inlining its expression
    into every downstream filter and projection.
    """
    fields = inline(array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(quoted(name) for name in df.columns if name.lower() not in field_names),
        fields,
    )


def row_key(id_col: str, text_col: str) -> Column:
    """Return the id, or a hash of the text if it is null, so every row has a key for filtering."""
    return coalesce(col(id_col), xxhash64(null_to_empty(text_col)))
