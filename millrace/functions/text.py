"""String parsing expressions. Malformed input yields null instead of raising an error."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from millrace.functions.columns import ColumnLike, as_column
from millrace.functions.numeric import finite

# The code points with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Accepted formats for integers, decimals and dates. Spark's casts are more lenient ("1d", "0x1p3",
# "2024-1") and fail by throwing exceptions, which is slow, so input is validated before casting.
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The content of a quoted CSV field. Possessive quantifiers avoid a stack overflow on long fields.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'


def strip(text: ColumnLike) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's `trim` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def blank_to_null(text: ColumnLike) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return when(text != "", text)


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A\s*+{pattern}\s*+\z")


def parse_long(text: Column) -> Column:
    """Parse a 64-bit integer."""
    return when(_matches_pattern(text, INTEGER_PATTERN), text.try_cast("long"))


def parse_double(text: Column) -> Column:
    """Parse a finite double, allowing scientific notation."""
    return when(
        _matches_pattern(text, DECIMAL_PATTERN), finite(text.try_cast("double"))
    )


def parse_truncated_long(text: Column) -> Column:
    """Parse a decimal number and truncate it to a long, returning null on overflow."""
    integer_part = substring_index(text, ".", 1).try_cast("long")
    number = parse_double(text)
    truncated = when(F.abs(number) < 2.0**63, number.try_cast("long"))
    return when(
        _matches_pattern(text, rf"{INTEGER_PATTERN}(?:\.[0-9]*+)?"), integer_part
    ).otherwise(truncated)


def parse_boolean(text: Column) -> Column:
    """Parse "true" or "false", ignoring case."""
    normalized = lower(trim(text))
    return when(normalized == "true", True).when(normalized == "false", False)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in YYYY-MM-DD format."""
    return when(_matches_pattern(text, DATE_PATTERN), text.try_cast("date"))


_PARSERS: dict[str, Callable[[Column], Column]] = {
    "string": blank_to_null,
    "bigint": parse_long,
    "double": parse_double,
    "boolean": parse_boolean,
    "date": parse_date,
}


def parse_field(text: Column, type_name: str) -> Column:
    """Parse a CSV field as the given Spark type. Empty fields become null for every type."""
    return _PARSERS[type_name](text)


def normalize_column_name(name: ColumnLike) -> Column:
    """Lowercase a header name and replace spaces and hyphens with underscores."""
    return translate(lower(name), " -", "__")


def clean_csv_line(line: ColumnLike, *, delete_quotes: bool = False) -> Column:
    """Strip surrounding whitespace and one trailing comma from a line.

    `delete_quotes` also removes all double quotes, so quoted commas become delimiters.
    """
    trimmed = regexp_replace(strip(line), r",\z", "")
    return replace(trimmed, lit('"')) if delete_quotes else trimmed


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'
    content, suffix = (regexp_extract(field, pattern, group) for group in (1, 2))
    unescaped = concat(replace(content, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unescaped).otherwise(field)


def split_csv_line(line: ColumnLike) -> Column:
    """Split a CSV line into fields, preserving quoted commas and unescaping doubled quotes."""
    field_pattern = rf',((?:"{_QUOTED_CONTENT_PATTERN}"?)?[^,]*+)'
    prefixed_line = concat(lit(","), line)
    fields = transform(
        regexp_extract_all(prefixed_line, lit(field_pattern), 1), _unquote
    )
    # Most lines have no embedded commas or quotes; just removing quotes is several times faster.
    is_simple = prefixed_line.rlike(r'\A(?:,(?:"[^",]*+"|[^",]*+))*+\z')
    return when(is_simple, split(replace(line, lit('"')), ",")).otherwise(fields)
