"""Read and write CSV and JSON Lines files. Writers fail if the output directory already exists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from millrace.functions.json_text import LOSSLESS_TIMESTAMP_OPTIONS

# Standard CSV: a header, quotes escaped by doubling, and whitespace preserved. LF is the only
# record separator, so files stay splittable even if a field contains a carriage return.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **LOSSLESS_TIMESTAMP_OPTIONS,
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Export rows as CSV files with a header."""
    df.write.options(**CSV_OPTIONS).partitionBy(*partition_by).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header. Without a `schema`, an extra pass infers the types.

    Set `multi_line` if quoted fields contain line breaks; each file is then read by a single task.
    """
    reader = spark.read.options(**CSV_OPTIONS, multiLine=multi_line)
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def write_jsonl(df: DataFrame, path: str) -> None:
    """Write one JSON object per line, omitting null fields."""
    df.write.options(**LOSSLESS_TIMESTAMP_OPTIONS, ignoreNullFields=True).json(path)


def load_jsonl(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read JSON Lines with an explicit schema. Missing keys are null; malformed lines raise."""
    return (
        spark.read.options(**LOSSLESS_TIMESTAMP_OPTIONS, mode="FAILFAST")
        .schema(schema)
        .json(path)
    )


def cluster_for_write(
    df: DataFrame, partition_by: Sequence[str], cluster_by: Sequence[str]
) -> DataFrame:
    """Cluster rows for a partitioned write so that each file covers a narrow `cluster_by` range.

    Range partitioning splits large partitions across files and keeps small ones in a single file.
    """
    keys = [*partition_by, *cluster_by]
    tiebreaker = xxhash64(*df.columns)
    return df.repartitionByRange(*keys, tiebreaker).sortWithinPartitions(*keys)
