"""Schemas and a reader for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.tables import repartition_for_parsing

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
# Target compressed bytes per task for tables that hold long texts.
TEXT_BYTES_PER_TASK = {"documents": 1 << 20, "pages": 1 << 20}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` with its declared schema, ignoring any extra columns."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return repartition_for_parsing(df, path, TEXT_BYTES_PER_TASK.get(name))
