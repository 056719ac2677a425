"""Load order-line exports and normalize their spreadsheet-style headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.jobs import job
from millrace.session import run_concurrently
from millrace.sources import exports, landing
from millrace.sources.schema import (
    describe_schema,
    normalize_columns_query,
    normalize_names,
)
from millrace.sources.tables import WAREHOUSE_TABLE_NAMES, InputSource, get_column_types
from millrace.sources.warehouse import Warehouse
from millrace.storage import materialize

RAW_TABLE = "order_lines_raw"
REJECTS_TABLE = "order_lines_rejects"
STANDARD_VIEW = WAREHOUSE_TABLE_NAMES["store_lines"]


def _resolve_raw_columns(
    headers: list[str], column_types: dict[str, str]
) -> list[exports.ExportColumn]:
    """Return source columns with their original headers, plus schema columns found in no file."""
    header_by_name = dict(zip(normalize_names(headers), headers, strict=True))
    header_by_name |= {
        name: name for name in column_types if name not in header_by_name
    }
    return [
        exports.ExportColumn(header, header, column_types.get(name, "string"))
        for name, header in header_by_name.items()
    ]


@job
def retail_export_load(
    spark: SparkSession, data_dir: InputSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the order-line exports into a raw table and return them with normalized column names.

    Records whose field count differs from the header's are quarantined. The job fails if two
    headers normalize to the same name.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    column_types = get_column_types("store_lines")
    files_df = landing.select_csv_exports(
        landing.read_landed_files(spark, data_dir), landing.RETAIL
    )
    chunks_df = materialize(
        exports.read_export_chunks(files_df.filter("table_name = 'order_lines'"))
    )
    columns = _resolve_raw_columns(
        exports.collect_header_names(chunks_df), column_types
    )
    raw_df, _ = run_concurrently(
        spark,
        lambda: warehouse.replace_table(
            RAW_TABLE, exports.parse_typed_records(chunks_df, columns)
        ),
        lambda: warehouse.replace_and_count(
            REJECTS_TABLE, exports.get_rejected_records(chunks_df)
        ),
    )
    warehouse.report(f"{RAW_TABLE}_schema", describe_schema(raw_df))
    view_query = normalize_columns_query(
        warehouse.identifier(RAW_TABLE), raw_df.columns
    )
    view_df = warehouse.replace_view(STANDARD_VIEW, view_query)
    warehouse.report(f"{STANDARD_VIEW}_preview", warehouse.preview(STANDARD_VIEW))
    return view_df.select(*column_types)
