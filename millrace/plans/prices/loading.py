"""Load one-minute price history from landed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftleft, when

from millrace.functions.text import parse_double, parse_truncated_long
from millrace.operators import bars
from millrace.operators.joins import LookupTable
from millrace.operators.ordering import add_row_numbers
from millrace.plans.jobs import job
from millrace.plans.prices.history import sum_over_assets
from millrace.session import run_concurrently
from millrace.sources import landing
from millrace.sources.line_files import parse_numbered_records, read_line_blocks
from millrace.sources.tables import WAREHOUSE_TABLE_NAMES, InputSource
from millrace.sources.warehouse import Warehouse
from millrace.storage import materialize

RAW_TABLE = WAREHOUSE_TABLE_NAMES["price_bars"]
REJECTS_TABLE = "price_file_rejects"
SKIPPED_TABLE = "price_files_skipped"

TIME_HEADER = "Timestamp"
# Maps the raw table's price and volume columns to their source CSV headers.
VALUE_HEADERS = {
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "volume": "Volume",
}
# Bits of `row_id` reserved for the line number. Landed files are under 2 GB, so it always fits.
_LINE_BITS = 31


def _build_file_order_lookup(files_df: DataFrame) -> LookupTable:
    """Map each file to its asset and a sequence number ordered by landing time, then path."""
    metadata_df = files_df.select(
        "file_path",
        "landed_at",
        col("table_name").alias("asset"),
        lit(landing.PRICES).alias("feed"),
    )
    numbered_df = add_row_numbers(
        metadata_df, "feed", ["landed_at", "file_path"], "file_no", "files"
    )
    return LookupTable(numbered_df.select("file_path", "asset", "file_no"), "file_path")


@job
def price_csv_load(
    spark: SparkSession, data_dir: InputSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the raw bars table with the records from `prices/<delivery>/<asset>.csv`.

    Files missing any of the six required headers are recorded as skipped, and records with the
    wrong field count are quarantined with their raw line. Duplicates and anomalous values are
    reported but kept for downstream curation. `row_id` increases with landing time, path and line
    number, so corrections sort last.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    files_df = landing.select_csv_exports(
        landing.read_landed_files(spark, data_dir, "price_files"), landing.PRICES
    )
    blocks_df = _build_file_order_lookup(files_df).join(read_line_blocks(files_df))
    matches_header = col("fits_header")
    records_df = parse_numbered_records(
        blocks_df, [TIME_HEADER, *VALUE_HEADERS.values()]
    ).select(
        (shiftleft("file_no", _LINE_BITS) + col("line_no")).alias("row_id"),
        "asset",
        parse_truncated_long(col(TIME_HEADER)).alias("epoch_s"),
        *(
            parse_double(col(header)).alias(name)
            for name, header in VALUE_HEADERS.items()
        ),
        "file_path",
        "line_no",
        when(~matches_header, col("line")).alias("line"),
        when(matches_header, landing.LOADED)
        .when(~matches_header, landing.REJECTED)
        .otherwise(landing.SKIPPED)
        .alias("outcome"),
    )
    staged_df = materialize(records_df, ["outcome"])
    loaded_df, rejected_df, skipped_df = (
        staged_df.filter(col("outcome") == status) for status in landing.LOAD_STATUSES
    )
    checks_df = bars.compute_series_checks(loaded_df)
    raw_bars_df, *_ = run_concurrently(
        spark,
        lambda: warehouse.replace_and_count(
            RAW_TABLE, loaded_df.drop("line", "outcome")
        ),
        lambda: warehouse.replace_and_count(
            REJECTS_TABLE, rejected_df.select("file_path", "line_no", "line")
        ),
        lambda: warehouse.replace_and_count(
            SKIPPED_TABLE, skipped_df.select("file_path").distinct()
        ),
        lambda: warehouse.report(f"{RAW_TABLE}_checks", sum_over_assets(checks_df)),
    )
    return raw_bars_df
