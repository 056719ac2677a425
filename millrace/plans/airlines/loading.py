"""Jobs that load the monthly ZIP archives of on-time reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, regexp_extract, when

from millrace import storage
from millrace.frames import collect_bounded
from millrace.functions.text import parse_field
from millrace.operators.flights import build_clean_flights_query
from millrace.plans.jobs import job
from millrace.session import run_concurrently
from millrace.sources import archives, landing
from millrace.sources.files import read_csv, write_csv
from millrace.sources.landing import LOADED, REJECTED, SKIPPED, YearMonth
from millrace.sources.tables import WAREHOUSE_TABLE_NAMES, InputSource
from millrace.sources.warehouse import Warehouse

# Maps each raw table column to its source CSV header and data type.
REPORT_COLUMNS = {
    "flight_year": ("Year", "bigint"),
    "flight_month": ("Month", "bigint"),
    "day_of_month": ("DayofMonth", "bigint"),
    "day_of_week": ("DayOfWeek", "bigint"),
    "carrier": ("IATA_CODE_Reporting_Airline", "string"),
    "origin": ("Origin", "string"),
    "origin_city": ("OriginCityName", "string"),
    "dest": ("Dest", "string"),
    "dep_delay": ("DepDelay", "double"),
    "arr_delay": ("ArrDelay", "double"),
    "cancelled": ("Cancelled", "double"),
    "diverted": ("Diverted", "double"),
    "distance": ("Distance", "double"),
}

RAW_TABLE = WAREHOUSE_TABLE_NAMES["ontime_flights"]
REJECTS_TABLE = "ontime_rejects"
SKIPPED_TABLE = "ontime_skipped_archives"
LANDED_FILES_TABLE = "ontime_landed_files"
CLEANED_VIEW = "ontime_cleaned"

# All four tables are partitioned by the month in the archive's name, as YYYY-MM.
MONTH_COLUMN = "report_month"
MAX_MONTHS = 10_000


def _format_report_month() -> Column:
    return format_string("%04d-%02d", "archive_year", "archive_month").alias(
        MONTH_COLUMN
    )


def list_archive_months(archives_df: DataFrame) -> dict[str, YearMonth]:
    """Return the distinct archive months keyed by YYYY-MM, oldest first."""
    months_df = archives_df.select(
        _format_report_month(), "archive_year", "archive_month"
    ).distinct()
    rows = collect_bounded(
        months_df.orderBy("archive_year", "archive_month"), MAX_MONTHS, "months"
    )
    return {report_month: (year, month) for report_month, year, month in rows}


def _classify_lines(archives_df: DataFrame, *, delete_quotes: bool) -> DataFrame:
    """Return one row per line or skipped archive, with its load status in `outcome`.

    Diagnostic columns are populated only for rejected and skipped rows.
    """
    headers = {name: header for name, (header, _) in REPORT_COLUMNS.items()}
    blocks_df = archives.read_zipped_blocks(
        archives_df.select("*", _format_report_month()), delete_quotes=delete_quotes
    )
    surplus_fields = col("surplus_fields")
    load_status = (
        when(surplus_fields <= 0, LOADED)
        .when(surplus_fields > 0, REJECTED)
        .when(col("status") != archives.OK, SKIPPED)
    )
    diagnostic_columns = ("file_path", "status", "line", "surplus_fields")
    return (
        archives.split_records(blocks_df, headers, delete_quotes=delete_quotes)
        .filter(load_status.isNotNull())
        .select(
            *REPORT_COLUMNS,
            *(
                when(load_status != LOADED, col(name)).alias(name)
                for name in diagnostic_columns
            ),
            load_status.alias("outcome"),
            MONTH_COLUMN,
        )
    )


def _overwrite_month_partitions(
    warehouse: Warehouse,
    staged_df: DataFrame,
    months: Sequence[str],
    extra_tables: Mapping[str, DataFrame],
    *,
    keep_others: bool,
) -> None:
    """Overwrite month partitions from staged `_classify_lines` output and report row counts."""
    loaded_df, rejected_df, skipped_df = (
        staged_df.filter(col("outcome") == status) for status in landing.LOAD_STATUSES
    )
    typed_columns = (
        parse_field(col(name), dtype).alias(name)
        for name, (_, dtype) in REPORT_COLUMNS.items()
    )
    tables = {
        RAW_TABLE: loaded_df.select(*typed_columns, MONTH_COLUMN),
        REJECTS_TABLE: rejected_df.select(
            "file_path", "line", "surplus_fields", MONTH_COLUMN
        ),
        SKIPPED_TABLE: skipped_df.select("file_path", "status", MONTH_COLUMN),
        **extra_tables,
    }

    def overwrite_and_report(table_name: str) -> None:
        table_df = warehouse.replace_partitions(
            table_name,
            tables[table_name],
            MONTH_COLUMN,
            months,
            keep_others=keep_others,
        )
        counts_by_month = dict(sorted(table_df.groupBy(MONTH_COLUMN).count().collect()))
        warehouse.report(table_name, {"row_count": sum(counts_by_month.values())})
        if table_name == RAW_TABLE:
            warehouse.report(f"{RAW_TABLE}_per_month", counts_by_month)

    run_concurrently(
        warehouse.spark,
        *(partial(overwrite_and_report, table_name) for table_name in tables),
    )


@job
def ontime_monthly_etl(
    spark: SparkSession,
    data_dir: InputSource,
    warehouse: Warehouse | None = None,
    *,
    first_month: YearMonth | None = None,
    last_month: YearMonth | None = None,
) -> DataFrame:
    """Stage the archives as CSV by month, load the raw table and return the cleaned flight view.

    `first_month` and `last_month` are inclusive `(year, month)` pairs. Each run overwrites only the
    month partitions it loads, so loads are incremental and idempotent.

    All double quotes are stripped, so a line with a comma in a city name has too many fields and is
    quarantined. Use `ontime_quoted_csv_load` to keep such lines.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    archives_df = landing.select_monthly_archives(
        landing.read_landed_files(spark, data_dir), first_month, last_month
    )
    lines_df = _classify_lines(archives_df, delete_quotes=True)
    staging_dir = warehouse.new_version("landing", "ontime")
    months, _ = run_concurrently(
        spark,
        lambda: list_archive_months(archives_df),
        lambda: write_csv(lines_df, staging_dir, ["outcome", MONTH_COLUMN]),
    )
    storage.make_dirs(spark, loaded_dir := f"{staging_dir}/outcome={LOADED}")
    files_df = landing.list_files(spark, loaded_dir)
    manifest_df = files_df.withColumn(
        MONTH_COLUMN, regexp_extract("file_path", f"^{MONTH_COLUMN}=([^/]*)", 1)
    )
    staged_df = read_csv(spark, staging_dir, lines_df.schema)
    _overwrite_month_partitions(
        warehouse,
        staged_df,
        list(months),
        {LANDED_FILES_TABLE: manifest_df},
        keep_others=True,
    )
    return warehouse.replace_view(
        CLEANED_VIEW, build_clean_flights_query(warehouse.identifier(RAW_TABLE))
    )


@job
def ontime_quoted_csv_load(
    spark: SparkSession, data_dir: InputSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fully refresh the raw on-time table directly from the archives, respecting CSV quoting."""
    warehouse = warehouse or Warehouse.trial(spark)
    archives_df = landing.select_monthly_archives(
        landing.read_landed_files(spark, data_dir)
    )
    months, staged_df = run_concurrently(
        spark,
        lambda: list_archive_months(archives_df),
        lambda: storage.materialize(
            _classify_lines(archives_df, delete_quotes=False), ["outcome"]
        ),
    )
    _overwrite_month_partitions(
        warehouse, staged_df, list(months), {}, keep_others=False
    )
    return warehouse.table(RAW_TABLE).drop(MONTH_COLUMN)
