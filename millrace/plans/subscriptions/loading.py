"""Load subscription CSV exports. Each delivery is accepted or rejected as a whole."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from millrace.frames import union_by_name
from millrace.functions.numeric import indicator, null_to_zero
from millrace.operators import quality
from millrace.operators.joins import LookupTable
from millrace.plans.jobs import job
from millrace.plans.subscriptions import rules
from millrace.session import run_concurrently
from millrace.sources import exports, landing
from millrace.sources.schema import sanitize_column_names, sanitize_identifier
from millrace.sources.tables import InputSource, get_column_types
from millrace.sources.warehouse import Warehouse
from millrace.storage import materialize

# Maps each audited export to the input table that defines its schema.
AUDITED_EXPORTS = {
    "users": "subscribers",
    "movies": "movies",
    "watch_history": "watch_history",
}

# Name of the report that maps every export loaded so far to its warehouse table.
_EXPORTS_SOURCE = "subscription_exports"


def get_export_table_name(table_name: str) -> str:
    """Return the warehouse table name for an export."""
    return f"export_{sanitize_identifier(table_name)}"


def _read_files_with_load_status(
    spark: SparkSession, data_dir: InputSource, warehouse: Warehouse
) -> DataFrame:
    """Return the export files, with `is_loaded` set for those in a complete delivery."""
    files = landing.select_csv_exports(
        landing.read_landed_files(spark, data_dir), landing.SUBSCRIPTION
    )
    incomplete_deliveries = landing.find_incomplete_deliveries(files)
    rejected_deliveries = warehouse.replace_and_count(
        "refused_deliveries", incomplete_deliveries
    )
    joined_df = LookupTable(rejected_deliveries, "delivery", is_stored=True).join(
        files, "left"
    )
    return joined_df.select(*files.columns, isnull("csv_files").alias("is_loaded"))


def _stage_chunks(files: DataFrame) -> DataFrame:
    """Parse accepted files once, partitioned by table name so each load scans only its records."""
    return materialize(
        exports.read_export_chunks(files.filter("is_loaded")), ["table_name"]
    )


def _load_export(
    warehouse: Warehouse,
    chunks: DataFrame,
    table_name: str,
    columns: list[exports.ExportColumn],
) -> DataFrame:
    records = exports.parse_typed_records(
        chunks.filter(col("table_name") == table_name), columns
    )
    return warehouse.replace_table(get_export_table_name(table_name), records)


def _get_declared_columns(table_name: str) -> list[exports.ExportColumn]:
    column_types = get_column_types(AUDITED_EXPORTS[table_name])
    return [
        exports.ExportColumn(name, name, dtype) for name, dtype in column_types.items()
    ]


def _infer_columns(chunks: DataFrame) -> dict[str, list[exports.ExportColumn]]:
    def to_export_columns(columns: list[tuple[str, str]]) -> list[exports.ExportColumn]:
        headers, dtypes = zip(*columns, strict=True)
        return list(
            map(exports.ExportColumn, headers, sanitize_column_names(headers), dtypes)
        )

    return {
        name: to_export_columns(columns)
        for name, columns in exports.collect_inferred_columns(chunks).items()
    }


def _get_published_columns(
    warehouse: Warehouse,
) -> dict[str, list[exports.ExportColumn]]:
    """Return the columns of each previously published export table."""
    has_previous_load = (
        warehouse.current_version("reports", _EXPORTS_SOURCE) is not None
    )
    loaded_exports = warehouse.last_report(_EXPORTS_SOURCE) if has_previous_load else {}
    tables = {
        name: get_export_table_name(name)
        for name in (*loaded_exports, *AUDITED_EXPORTS)
    }
    return {
        name: [
            exports.ExportColumn(c, c, dtype)
            for c, dtype in warehouse.table(table).dtypes
        ]
        for name, table in tables.items()
        if warehouse.has_table(table)
    }


@job
def subscription_export_load(
    spark: SparkSession,
    data_dir: InputSource,
    warehouse: Warehouse | None = None,
    *,
    declared: Sequence[str] = (),
) -> DataFrame:
    """Overwrite one table per export using inferred schemas, and return file and row counts.

    Deliveries without exactly six CSV files go to `refused_deliveries`, and records with the wrong
    field count go to `subscription_rejects`. Existing tables with no data in this load are
    truncated. Row counts are taken from the written tables.

    Exports listed in `declared` (users, movies, watch_history) use their input tables' schemas.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    files = _read_files_with_load_status(spark, data_dir, warehouse)
    file_manifest, chunks = run_concurrently(
        spark,
        lambda: warehouse.replace_table("subscription_files", files.drop("file_bytes")),
        lambda: _stage_chunks(files),
    )
    schemas = _get_published_columns(warehouse) | _infer_columns(chunks)
    schemas |= {name: _get_declared_columns(name) for name in declared}
    warehouse.report(
        _EXPORTS_SOURCE, {name: get_export_table_name(name) for name in schemas}
    )
    rejected_records, *tables = run_concurrently(
        spark,
        lambda: warehouse.replace_table(
            "subscription_rejects", exports.get_rejected_records(chunks)
        ),
        *(
            partial(_load_export, warehouse, chunks, *schema)
            for schema in schemas.items()
        ),
    )

    file_counts = file_manifest.select(
        "table_name",
        indicator(col("is_loaded")).alias("files_loaded"),
        indicator(~col("is_loaded")).alias("files_refused"),
        lit(0).alias("row_count"),
    )
    load_counts = union_by_name(
        [
            file_counts,
            rejected_records.select("table_name", lit(1).alias("rejected_rows")),
            *(
                table.select(lit(name).alias("table_name"), lit(1).alias("row_count"))
                for name, table in zip(schemas, tables, strict=True)
            ),
        ]
    )
    count_cols = load_counts.drop("table_name").columns
    return load_counts.groupBy("table_name").agg(
        *(null_to_zero(F.sum(c)).alias(c) for c in count_cols)
    )


@job
def export_quality_audit(
    spark: SparkSession, data_dir: InputSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the user, movie and viewing exports, clean the viewings and run seven quality checks.

    The checks count missing profile values, duplicate viewings and anomalous values.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    files = _read_files_with_load_status(spark, data_dir, warehouse)
    chunks = _stage_chunks(files.filter(col("table_name").isin(*AUDITED_EXPORTS)))

    def load_table(table_name: str) -> DataFrame:
        return _load_export(
            warehouse, chunks, table_name, _get_declared_columns(table_name)
        )

    users, movies, history = run_concurrently(
        spark, *(partial(load_table, name) for name in AUDITED_EXPORTS)
    )
    deduped_df = warehouse.replace_table(
        "audited_history_dedup", rules.deduplicate_viewings(history)
    )
    capped_df = quality.winsorize(
        deduped_df,
        rules.MINUTES_COLUMN,
        rules.CAPPED_MINUTES_COLUMN,
        *rules.CAP_QUANTILES,
    )
    warehouse.replace_table("audited_history_robust", capped_df)

    null_checks = {
        f"missing_{name}": isnull(name) for name in rules.TRACKED_PROFILE_COLUMNS
    }
    checks = [
        (users, null_checks | rules.profile_anomaly_rules()),
        (movies, rules.movie_anomaly_rules()),
        (deduped_df, rules.viewing_anomaly_rules()),
    ]
    duplicate_summary = quality.compute_removal_rate(
        history, deduped_df, "duplicate_watch", "check_name"
    )
    return quality.summarize_flags(checks, "check_name").unionByName(duplicate_summary)
