"""Read-only audit reports on landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from millrace.plans.jobs import job
from millrace.sources import archives, exports, landing
from millrace.sources.tables import InputSource


@job
def landing_inventory(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """List each landed file with its size and whether its subscription delivery is complete."""
    return landing.build_file_inventory(landing.read_landed_files(spark, data_dir))


@job
def ontime_archive_audit(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Report each monthly archive's read status, report file name and line counts.

    Short and long lines are those with too few and too many fields, respectively.
    """
    archives_df = landing.select_monthly_archives(
        landing.read_landed_files(spark, data_dir)
    )
    blocks_df = archives.read_zipped_blocks(archives_df, delete_quotes=True)
    return (
        archives.split_records(blocks_df, {}, delete_quotes=True)
        .groupBy("file_path", "archive_year", "archive_month", "status", "member_name")
        .agg(
            count("line").alias("data_lines"),
            count_if(col("surplus_fields") < 0).alias("short_lines"),
            count_if(col("surplus_fields") > 0).alias("long_lines"),
        )
    )


@job
def export_schema_report(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """List the columns of each CSV export with their standardized names and inferred types."""
    files_df = landing.read_landed_files(spark, data_dir)
    csv_files_df = landing.select_csv_exports(
        files_df, landing.SUBSCRIPTION, landing.RETAIL
    )
    return exports.infer_schemas(exports.read_export_chunks(csv_files_df))
