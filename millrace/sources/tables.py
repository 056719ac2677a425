"""Input table schemas, with batch and streaming readers.

A data directory contains one Parquet file or directory per table, named `<table>.parquet`. NaN and
infinite doubles are read as null, so a single bad value cannot corrupt an aggregate or a model.

Pass `LoadedTables` in place of a data directory to read the tables published by the loaders.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from millrace import storage
from millrace.functions.columns import quoted
from millrace.sources.warehouse import Warehouse

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 10_000
ALL_FILES = 2**31 - 1

# Target compressed bytes per task for each raw (unparsed) table.
RAW_BYTES_PER_TASK = {
    "state_polls": 1 << 17,
    "state_messages": 1 << 17,
    "landing_files": 1 << 20,
    "price_files": 1 << 20,
}
# Spark's default input split size for large files.
SPLIT_BYTES = 128 << 20

SCHEMAS = {
    "watch_history": """
        user_id bigint, movie_id bigint, watch_date date, device_type string,
        progress_percentage double, watch_duration_minutes double, user_rating double""",
    "subscribers": """
        user_id bigint, age double, gender string, country string, subscription_plan string,
        monthly_spend double, household_size bigint, primary_device string, is_active boolean""",
    "movies": "movie_id bigint, title string, duration_minutes double",
    "store_lines": """
        order_id string, order_date date, customer_id string, customer_name string,
        segment string, region string, state string, category string, sub_category string,
        product_id string, product_name string, ship_mode string,
        sales double, profit double, discount double""",
    "flight_ops": """
        flight_date date, carrier string, origin string, dest string, distance_miles bigint,
        seats bigint, passengers bigint, dep_delay_min bigint, arr_delay_min bigint,
        cancelled bigint, diverted bigint,
        revenue_usd double, cost_usd double, fuel_burn_gal double, nps double""",
    "ontime_flights": """
        flight_year bigint, flight_month bigint, day_of_month bigint, day_of_week bigint,
        carrier string, origin string, dest string, dep_delay double, arr_delay double,
        distance double, cancelled double, diverted double""",
    "landing_files": "file_path string, landed_at timestamp, file_bytes binary",
    "price_files": "file_path string, landed_at timestamp, file_bytes binary",
    "state_polls": "poll_id bigint, query_time timestamp, payload string",
    "state_messages": "message_id bigint, publish_time timestamp, body string",
    "aircraft_states": """
        icao24 string, callsign string, origin string, time_position bigint, contact bigint,
        longitude double, latitude double, altitude double, on_ground boolean, velocity double,
        heading double, vertical_rate double, sensors string, baro_altitude double,
        squawk bigint, spi boolean, position_source bigint,
        time_bq timestamp, contact_bq timestamp, query_time_bq timestamp""",
    "price_bars": """
        row_id bigint, asset string, epoch_s bigint, open_price double, high_price double,
        low_price double, close_price double, volume double""",
    "price_ticks": """
        tick_id bigint, ingestion_time timestamp, asset string,
        price_usd double, change_percent_24h double, volume_usd_24h double""",
}

# Maps each input table published by a loader to its warehouse table name.
WAREHOUSE_TABLE_NAMES = {
    "store_lines": "order_lines",
    "ontime_flights": "ontime_raw",
    "subscribers": "export_users",
    "movies": "export_movies",
    "watch_history": "export_watch_history",
    "aircraft_states": "polled_states",
    "price_bars": "price_bars_raw",
    "price_ticks": "streamed_ticks",
}


@dataclass(frozen=True)
class LoadedTables:
    """Input source that reads `names` from a warehouse and all other tables from `data_dir`."""

    warehouse: Warehouse
    names: Sequence[str] = tuple(WAREHOUSE_TABLE_NAMES)
    data_dir: str | None = None

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.names) - set(WAREHOUSE_TABLE_NAMES)):
            raise ValueError(
                f"no loader publishes {unknown}; choose from {list(WAREHOUSE_TABLE_NAMES)}"
            )


InputSource = str | LoadedTables


def get_column_types(name: str) -> dict[str, str]:
    """Map an input table's column names to their Spark type names, in schema order."""
    return {
        f.name: f.dataType.simpleString() for f in StructType.fromDDL(SCHEMAS[name])
    }


def resolve_data_dir(data_dir: InputSource, name: str) -> str:
    """Return the data directory for a table that is not read from a warehouse."""
    directory = data_dir.data_dir if isinstance(data_dir, LoadedTables) else data_dir
    if directory is None:
        raise LookupError(
            f"{name} is not among the loaded tables, and no data folder was given"
        )
    return str(directory)


def _get_table_path(data_dir: InputSource, name: str) -> str:
    return f"{resolve_data_dir(data_dir, name)}/{name}.parquet"


def _is_warehouse_table(data_dir: InputSource, name: str) -> bool:
    return isinstance(data_dir, LoadedTables) and name in data_dir.names


def _resolve_warehouse_table(
    data_dir: LoadedTables, name: str
) -> tuple[str, list[str]]:
    """Return a warehouse table's SQL identifier and expressions casting it to the declared schema.

    Missing columns and values that cannot be cast become null.
    """
    warehouse = data_dir.warehouse
    stored_types = dict(warehouse.table(WAREHOUSE_TABLE_NAMES[name]).dtypes)

    def build_cast_expr(column: str, dtype: str) -> str:
        if stored_types.get(column) == dtype:
            return column
        return f"try_cast({column if column in stored_types else 'NULL'} AS {dtype}) AS {column}"

    return warehouse.identifier(WAREHOUSE_TABLE_NAMES[name]), [
        build_cast_expr(*field) for field in get_column_types(name).items()
    ]


def _build_finite_column_exprs(name: str) -> list[str]:
    """Build a SQL expression for each column, replacing NaN and infinite doubles with null."""
    template = "CASE WHEN abs({0}) < double('Infinity') THEN {0} END AS {0}"
    return [
        template.format(c) if dtype == "double" else c
        for c, dtype in get_column_types(name).items()
    ]


def repartition_for_parsing(
    df: DataFrame, path: str, bytes_per_task: int | None
) -> DataFrame:
    """Repartition the raw table at `path` if it has too few input splits to use the available cores.

    Parsing these rows costs far more than shuffling them. Returns `df` unchanged if the table is
    already large enough to saturate the cluster, or if `bytes_per_task` is None.
    """
    if bytes_per_task is None:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_files, total_bytes = storage.get_file_count_and_size(df.sparkSession, path)
    num_tasks = min(num_cores, total_bytes // bytes_per_task)
    num_splits = max(num_files, total_bytes // SPLIT_BYTES)
    return df.repartition(num_tasks) if num_tasks > 2 * num_splits else df


def read_table(
    spark: SparkSession, data_dir: InputSource, name: str, where: Column | None = None
) -> DataFrame:
    """Read an input table with its declared schema.

    Pass filters on double columns as `where` to get predicate pushdown. They are applied both
    before and after non-finite values are nulled, so Parquet statistics can skip row groups.
    """
    if _is_warehouse_table(data_dir, name):
        table, columns = _resolve_warehouse_table(data_dir, name)
        source_df = spark.table(table).selectExpr(*columns)
    else:
        scan_df = spark.read.schema(SCHEMAS[name]).parquet(
            _get_table_path(data_dir, name)
        )
        source_df = repartition_for_parsing(
            scan_df, _get_table_path(data_dir, name), RAW_BYTES_PER_TASK.get(name)
        )
    if where is None:
        return source_df.selectExpr(*_build_finite_column_exprs(name))
    return (
        source_df.filter(where)
        .selectExpr(*_build_finite_column_exprs(name))
        .filter(where)
    )


def build_table_query(
    spark: SparkSession, data_dir: InputSource, name: str, where: str = "true"
) -> str:
    """Build a SQL subquery over an input table, for use in persistent views.

    `where` is applied before non-finite values are nulled.
    """
    if _is_warehouse_table(data_dir, name):
        table, columns = _resolve_warehouse_table(data_dir, name)
        source_sql = f"(SELECT {', '.join(columns)} FROM {table})"
    else:
        source_sql = f"parquet.{quoted(storage.qualify_path(spark, _get_table_path(data_dir, name)))}"
    return f"(SELECT {', '.join(_build_finite_column_exprs(name))} FROM {source_sql} WHERE {where})"


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader that includes files over a week old, which Spark would skip."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def stream_table(
    spark: SparkSession,
    data_dir: InputSource,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream that processes each file once."""
    if _is_warehouse_table(data_dir, name):
        table, columns = _resolve_warehouse_table(data_dir, name)
        source_df = (
            create_file_stream_reader(spark, files_per_batch)
            .table(table)
            .selectExpr(*columns)
        )
        return source_df.selectExpr(*_build_finite_column_exprs(name))
    if not storage.exists(spark, _get_table_path(data_dir, name)):
        raise FileNotFoundError(_get_table_path(data_dir, name))
    # The file source requires a plain path to be a directory; a glob can also match a single file.
    pattern = _get_table_path(
        re.sub(r"([*?\[\]{}\\])", r"\\\1", resolve_data_dir(data_dir, name)),
        f"{{{name}}}",
    )
    reader = create_file_stream_reader(spark, files_per_batch).schema(SCHEMAS[name])
    scan_df = reader.parquet(pattern)
    source_df = repartition_for_parsing(
        scan_df, _get_table_path(data_dir, name), RAW_BYTES_PER_TASK.get(name)
    )
    return source_df.selectExpr(*_build_finite_column_exprs(name))
