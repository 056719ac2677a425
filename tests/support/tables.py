"""Helpers for reading test tables without Spark and comparing results."""

import math
import os
import uuid

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.sources.tables import SCHEMAS
from millrace.sources.warehouse import Warehouse


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view per input table, mapping non-finite doubles to null."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = f"{data_dir}/{name}.parquet"
        if not os.path.exists(path):
            continue
        columns = ", ".join(
            (
                f"if(isfinite({f.name}), {f.name}, NULL) AS {f.name}"
                if f.type == "double"
                else f.name
            )
            for f in pq.ParquetDataset(path).schema
        )
        file_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.sql(
            f"CREATE VIEW {name} AS SELECT {columns} FROM read_parquet('{file_glob}')"
        )
    return connection


def query(data_dir, sql):
    """Run a DuckDB query over the input tables and return an Arrow table."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def query_pandas(data_dir, sql):
    return query(data_dir, sql).to_pandas()


def read_table_rows(data_dir, table_name):
    return query(data_dir, f"FROM {table_name}").to_pylist()


def collect_dicts(df):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_pandas(df):
    return df.toArrow().to_pandas()


def collect_tuples(df):
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row.values()) for row in collect_dicts(df)]


def _sort_key(row):
    exact_values = [
        (v is None, str(v)) for v in row if not isinstance(v, float) and v is not None
    ]
    rounded_floats = [
        float(f"{v:.7g}") if isinstance(v, float) else math.inf for v in row
    ]
    return exact_values, [v is None for v in row], rounded_floats


def _values_match(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance / 1000)
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-8):
    """Assert that two lists of dicts contain the same rows, including duplicates, in any order."""
    assert len(actual) == len(expected)
    if not actual:
        return
    columns = list(actual[0])
    assert sorted(columns) == sorted(expected[0])
    actual_sorted, expected_sorted = (
        sorted(([row[name] for name in columns] for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for left, right in zip(actual_sorted, expected_sorted, strict=True):
        matches = (
            _values_match(a, b, tolerance) for a, b in zip(left, right, strict=True)
        )
        assert all(matches), f"{columns}\n{left}\n{right}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    expected = query(data_dir, sql)
    assert df.columns == expected.column_names
    assert_same_rows(collect_dicts(df), expected.to_pylist())


def is_near_quantile(value, values, quantile, relative_error):
    """Check that `value` is in `values` within `relative_error * n + 1` ranks of `quantile * n`."""
    min_rank = sum(v < value for v in values) + 1
    max_rank = sum(v <= value for v in values)
    target_rank = quantile * len(values)
    tolerance = relative_error * len(values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def write_table(data_dir, table_name, rows):
    """Append dict rows to an input table directory as a Parquet file. Missing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    hidden_path = table_dir / f".{uuid.uuid4().hex}"
    pq.write_table(pa.Table.from_pylist(rows, schema), hidden_path)
    (table_dir / f"{hidden_path.name[1:]}.parquet").symlink_to(hidden_path)
    return str(data_dir)


def reopen_warehouse(warehouse):
    """Reopen the warehouse files under a fresh catalog database to simulate a new session."""
    return Warehouse(warehouse.spark, warehouse.root, f"again_{uuid.uuid4().hex}")
