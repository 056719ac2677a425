"""Register written files in the catalog while keeping tables readable during updates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from millrace import storage
from millrace.functions.columns import quoted, sql_string_literal


class Database:
    """A catalog database of external Parquet tables and views, created if it is missing."""

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        self.spark = spark
        self.name = name
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {sql_string_literal(location)}"
        )

    def identifier(self, name: str) -> str:
        """Return the quoted, database-qualified SQL identifier of a table or view."""
        return f"{quoted(self.name)}.{quoted(name)}"

    def has(self, name: str) -> bool:
        """Return whether a table or view exists in the catalog."""
        return self.spark.catalog.tableExists(self.identifier(name))

    def is_shared(self) -> bool:
        """Return whether other applications can read and modify this catalog."""
        return self.spark.conf.get("spark.sql.catalogImplementation") != "in-memory"

    def _alter(self, name: str, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.identifier(name)} {clause}")

    def _rename(self, name: str, new_name: str) -> None:
        self._alter(name, f"RENAME TO {self.identifier(new_name)}")

    def point_table(
        self,
        name: str,
        columns: Sequence[list[str]],
        location: str,
        partition_by: str | None,
        partition_locations: Mapping[str, str],
    ) -> None:
        """Create or update a table over `location`, or over `partition_locations` if given.

        An unpartitioned table with an unchanged schema is relocated in one step. Otherwise, a
        staging table is swapped in by renaming, and the original is restored if the swap fails.
        """

        def create_table(table: str) -> None:
            columns_ddl = ", ".join(
                f"{quoted(column)} {type_name}" for column, type_name in columns
            )
            partition_clause = (
                f"PARTITIONED BY ({quoted(partition_by)})" if partition_by else ""
            )
            # A file sink tracks its own files and needs no catalog partitions. Spark would drop the
            # declared columns of a table created on the sink directory, so set the location later.
            is_sink = storage.exists(self.spark, f"{location}/_spark_metadata")
            initial_location = f"{location}/empty" if is_sink else location
            storage.make_dirs(self.spark, initial_location)
            self.spark.sql(
                f"CREATE TABLE {self.identifier(table)} ({columns_ddl}) USING parquet {partition_clause} "
                f"LOCATION {sql_string_literal(initial_location)}"
            )
            if is_sink:
                self._alter(table, f"SET LOCATION {sql_string_literal(location)}")
            elif partition_locations:
                self.add_partitions(table, partition_by, partition_locations)
            elif partition_by:
                self.spark.catalog.recoverPartitions(self.identifier(table))

        if not self.has(name):
            create_table(name)
            return
        # Dropping a managed table would also delete its data files.
        if self.spark.catalog.getTable(self.identifier(name)).tableType != "EXTERNAL":
            raise ValueError(
                f"{self.identifier(name)} exists and was not published by a warehouse"
            )
        schema_rows = self.spark.sql(
            f"DESCRIBE TABLE {self.identifier(name)}"
        ).collect()
        if not partition_by and [list(row[:2]) for row in schema_rows] == columns:
            self._alter(name, f"SET LOCATION {sql_string_literal(location)}")
            return

        staging_table, backup_table = (
            f"swap_{storage.generate_unique_name()}" for _ in range(2)
        )
        try:
            create_table(staging_table)
            self._rename(name, backup_table)
            self._rename(staging_table, name)
        finally:
            if not self.has(name):
                self._rename(backup_table, name)
            for temp_table in staging_table, backup_table:
                self.spark.sql(f"DROP TABLE IF EXISTS {self.identifier(temp_table)}")

    def add_partitions(
        self, name: str, column: str, locations: Mapping[str, str]
    ) -> None:
        """Add a partition for each value, skipping partitions that already exist."""
        clauses = (
            f"PARTITION ({quoted(column)} = {sql_string_literal(value)}) LOCATION {sql_string_literal(location)}"
            for value, location in locations.items()
        )
        if locations:
            self._alter(name, f"ADD IF NOT EXISTS {' '.join(clauses)}")

    def point_partitions(
        self, name: str, column: str, locations: Mapping[str, str]
    ) -> None:
        """Add missing partitions and update the locations of existing ones."""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.identifier(name)}"
        ).collect()
        existing = {
            partition_spec.partition("=")[2] for (partition_spec,) in partition_rows
        }
        self.add_partitions(
            name, column, {v: locations[v] for v in locations.keys() - existing}
        )
        for value in locations.keys() & existing:
            partition_spec = (
                f"PARTITION ({quoted(column)} = {sql_string_literal(value)})"
            )
            self._alter(
                name,
                f"{partition_spec} SET LOCATION {sql_string_literal(locations[value])}",
            )

    def point_view(self, name: str, query: str) -> None:
        """Create or update a view. Updates use ALTER VIEW, which is atomic, unlike replacement."""
        self.spark.sql(
            f"{'ALTER' if self.has(name) else 'CREATE'} VIEW {self.identifier(name)} AS {query}"
        )
