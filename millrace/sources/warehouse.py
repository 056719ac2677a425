"""Versioned storage for job outputs: a catalog database and its data directory.

Nothing is overwritten in place. Each table, partition, model or report is written to a new
directory before it becomes the current version, so an interrupted job leaves the previous state
readable and is safe to rerun. `superseded_folders` lists the versions that can be expired.

Table and view definitions are persisted alongside the data. If they are missing from a session's
catalog, for example on the next CLI run, they are re-registered on first access.
"""

from __future__ import annotations

import json
import logging
import re
import threading
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace import storage
from millrace.frames import collect_bounded
from millrace.functions.columns import quoted
from millrace.functions.json_text import to_json_object
from millrace.sources.catalog import Database

log = logging.getLogger(__name__)

MAX_REPORT_ROWS = 10_000
# Number of versions retained for in-flight readers when a stream rewrites a table.
KEPT_VERSIONS = 10

_TABLES = "tables"
_DEFINITIONS = "definitions"
_BATCHES = "batches"


@dataclass(frozen=True)
class _TableDefinition:
    """Table metadata. `version` is the name of a subdirectory of the table directory."""

    columns: list[list[str]]
    partition_by: str | None
    version: str = ""
    # Maps each partition value to its version, if partitions are replaced individually.
    partitions: dict[str, str] | None = None
    batch_id: int | None = None

    @property
    def versions(self) -> set[str]:
        return {self.version, *(self.partitions or {}).values()}


@dataclass(frozen=True)
class _ViewDefinition:
    """View metadata: the query, and the database name at the time the view was saved."""

    query: str
    database: str


def _serialize_columns(schema: str | StructType) -> list[list[str]]:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return [[field.name, field.dataType.simpleString()] for field in fields]


class Warehouse:
    """A database of external Parquet tables under `root`, created if it does not exist.

    Use a separate database for each root. Concurrent runs must not write to the same table.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str = "millrace"
    ) -> None:
        self.spark = spark
        self.root = storage.qualify_path(spark, str(root))
        self.database = database
        self._catalog = Database(spark, database, self.folder(_TABLES))
        self._restoring = threading.RLock()
        self._own_tables: dict[str, list[_TableDefinition]] = defaultdict(list)
        self._own_staging: dict[str, str] = {}
        self._declared: dict[str, str] = {}

    @classmethod
    def trial(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse, for runs whose outputs can be discarded."""
        return cls(
            spark,
            storage.new_scratch_path(spark),
            f"trial_{storage.generate_unique_name()}",
        )

    def folder(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join([self.root, *filter(None, parts)])

    def new_version(self, *parts: str) -> str:
        """Return a unique path for a new version under `parts`."""
        return self.folder(*parts, storage.generate_unique_name())

    def current_version(self, *parts: str) -> str | None:
        """Return the path of the latest published version under `parts`, if any."""
        return storage.find_latest_published(self.spark, self.folder(*parts))

    def identifier(self, name: str) -> str:
        """Return the qualified SQL identifier of a table or view."""
        return self._catalog.identifier(name)

    def _definition(self, name: str) -> _TableDefinition | _ViewDefinition | None:
        if self.current_version(_DEFINITIONS, name) is None:
            return None
        fields = self.load_document(_DEFINITIONS, name)[1]
        return (
            _ViewDefinition(**fields)
            if "query" in fields
            else _TableDefinition(**fields)
        )

    def _publish(self, name: str, table: _TableDefinition) -> None:
        self.save_document(
            self.folder(_DEFINITIONS, name, table.version), asdict(table)
        )
        self._own_tables[name].append(table)

    def _partition_folders(
        self, name: str, table: _TableDefinition, values: Sequence[str]
    ) -> dict[str, str]:
        return {
            value: self.folder(
                _TABLES, name, table.partitions[value], f"{table.partition_by}={value}"
            )
            for value in values
        }

    def _declare(self, name: str, table: _TableDefinition) -> None:
        version_dir = self.folder(_TABLES, name, table.version)
        partition_dirs = self._partition_folders(
            name, table, list(table.partitions or ())
        )
        self._catalog.point_table(
            name, table.columns, version_dir, table.partition_by, partition_dirs
        )
        self._declared[name] = table.version

    def _is_outdated(self, name: str, table: _TableDefinition | None) -> bool:
        """Check whether the catalog entry is stale because another session replaced the table."""
        is_newer = table is not None and table.version > self._declared.get(
            name, table.version
        )
        return is_newer and not self._catalog.is_shared()

    def has_table(self, name: str) -> bool:
        """Check whether a table or view has been published."""
        return (
            self._catalog.has(name)
            or self.current_version(_DEFINITIONS, name) is not None
        )

    def table(self, name: str) -> DataFrame:
        """Read the current version of a table or view. Raises `LookupError` if none is published."""
        with self._restoring:
            definition = self._definition(name)
            if isinstance(definition, _ViewDefinition):
                prefix = f"{quoted(definition.database)}."
                for source in set(
                    re.findall(rf"{re.escape(prefix)}`(\w+)`", definition.query)
                ):
                    self.table(source)
                if not self._catalog.has(name):
                    query = definition.query.replace(
                        prefix, f"{quoted(self.database)}."
                    )
                    self._catalog.point_view(name, query)
            elif self._catalog.has(name) and not self._is_outdated(name, definition):
                self.spark.catalog.refreshTable(self.identifier(name))
            elif definition:
                self._declare(name, definition)
            else:
                raise LookupError(
                    f"{self.identifier(name)} does not exist; run the job that makes it"
                )
        return self.spark.table(self.identifier(name))

    def preview(self, name: str, num_rows: int = 5) -> DataFrame:
        """Return up to `num_rows` arbitrary rows of a table or view."""
        return self.table(name).limit(num_rows)

    def replace_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Replace a table's data and schema with `df`, and return the table.

        `df` may read from the table it replaces. `check` validates the written rows before they
        are published; if it raises, the existing table is unchanged.
        """
        table = _TableDefinition(
            _serialize_columns(df.schema), partition_by, storage.generate_unique_name()
        )
        version_dir = self.folder(_TABLES, name, table.version)
        df.write.parquet(version_dir, partitionBy=partition_by)
        if check:
            check(self.spark.read.schema(df.schema).parquet(version_dir))
        self._declare(name, table)
        self._publish(name, table)
        return self.spark.table(self.identifier(name))

    def replace_and_count(self, name: str, df: DataFrame) -> DataFrame:
        """Call `replace_table`, then report the row count under the table's name."""
        table_df = self.replace_table(name, df)
        self.report(name, {"row_count": table_df.count()})
        return table_df

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: str,
        values: Sequence[str],
        *,
        batch_id: int | None = None,
        keep_others: bool = True,
    ) -> DataFrame:
        """Replace the given partitions with `df` and return the table, creating it if needed.

        `values` must be plain strings, such as dates or numbers, and cover every row of `df`. A
        listed partition with no rows in `df` is emptied. Replaying the latest `batch_id` is a no-op.
        """
        previous = self._definition(name) if keep_others else None
        table = _TableDefinition(
            _serialize_columns(df.schema),
            partition_by,
            storage.generate_unique_name(),
            {},
            batch_id,
        )
        if previous and (
            previous.partitions is None
            or sorted(previous.columns) != sorted(table.columns)
        ):
            raise ValueError(
                f"{self.identifier(name)} has another layout than the new partitions"
            )
        if previous and batch_id is not None and previous.batch_id == batch_id:
            table = previous
        else:
            existing_partitions = previous.partitions if previous else {}
            table = replace(
                table,
                partitions=existing_partitions | dict.fromkeys(values, table.version),
            )
            if values:
                df.write.parquet(
                    self.folder(_TABLES, name, table.version), partitionBy=partition_by
                )
            for partition_dir in self._partition_folders(name, table, values).values():
                storage.make_dirs(self.spark, partition_dir)
            self._publish(name, table)
        if (
            previous
            and self._catalog.has(name)
            and not self._is_outdated(name, previous)
        ):
            self._catalog.point_partitions(
                name, partition_by, self._partition_folders(name, table, values)
            )
            self._declared[name] = table.version
        else:
            self._declare(name, table)
        return self.spark.table(self.identifier(name))

    def ensure_table(
        self, name: str, schema: str | StructType, partition_by: str | None = None
    ) -> None:
        """Create an append-only table for a file sink or `append_batch`, if it does not exist."""
        if self.current_version(_DEFINITIONS, name) is None:
            storage.make_dirs(self.spark, self.folder(_TABLES, name))
            table = _TableDefinition(_serialize_columns(schema), partition_by)
            self.save_document(self.new_version(_DEFINITIONS, name), asdict(table))
        with self._restoring:
            if not self._catalog.has(name):
                self._declare(name, self._definition(name))

    def append_batch(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Append `df` to a date-partitioned table created by `ensure_table`.

        The batch is fully staged before its files are moved into their date partitions.
        Replaying the latest batch is idempotent: it only moves any files still in staging.
        """
        partition_by = self._definition(name).partition_by
        staging_dir = self.current_version(_BATCHES, name, str(batch_id))
        if staging_dir is None:
            batch_dir = self.folder(_BATCHES, name, str(batch_id))
            owns_batch_dir = not storage.exists(self.spark, batch_dir)
            staging_dir = self.new_version(_BATCHES, name, str(batch_id))
            df.write.parquet(staging_dir, partitionBy=partition_by)
            storage.mark_published(self.spark, staging_dir)
            if previous_batch_dir := self._own_staging.pop(name, None):
                storage.remove(self.spark, previous_batch_dir)
            if owns_batch_dir:
                self._own_staging[name] = batch_dir

        partitions = [
            partition
            for partition in storage.list_child_names(self.spark, staging_dir)
            if partition.startswith(f"{partition_by}=")
        ]
        for partition in partitions:
            storage.move_files(
                self.spark,
                f"{staging_dir}/{partition}",
                self.folder(_TABLES, name, partition),
            )
        partition_dirs = {
            p.partition("=")[2]: self.folder(_TABLES, name, p) for p in partitions
        }
        self._catalog.add_partitions(name, partition_by, partition_dirs)

    def replace_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view and return it. `query` must reference tables by `identifier`."""
        self._catalog.point_view(name, query)
        self.save_document(
            self.new_version(_DEFINITIONS, name),
            asdict(_ViewDefinition(query, self.database)),
        )
        return self.spark.table(self.identifier(name))

    def expire_own_versions(self, name: str) -> None:
        """Delete table versions written by this instance that no recent version references."""
        history = self._own_tables[name]
        retained_versions = set().union(
            *(table.versions for table in history[-KEPT_VERSIONS:])
        )
        for version in {table.version for table in history} - retained_versions:
            storage.remove(self.spark, self.folder(_DEFINITIONS, name, version))
            storage.remove(self.spark, self.folder(_TABLES, name, version))
        history[:] = (table for table in history if table.version in retained_versions)

    def superseded_folders(self) -> list[str]:
        """List the directories of superseded table and model versions."""
        superseded_dirs = []
        for artifact_type, marker_dir in (_TABLES, _DEFINITIONS), ("models", "models"):
            for name in storage.list_child_names(
                self.spark, self.folder(artifact_type)
            ):
                current = (self.current_version(marker_dir, name) or "").rpartition(
                    "/"
                )[2]
                active_versions = (
                    self._definition(name).versions
                    if current and artifact_type == _TABLES
                    else ()
                )
                superseded_dirs += [
                    self.folder(artifact_type, name, version)
                    for version in storage.list_child_names(
                        self.spark, self.folder(artifact_type, name)
                    )
                    if storage.is_unique_name(version) and version < current
                    if version not in active_versions
                ]
        return superseded_dirs

    def save_document(self, version_dir: str, content: Any) -> None:
        """Write a small JSON document to a directory from `new_version` and publish it."""
        storage.write_text(
            self.spark, f"{version_dir}/document.json", json.dumps(content, default=str)
        )
        storage.mark_published(self.spark, version_dir)

    def load_document(self, *parts: str) -> tuple[str, Any]:
        """Return the directory and parsed JSON document of the current version under `parts`."""
        version_dir = self.current_version(*parts)
        if version_dir is None:
            raise LookupError(f"nothing is saved at {self.folder(*parts)}")
        return version_dir, json.loads(
            storage.read_text(self.spark, f"{version_dir}/document.json")
        )

    def report(self, name: str, metrics: DataFrame | Mapping[str, Any]) -> Any:
        """Log a small set of run metrics, save them in the warehouse and return them."""
        if isinstance(metrics, DataFrame):
            json_df = metrics.select(to_json_object("*"))
            rows = collect_bounded(
                json_df, MAX_REPORT_ROWS, f"rows in the report {name}"
            )
            metrics = [json.loads(row_json) for (row_json,) in rows]
        log.info("%s: %s", name, metrics)
        self.save_document(self.new_version("reports", name), metrics)
        return metrics

    def last_report(self, name: str) -> Any:
        """Return the latest metrics reported under `name`."""
        return self.load_document("reports", name)[1]
