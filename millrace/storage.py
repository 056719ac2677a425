"""Hadoop file system utilities and shared scratch space for intermediate results."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_PUBLISHED = "_PUBLISHED"
_scratch_roots: dict[tuple[str, str], str] = {}
_scratch_lock = threading.Lock()


def generate_unique_name() -> str:
    """Generate a name that is unique across runs and sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%d%H%M%S%f}_{uuid.uuid4().hex[:8]}"


def is_unique_name(name: str) -> bool:
    """Check whether `name` matches the format of `generate_unique_name`."""
    return re.fullmatch(r"\d{20}_[0-9a-f]{8}", name) is not None


def _get_filesystem_and_path(spark: SparkSession, path: str):
    # A single getattr avoids a JVM round trip for each segment of the dotted name.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, including its scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under `path` and their total size in bytes."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def make_dirs(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, directory)
    file_system.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def move_files(spark: SparkSession, source: str, destination: str) -> None:
    """Move the contents of `source` into `destination`, creating it if needed."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, source)
    make_dirs(spark, destination)
    for status in file_system.listStatus(hadoop_path):
        name = status.getPath().getName()
        if not file_system.rename(
            status.getPath(),
            _get_filesystem_and_path(spark, f"{destination}/{name}")[1],
        ):
            raise OSError(f"{source}/{name} could not be moved to {destination}")


def remove(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory that the caller created earlier in this run."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, directory)
    file_system.delete(hadoop_path, True)


def mark_published(spark: SparkSession, directory: str) -> None:
    """Write a marker file indicating that a directory is complete and in use."""
    write_text(spark, f"{directory}/{_PUBLISHED}", "")


def find_latest_published(spark: SparkSession, directory: str) -> str | None:
    """Return the latest subdirectory marked as published, if any."""
    versions = (
        f"{directory}/{name}" for name in reversed(list_child_names(spark, directory))
    )
    return next(
        (path for path in versions if exists(spark, f"{path}/{_PUBLISHED}")), None
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fails if the file already exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into memory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that all executors can access and that survives executor loss.

    On a cluster, configure it with `spark.checkpoint.dir`. Only local mode falls back to the
    system temporary directory.
    """
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under this application's scratch root in the shared directory.

    The scratch root is created with a unique name on first use and deleted on application exit.
    """
    shared_dir = get_shared_dir(spark)
    key = (spark.sparkContext.applicationId, shared_dir)
    with _scratch_lock:
        if key not in _scratch_roots:
            root = qualify_path(
                spark, f"{shared_dir}/millrace_{generate_unique_name()}"
            )
            file_system, hadoop_path = _get_filesystem_and_path(spark, root)
            file_system.mkdirs(hadoop_path)
            file_system.deleteOnExit(hadoop_path)
            _scratch_roots[key] = root
    return f"{_scratch_roots[key]}/{generate_unique_name()}"


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` to Parquet in the shared directory and read it back.

    This truncates lineage and survives executor loss. Unlike a checkpoint, the copy is columnar,
    so downstream reads benefit from column pruning and row group skipping.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark)
    df.write.partitionBy(*partition_by).parquet(scratch_path)
    return spark.read.schema(df.schema).parquet(scratch_path)
