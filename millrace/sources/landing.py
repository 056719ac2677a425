"""Read landed files as rows of path, landing time, size and bytes, and parse path metadata."""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    format_string,
    left,
    length,
    lit,
    parse_url,
    regexp_extract,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from millrace import storage
from millrace.operators.joins import salted_join
from millrace.sources.tables import (
    InputSource,
    create_file_stream_reader,
    resolve_data_dir,
    read_table,
)

SUBSCRIPTION = "subscription"
RETAIL = "retail"
ONTIME = "ontime"
PRICES = "prices"
# Load status of a record, or of an entire file that cannot be loaded.
LOAD_STATUSES = LOADED, REJECTED, SKIPPED = "loaded", "rejected", "skipped"
# A complete subscription delivery contains exactly this many CSV exports.
EXPORTS_PER_DELIVERY = 6

YearMonth = tuple[int, int]

_EXPORT_PATH_PATTERN = r"\A[^/]+/([^/]+)/([^/]+)\.csv\z"
_ARCHIVE_PATH_PATTERN = r"\A[^/]+/[^/]+/([0-9]+)-([0-9]+)\.zip\z"


def _scan_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively scan the non-empty files under `directory`, with `file_path` relative to it."""
    root = storage.qualify_path(spark, directory)
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    return files_df.withColumn("file_path", substr("path", lit(len(root) + 2)))


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List `file_path` and `size_bytes` for a directory's non-empty files without opening them."""
    return _scan_files(spark, directory).select(
        "file_path", col("length").alias("size_bytes")
    )


def _list_scanned_paths(scan_df: DataFrame, directory: str) -> DataFrame:
    """Return the `file_path` of every input file of a scan, keeping the listing in the JVM."""
    spark = scan_df.sparkSession
    jvm = spark._jvm
    file_uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        file_uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    path = url_decode(replace(parse_url("value", lit("PATH")), lit("+"), lit("%2B")))
    root = urlsplit(storage.qualify_path(spark, directory)).path
    return DataFrame(uri_dataset.toDF(), spark).select(
        substr(path, lit(len(root) + 2)).alias("file_path")
    )


def read_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Read the files under a directory, up to 2 GB each. Sizes come from the file listing."""
    scan_df = _scan_files(spark, directory)
    files_df = scan_df.select(
        "file_path",
        col("modificationTime").alias("landed_at"),
        col("length").alias("size_bytes"),
        col("content").alias("file_bytes"),
    )
    # Spark lists empty files but returns no rows for them.
    empty_files_df = _list_scanned_paths(scan_df, directory).join(
        scan_df, "file_path", "anti"
    )
    defaults = {"size_bytes": lit(0), "file_bytes": lit(b"")}
    return files_df.unionByName(
        empty_files_df.withColumns(defaults), allowMissingColumns=True
    )


def read_landed_files(
    spark: SparkSession, data_dir: InputSource, name: str = "landing_files"
) -> DataFrame:
    """Read landed files from the `name` subdirectory, falling back to the table of that name."""
    directory = f"{resolve_data_dir(data_dir, name)}/{name}"
    if storage.exists(spark, directory):
        return read_folder(spark, directory)
    return read_table(spark, data_dir, name).withColumn(
        "size_bytes", length("file_bytes").cast("long")
    )


def stream_payload_files(
    spark: SparkSession, directory: str, files_per_batch: int
) -> DataFrame:
    """Stream each JSON file that lands in a directory once, using the `state_polls` schema."""
    reader = create_file_stream_reader(spark, files_per_batch)
    return reader.text(directory, wholetext=True, pathGlobFilter="*.json").select(
        xxhash64("_metadata.file_path").alias("poll_id"),
        col("_metadata.file_modification_time").alias("query_time"),
        col("value").alias("payload"),
    )


def build_file_inventory(
    files_df: DataFrame, expected_count: int = EXPORTS_PER_DELIVERY
) -> DataFrame:
    """List every file with its size and the number of CSV files in its folder.

    `count_ok` is whether a subscription folder has `expected_count` CSV files, and null elsewhere.
    """
    file_name = substring_index("file_path", "/", -1)
    folder = left("file_path", length("file_path") - length(file_name) - 1)
    listing_df = files_df.select(
        "file_path",
        folder.alias("folder"),
        file_name.alias("file_name"),
        "size_bytes",
    )
    csv_count = count_if(col("file_name").endswith(".csv")).alias("csv_files_in_folder")
    inventory_df = salted_join(
        listing_df, listing_df.groupBy("folder").agg(csv_count), "folder"
    )
    is_subscription = col("folder").startswith(f"{SUBSCRIPTION}/")
    count_ok = when(is_subscription, col("csv_files_in_folder") == expected_count)
    return inventory_df.select(
        *listing_df.columns, "csv_files_in_folder", count_ok.alias("count_ok")
    )


def _is_in_feed(feed: str) -> Column:
    return col("file_path").startswith(f"{feed}/")


def select_csv_exports(files_df: DataFrame, feed: str, *other_feeds: str) -> DataFrame:
    """Select `<feed>/<delivery>/<table_name>.csv` files and extract `delivery` and `table_name`."""
    feed_filter = _is_in_feed(feed)
    for other_feed in other_feeds:
        feed_filter |= _is_in_feed(other_feed)
    return files_df.filter(
        feed_filter & col("file_path").rlike(_EXPORT_PATH_PATTERN)
    ).select(
        "file_path",
        regexp_extract("file_path", _EXPORT_PATH_PATTERN, 1).alias("delivery"),
        regexp_extract("file_path", _EXPORT_PATH_PATTERN, 2).alias("table_name"),
        "landed_at",
        "size_bytes",
        "file_bytes",
    )


def find_incomplete_deliveries(
    exports_df: DataFrame, expected_count: int = EXPORTS_PER_DELIVERY
) -> DataFrame:
    """Return deliveries without exactly `expected_count` exports, with their actual counts."""
    counts_df = exports_df.groupBy("delivery").agg(count("*").alias("csv_files"))
    return counts_df.filter(col("csv_files") != expected_count)


def select_monthly_archives(
    files_df: DataFrame,
    first_month: YearMonth | None = None,
    last_month: YearMonth | None = None,
) -> DataFrame:
    """Select `ontime/<delivery>/<year>-<month>.zip` files, optionally in an inclusive month range.

    `member_suffix` is the expected filename suffix of the report inside the archive.
    """
    year, month = (
        regexp_extract("file_path", _ARCHIVE_PATH_PATTERN, group) for group in (1, 2)
    )
    archives_df = files_df.filter(
        _is_in_feed(ONTIME) & col("file_path").rlike(_ARCHIVE_PATH_PATTERN)
    ).select(
        "file_path",
        year.try_cast("long").alias("archive_year"),
        month.try_cast("long").alias("archive_month"),
        format_string("_%s_%s.csv", year, month).alias("member_suffix"),
        "file_bytes",
    )
    period = array("archive_year", "archive_month")
    if first_month:
        archives_df = archives_df.filter(
            period >= lit(list(first_month)).cast("array<long>")
        )
    if last_month:
        archives_df = archives_df.filter(
            period <= lit(list(last_month)).cast("array<long>")
        )
    return archives_df
