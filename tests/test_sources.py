"""Tests for file, archive, export and schema utilities. All corrupt files are synthetic."""

import datetime as dt
import zipfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from millrace.frames import collect_bounded, create_local_df
from millrace.plans.landing.audits import landing_inventory, ontime_archive_audit
from millrace.plans.telemetry.live import state_live_publish
from millrace.sources import (
    archives,
    exports,
    files,
    landing,
    line_files,
    schema,
    tables,
)
from tests.support.odd_tables import make_zip_bytes
from tests.support.plans import largest_partition_share, settings
from tests.support.tables import (
    assert_same_rows,
    collect_dicts,
    read_table_rows,
    collect_tuples,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def awkward_rows(spark):
    timestamp = dt.datetime(2025, 1, 2, 3, 4, 5, 678901, dt.timezone.utc)
    rows = [
        (' a, "b"\\\né ', 0.1 + 0.2, timestamp),
        (None, None, None),
        ("x", -1e-300, timestamp),
    ]
    return create_local_df(spark, rows, "text string, number double, moment timestamp")


def test_csv_round_trip(spark, awkward_rows, tmp_path):
    files.write_csv(awkward_rows, str(tmp_path / "out"))
    actual_df = files.read_csv(
        spark, str(tmp_path / "out"), awkward_rows.schema, multi_line=True
    )
    assert_same_rows(collect_dicts(actual_df), collect_dicts(awkward_rows), tolerance=0)


def test_jsonl_round_trips_and_rejects_overwrite(spark, awkward_rows, tmp_path):
    output_dir = str(tmp_path / "out")
    files.write_jsonl(awkward_rows, output_dir)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        files.write_jsonl(awkward_rows.limit(1), output_dir)
    actual_df = files.load_jsonl(spark, output_dir, awkward_rows.schema)
    assert_same_rows(collect_dicts(actual_df), collect_dicts(awkward_rows), tolerance=0)


def test_each_csv_loads_as_table_with_inferred_types(spark):
    contents = {
        "users": b"id,active\n1,true\n",
        "notes": b'day,note\n2024-01-02,"two\nlines"\n',
    }
    file_rows = [(f"{name}.csv", name, content) for name, content in contents.items()]
    df = create_local_df(
        spark, file_rows, "file_path string, table_name string, file_bytes binary"
    )
    chunks_df = exports.read_export_chunks(df)
    dfs_by_table = {
        name: exports.parse_typed_records(
            chunks_df.filter(col("table_name") == name),
            [
                exports.ExportColumn(header, header, data_type)
                for header, data_type in columns
            ],
        )
        for name, columns in exports.collect_inferred_columns(chunks_df).items()
    }
    assert collect_tuples(dfs_by_table["users"]) == [(1, True)]
    assert collect_tuples(dfs_by_table["notes"]) == [
        (dt.date(2024, 1, 2), "two\nlines")
    ]


def test_short_rows_are_padded_and_long_rows_flagged(spark):
    archive = (
        "a.zip",
        ".csv",
        make_zip_bytes({"r.csv": 'a,b,c\n1,"x,y,z"\n2,x,3,4\n3,x,5\n'}),
    )
    df = create_local_df(
        spark, [archive], "file_path string, member_suffix string, file_bytes binary"
    )
    blocks_df = archives.read_zipped_blocks(df, delete_quotes=False)
    records_df = archives.split_records(
        blocks_df, {name: name for name in "abc"}, delete_quotes=False
    )
    assert collect_tuples(
        records_df.dropna(subset="line").select(*"abc", "surplus_fields")
    ) == [
        ("1", "x,y,z", None, -1),
        ("2", "x", "3", 1),
        ("3", "x", "5", 0),
    ]


def test_splittable_read_preserves_carriage_returns_in_fields(spark, tmp_path):
    df = create_local_df(
        spark, [("a\rb", "c\r"), ("#d", None)], "first string, last string"
    )
    files.write_csv(df, str(tmp_path / "out"))
    actual_df = files.read_csv(spark, str(tmp_path / "out"), df.schema)
    assert sorted(collect_tuples(actual_df)) == sorted(collect_tuples(df))


def test_large_file_lines_are_numbered_in_parallel(spark):
    content = "\nN,Other\n" + "".join(f"{n},x\r\n\n" for n in range(3, 3000, 2))
    df = create_local_df(
        spark, [("big.csv", content.encode())], "file_path string, file_bytes binary"
    )
    with settings(spark, NO_COALESCE_CONF):
        records_df = line_files.parse_numbered_records(
            line_files.read_line_blocks(df, 100), ["n"]
        )
        numbered_df = records_df.select("line_no", "n")
        assert sorted(collect_tuples(numbered_df)) == [
            (n, str(n)) for n in range(3, 3000, 2)
        ]
        assert largest_partition_share(numbered_df) < 0.3


def test_listing_includes_empty_files_and_special_character_names(spark, tmp_path):
    landing_dir = tmp_path / "with space"
    landing_dir.mkdir()
    sizes = {"a+b %20é.csv": 0, "c d+e.csv": 2}
    for name, size in sizes.items():
        (landing_dir / name).write_bytes(b"x" * size)
    listing_df = landing.read_folder(spark, str(landing_dir)).select(
        "file_path", "size_bytes"
    )
    assert sorted(collect_tuples(listing_df)) == sorted(sizes.items())


def test_directory_and_table_sources_produce_same_inventory(
    spark, roughened_dir, tmp_path
):
    for file in read_table_rows(roughened_dir, "landing_files"):
        if not file["file_path"].startswith("/"):
            path = tmp_path / "landing_files" / file["file_path"]
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(file["file_bytes"])
    expected_df = landing_inventory(spark, roughened_dir).filter(
        "file_path NOT LIKE '/%'"
    )
    assert_same_rows(
        collect_dicts(landing_inventory(spark, str(tmp_path))),
        collect_dicts(expected_df),
    )


@pytest.mark.parametrize("compression", [zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2])
def test_large_archive_is_parsed_in_parallel(spark, compression):
    report = '"N","City",\r\n' + "".join(f'{n},"São {n}",\r\n' for n in range(3000))
    archive = "big.zip", ".csv", make_zip_bytes({"r.csv": report}, compression)
    df = create_local_df(
        spark, [archive], "file_path string, member_suffix string, file_bytes binary"
    )
    with settings(spark, NO_COALESCE_CONF):
        blocks_df = archives.read_zipped_blocks(
            df, delete_quotes=False, block_chars=500
        )
        records_df = archives.split_records(
            blocks_df, {"city": "City"}, delete_quotes=False
        )
        cities_df = records_df.filter("line IS NOT NULL").select("city")
        assert sorted(collect_tuples(cities_df)) == sorted(
            (f"São {n}",) for n in range(3000)
        )
        assert largest_partition_share(cities_df) < 0.3


def test_unzip_handles_corruption_at_any_byte_offset(spark):
    zip_bytes = make_zip_bytes({"r.csv": "a\n" + "1\n" * 50})
    corrupt_archives = [
        (
            str(i),
            ".csv",
            zip_bytes[:i] + bytes([zip_bytes[i] ^ 0xFF]) + zip_bytes[i + 1 :],
        )
        for i in range(len(zip_bytes))
    ]
    df = create_local_df(
        spark,
        corrupt_archives,
        "file_path string, member_suffix string, file_bytes binary",
    )
    blocks = collect_dicts(archives.read_zipped_blocks(df, delete_quotes=True))
    assert len(blocks) == len(zip_bytes)
    for block in blocks:
        assert block["text"] == ("1\n" * 50 if block["status"] == "ok" else None)


def test_large_export_is_parsed_in_parallel(spark):
    content = (
        "n,note\n" + "".join(f'{n},"a\nb"\n' for n in range(999)) + "too,many,fields\n"
    )
    export = "big.csv", "big", content.encode()
    df = create_local_df(
        spark, [export], "file_path string, table_name string, file_bytes binary"
    )
    with settings(spark, NO_COALESCE_CONF):
        chunks_df = exports.read_export_chunks(df, chunk_records=10)
        numbers_df = exports.parse_typed_records(
            chunks_df, [exports.ExportColumn("n", "n", "bigint")]
        )
        assert sorted(collect_tuples(numbers_df)) == [(n,) for n in range(999)]
        assert largest_partition_share(numbers_df) < 0.3
    assert collect_tuples(
        exports.get_rejected_records(chunks_df).select("record_no")
    ) == [(1000,)]


@pytest.mark.parametrize(
    ("name", "job"),
    [("landing_files", ontime_archive_audit), ("state_polls", state_live_publish)],
)
def test_single_file_raw_table_is_repartitioned(
    spark, small_dir, monkeypatch, name, job
):
    expected = collect_dicts(job(spark, small_dir))
    monkeypatch.setitem(tables.RAW_BYTES_PER_TASK, name, 1)
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = tables.read_table(spark, small_dir, name).rdd.getNumPartitions()
    assert num_partitions == (parallelism if parallelism > 2 else 1)
    assert_same_rows(collect_dicts(job(spark, small_dir)), expected)


def test_normalizes_column_names_and_describes_schema(spark):
    df = spark.range(1).select(
        col("id").alias("Order ID", metadata={"comment": "the order"}),
        lit(None).cast("double").alias("Sub-Total"),
    )
    renamed_df = spark.sql(
        schema.normalize_columns_query("{rows}", df.columns), rows=df
    )
    assert collect_tuples(schema.describe_schema(renamed_df)) == [
        ("order_id", "BIGINT", "REQUIRED", "the order"),
        ("sub_total", "DOUBLE", "NULLABLE", None),
    ]
    with pytest.raises(ValueError, match="share a standard name"):
        schema.normalize_columns_query("rows", ["a b", "A-B"])


def test_sanitize_column_names_normalizes_and_resolves_collisions():
    normalized, *disambiguated = schema.sanitize_column_names(
        ["B c", "a b", "A-B", "a_b"]
    )
    assert (
        normalized == "b_c"
        and len(set(disambiguated)) == 3
        and disambiguated[-1] == "a_b"
    )


def test_sanitize_identifier_prevents_collisions_and_path_traversal():
    names = ["users", "Users", "../users", "", "`; --"]
    sanitized = [schema.sanitize_identifier(name) for name in names]
    assert sanitized[0] == "users" and len(set(sanitized)) == len(names)
    assert all(name.isidentifier() and name.islower() for name in sanitized)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(ValueError, match="at most 3 ids"):
        collect_bounded(spark.range(4), 3, "ids")
