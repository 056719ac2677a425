"""Tests for publishing tables, batches and reports, and for scratch storage."""

import datetime as dt
import os
from types import SimpleNamespace
from urllib.parse import urlsplit

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, input_file_name, lit

from millrace import storage
from millrace.plans.airlines.dashboard import airline_kpi_export
from millrace.plans.prices.bar_models import next_close_model
from millrace.plans.prices.history import price_history_curation
from millrace.plans.prices.live import tick_enrichment_stream, tick_stream_ingest
from millrace.plans.prices.tick_models import price_combined_model
from millrace.plans.retail.reports import retail_kpi_job
from millrace.plans.subscriptions.churn_panels import churn_panel, churn_panel_extended
from millrace.sources.catalog import Database
from millrace.sources.files import read_csv
from tests.support.plans import get_final_plan
from tests.support.tables import (
    assert_same_rows,
    collect_pandas,
    reopen_warehouse,
    collect_dicts,
    collect_tuples,
)


def make_failing_df(spark):
    return spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id")


def test_replacing_table_from_itself_retains_previous_version(spark, warehouse):
    first_df = warehouse.replace_table("t", spark.range(2))
    second_df = warehouse.replace_table(
        "t", first_df.withColumn("twice", col("id") * 2)
    )
    assert (
        sorted(collect_tuples(second_df))
        == sorted(collect_tuples(warehouse.table("t")))
        == [(0, 0), (1, 2)]
    )
    [superseded_dir] = warehouse.superseded_folders()
    assert (
        spark.read.parquet(superseded_dir).columns == ["id"] and first_df.count() == 2
    )


def test_failed_write_preserves_existing_table(spark, warehouse):
    warehouse.replace_table("t", spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError)):
        warehouse.replace_table("t", make_failing_df(spark))
    assert warehouse.table("t").count() == 2
    assert warehouse.superseded_folders() == []


def test_failed_validation_preserves_existing_table(spark, warehouse):
    def fail_validation(df):
        raise RuntimeError(f"{df.count()} rows are too many")

    warehouse.replace_table("t", spark.range(2))
    with pytest.raises(RuntimeError, match="3 rows"):
        warehouse.replace_table("t", spark.range(3), check=fail_validation)
    assert warehouse.table("t").count() == 2
    assert warehouse.superseded_folders() == []


def test_replace_rejects_table_not_published_by_warehouse(spark, warehouse):
    spark.range(1).write.saveAsTable(warehouse.identifier("theirs"))
    with pytest.raises(ValueError, match="not published by a warehouse"):
        warehouse.replace_table("theirs", spark.range(2))


@pytest.mark.parametrize("columns", [["id"], ["id", "id AS more"]])
def test_failed_swap_leaves_table_and_view_readable(
    spark, warehouse, monkeypatch, columns
):
    warehouse.replace_table("t", spark.range(2))
    warehouse.replace_view("v", f"SELECT id FROM {warehouse.identifier('t')}")
    original_alter = Database._alter
    failures = [OSError("the catalog is away")]

    def fail_once_on_final_alter(database, name, clause):
        if failures and (clause.startswith("SET LOCATION") or clause.endswith("`t`")):
            raise failures.pop()
        original_alter(database, name, clause)

    monkeypatch.setattr(Database, "_alter", fail_once_on_final_alter)
    with pytest.raises(OSError, match="away"):
        warehouse.replace_table("t", spark.range(5).selectExpr(*columns))
    assert spark.newSession().table(warehouse.identifier("v")).count() == 2
    assert reopen_warehouse(warehouse).table("v").count() == 2
    warehouse.replace_table("t", spark.range(5).selectExpr(*columns))
    assert spark.table(warehouse.identifier("v")).count() == 5
    assert {table.name for table in spark.catalog.listTables(warehouse.database)} == {
        "t",
        "v",
    }


def test_reader_with_separate_catalog_sees_replaced_table(spark, warehouse):
    reader = reopen_warehouse(warehouse)
    for row_count in 2, 3:
        warehouse.replace_table("t", spark.range(row_count))
        assert reader.table("t").count() == row_count


def with_day_column(df, day="2025-01-01"):
    return df.withColumn("day", lit(day).cast("date"))


def test_append_batch_is_idempotent_and_persists_after_reopen(spark, warehouse):
    warehouse.ensure_table("t", "id long, day date", "day")
    warehouse.append_batch("t", with_day_column(spark.range(1)), 0)
    with pytest.raises((PySparkException, Py4JJavaError)):
        warehouse.append_batch("t", with_day_column(make_failing_df(spark)), 1)
    assert collect_tuples(warehouse.table("t").select("id")) == [(0,)]

    reopened = reopen_warehouse(warehouse)
    reopened.ensure_table("t", "id long, day date", "day")
    for _ in range(2):
        reopened.append_batch("t", with_day_column(spark.range(5, 6)), 1)
    assert sorted(collect_tuples(reopened.table("t").select("id"))) == [(0,), (5,)]


def test_append_batch_partitions_by_day_not_by_batch(spark, warehouse):
    warehouse.ensure_table("t", "id long, day date", "day")
    for batch_id in range(5):
        warehouse.append_batch(
            "t",
            with_day_column(spark.range(1), f"2025-01-0{1 + batch_id % 2}"),
            batch_id,
        )
    assert spark.sql(f"SHOW PARTITIONS {warehouse.identifier('t')}").count() == 2
    assert storage.list_child_names(spark, warehouse.folder("batches", "t")) == ["4"]
    day_df = reopen_warehouse(warehouse).table("t").where("day = DATE '2025-01-02'")
    assert day_df.count() == 2 and "PartitionFilters: [isnotnull(day" in get_final_plan(
        day_df
    )


def test_replace_partitions_is_idempotent_and_old_versions_expire(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("millrace.sources.warehouse.KEPT_VERSIONS", 1)

    def replace_and_expire(target, row_count, day, batch_id):
        target.replace_partitions(
            "t",
            with_day_column(spark.range(row_count), day),
            "day",
            [day],
            batch_id=batch_id,
        )
        target.expire_own_versions("t")

    replace_and_expire(warehouse, 1, "2025-01-01", 0)
    for batch_id in 1, 2, 3:
        replace_and_expire(warehouse, 10 * batch_id, "2025-01-02", batch_id)
    assert len(storage.list_child_names(spark, warehouse.folder("tables", "t"))) == 2

    reopened = reopen_warehouse(warehouse)
    replace_and_expire(reopened, 99, "2025-01-02", 3)
    assert warehouse.table("t").count() == reopened.table("t").count() == 31
    replace_and_expire(reopened, 0, "2025-01-02", 4)
    assert reopened.table("t").count() == 1 and len(reopened.superseded_folders()) == 1


def test_model_views_are_readable_from_new_session(spark, small_dir, warehouse):
    predictions_df = price_combined_model(spark, small_dir, warehouse)
    forecasts_pdf = collect_pandas(next_close_model(spark, small_dir, warehouse))
    reopened = reopen_warehouse(warehouse)
    assert_same_rows(
        collect_dicts(reopened.table("price_predictions")),
        collect_dicts(predictions_df),
    )
    explanations = collect_pandas(reopened.table("next_close_explanations")).groupby(
        ["asset", "epoch_s"]
    )
    baseline_and_other = (
        explanations.other_attribution.max() + explanations.baseline.max()
    )
    total = explanations.attribution.sum() + baseline_and_other
    expected = forecasts_pdf.set_index(["asset", "epoch_s"]).predicted_next_close
    np.testing.assert_allclose(total, expected[total.index], atol=1e-6)


def test_new_catalog_discovers_published_tables(spark, small_dir, warehouse):
    published = {
        "price_history": price_history_curation(spark, small_dir, warehouse),
        "streamed_ticks": tick_stream_ingest(spark, small_dir, warehouse),
        "enriched_ticks": tick_enrichment_stream(spark, small_dir, warehouse),
    }
    reopened = reopen_warehouse(warehouse)
    for name, df in published.items():
        assert_same_rows(
            collect_dicts(reopened.table(name).select(*df.columns)), collect_dicts(df)
        )


def test_missing_table_or_report_raises_lookup_error(warehouse):
    with pytest.raises(LookupError, match="run the job that makes it"):
        warehouse.table("cleaned")
    with pytest.raises(LookupError, match="nothing is saved"):
        warehouse.last_report("figures")


def test_rerunning_kpi_job_adds_no_rows(spark, small_dir, warehouse):
    assert [retail_kpi_job(spark, small_dir, warehouse).count() for _ in range(2)] == [
        12,
        12,
    ]


def test_job_failure_is_logged_and_reraised(spark, tmp_path, caplog):
    with pytest.raises(PySparkException):
        retail_kpi_job(spark, str(tmp_path))
    assert "retail_kpi_job failed" in caplog.text


def test_churn_panel_saves_intermediate_tables_and_can_be_extended(
    spark, small_dir, warehouse
):
    row_count = churn_panel(spark, small_dir, warehouse).count()
    assert warehouse.last_report("churn_panel_labels")["rows_total"] == row_count
    assert warehouse.table("calendar_months").count() == 24
    assert (
        warehouse.table("activity_monthly").count()
        < warehouse.table("activity_filled").count()
    )
    churn_panel_extended(spark, small_dir, warehouse)
    assert (
        warehouse.table("churn_panel").select("unique_days_watched").count()
        == row_count
    )


def test_churn_panel_respects_date_range(spark, small_dir):
    panel_df = churn_panel(
        spark, small_dir, start=dt.date(2025, 1, 1), end=dt.date(2025, 4, 1)
    )
    assert set(collect_pandas(panel_df).month) == {
        dt.date(2025, 1, 1),
        dt.date(2025, 2, 1),
    }


def test_csv_export_matches_table(spark, roughened_dir, warehouse):
    kpi_df = airline_kpi_export(spark, roughened_dir, warehouse)
    csv_dir = warehouse.last_report("airline_kpi_export")["csv_folder"]
    assert_same_rows(
        collect_dicts(read_csv(spark, csv_dir, kpi_df.schema)),
        collect_dicts(kpi_df),
        tolerance=0,
    )


def test_curated_history_is_partitioned_by_date_and_sorted_by_close(
    spark, small_dir, warehouse
):
    history_df = price_history_curation(spark, small_dir, warehouse)
    day_df = history_df.where("bar_date = DATE '2025-11-28'").withColumn(
        "file", input_file_name()
    )
    assert "PartitionFilters: [isnotnull(bar_date" in get_final_plan(day_df)
    rows_by_file = collect_pandas(day_df).groupby("file")
    assert rows_by_file.ngroups
    for path, pdf in rows_by_file:
        assert (
            "bar_date=2025-11-28" in path
            and pdf.close_price.dropna().is_monotonic_increasing
        )


def test_materialize_writes_to_shared_dir(spark):
    [file_uri] = storage.materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert urlsplit(file_uri).path.startswith(
        urlsplit(storage.get_shared_dir(spark)).path + os.sep
    )


def test_cluster_requires_shared_dir_config():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    conf = {storage.SHARED_DIR_CONFIG_KEY: "hdfs:///shared"}
    session = SimpleNamespace(sparkContext=context, conf=conf)
    assert storage.get_shared_dir(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=storage.SHARED_DIR_CONFIG_KEY):
        storage.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
