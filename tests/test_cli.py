"""Test the command-line interface."""

import datetime as dt

import pytest

from millrace import cli
from millrace.operators.telemetry import BoundingBox
from millrace.plans.jobs import get_all_jobs


def parse_cli_args(command_line):
    return cli.build_parser().parse_args(f"{command_line} --data d".split())


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in get_all_jobs())


def test_parses_options_as_declared_types():
    assert parse_cli_args("ontime_monthly_etl --first-month 2024-02").first_month == (
        2024,
        2,
    )
    assert parse_cli_args("states_in_box --area=-1,1,2,3").area == BoundingBox(
        -1, 1, 2, 3
    )
    assert parse_cli_args("product_sales_totals --products a,b").products == ["a", "b"]
    as_of = parse_cli_args("price_combined_model --as-of 2025-11-30T06:00").as_of
    assert as_of == dt.datetime(2025, 11, 30, 6, tzinfo=dt.timezone.utc)


def test_invalid_bounding_box_raises_usage_error():
    with pytest.raises(SystemExit):
        parse_cli_args("live_area_relay --area 0,91,0,0")


def test_job_publishes_table_and_writes_output(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    path_args = f"--data {small_dir} --warehouse {tmp_path}/w --output {tmp_path}/o"
    job_args = "--database from_cli --start 2016-01-01 --end 2016-04-01"
    cli.main(f"retail_kpi_job {path_args} {job_args}".split())
    assert spark.table("from_cli.monthly_revenue_kpi").count() == 3
    assert spark.read.parquet(f"{tmp_path}/o").count() == 3


def test_report_reads_previously_loaded_table(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        f"retail_export_load --data {small_dir} --warehouse {tmp_path}/w --database one".split()
    )
    location_args = f"--warehouse {tmp_path}/w --database another --output {tmp_path}/o"
    cli.main(f"top_profit_customers --loaded store_lines {location_args} --n 3".split())
    assert spark.read.parquet(f"{tmp_path}/o").count() == 3


def test_date_options_filter_dashboard_output(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    date_args = "--first-date 2024-02-01 --last-date 2024-02-29"
    cli.main(
        f"airline_kpi_cards --data {small_dir} --output {tmp_path}/o {date_args}".split()
    )
    assert {row.month for row in spark.read.parquet(f"{tmp_path}/o").collect()} == {
        "2024-02"
    }


@pytest.mark.parametrize(
    "line",
    [
        "year_coverage",
        "year_coverage --loaded store_lines",
        "live_model_retrain --data d",
    ],
)
def test_missing_job_inputs_raise_usage_error(line):
    with pytest.raises(SystemExit):
        cli.main(line.split())
