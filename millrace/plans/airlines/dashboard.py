"""Metrics for the airline dashboard. Cancelled flights and duplicate rows are included.

Every KPI card and chart accepts the same filters through `only`, which are applied at scan time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, trunc

from millrace.functions.times import year_month
from millrace.operators import distribution, flights
from millrace.operators.flights import FlightFilter
from millrace.plans.jobs import job
from millrace.session import run_concurrently
from millrace.sources.files import write_csv
from millrace.sources.tables import InputSource, read_table
from millrace.sources.warehouse import Warehouse

DELAY_COLUMN = "arr_delay_min"
# Arrival delays within these inclusive bounds, in minutes, count as near schedule.
NEAR_SCHEDULE_RANGE = (-5, 15)
KPI_TABLE = "airline_kpis"
DRILLDOWN_TABLE = "airline_kpi_drilldown"
ALL_FLIGHTS = FlightFilter()


def _read_flights(
    spark: SparkSession, data_dir: InputSource, only: FlightFilter
) -> DataFrame:
    return read_table(spark, data_dir, "flight_ops").filter(only.condition())


@job
def airline_kpi_export(
    spark: SparkSession, data_dir: InputSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish each flight's punctuality, load factor, yield and unit cost as a table and as CSV."""
    warehouse = warehouse or Warehouse.trial(spark)
    kpis_df = flights.add_flight_kpis(_read_flights(spark, data_dir, ALL_FLIGHTS))
    export_dir = warehouse.new_version("exports", KPI_TABLE)
    published_df, _ = run_concurrently(
        spark,
        lambda: warehouse.replace_table(KPI_TABLE, kpis_df),
        lambda: write_csv(kpis_df, export_dir),
    )
    warehouse.report("airline_kpi_export", {"csv_folder": export_dir})
    return published_df


@job
def carrier_on_time_rate(
    spark: SparkSession, data_dir: InputSource, *, only: FlightFilter = ALL_FLIGHTS
) -> DataFrame:
    """Compute the on-time percentage for each carrier."""
    return flights.compute_on_time_rate(_read_flights(spark, data_dir, only), "carrier")


@job
def daily_delay_trend(
    spark: SparkSession, data_dir: InputSource, *, only: FlightFilter = ALL_FLIGHTS
) -> DataFrame:
    """Compute the daily mean arrival delay and its seven-day rolling mean."""
    return flights.compute_daily_rolling_mean(
        _read_flights(spark, data_dir, only),
        "flight_date",
        DELAY_COLUMN,
        "avg_arr_delay",
        "rolling_avg_delay",
    )


@job
def delay_histogram(
    spark: SparkSession,
    data_dir: InputSource,
    *,
    bins: int = 50,
    only: FlightFilter = ALL_FLIGHTS,
) -> DataFrame:
    """Compute a histogram of arrival delays with equal-width bins."""
    return distribution.compute_histogram(
        _read_flights(spark, data_dir, only), DELAY_COLUMN, bins, count="flights"
    )


@job
def delay_density(
    spark: SparkSession,
    data_dir: InputSource,
    *,
    points: int = 200,
    only: FlightFilter = ALL_FLIGHTS,
) -> DataFrame:
    """Estimate a smooth density curve for arrival delays."""
    return distribution.density(
        _read_flights(spark, data_dir, only), DELAY_COLUMN, points, at="delay_min"
    )


@job
def airline_chart_annotations(
    spark: SparkSession, data_dir: InputSource, *, only: FlightFilter = ALL_FLIGHTS
) -> DataFrame:
    """Compute the near-schedule percentage and the endpoints of the cost-revenue break-even line."""
    in_range_count, in_range_pct = distribution.range_share_aggregates(
        DELAY_COLUMN, *NEAR_SCHEDULE_RANGE
    )
    min_usd, max_usd = distribution.combined_min_max(["cost_usd", "revenue_usd"])
    return _read_flights(spark, data_dir, only).agg(
        count("*").alias("flights"),
        in_range_count.alias("flights_in_range"),
        in_range_pct.alias("percent_in_range"),
        min_usd.alias("min_usd"),
        max_usd.alias("max_usd"),
    )


@job
def top_routes_by_load(
    spark: SparkSession,
    data_dir: InputSource,
    *,
    n: int = 15,
    only: FlightFilter = ALL_FLIGHTS,
) -> DataFrame:
    """Return the top `n` routes by mean load factor."""
    return flights.get_top_routes(_read_flights(spark, data_dir, only), n)


def _aggregate_by_carrier_and_month(
    aggregate_fn: Callable[..., DataFrame], df: DataFrame
) -> DataFrame:
    group_cols = ["carrier", trunc("flight_date", "month").alias("month")]
    return aggregate_fn(df, group_cols).withColumn("month", year_month("month"))


@job
def airline_kpi_cards(
    spark: SparkSession, data_dir: InputSource, *, only: FlightFilter = ALL_FLIGHTS
) -> DataFrame:
    """Compute on-time rate, mean delay, cancellations and load factor per carrier and month."""
    return _aggregate_by_carrier_and_month(
        flights.kpi_cards, _read_flights(spark, data_dir, only)
    )


@job
def airline_kpi_drilldown(
    spark: SparkSession,
    data_dir: InputSource,
    warehouse: Warehouse | None = None,
    *,
    only: FlightFilter = ALL_FLIGHTS,
) -> DataFrame:
    """Publish the four KPIs by route, airport and weekday for every carrier and month filter."""
    warehouse = warehouse or Warehouse.trial(spark)
    return warehouse.replace_table(
        DRILLDOWN_TABLE,
        flights.compute_kpi_drilldown(_read_flights(spark, data_dir, only)),
    )


@job
def airline_economics_trend(
    spark: SparkSession, data_dir: InputSource, *, only: FlightFilter = ALL_FLIGHTS
) -> DataFrame:
    """Compute completion rate, revenue, yield, unit cost and satisfaction per carrier and month."""
    return _aggregate_by_carrier_and_month(
        flights.economics, _read_flights(spark, data_dir, only)
    )


@job
def cost_revenue_grid(
    spark: SparkSession,
    data_dir: InputSource,
    *,
    bins: int = 50,
    only: FlightFilter = ALL_FLIGHTS,
) -> DataFrame:
    """Bin flights by revenue and cost, with flight count, loss count and mean unit cost per cell."""
    return distribution.compute_scatter_grid(
        flights.add_flight_kpis(_read_flights(spark, data_dir, only)),
        "revenue_usd",
        "cost_usd",
        bins,
        count("*").alias("flights"),
        count_if(col("cost_usd") > col("revenue_usd")).alias("loss_making_flights"),
        avg("casm").alias("avg_casm"),
    )


@job
def route_delay_quartiles(
    spark: SparkSession, data_dir: InputSource, *, only: FlightFilter = ALL_FLIGHTS
) -> DataFrame:
    """Compute box plot statistics of arrival delay for each route."""
    flights_df = _read_flights(spark, data_dir, only).filter(
        isnotnull("origin") & isnotnull("dest")
    )
    return distribution.compute_box_plot_stats(
        flights_df, ["origin", "dest"], DELAY_COLUMN, name="delay", count="flights"
    )
