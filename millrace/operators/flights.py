"""Airline on-time performance and financial metrics."""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_if,
    desc,
    grouping,
    isnotnull,
    lit,
    trunc,
    try_divide,
    try_multiply,
    when,
)

from millrace.functions.columns import ColumnLike, unpivot_metrics
from millrace.functions.numeric import finite, indicator, round_half_even
from millrace.functions.times import year_month

# A flight is on time if it arrives at most this many minutes late.
ON_TIME_MINUTES = 15
# Mean load factors are rounded to this many decimals when ranking routes.
LOAD_FACTOR_DECIMALS = 9
ROUTE_SEPARATOR = " - "

# The cleaned flight view is defined in SQL so that it can be stored in the catalog.
IS_COMPLETED = "cancelled = 0 AND diverted = 0"
CLEAN_FLIGHT_COLUMNS = (
    """CASE WHEN flight_year BETWEEN 1 AND 9999 AND flight_month BETWEEN 1 AND 12 THEN
         CASE WHEN day_of_month BETWEEN 1 AND day(last_day(make_date(flight_year, flight_month, 1)))
              THEN make_date(flight_year, flight_month, day_of_month) END
       END AS fl_date""",
    "carrier",
    "origin",
    "dest",
    "dep_delay",
    "arr_delay",
    "distance",
    "CAST(day_of_week AS string) AS day_of_week",
    f"coalesce(arr_delay > {ON_TIME_MINUTES}, false) AS is_arrival_delayed",
)


@dataclass(frozen=True)
class FlightFilter:
    """Dashboard filters: an inclusive date range, carriers, and routes such as "AAA - BBB"."""

    first_date: dt.date | None = None
    last_date: dt.date | None = None
    carriers: Sequence[str] | None = None
    routes: Sequence[str] | None = None

    def condition(self) -> Column:
        """Combine the active filters, using only stored columns to allow predicate pushdown."""

        def matches_route(route: str) -> Column:
            origin, _, dest = route.partition(ROUTE_SEPARATOR)
            return (col("origin") == origin) & (col("dest") == dest)

        predicate = lit(True)
        if self.first_date:
            predicate &= col("flight_date") >= self.first_date
        if self.last_date:
            predicate &= col("flight_date") <= self.last_date
        if self.carriers is not None:
            predicate &= col("carrier").isin(list(self.carriers))
        if self.routes is not None:
            predicate &= reduce(
                operator.or_, map(matches_route, self.routes), lit(False)
            )
        return predicate


def build_clean_flights_query(table: str) -> str:
    """Build SQL that selects completed flights with their date (null if invalid) and delay flag."""
    return f"SELECT {', '.join(CLEAN_FLIGHT_COLUMNS)} FROM {table} WHERE {IS_COMPLETED}"


def _route() -> Column:
    return concat("origin", lit(ROUTE_SEPARATOR), "dest").alias("route")


def is_on_time() -> Column:
    """Return whether a flight arrived on time. A null delay yields null, counted as not on time."""
    return col("arr_delay_min") <= ON_TIME_MINUTES


def load_factor() -> Column:
    """Return the ratio of passengers to seats, rounded to three decimals."""
    return round_half_even(try_divide("passengers", "seats"), 3)


def _percent_of_flights(condition: Column) -> Column:
    return 100.0 * count_if(condition) / count("*")


def add_flight_kpis(flights: DataFrame) -> DataFrame:
    """Add the on-time flag, load factor, yield, available seat miles (ASM), CASM and month."""
    passenger_miles = try_multiply("passengers", "distance_miles")
    clamped_passenger_miles = when(passenger_miles < 1, 1).otherwise(passenger_miles)
    seat_miles = try_multiply("seats", "distance_miles")

    def usd_per_mile(amount_col: str, miles: Column) -> Column:
        return finite(round_half_even(try_divide(amount_col, miles), 4))

    return flights.withColumns(
        {
            "on_time": indicator(is_on_time()),
            "load_factor": load_factor(),
            "yield_usd_per_pax_mile": usd_per_mile(
                "revenue_usd", clamped_passenger_miles
            ),
            "asm": seat_miles,
            "casm": usd_per_mile("cost_usd", seat_miles),
            "month": year_month("flight_date"),
        }
    )


def compute_on_time_rate(flights: DataFrame, by: str) -> DataFrame:
    """Compute the flight count and on-time percentage per non-null group, highest rate first."""
    return (
        flights.filter(col(by).isNotNull())
        .groupBy(by)
        .agg(
            count("*").alias("flights"),
            _percent_of_flights(is_on_time()).alias("on_time_pct"),
        )
        .orderBy(desc("on_time_pct"), by)
    )


def compute_daily_rolling_mean(
    df: DataFrame,
    date_col: str,
    value_col: str,
    daily_col: str,
    rolling_col: str,
    days: int = 7,
) -> DataFrame:
    """Compute daily means and their rolling mean over the last `days` dates in the data.

    The rolling mean is null unless the window contains `days` non-null daily means.
    """
    daily_mean = avg(value_col).alias(daily_col)
    window = Window.orderBy(date_col).rowsBetween(1 - days, 0)
    rolling_mean = when(
        count(daily_col).over(window) == days, avg(daily_col).over(window)
    )
    return (
        df.filter(col(date_col).isNotNull())
        .groupBy(date_col)
        .agg(daily_mean)
        .withColumn(rolling_col, rolling_mean)
    )


def get_top_routes(flights: DataFrame, n: int = 15) -> DataFrame:
    """Return the top `n` routes by unweighted mean load factor. Routes are directional."""
    return (
        flights.filter(col("origin").isNotNull() & col("dest").isNotNull())
        .groupBy(_route())
        .agg(avg(load_factor()).alias("mean_load_factor"))
        .orderBy(
            F.round("mean_load_factor", LOAD_FACTOR_DECIMALS).desc_nulls_last(), "route"
        )
        .limit(n)
    )


def _additive_kpi_aggregates() -> dict[str, Column]:
    """Return the KPI numerators and denominators, which unlike the ratios can be rolled up."""
    return {
        "flights": count("*"),
        "on_time": count_if(is_on_time()),
        "delay": F.sum(col("arr_delay_min").cast("double")),
        "delays": count("arr_delay_min"),
        "cancellations": count_if(col("cancelled") == 1),
        "load": F.sum(load_factor()),
        "loads": count(load_factor()),
    }


def _derive_kpi_columns(sums: Mapping[str, Column]) -> list[Column]:
    return [
        sums["flights"].alias("flights"),
        (100.0 * sums["on_time"] / sums["flights"]).alias("on_time_pct"),
        try_divide(sums["delay"], sums["delays"]).alias("avg_arr_delay"),
        (100.0 * sums["cancellations"] / sums["flights"]).alias("cancel_pct"),
        try_divide(sums["load"], sums["loads"]).alias("avg_load_factor"),
    ]


def kpi_cards(flights: DataFrame, by: Sequence[ColumnLike]) -> DataFrame:
    """Compute on-time and cancellation rates, mean arrival delay and mean load factor per group."""
    return flights.groupBy(*by).agg(*_derive_kpi_columns(_additive_kpi_aggregates()))


def compute_kpi_drilldown(flights: DataFrame) -> DataFrame:
    """Compute KPIs by route, origin, destination and weekday, each also by carrier, month or both.

    `all_carriers` and `all_months` flag the subtotal rows. Flights are pre-aggregated once, so only
    the partial sums are expanded into the sixteen groupings.
    """
    sums = _additive_kpi_aggregates()
    month = trunc("flight_date", "month")
    weekday = F.weekday("flight_date") + 1
    finest_grain = flights.groupBy(
        "origin", "dest", "carrier", month.alias("month"), weekday.alias("weekday")
    )
    dimensions = {
        "route": _route(),
        "origin": col("origin"),
        "dest": col("dest"),
        "weekday": col("weekday").cast("string"),
    }
    drill_cols = ["drill_by", "drill_value"]
    grouping_sets = [
        [*drill_cols, *cols]
        for cols in (["carrier", "month"], ["carrier"], ["month"], [])
    ]
    grouped = (
        finest_grain.agg(*(expr.alias(name) for name, expr in sums.items()))
        .select(
            unpivot_metrics(dimensions, *drill_cols),
            "carrier",
            year_month("month").alias("month"),
            *sums,
        )
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            (grouping("carrier") == 1).alias("all_carriers"),
            (grouping("month") == 1).alias("all_months"),
            *_derive_kpi_columns({name: F.sum(name) for name in sums}),
        )
    )
    keys = [*drill_cols, "all_carriers", "carrier", "all_months", "month"]
    return grouped.select(*keys, *grouped.drop(*keys).columns)


def economics(flights: DataFrame, by: Sequence[ColumnLike]) -> DataFrame:
    """Compute completion factor, revenue, yield, cost per seat mile (CASM) and mean NPS per group.

    Yield and CASM are ratios of sums over flights with a non-null numerator and denominator.
    """

    def usd_per_mile(amount_col: str, units_col: str) -> Column:
        miles = col(units_col).cast("double") * col("distance_miles")
        total_usd = F.sum(when(miles.isNotNull(), col(amount_col)))
        return try_divide(total_usd, F.sum(when(isnotnull(amount_col), miles)))

    return flights.groupBy(*by).agg(
        count("*").alias("flights"),
        _percent_of_flights(F.expr(IS_COMPLETED)).alias("completion_pct"),
        F.sum("revenue_usd").alias("total_revenue_usd"),
        usd_per_mile("revenue_usd", "passengers").alias("yield_usd_per_pax_mile"),
        usd_per_mile("cost_usd", "seats").alias("casm"),
        avg("nps").alias("avg_nps"),
    )
