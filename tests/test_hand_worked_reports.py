"""Test selected reports against hand-computed results on small inputs."""

import datetime as dt

import pytest

from millrace.operators import joins
from millrace.operators.flights import FlightFilter
from millrace.plans.airlines.dashboard import airline_kpi_drilldown
from millrace.plans.subscriptions.churn_panels import panel_equivalence_check
from millrace.plans.subscriptions.churn_profiles import content_completion_share
from tests.support.tables import collect_tuples, write_table

MONDAY = dt.date(2024, 1, 1)
NEXT_MONTH = dt.date(2024, 2, 1)


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def test_drilldown_kpis_aggregate_over_flights_not_groups(spark, tmp_path):
    flights = rows(
        "flight_date carrier origin dest arr_delay_min cancelled",
        (MONDAY, "A", "X", "Y", 0, 0),
        (MONDAY, "A", "X", "Y", 30, 0),
        (MONDAY, "A", "X", "Y", None, 1),
        (NEXT_MONTH, None, "X", "Y", 90, 0),
        (NEXT_MONTH, "B", "X", None, 5, 0),
    )
    data_dir = write_table(tmp_path, "flight_ops", flights)

    def get_route_kpis(**filters):
        drilldown_df = airline_kpi_drilldown(
            spark, data_dir, only=FlightFilter(**filters)
        )
        totals_df = drilldown_df.filter(
            "drill_by = 'route' AND all_carriers AND all_months"
        )
        return set(
            collect_tuples(totals_df.select("drill_value", *drilldown_df.columns[6:10]))
        )

    assert get_route_kpis() == {("X - Y", 4, 25, 40, 25), (None, 1, 100, 5, 0)}
    assert get_route_kpis(first_date=NEXT_MONTH, routes=["X - Y"]) == {
        ("X - Y", 1, 0, 90, 0)
    }
    assert get_route_kpis(last_date=MONDAY, carriers=["B"]) == set()


def test_completion_share_sums_monthly_watch_time_across_devices(spark, tmp_path):
    movies = rows(
        "movie_id duration_minutes", (1, 0.3), (1, 0.1), (2, 100.0), (3, -5.0)
    )
    watch_history = rows(
        "user_id movie_id watch_date device_type watch_duration_minutes",
        (7, 1, MONDAY, "TV", 0.1),
        (7, 1, MONDAY, "Phone", 0.2),
        (7, 1, MONDAY, "Tablet", -1.0),
        (7, 2, MONDAY, "TV", 60.0),
        (7, 2, MONDAY, "TV", 60.0),
        (7, 3, MONDAY, "TV", 500.0),
        (7, 9, NEXT_MONTH, "TV", 60.0),
    )
    write_table(tmp_path, "movies", movies)
    shares_df = content_completion_share(
        spark, write_table(tmp_path, "watch_history", watch_history)
    )
    assert sorted(collect_tuples(shares_df)) == [
        (7, MONDAY, 3, 2, 1, 0.5),
        (7, NEXT_MONTH, 1, 0, 0, None),
    ]


@pytest.mark.parametrize("hot_rows", [2, 1000])
def test_completion_share_ignores_duplicates_and_null_keys(
    spark, tmp_path, monkeypatch, hot_rows
):
    monkeypatch.setattr(joins, "HOT_ROWS", hot_rows)
    movies = rows("movie_id duration_minutes", (1, 100.0), (1, 100.0), (None, 1.0))
    watch_history = rows(
        "user_id movie_id watch_date device_type watch_duration_minutes",
        *[(7, 1, MONDAY, None, 60.0), (None, 1, MONDAY, "TV", 100.0)] * 3,
        (7, None, MONDAY, "TV", 60.0),
        (7, 1, None, "TV", 60.0),
        (8, 1, MONDAY, None, 60.0),
        (8, 1, MONDAY, "TV", 40.0),
        (9, 1, MONDAY, "TV", None),
    )
    write_table(tmp_path, "movies", movies)
    shares_df = content_completion_share(
        spark, write_table(tmp_path, "watch_history", watch_history)
    )
    assert sorted(collect_tuples(shares_df)) == [
        (7, MONDAY, 1, 1, 0, 0.0),
        (8, MONDAY, 1, 1, 1, 1.0),
        (9, MONDAY, 1, 1, 0, 0.0),
    ]


@pytest.mark.parametrize("hot_rows", [2, 1000])
def test_equivalence_check_flags_only_duplicates_that_affect_panel(
    spark, tmp_path, monkeypatch, hot_rows
):
    monkeypatch.setattr(joins, "HOT_ROWS", hot_rows)
    profiles = rows(
        "user_id country", (7, "A"), (7, "B"), (8, None), (9, "A"), *[(None, "A")] * 2
    )
    watch_history = rows(
        "user_id movie_id watch_date watch_duration_minutes",
        (7, 1, MONDAY, 10.0),
        (7, 2, MONDAY, 10.0),
        (7, None, NEXT_MONTH, None),
        (8, 1, MONDAY, None),
        *[(7, 1, None, 10.0), (None, 1, MONDAY, 10.0), (6, 1, MONDAY, 10.0)] * 3,
    )

    def append_and_compare(new_profiles, new_history):
        write_table(tmp_path, "subscribers", new_profiles)
        data_dir = write_table(tmp_path, "watch_history", new_history)
        checks = collect_tuples(panel_equivalence_check(spark, data_dir))
        return {(variant, check): value for variant, check, value in checks if value}

    assert append_and_compare(profiles, watch_history) == {}
    assert append_and_compare(profiles[:1], watch_history[3:4]) == {
        ("distinct_inputs", check): 1 for check in ("row_count", "class_0", "checksum")
    }
