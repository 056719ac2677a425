"""Test edge cases of the business operators against hand-computed results."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql.functions import col

from millrace.frames import create_local_df
from millrace.operators import (
    bars,
    distribution,
    features,
    flights,
    panel,
    quality,
    sales,
    ticks,
)
from millrace.operators.telemetry import (
    BoundingBox,
    build_ground_training_set,
    build_state_filter,
)
from millrace.plans.prices import sql as price_sql
from millrace.sources.tables import SCHEMAS, get_column_types, read_table
from tests.support.tables import assert_matches_sql, collect_tuples


@pytest.fixture
def table(spark):
    """Return a factory that builds an input table from per-column values; omitted columns are null."""

    def build_table(name, **columns):
        row_values = zip(*columns.values(), strict=True)
        partial_rows = [dict(zip(columns, row, strict=True)) for row in row_values]
        rows = [
            [row.get(column) for column in get_column_types(name)]
            for row in partial_rows
        ]
        return create_local_df(spark, rows, SCHEMAS[name])

    return build_table


def values(df, column):
    return [value for (value,) in collect_tuples(df.select(column))]


def day(month, number=1):
    return dt.date(2024 + (month - 1) // 12, (month - 1) % 12 + 1, number)


def test_trailing_revenue_excludes_incomplete_month(table):
    lines_df = table(
        "store_lines", order_date=[day(m, 28) for m in range(1, 15)], sales=range(1, 15)
    )

    def get_revenue(**bounds):
        monthly_df = sales.compute_trailing_monthly_revenue(
            lines_df, "order_date", "sales", **bounds
        )
        return sorted(values(monthly_df, "monthly_revenue"))

    assert get_revenue() == list(range(2, 14))
    assert get_revenue(start=day(3, 28), end=day(5, 28)) == [3, 4]


def test_tied_totals_share_rank_but_top_item_is_unique(table):
    amounts = [9, 9, 0.3, 0.1, 0.2, 0.29]
    lines_df = table("store_lines", region="rrrrrr", state="bacdde", sales=amounts)
    ranked_df = sales.get_top_n_per_group(lines_df, "region", "state", "sales").orderBy(
        "state"
    )
    assert values(ranked_df, "sales_rank") == [1, 1, 3, 3]
    assert values(
        sales.get_top_item_per_group(lines_df, "region", "state", "sales"), "state"
    ) == ["a"]


def test_yoy_growth_is_null_for_missing_or_zero_baseline(table):
    lines_df = table(
        "store_lines", order_date=[day(1), day(13), day(37)], sales=[0, 10, 15]
    )
    assert values(
        sales.compute_yoy_growth(lines_df, "order_date", "sales"), "yoy_pct"
    ) == [None, None, 50]


def test_totals_have_one_row_per_selected_product(table):
    names = ["b", "a", None, "c"]
    lines_df = table(
        "store_lines", product_id="pppq", product_name=names, sales=[1] * 4
    )
    totals_df = sales.compute_totals_with_attribute(
        lines_df, "product_id", "product_name", "sales", ["p"]
    )
    assert collect_tuples(totals_df) == [("p", "a", 3)]


def test_dedup_prefers_progress_then_minutes_and_is_idempotent(spark):
    df = create_local_df(
        spark, [(1, 90, 10), (1, 90, 20), (1, None, 99)], "k int, progress int, m int"
    )
    deduped_df = quality.deduplicate_by_priority(df, ["k"], ["progress", "m"])
    assert (
        collect_tuples(deduped_df)
        == collect_tuples(quality.deduplicate_by_priority(deduped_df, ["k"], ["m"]))
        == [(1, 90, 20)]
    )


def test_winsorize_preserves_nulls_and_row_count(spark):
    df = create_local_df(spark, [(x,) for x in (None, -50, 1, 2, 3, 99)], "x double")
    assert values(quality.winsorize(df, "x", "y", 0.3, 0.7), "y") == [
        None,
        1,
        1,
        2,
        3,
        3,
    ]


def test_flag_rates_count_nulls_as_checked_but_not_flagged(table):
    users_df = table("subscribers", age=[9, 10, 100, 101, None])
    rates_df = quality.compute_flag_rates(
        users_df, {"odd_age": ~col("age").between(10, 100)}
    )
    assert collect_tuples(rates_df) == [("odd_age", 5, 2, 40.0)]


def test_compare_tables_ignores_only_row_order(spark):
    rows = [(0, "a", None), (1, "b", "b"), (1, "b", "b")]
    variants = {
        "ours": rows,
        "reordered": rows[::-1],
        "moved_null": [(0, None, "a"), *rows[1:]],
        "other_pair": [rows[0], (1, "c", "c"), (1, "c", "c")],
        "shorter": rows[:2],
    }
    variant_dfs = {
        k: create_local_df(spark, v, "y int, a string, b string")
        for k, v in variants.items()
    }
    report_df = quality.compare_tables(variant_dfs.pop("ours"), variant_dfs, "y")
    assert {row for row in collect_tuples(report_df) if row[2]} == {
        ("moved_null", "checksum", 1),
        ("other_pair", "checksum", 1),
        *(("shorter", check, 1) for check in ("row_count", "class_1", "checksum")),
    }


def test_middle_bucket_is_inclusive_and_flag_threshold_is_exclusive(spark):
    df = create_local_df(
        spark, [(x,) for x in (99.9, 100, 300, 300.1, None)], "x double"
    )
    bucket = features.bucketize("x", *features.WATCH_TIME_BUCKETS)
    assert values(df, bucket) == ["Low", "Medium", "Medium", "High", "Unknown"]
    assert values(df, features.threshold_flag("x", 300)) == [0, 0, 0, 1, 0]


def test_duplicate_profiles_do_not_inflate_totals(table):
    history_df = table(
        "watch_history", user_id=[1, 1, 2], watch_duration_minutes=[200, 100, None]
    )
    features_df = features.assemble_features(
        table("subscribers", user_id=[1, 1, 2, 3]), history_df, day(1)
    )
    result_df = features_df.orderBy("user_id").select(
        "total_minutes", "flag_binge", "watch_time_bucket"
    )
    assert collect_tuples(result_df) == [
        *[(300, 0, "Medium")] * 2,
        (None, 0, "Unknown"),
        (None, 0, None),
    ]


def test_direct_and_staged_panels_use_three_month_window_and_next_month_label(table):
    users_df = table("subscribers", user_id=[1, 2])
    history_df = table(
        "watch_history", user_id=[1] * 4, watch_date=[day(1), day(1), day(3), day(4)]
    )
    month_range = panel.MonthRange.spanning(history_df, "watch_date")
    filled_df = panel.fill_missing_months(
        users_df, panel.aggregate_monthly_activity(history_df), month_range
    )
    grid_df = panel.build_entity_month_grid(
        users_df.select("user_id").dropna().distinct(), month_range
    ).drop("month_no")
    assert sorted(collect_tuples(grid_df)) == sorted(
        collect_tuples(filled_df.select(*grid_df.columns))
    )
    for panel_df in panel.build_direct_panel(
        users_df, history_df, month_range
    ), panel.build_staged_panel(users_df, filled_df):
        sorted_df = panel_df.orderBy("user_id", "month")
        assert values(sorted_df, "r3_sess") == [2, 2, 3, 0, 0, 0]
        assert values(sorted_df, panel.LABEL) == [1, 0, 0, 1, 1, 1]


def test_panel_features_do_not_leak_future_data(spark, small_dir):
    users_df, history_df = (
        read_table(spark, small_dir, t) for t in ("subscribers", "watch_history")
    )
    month_range = panel.MonthRange.spanning(history_df, "watch_date")

    def get_first_year_features(known_history_df):
        features_df = panel.build_direct_panel(
            users_df, known_history_df, month_range, (), extended=True
        ).drop(panel.LABEL)
        return sorted(collect_tuples(features_df.filter(col("month") < day(13))))

    assert get_first_year_features(history_df) == get_first_year_features(
        history_df.filter(col("watch_date") < day(13))
    )


def test_null_delay_is_neither_late_nor_on_time(table):
    delays, zeros = [15, 16, None], [0] * 3
    reports_df = table(
        "ontime_flights", arr_delay=delays, cancelled=zeros, diverted=zeros
    )
    cleaned_df = reports_df.sparkSession.sql(
        flights.build_clean_flights_query("{reports}"), reports=reports_df
    )
    assert values(cleaned_df, "is_arrival_delayed") == [False, True, False]
    kpis_df = flights.add_flight_kpis(table("flight_ops", arr_delay_min=delays))
    assert values(kpis_df, "on_time") == [1, 0, 0]


def test_rolling_mean_requires_seven_days_of_data(table):
    flights_df = table(
        "flight_ops", flight_date=map(day, range(1, 9)), arr_delay_min=range(1, 9)
    )
    trend_df = flights.compute_daily_rolling_mean(
        flights_df, "flight_date", "arr_delay_min", "daily", "rolling"
    )
    assert values(trend_df, "rolling") == [None] * 6 + [4, 5]


@pytest.mark.parametrize("numbers", [[7.0, 7.0], [-1.5, 0.0, 0.25, 2.5, 2.5]])
def test_histogram_matches_numpy(spark, numbers):
    df = create_local_df(spark, [(x,) for x in (*numbers, None)], "x double")
    counts, edges = np.histogram(numbers, 4)
    expected = list(zip(range(4), edges, edges[1:], counts, strict=False))
    assert (
        sorted(collect_tuples(distribution.compute_histogram(df, "x", 4))) == expected
    )


def test_histogram_is_exact_over_full_int64_range(spark):
    df = create_local_df(spark, [(-(2**63),), (-1,), (0,), (2**63 - 1,)], "x long")
    assert values(
        distribution.compute_histogram(df, "x", 2).orderBy("bin_no"), "row_count"
    ) == [2, 2]


def test_density_is_empty_for_constant_column(spark):
    assert (
        distribution.density(
            create_local_df(spark, [(3,), (3,)], "x long"), "x"
        ).collect()
        == []
    )


def test_training_set_requires_readings_only_for_ground_rows(table):
    training_df = build_ground_training_set(
        table("aircraft_states", on_ground=[True, False, None])
    )
    assert collect_tuples(training_df.select("on_ground", "altitude", "velocity")) == [
        (False, 0, 0)
    ]


def test_states_are_filtered_by_bounding_box_aircraft_and_poll_time(table):
    early, late = (
        dt.datetime(2025, 3, number, tzinfo=dt.timezone.utc) for number in (1, 2)
    )
    states_df = table(
        "aircraft_states",
        icao24="abcd",
        latitude=[0, 1, 1, 1.01],
        longitude=[2, 3, None, 3],
        query_time_bq=[early, late, late, late],
    )
    bbox = BoundingBox(south=0, north=1, west=2, east=3)
    assert values(states_df.filter(build_state_filter(bbox)), "icao24") == ["a", "b"]
    assert values(
        states_df.filter(build_state_filter(None, ["a", "c"], late)), "icao24"
    ) == ["c"]


@pytest.mark.parametrize(
    "bounds",
    [(-91, 0, 0, 0), (0, 91, 0, 0), (0, 0, -181, 0), (0, 0, 0, 181), (1, 0, 0, 0)],
)
def test_bounding_box_rejects_invalid_bounds(bounds):
    with pytest.raises(ValueError, match="must rise within"):
        BoundingBox(*bounds)


def test_price_operators_are_independent_of_block_size(spark, roughened_dir):
    raw_bars_df, quotes_df = (
        read_table(spark, roughened_dir, t) for t in ("price_bars", "price_ticks")
    )
    results_by_query = {
        price_sql.SERIES_CHECKS: bars.compute_series_checks(
            raw_bars_df, lines_per_block=3
        ),
        price_sql.BAR_FEATURES: bars.compute_price_features(
            bars.clean_bars(raw_bars_df), block_seconds=500
        ),
        price_sql.BAR_LIVE_FEATURES: bars.clean_bars_with_quotes(
            raw_bars_df, quotes_df, block_seconds=90
        ),
        price_sql.PRICE_CHANGE_KPIS: bars.compute_price_kpis(
            bars.clean_bars(raw_bars_df), block_seconds=7211
        ),
        price_sql.GAP_FILLED_TICKS: ticks.forward_fill_quotes(
            quotes_df, block_minutes=7
        ),
        price_sql.CANDLES: ticks.merge_candles(ticks.ticks_to_candles(quotes_df, 300)),
    }
    for query, result_df in results_by_query.items():
        assert_matches_sql(
            result_df.drop("volume", *ticks.CANDLE_BOUNDARY_COLUMNS),
            roughened_dir,
            query,
        )
