"""Test approximate quantile jobs: quantiles must be within tolerance and other values exact."""

import pytest

from millrace.plans.airlines import dashboard
from millrace.plans.subscriptions import viewing_quality
from millrace.plans.subscriptions.sql import DEDUPLICATED_VIEWINGS
from tests.support.tables import (
    assert_matches_sql,
    is_near_quantile,
    query,
    collect_dicts,
)

QUANTILE_RANK_TOLERANCE = 0.001


def get_deduplicated_minutes(data_dir):
    """Return the number of deduplicated viewings and their non-null durations in minutes."""
    minutes = query(data_dir, DEDUPLICATED_VIEWINGS)["watch_duration_minutes"]
    return len(minutes), minutes.drop_null().to_pylist()


def assert_outlier_bounds(stats, row_count, minutes):
    q1, q3 = stats["q1"], stats["q3"]
    assert is_near_quantile(
        q1, minutes, 0.25, QUANTILE_RANK_TOLERANCE
    ) and is_near_quantile(q3, minutes, 0.75, QUANTILE_RANK_TOLERANCE)
    lower = q1 - 1.5 * (q3 - q1)
    upper = q3 + 1.5 * (q3 - q1)
    outlier_count = sum(not lower <= value <= upper for value in minutes)
    exact_fields = "iqr", "lower_bound", "upper_bound", "total_rows", "outlier_count"
    assert [stats[name] for name in exact_fields] == [
        q3 - q1,
        lower,
        upper,
        row_count,
        outlier_count,
    ]
    assert stats["pct_outliers"] == pytest.approx(
        100 * outlier_count / row_count, abs=0.005
    )


def assert_capping_stats(stages, minutes):
    after, before = sorted(stages, key=lambda row: row["stage"])
    assert (before["stage"], after["stage"]) == (
        "Before Winsorization",
        "After Winsorization",
    )
    assert (before["min_value"], before["max_value"]) == (min(minutes), max(minutes))
    assert is_near_quantile(after["min_value"], minutes, 0.01, QUANTILE_RANK_TOLERANCE)
    assert is_near_quantile(after["max_value"], minutes, 0.99, QUANTILE_RANK_TOLERANCE)
    assert all(
        is_near_quantile(row["median_value"], minutes, 0.5, QUANTILE_RANK_TOLERANCE)
        for row in stages
    )


def test_iqr_outliers(spark, data_dir):
    [stats] = collect_dicts(viewing_quality.watch_iqr_outliers(spark, data_dir))
    assert_outlier_bounds(stats, *get_deduplicated_minutes(data_dir))


def test_capping_summary(spark, data_dir):
    stages = collect_dicts(viewing_quality.watch_capping_summary(spark, data_dir))
    assert_capping_stats(stages, get_deduplicated_minutes(data_dir)[1])


def test_quality_job(spark, data_dir, warehouse):
    capped_df = viewing_quality.watch_quality_job(spark, data_dir, warehouse)
    assert_matches_sql(
        capped_df.drop("minutes_watched_capped"), data_dir, DEDUPLICATED_VIEWINGS
    )

    row_count, minutes = get_deduplicated_minutes(data_dir)
    pairs = (
        capped_df.select("watch_duration_minutes", "minutes_watched_capped")
        .distinct()
        .collect()
    )
    lower, *_, upper = sorted(capped for _, capped in pairs if capped is not None)
    assert is_near_quantile(lower, minutes, 0.01, QUANTILE_RANK_TOLERANCE)
    assert is_near_quantile(upper, minutes, 0.99, QUANTILE_RANK_TOLERANCE)
    for value, capped in pairs:
        assert capped == (None if value is None else min(max(value, lower), upper))

    assert_outlier_bounds(
        warehouse.last_report("watch_outliers")[0], row_count, minutes
    )
    assert_capping_stats(warehouse.last_report("watch_capping"), minutes)
    assert {"stage": "after", "total_rows": row_count} in warehouse.last_report(
        "watch_dedup_counts"
    )


def test_reports_on_empty_input(spark, empty_dir):
    [outlier_stats] = viewing_quality.watch_iqr_outliers(spark, empty_dir).collect()
    assert tuple(outlier_stats) == (None, None, None, None, None, 0, 0, None)
    stages = viewing_quality.watch_capping_summary(spark, empty_dir).collect()
    assert [tuple(stage)[1:] for stage in stages] == [(None, None, None)] * 2
    assert viewing_quality.watch_quality_job(spark, empty_dir).collect() == []


def test_route_delay_quartiles(spark, data_dir):
    sql = """SELECT origin, dest, list(arr_delay_min) AS delays FROM flight_ops
             WHERE origin || dest IS NOT NULL AND arr_delay_min IS NOT NULL GROUP BY ALL"""
    delays_by_route = {
        (r["origin"], r["dest"]): r["delays"] for r in query(data_dir, sql).to_pylist()
    }
    route_summaries = dashboard.route_delay_quartiles(spark, data_dir).collect()
    assert len(route_summaries) == len(delays_by_route)
    for origin, dest, flight_count, *stats in route_summaries:
        delays = delays_by_route[origin, dest]
        assert (flight_count, stats[0], stats[-1]) == (
            len(delays),
            min(delays),
            max(delays),
        )
        assert stats == sorted(stats)
        for value, quantile in zip(stats[1:-1], (0.25, 0.5, 0.75), strict=True):
            assert is_near_quantile(value, delays, quantile, 0.01)
