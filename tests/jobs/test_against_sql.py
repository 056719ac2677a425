"""Test that each job expressible in SQL returns the same rows as its reference query."""

import pytest

from millrace.operators import joins
from millrace.plans.airlines import sql as airlines
from millrace.plans.jobs import get_all_jobs
from millrace.plans.landing import sql as landing
from millrace.plans.prices import sql as prices
from millrace.plans.retail import sql as retail
from millrace.plans.subscriptions import sql as subscriptions
from millrace.plans.telemetry import sql as telemetry
from tests.support.plans import settings
from tests.support.tables import assert_matches_sql

SQL_BY_JOB = {
    "airline_kpi_export": airlines.FLIGHT_KPIS,
    "carrier_on_time_rate": airlines.CARRIER_ON_TIME_RATE,
    "daily_delay_trend": airlines.DAILY_DELAY_TREND,
    "delay_histogram": airlines.DELAY_HISTOGRAM,
    "delay_density": airlines.DELAY_DENSITY,
    "airline_chart_annotations": airlines.CHART_ANNOTATIONS,
    "top_routes_by_load": airlines.TOP_ROUTES_BY_LOAD,
    "airline_kpi_cards": airlines.KPI_CARDS,
    "airline_kpi_drilldown": airlines.KPI_DRILLDOWN,
    "airline_economics_trend": airlines.AIRLINE_ECONOMICS_TREND,
    "cost_revenue_grid": airlines.COST_REVENUE_GRID,
    "landing_inventory": landing.LANDING_INVENTORY,
    "price_input_completeness": prices.INPUT_COMPLETENESS,
    "bar_series_checks": prices.SERIES_CHECKS,
    "price_history_curation": prices.CURATED_HISTORY,
    "bar_features": prices.BAR_FEATURES,
    "bar_live_features": prices.BAR_LIVE_FEATURES,
    "price_change_kpis": prices.PRICE_CHANGE_KPIS,
    "tick_stream_ingest": prices.DATED_TICKS,
    "tick_enrichment_stream": prices.ENRICHED_TICKS,
    "latest_price_stream": prices.LATEST_PRICES,
    "tick_candles_stream": prices.CANDLES,
    "live_vs_batch_view": prices.LIVE_VS_BATCH,
    "tick_freshness": prices.NEWEST_TICKS,
    "tick_gap_fill": prices.GAP_FILLED_TICKS,
    "retail_kpi_job": retail.TRAILING_MONTHLY_REVENUE,
    "margin_kpi_job": retail.QUARTERLY_MARGINS,
    "west_sub_categories": retail.WEST_SUB_CATEGORIES,
    "ship_mode_counts": retail.SHIP_MODE_COUNTS,
    "top_profit_customers": retail.TOP_PROFIT_CUSTOMERS,
    "east_technology_discount": retail.EAST_TECHNOLOGY_DISCOUNT,
    "segment_customer_counts": retail.SEGMENT_CUSTOMER_COUNTS,
    "loss_making_sub_categories": retail.LOSS_MAKING_SUB_CATEGORIES,
    "product_sales_totals": retail.PRODUCT_SALES_TOTALS,
    "top_states_per_region": retail.TOP_STATES_PER_REGION,
    "most_improved_sub_categories": retail.MOST_IMPROVED_SUB_CATEGORIES,
    "best_sub_category_per_region": retail.BEST_SUB_CATEGORY_PER_REGION,
    "phones_yearly_growth": retail.PHONES_YEARLY_GROWTH,
    "corporate_moving_average": retail.CORPORATE_MOVING_AVERAGE,
    "margin_slices": retail.MARGIN_SLICES,
    "year_coverage": retail.YEAR_COVERAGE,
    "churn_panel": subscriptions.CHURN_PANEL,
    "churn_panel_extended": subscriptions.CHURN_PANEL_EXTENDED,
    "monthly_activity_filled": subscriptions.MONTHLY_ACTIVITY_FILLED,
    "panel_label_check": subscriptions.PANEL_LABEL_CHECK,
    "panel_equivalence_check": subscriptions.PANEL_EQUIVALENCE_CHECK,
    "churn_feature_table": subscriptions.CHURN_FEATURES,
    "churn_rate_by_segment": subscriptions.CHURN_RATE_BY_SEGMENT,
    "churn_top_plan_regions": subscriptions.CHURN_TOP_PLAN_REGIONS,
    "engagement_features": subscriptions.ENGAGEMENT_FEATURES,
    "content_completion_share": subscriptions.COMPLETION_SHARE,
    "subscription_row_counts": subscriptions.SUBSCRIPTION_ROW_COUNTS,
    "subscriber_missingness": subscriptions.SUBSCRIBER_MISSINGNESS,
    "plan_missingness_by_country": subscriptions.PLAN_MISSINGNESS_BY_COUNTRY,
    "watch_duplicate_groups": subscriptions.WATCH_DUPLICATE_GROUPS,
    "watch_dedup": subscriptions.DEDUPLICATED_VIEWINGS,
    "anomaly_flag_summary": subscriptions.ANOMALY_FLAG_SUMMARY,
    "ground_label_check": telemetry.GROUND_LABEL_COUNTS,
    "states_in_box": telemetry.STATES_IN_BOX,
}


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        get_all_jobs()[name](spark, data_dir), data_dir, SQL_BY_JOB[name]
    )


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        get_all_jobs()[name](spark, empty_dir), empty_dir, SQL_BY_JOB[name]
    )


@pytest.mark.parametrize(
    "name",
    [
        "churn_feature_table",
        "churn_panel",
        "churn_panel_extended",
        "panel_equivalence_check",
        "content_completion_share",
        "landing_inventory",
        "live_vs_batch_view",
        "tick_enrichment_stream",
    ],
)
def test_job_matches_reference_sql_with_skew_joins_and_no_broadcast(
    spark, roughened_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "HOT_ROWS", 2)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(
            get_all_jobs()[name](spark, roughened_dir), roughened_dir, SQL_BY_JOB[name]
        )
