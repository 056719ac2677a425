"""Test that physical plans retain the optimizations needed at scale."""

import re

import pytest

from millrace.operators import bars, ordering, volatility
from millrace.operators.flights import FlightFilter
from millrace.plans.jobs import get_all_jobs
from millrace.sources.tables import read_table
from tests.support.plans import get_final_plan, settings


@pytest.fixture
def plan_of(spark, small_dir):
    def get_job_plan(name):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            plan = get_final_plan(get_all_jobs()[name](spark, small_dir))
        assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
        return plan

    return get_job_plan


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("west_sub_categories", "EqualTo(region,West)"),
        ("margin_slices", "EqualTo(sub_category,Tables)"),
        ("most_improved_sub_categories", "GreaterThanOrEqual(order_date,2016-01-01)"),
        ("states_in_box", "GreaterThanOrEqual(latitude,34.0)"),
        ("arrival_delay_regression", "EqualTo(cancelled,0.0)"),
        ("ontime_archive_audit", "StringStartsWith(file_path,ontime/)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name)


def test_unused_columns_are_pruned(plan_of):
    assert "ReadSchema: struct<customer_id:string,profit:double>" in plan_of(
        "top_profit_customers"
    )


@pytest.mark.parametrize("name", ["live_vs_batch_view", "price_explanations"])
def test_small_lookup_join_does_not_shuffle_ticks(plan_of, name):
    assert "hashpartitioning" not in plan_of(name)


@pytest.mark.parametrize("name", ["bar_features", "tick_gap_fill"])
def test_block_boundaries_reuse_block_exchange(plan_of, name):
    assert re.search(r"ReusedExchange .*_block", plan_of(name))


def test_price_features_reuse_as_of_join_partitioning(spark, small_dir):
    raw_bars_df, ticks_df = (
        read_table(spark, small_dir, name) for name in ("price_bars", "price_ticks")
    )

    def count_shuffles(keep_blocks):
        joined_df = bars.clean_bars_with_quotes(
            raw_bars_df, ticks_df, keep_blocks=keep_blocks
        )
        return get_final_plan(bars.compute_price_features(joined_df)).count(
            "- Exchange"
        )

    assert count_shuffles(keep_blocks=True) == count_shuffles(keep_blocks=False) - 1


def test_latest_ticks_are_limited_before_shuffle(plan_of):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial", plan_of("tick_freshness")
    )


def test_direct_panel_has_no_shuffle_or_sort_after_join(plan_of):
    post_join_plan = plan_of("panel_label_check").split("SortMergeJoin")[0]
    assert "month_no" in post_join_plan
    assert not re.search("hashpartitioning|Sort |Window", post_join_plan)


def test_dedup_and_monthly_aggregation_share_one_shuffle(plan_of):
    plan = plan_of("panel_equivalence_check")
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    # Only the panel built from raw watch history shuffles by user and month, after partial aggregation.
    assert [key.count("#") for key in shuffle_keys if "," in key] == [2]


def test_completion_share_uses_single_shuffle(plan_of):
    assert plan_of("content_completion_share").count("- Exchange") == 1


def test_each_message_is_parsed_once(plan_of):
    assert plan_of("ground_live_classification").count("from_json") == 1


def test_dashboard_filters_are_pushed_down(spark, small_dir):
    day, carrier, origin, dest, *_ = (
        read_table(spark, small_dir, "flight_ops").dropna().first()
    )
    flight_filter = FlightFilter(day, day, [carrier, "??"], [f"{origin} - {dest}"])
    plan = get_final_plan(
        get_all_jobs()["airline_kpi_cards"](spark, small_dir, only=flight_filter)
    )
    date_predicates = (
        f"{op}ThanOrEqual(flight_date,{day})" for op in ("Greater", "Less")
    )
    assert all(
        predicate in plan
        for predicate in (*date_predicates, "In(carrier", f"EqualTo(dest,{dest})")
    )


def test_volatility_windows_are_not_partitioned_by_asset_alone(
    spark, small_dir, monkeypatch
):
    plans = []
    original_materialize = ordering.materialize
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda df: plans.append(get_final_plan(df)) or original_materialize(df),
    )
    volatility_df = volatility.compute_realized_volatility(
        bars.clean_bars(read_table(spark, small_dir, "price_bars"))
    )
    partition_columns = re.findall(
        r"windowspecdefinition\(asset#\d+, ([a-z_]+)",
        "".join([*plans, get_final_plan(volatility_df)]),
    )
    assert set(partition_columns) == {"_block", "_stretch"}
