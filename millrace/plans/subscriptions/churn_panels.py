"""Build and validate the subscriber-by-month churn panel."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from millrace.operators import panel, quality
from millrace.operators.features import MINUTE_DECIMALS
from millrace.operators.joins import apply_partitioned_by_key
from millrace.operators.panel import MonthRange
from millrace.plans.jobs import job
from millrace.session import run_concurrently
from millrace.sources.tables import InputSource, read_table
from millrace.sources.warehouse import Warehouse
from millrace.storage import materialize

PANEL_TABLE = "churn_panel"


def load_panel_inputs(
    spark: SparkSession,
    data_dir: InputSource,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> tuple[DataFrame, DataFrame, MonthRange]:
    """Return the subscriber profiles, the raw watch history, and the month range it spans.

    A single outlier date extends the calendar for every user. Use `start` (inclusive) and `end`
    (exclusive) to filter out such dates.
    """
    history_df = read_table(spark, data_dir, "watch_history")
    if start:
        history_df = history_df.filter(col("watch_date") >= start)
    if end:
        history_df = history_df.filter(col("watch_date") < end)
    calendar = MonthRange.spanning(history_df, "watch_date")
    return read_table(spark, data_dir, "subscribers"), history_df, calendar


def _validate_labels(warehouse: Warehouse, rows: DataFrame) -> None:
    counts = dict(quality.count_label_classes(rows, panel.LABEL).collect())
    warehouse.report("churn_panel_labels", counts)
    if counts["null_labels"]:
        raise RuntimeError(
            f"{counts['null_labels']} rows of the churn panel have no label"
        )


def _publish_staged_panel(
    warehouse: Warehouse,
    users_df: DataFrame,
    history_df: DataFrame,
    calendar: MonthRange,
) -> DataFrame:
    spark = warehouse.spark
    activity_df, _ = run_concurrently(
        spark,
        lambda: warehouse.replace_table(
            "activity_monthly", panel.aggregate_monthly_activity(history_df)
        ),
        lambda: warehouse.replace_table("calendar_months", calendar.to_frame(spark)),
    )
    filled_df = panel.fill_missing_months(users_df, activity_df, calendar)
    saved_activity_df = warehouse.replace_table("activity_filled", filled_df)
    staged_df = panel.build_staged_panel(users_df, saved_activity_df)
    return warehouse.replace_table(
        PANEL_TABLE, staged_df, check=partial(_validate_labels, warehouse)
    )


@job
def churn_panel(
    spark: SparkSession,
    data_dir: InputSource,
    warehouse: Warehouse | None = None,
    *,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Replace the monthly panel of rolling three-month activity and next-month churn labels.

    The calendar, monthly activity and gap-filled activity are saved as separate tables.
    The job reports class counts. If any label is null, it fails and keeps the existing panel.
    `start` and `end` filter the watch history by date.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    return _publish_staged_panel(
        warehouse, *load_panel_inputs(spark, data_dir, start, end)
    )


@job
def churn_panel_extended(
    spark: SparkSession,
    data_dir: InputSource,
    warehouse: Warehouse | None = None,
    *,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Replace the churn panel, adding features for days watched, mean duration and recency."""
    warehouse = warehouse or Warehouse.trial(spark)
    extended_df = panel.build_direct_panel(
        *load_panel_inputs(spark, data_dir, start, end), extended=True
    )
    return warehouse.replace_table(PANEL_TABLE, extended_df)


@job
def monthly_activity_filled(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return sessions and minutes per user and month, filling inactive months with zeros."""
    users_df, history_df, calendar = load_panel_inputs(spark, data_dir)
    return panel.fill_missing_months(
        users_df, panel.aggregate_monthly_activity(history_df), calendar
    )


@job
def panel_label_check(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return the churn panel's row count, null label count and class balance."""
    return quality.count_label_classes(
        panel.build_direct_panel(*load_panel_inputs(spark, data_dir)), panel.LABEL
    )


@job
def panel_equivalence_check(
    spark: SparkSession, data_dir: InputSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare the direct panel with the staged panel and with one built from deduplicated inputs.

    The first comparison must show no differences. The second shows the effect of duplicate inputs.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    users_df, history_df, calendar = load_panel_inputs(spark, data_dir)

    def build_deduplicated_panel(
        watch_events_df: DataFrame, profiles_df: DataFrame
    ) -> DataFrame:
        return panel.build_direct_panel(
            profiles_df, watch_events_df.distinct(), calendar
        )

    direct_df, staged_df, deduplicated_df = (
        panel_df.withColumn("r3_min", F.round("r3_min", MINUTE_DECIMALS))
        for panel_df in (
            panel.build_direct_panel(users_df, history_df, calendar),
            _publish_staged_panel(warehouse, users_df, history_df, calendar),
            apply_partitioned_by_key(
                build_deduplicated_panel,
                "user_id",
                history_df,
                materialize(users_df.distinct()),
            ),
        )
    )
    comparison_panels = {"staged": staged_df, "distinct_inputs": deduplicated_df}
    return quality.compare_tables(direct_df, comparison_panels, panel.LABEL)
