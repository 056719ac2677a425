"""The churn panel: one row per subscriber profile and month, including inactive months.

Two builds produce the same rows. The staged build uses intermediate tables that analysts can
inspect: calendar, monthly activity, filled activity. The direct build collects each user's active
months into a single row, joins once and explodes the calendar last, so the user-month rows,
by far the largest dataset, are never shuffled or sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    arrays_zip,
    avg,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    datediff,
    expr,
    inline,
    last_day,
    lead,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    struct,
    trunc,
    try_element_at,
    when,
)

from millrace.functions.numeric import null_to_zero, stable_sum
from millrace.functions.times import months_since_epoch, month_start
from millrace.operators.features import day_of_month_bit
from millrace.operators.joins import salted_join

LABEL = "churn_next_month"
PROFILE_COLUMNS = ("subscription_plan", "country", "age")
ROLLING_MONTHS = 3
ROLLING_SUMS = {"r3_sess": "sessions", "r3_min": "minutes"}
# Sentinel for the previous month's start date in a panel's first month.
PRE_HISTORY_DATE = "1900-01-01"

_USER_MONTH_KEY = ("user_id", "month")


@dataclass(frozen=True)
class MonthRange:
    """A range of `length` consecutive months starting at `first`, a `months_since_epoch` value."""

    first: int
    length: int

    @classmethod
    def spanning(cls, df: DataFrame, date_col: str) -> MonthRange:
        """Return the range covering all dates in `date_col`, or an empty range if there are none."""
        first, last = df.agg(
            months_since_epoch(F.min(date_col)), months_since_epoch(F.max(date_col))
        ).first()
        return cls(0, 0) if first is None else cls(first, last - first + 1)

    @property
    def last(self) -> int:
        return self.first + self.length - 1

    def labelled(self) -> MonthRange:
        """Return all months except the last, whose next-month label is not known yet."""
        return MonthRange(self.first, max(self.length - 1, 0))

    def tail(self, num_months: int) -> MonthRange:
        """Return the last `num_months` months, or the whole range if it is shorter."""
        num_months = min(num_months, self.length)
        return MonthRange(self.last - num_months + 1, num_months)

    def start_date(self) -> Column:
        """Return the first day of the first month."""
        return month_start(lit(self.first))

    def months(self) -> Column:
        """Return a constant array with each month's index (`month_no`) and start date (`month`)."""
        indices = F.slice(sequence(lit(self.first), lit(self.last + 1)), 1, self.length)
        step = expr("INTERVAL 1 MONTH")
        start_dates = sequence(self.start_date(), month_start(lit(self.last + 1)), step)
        return arrays_zip(
            indices.alias("month_no"),
            F.slice(start_dates, 1, self.length).alias("month"),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with the first day of each month."""
        return spark.range(self.first, self.last + 1, 1, 1).select(
            month_start(col("id").cast("int")).alias("month")
        )


def _drop_null_user_ids(df: DataFrame) -> DataFrame:
    return df.filter(col("user_id").isNotNull())


def aggregate_monthly_activity(
    history: DataFrame, *, detailed: bool = False
) -> DataFrame:
    """Aggregate sessions and minutes per user and active month, without deduplicating records.

    `detailed` adds the distinct day count, mean duration and last watch date. Minutes use a stable
    sum; otherwise rounding errors could differ between builds for very active accounts.
    """
    minutes_col = "watch_duration_minutes"
    aggregates = [
        count("*").alias("sessions"),
        null_to_zero(stable_sum(minutes_col)).alias("minutes"),
    ]
    if detailed:
        active_days = bit_count(bit_or(day_of_month_bit("watch_date"))).cast("long")
        aggregates += [
            active_days.alias("unique_days_watched"),
            avg(minutes_col).alias("avg_watch_duration"),
            F.max("watch_date").alias("last_watch_date"),
        ]
    valid_history = _drop_null_user_ids(history).filter(col("watch_date").isNotNull())
    return valid_history.groupBy(
        "user_id", trunc("watch_date", "month").alias("month")
    ).agg(*aggregates)


def build_entity_month_grid(entities: DataFrame, calendar: MonthRange) -> DataFrame:
    """Explode each row of `entities` into one row per month, adding `month_no` and `month`."""
    return entities.select("*", inline(calendar.months()))


def _collect_activity_by_month(activity: DataFrame) -> DataFrame:
    """Collect each user's metrics into a map keyed by month index. The calendar bounds its size."""
    metric_cols = [name for name in activity.columns if name not in _USER_MONTH_KEY]
    entry = struct(months_since_epoch("month"), struct(*metric_cols))
    by_month = map_from_entries(collect_list(entry))
    return (
        activity.repartition("user_id")
        .groupBy("user_id")
        .agg(by_month.alias("_activity"))
    )


def _get_monthly_metric(name: str, month_offset: int = 0) -> Column:
    """Look up a metric in `_activity` at the row's month plus `month_offset`, defaulting to 0."""
    return null_to_zero(
        try_element_at("_activity", col("month_no") + month_offset)[name]
    )


def fill_missing_months(
    users: DataFrame, activity: DataFrame, calendar: MonthRange
) -> DataFrame:
    """Return sessions and minutes for every distinct user and month, filling gaps with 0."""
    user_ids = _drop_null_user_ids(users).select("user_id").distinct()
    grid = build_entity_month_grid(
        user_ids.join(_collect_activity_by_month(activity), "user_id", "left"), calendar
    )
    return grid.select(
        *_USER_MONTH_KEY,
        *(_get_monthly_metric(n).alias(n) for n in ROLLING_SUMS.values()),
    )


def add_rolling_sums(
    filled_activity: DataFrame,
    columns: Mapping[str, str],
    num_months: int = ROLLING_MONTHS,
) -> DataFrame:
    """Add rolling sums over the last `num_months` months, including the current one.

    `columns` maps output names to source columns. The input must have one row per user and month.
    """
    window = (
        Window.partitionBy("user_id").orderBy("month").rowsBetween(1 - num_months, 0)
    )
    return filled_activity.withColumns(
        {name: F.sum(source).over(window) for name, source in columns.items()}
    )


def add_next_month_label(filled_activity: DataFrame) -> DataFrame:
    """Add the churn label: 1 if the next month has no sessions, else 0; null in the last month."""
    next_sessions = lead("sessions").over(
        Window.partitionBy("user_id").orderBy("month")
    )
    return filled_activity.withColumn(LABEL, (next_sessions == 0).cast("long"))


def build_staged_panel(
    users: DataFrame,
    filled_activity: DataFrame,
    profile_cols: Sequence[str] = PROFILE_COLUMNS,
) -> DataFrame:
    """Build the labelled panel from the output of `fill_missing_months`."""
    labelled = add_next_month_label(
        add_rolling_sums(filled_activity, ROLLING_SUMS)
    ).filter(col(LABEL).isNotNull())
    joined = salted_join(
        _drop_null_user_ids(users).select("user_id", *profile_cols), labelled, "user_id"
    )
    return joined.select(*_USER_MONTH_KEY, *ROLLING_SUMS, *profile_cols, LABEL)


def _extended_feature_columns(calendar: MonthRange) -> list[Column]:
    month = col("month")
    month_end = last_day("month")
    previous_start = when(
        col("month_no") > calendar.first, add_months(month, -1)
    ).otherwise(lit(PRE_HISTORY_DATE).cast("date"))
    active_months_to_date = F.filter(
        map_keys("_activity"), lambda m: m <= col("month_no")
    )
    last_watch = try_element_at("_activity", array_max(active_months_to_date))[
        "last_watch_date"
    ]
    return [
        _get_monthly_metric("unique_days_watched").alias("unique_days_watched"),
        _get_monthly_metric("avg_watch_duration").alias("avg_watch_duration"),
        datediff(month, previous_start)
        .cast("long")
        .alias("days_since_last_month_start"),
        datediff(month_end, last_watch).cast("long").alias("days_since_last_watch"),
    ]


def build_direct_panel(
    users: DataFrame,
    history: DataFrame,
    calendar: MonthRange,
    profile_cols: Sequence[str] = PROFILE_COLUMNS,
    *,
    extended: bool = False,
    keep_unlabelled: bool = False,
) -> DataFrame:
    """Build the panel directly from profiles and raw history. No feature uses future months.

    `extended` adds active days, mean duration and recency. `keep_unlabelled` keeps the
    calendar's last month, whose label is not known yet, so that it can be scored.
    """
    activity = aggregate_monthly_activity(history, detailed=extended)
    profiles = _drop_null_user_ids(users).select("user_id", *profile_cols)
    month_range = calendar if keep_unlabelled else calendar.labelled()
    grid = salted_join(
        profiles, _collect_activity_by_month(activity), "user_id", "left"
    ).select("*", inline(month_range.months()))
    offsets = range(1 - ROLLING_MONTHS, 1)
    sums = [
        sum(_get_monthly_metric(source, offset) for offset in offsets).alias(name)
        for name, source in ROLLING_SUMS.items()
    ]
    label = when(
        col("month_no") < calendar.last,
        (_get_monthly_metric("sessions", 1) == 0).cast("long"),
    )
    extended_cols = _extended_feature_columns(calendar) if extended else []
    return grid.select(
        *_USER_MONTH_KEY, *sums, *extended_cols, *profile_cols, label.alias(LABEL)
    )
