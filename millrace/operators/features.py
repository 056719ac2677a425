"""Per-subscriber churn features from profiles and viewing history."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    bit_count,
    bit_or,
    btrim,
    call_function,
    col,
    concat,
    count,
    count_if,
    datediff,
    dayofmonth,
    isnull,
    length,
    lit,
    split,
    trunc,
    try_divide,
    when,
)

from millrace.functions.columns import ColumnLike, as_column, unpivot_metrics
from millrace.functions.numeric import indicator, rounded_ratio
from millrace.operators.joins import LookupTable, salted_join

# Total minutes above which a subscriber counts as a binge watcher.
BINGE_TOTAL_MINUTES = 500
# Inclusive bounds of the middle bucket, and the labels of the three buckets.
WATCH_TIME_BUCKETS = (100, 300, ("Low", "Medium", "High"))
RECENCY_BUCKETS = (30, 90, ("Active", "Dormant", "Inactive"))
UNKNOWN_BUCKET = "Unknown"
# Round minute totals to this many decimals before comparing, so summation order has no effect.
MINUTE_DECIMALS = 6


def add_churn_label(
    users: DataFrame, user_col: str = "user_id", active_col: str = "is_active"
) -> DataFrame:
    """Replace the activity flag with `churn_label` (1 = inactive) and drop rows with a null ID."""
    labelled = users.withColumn("churn_label", (~col(active_col)).cast("long"))
    return labelled.filter(col(user_col).isNotNull()).drop(active_col)


def bucketize(
    value: ColumnLike, low: float, high: float, labels: Sequence[str]
) -> Column:
    """Label a value as below, within or above [`low`, `high`]. Nulls map to `UNKNOWN_BUCKET`."""
    value = as_column(value)
    below, within, above = labels
    return (
        when(value < low, below)
        .when(value <= high, within)
        .when(value > high, above)
        .otherwise(UNKNOWN_BUCKET)
    )


def threshold_flag(value: ColumnLike, threshold: float) -> Column:
    """Return 1 if the value exceeds the threshold, otherwise 0 (including for null)."""
    return indicator(as_column(value) > threshold)


def feature_cross(columns: Sequence[str], separator: str = "_") -> Column:
    """Concatenate categorical columns into one feature, which is null if any input is null."""
    parts = [part for name in columns for part in (lit(separator), col(name))]
    return concat(*parts[1:])


def missing_flag(value: ColumnLike) -> Column:
    """Return 1 if the value is null, otherwise 0."""
    return isnull(value).cast("long")


def aggregate_viewing_history(history: DataFrame, as_of: dt.date) -> DataFrame:
    """Aggregate history per user: viewing count, total minutes, mean rating, recency at `as_of`."""
    return (
        history.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            count("*").alias("viewings"),
            F.sum("watch_duration_minutes").alias("total_minutes"),
            avg("user_rating").alias("avg_rating"),
            F.max("watch_date").alias("last_watch_date"),
        )
        .withColumn(
            "days_since_last_watch",
            datediff(lit(as_of), "last_watch_date").cast("long"),
        )
    )


def assemble_features(
    profiles: DataFrame, history: DataFrame, as_of: dt.date
) -> DataFrame:
    """Add the engineered features to every profile row.

    History is aggregated to one row per user before the join, so duplicate profiles cause no
    fan-out or inflated totals. `watch_time_bucket` is null for users with no viewing history.
    """
    joined = salted_join(
        profiles, aggregate_viewing_history(history, as_of), "user_id", "left"
    )
    minutes = F.round("total_minutes", MINUTE_DECIMALS)
    has_watched = col("viewings").isNotNull()
    return joined.select(
        *profiles.columns,
        feature_cross(["subscription_plan", "country"]).alias("plan_region_combo"),
        "total_minutes",
        threshold_flag(minutes, BINGE_TOTAL_MINUTES).alias("flag_binge"),
        when(has_watched, bucketize(minutes, *WATCH_TIME_BUCKETS)).alias(
            "watch_time_bucket"
        ),
        "days_since_last_watch",
        missing_flag("age").alias("is_missing_age_band"),
        missing_flag("avg_rating").alias("is_missing_avg_rating"),
    )


def compute_churn_rate_by(
    df: DataFrame, keys: Sequence[ColumnLike], label_col: str
) -> DataFrame:
    """Compute user counts and churn rate per group. Unlabelled rows count towards the total."""
    churned_count = count_if(col(label_col) == 1)
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("total_users"), churned_count.alias("churned_users"))
        .withColumn(
            "churn_rate", rounded_ratio("churned_users", "total_users", places=3)
        )
    )


def compute_churn_rate_by_segment(
    df: DataFrame, segments: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Compute churn rates for several segmentations in one pass, excluding null segments."""
    unpivoted = df.select(label_col, unpivot_metrics(segments, "segment_by", "segment"))
    return compute_churn_rate_by(
        unpivoted.dropna(subset=["segment"]), ["segment_by", "segment"], label_col
    )


def day_of_month_bit(date: ColumnLike) -> Column:
    """Encode the day of month as a bitmask. OR the masks to count distinct days without a shuffle."""
    return call_function("shiftleft", lit(1).cast("long"), dayofmonth(date))


def engagement_features(history: DataFrame) -> DataFrame:
    """Compute active days, longest daily streak, mean gap and device count per user and month."""
    per_device = (
        history.filter(col("user_id").isNotNull() & col("watch_date").isNotNull())
        .groupBy("user_id", trunc("watch_date", "month").alias("month"), "device_type")
        .agg(bit_or(day_of_month_bit("watch_date")).alias("days"))
    )
    monthly = per_device.groupBy("user_id", "month").agg(
        bit_or("days").alias("days"), count("device_type").alias("devices_used")
    )
    # Bit string from the last active day back to the first: "1" if active, "0" if inactive.
    day_bits = btrim(F.bin("days"), lit("0"))
    active_days = bit_count("days").cast("long")
    return monthly.select(
        "user_id",
        "month",
        active_days.alias("active_days"),
        length(array_max(split(day_bits, "0")))
        .cast("long")
        .alias("longest_streak_days"),
        try_divide(length(day_bits) - 1, active_days - 1).alias("mean_days_between"),
        "devices_used",
    )


def completion_share(viewings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute title counts and the completed share of known-duration titles per user and month.

    A title is completed when the month's positive watch minutes across all devices reach its
    duration, taken as the title's maximum positive duration in the catalogue.
    """
    minutes = col("watch_duration_minutes")
    duration = col("duration_minutes")
    durations = (
        movies.filter(duration > 0)
        .groupBy("movie_id")
        .agg(F.max(duration).alias("length"))
    )
    minutes_per_title = (
        viewings.dropna(subset=["user_id", "movie_id", "watch_date"])
        .groupBy("user_id", trunc("watch_date", "month").alias("month"), "movie_id")
        .agg(F.sum(when(minutes > 0, minutes)).alias("minutes"))
    )
    completed_count = count_if(
        F.round("minutes", MINUTE_DECIMALS) >= F.round("length", MINUTE_DECIMALS)
    )
    return (
        LookupTable(durations, "movie_id")
        .join(minutes_per_title, "left")
        .groupBy("user_id", "month")
        .agg(
            count("*").alias("titles_watched"),
            count("length").alias("titles_measured"),
            completed_count.alias("titles_completed"),
            try_divide(completed_count, count("length")).alias("completion_share"),
        )
    )
