"""Business rules for deduplicating subscription data and flagging anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from millrace.operators.quality import deduplicate_by_priority

MINUTES_COLUMN = "watch_duration_minutes"
CAPPED_MINUTES_COLUMN = "minutes_watched_capped"
# Deduplication key: records that match on these columns describe the same viewing.
VIEWING_KEY = ("user_id", "movie_id", "watch_date", "device_type")
# Duplicates are sorted by these columns in descending order, and the first record is kept.
DEDUP_PRIORITY_COLUMNS = ("progress_percentage", MINUTES_COLUMN, "user_rating")
# Viewing minutes are capped at these quantiles.
CAP_QUANTILES = (0.01, 0.99)
# Profile columns whose missing values are tracked.
TRACKED_PROFILE_COLUMNS = ("country", "subscription_plan", "age")

# Flag sessions above this threshold as binges, and out-of-range ages and durations as anomalies.
BINGE_SESSION_MINUTES = 480
VALID_AGE_RANGE = (10, 100)
VALID_MOVIE_MINUTES_RANGE = (15, 480)


def deduplicate_viewings(history: DataFrame) -> DataFrame:
    """Return the highest-priority record for each viewing."""
    return deduplicate_by_priority(history, VIEWING_KEY, DEDUP_PRIORITY_COLUMNS)


def viewing_anomaly_rules() -> dict[str, Column]:
    return {"flag_binge": col(MINUTES_COLUMN) > BINGE_SESSION_MINUTES}


def profile_anomaly_rules() -> dict[str, Column]:
    return {"flag_age_extreme": ~col("age").between(*VALID_AGE_RANGE)}


def movie_anomaly_rules() -> dict[str, Column]:
    return {
        "flag_duration_anomaly": ~col("duration_minutes").between(
            *VALID_MOVIE_MINUTES_RANGE
        )
    }
