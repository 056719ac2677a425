"""Data profiling and cleaning jobs for subscriber profiles and watch history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.operators import quality
from millrace.plans.jobs import job
from millrace.plans.subscriptions import rules
from millrace.plans.subscriptions.rules import CAPPED_MINUTES_COLUMN, MINUTES_COLUMN
from millrace.session import run_concurrently
from millrace.sources.tables import InputSource, read_table
from millrace.sources.warehouse import Warehouse
from millrace.storage import materialize

DEDUP_TABLE = "watch_history_dedup"
ROBUST_TABLE = "watch_history_robust"
# Stage labels used in capping summaries.
BEFORE_CAPPING = "Before Winsorization"
AFTER_CAPPING = "After Winsorization"


def _load_deduplicated_viewings(
    spark: SparkSession, data_dir: InputSource
) -> DataFrame:
    return rules.deduplicate_viewings(read_table(spark, data_dir, "watch_history"))


def _replace_dedup_table(warehouse: Warehouse, history: DataFrame) -> DataFrame:
    deduped_df = warehouse.replace_table(
        DEDUP_TABLE, rules.deduplicate_viewings(history)
    )
    warehouse.report(
        "watch_dedup_counts", quality.count_rows_before_after(history, deduped_df)
    )
    return deduped_df


@job
def subscription_row_counts(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Count the rows in each subscription table as a post-load sanity check."""
    table_names = ("subscribers", "movies", "watch_history")
    return quality.count_table_rows(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


@job
def subscriber_missingness(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compute null rates for country, plan and age in subscriber profiles."""
    profiles = read_table(spark, data_dir, "subscribers")
    return quality.missingness(profiles, rules.TRACKED_PROFILE_COLUMNS)


@job
def plan_missingness_by_country(
    spark: SparkSession, data_dir: InputSource
) -> DataFrame:
    """Compute the subscription plan null rate by country."""
    profiles = read_table(spark, data_dir, "subscribers")
    count_col = "missing_plan_tier_count"
    return quality.compute_null_rate_by(
        profiles, "subscription_plan", "country", count_col
    )


@job
def watch_duplicate_groups(
    spark: SparkSession, data_dir: InputSource, *, n: int = 20
) -> DataFrame:
    """Return the `n` viewing keys with the most duplicate records."""
    history = read_table(spark, data_dir, "watch_history")
    return quality.find_duplicate_keys(history, rules.VIEWING_KEY, n)


@job
def watch_dedup(
    spark: SparkSession, data_dir: InputSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the deduplicated watch history table and report row counts before and after."""
    warehouse = warehouse or Warehouse.trial(spark)
    return _replace_dedup_table(warehouse, read_table(spark, data_dir, "watch_history"))


@job
def watch_iqr_outliers(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compute the IQR bounds and outlier rate for viewing minutes."""
    return quality.count_iqr_outliers(
        materialize(
            _load_deduplicated_viewings(spark, data_dir).select(MINUTES_COLUMN)
        ),
        MINUTES_COLUMN,
    )


@job
def watch_capping_summary(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return the minimum, median and maximum viewing minutes before and after capping."""
    stages = BEFORE_CAPPING, AFTER_CAPPING
    viewings = _load_deduplicated_viewings(spark, data_dir)
    return quality.preview_winsorization(
        viewings, MINUTES_COLUMN, *stages, *rules.CAP_QUANTILES
    )


@job
def anomaly_flag_summary(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compute the rates of binge sessions and of out-of-range ages and movie durations."""
    return quality.summarize_flags(
        [
            (
                _load_deduplicated_viewings(spark, data_dir),
                rules.viewing_anomaly_rules(),
            ),
            (read_table(spark, data_dir, "subscribers"), rules.profile_anomaly_rules()),
            (read_table(spark, data_dir, "movies"), rules.movie_anomaly_rules()),
        ]
    )


@job
def watch_quality_job(
    spark: SparkSession, data_dir: InputSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate the watch history, winsorize viewing minutes and publish `ROBUST_TABLE`.

    Reports row counts before and after deduplication, IQR outliers, and the effect of capping.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    deduped_df = _replace_dedup_table(
        warehouse, read_table(spark, data_dir, "watch_history")
    )
    probabilities = [*rules.CAP_QUANTILES, 0.25, 0.75]
    lower_bound, upper_bound, *quartiles = quality.quantiles(
        deduped_df, MINUTES_COLUMN, probabilities
    )
    capped_df = deduped_df.withColumn(
        CAPPED_MINUTES_COLUMN,
        quality.clamp(col(MINUTES_COLUMN), lower_bound, upper_bound),
    )
    outlier_summary = quality.count_iqr_outliers(
        deduped_df, MINUTES_COLUMN, quartiles=quartiles
    )
    stages = {BEFORE_CAPPING: MINUTES_COLUMN, AFTER_CAPPING: CAPPED_MINUTES_COLUMN}
    published_df, *_ = run_concurrently(
        spark,
        lambda: warehouse.replace_table(ROBUST_TABLE, capped_df),
        lambda: warehouse.report("watch_outliers", outlier_summary),
        lambda: warehouse.report(
            "watch_capping", quality.summarize_distributions(capped_df, stages)
        ),
    )
    return published_df
