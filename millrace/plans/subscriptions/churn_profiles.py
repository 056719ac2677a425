"""Subscriber-level churn features, segment churn rates and profile-based models."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, concat_ws, desc, when

from millrace import ml
from millrace.frames import create_local_df
from millrace.operators import features
from millrace.operators.joins import apply_partitioned_by_key
from millrace.plans.jobs import IS_HOLDOUT, job, train_and_publish
from millrace.plans.subscriptions import rules
from millrace.plans.subscriptions.loading import (
    AUDITED_EXPORTS,
    subscription_export_load,
)
from millrace.plans.subscriptions.viewing_quality import watch_dedup
from millrace.session import run_concurrently
from millrace.sources.tables import InputSource, LoadedTables, read_table
from millrace.sources.warehouse import Warehouse

LABEL = "churn_label"
# Default reference date for recency features.
DEFAULT_AS_OF = dt.date(2026, 1, 1)

BASE_FEATURES = (
    "age",
    "gender",
    "country",
    "subscription_plan",
    "monthly_spend",
    "household_size",
    "primary_device",
)
ENHANCED_FEATURES = (
    *BASE_FEATURES,
    "plan_region_combo",
    "flag_binge",
    "watch_time_bucket",
    "days_since_last_watch",
    "is_missing_age_band",
    "is_missing_avg_rating",
)

PROFILE_TABLE = "churn_profiles"
FEATURE_TABLE = "churn_features"


def _load_labelled_profiles(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    return features.add_churn_label(read_table(spark, data_dir, "subscribers"))


def _add_features(
    profiles: DataFrame, data_dir: InputSource, as_of: dt.date
) -> DataFrame:
    viewings = rules.deduplicate_viewings(
        read_table(profiles.sparkSession, data_dir, "watch_history")
    )
    return features.assemble_features(profiles, viewings, as_of)


def _replace_feature_table(
    warehouse: Warehouse,
    labelled_profiles: DataFrame,
    viewings: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    profiles = warehouse.replace_table(PROFILE_TABLE, labelled_profiles)

    def check_row_count(df: DataFrame) -> None:
        profile_count, feature_row_count = run_concurrently(
            warehouse.spark, profiles.count, df.count
        )
        warehouse.report(
            FEATURE_TABLE,
            {"profile_rows": profile_count, "feature_rows": feature_row_count},
        )
        if profile_count != feature_row_count:
            raise RuntimeError(
                f"adding features turned {profile_count} profile rows into {feature_row_count}"
            )

    features_df = features.assemble_features(profiles, viewings, as_of)
    return warehouse.replace_table(FEATURE_TABLE, features_df, check=check_row_count)


@job
def churn_feature_table(
    spark: SparkSession,
    data_dir: InputSource,
    warehouse: Warehouse | None = None,
    *,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Overwrite the labelled profile table and the feature table (profiles plus viewing features).

    The feature table is published only if its row count matches the profile table's.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    viewings = rules.deduplicate_viewings(read_table(spark, data_dir, "watch_history"))
    return _replace_feature_table(
        warehouse, _load_labelled_profiles(spark, data_dir), viewings, as_of
    )


@job
def churn_rate_by_segment(
    spark: SparkSession, data_dir: InputSource, *, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute churn rates by binge flag, recency, and age and rating missingness.

    The binge and recency segments include only subscribers with watch history.
    """
    has_watched = col("watch_time_bucket").isNotNull()
    recency = features.bucketize("days_since_last_watch", *features.RECENCY_BUCKETS)
    segments = {
        "binge": when(has_watched, col("flag_binge").cast("string")),
        "recency": when(has_watched, recency),
        "missingness": concat_ws("", "is_missing_age_band", "is_missing_avg_rating"),
    }
    features_df = _add_features(
        _load_labelled_profiles(spark, data_dir), data_dir, as_of
    )
    return features.compute_churn_rate_by_segment(features_df, segments, LABEL)


@job
def churn_top_plan_regions(
    spark: SparkSession, data_dir: InputSource, *, n: int = 10
) -> DataFrame:
    """Return the top `n` plan and country combinations by churn rate among labelled profiles."""
    profiles = _load_labelled_profiles(spark, data_dir).filter(col(LABEL).isNotNull())
    plan_region = features.feature_cross(["subscription_plan", "country"]).alias(
        "plan_region_combo"
    )
    rates = features.compute_churn_rate_by(profiles, [plan_region], LABEL)
    return rates.orderBy(desc("churn_rate"), asc_nulls_last("plan_region_combo")).limit(
        n
    )


@job
def engagement_features(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compute active days, longest streak, mean gap in days and device count per user and month."""
    return features.engagement_features(read_table(spark, data_dir, "watch_history"))


@job
def content_completion_share(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compute the share of titles watched to completion per user and month."""
    history, movies = (
        read_table(spark, data_dir, name) for name in ("watch_history", "movies")
    )

    def compute_completion_share(df: DataFrame) -> DataFrame:
        return features.completion_share(rules.deduplicate_viewings(df), movies)

    return apply_partitioned_by_key(compute_completion_share, "user_id", history)


def _train_and_score(
    warehouse: Warehouse,
    model_name: str,
    profiles: DataFrame,
    feature_cols: Sequence[str],
    *passthrough_cols: str,
) -> DataFrame:
    """Train and publish a churn model, then score all profiles. Split by user to avoid leakage."""
    split_df = profiles.withColumn(IS_HOLDOUT, ml.hash_holdout(["user_id"]))
    model = train_and_publish(
        warehouse, model_name, ml.train_logistic, split_df, LABEL, feature_cols
    )
    probability = col(model.probability_column).alias("churn_probability")
    return model.predict(split_df).select(
        "user_id",
        LABEL,
        *passthrough_cols,
        IS_HOLDOUT,
        probability,
        model.prediction_column,
    )


@job
def churn_base_model(
    spark: SparkSession, data_dir: InputSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train, evaluate and save a logistic churn model on profiles, and score every subscriber.

    The data is split by user, so duplicate profiles cannot leak from training into the holdout set.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    profiles = warehouse.replace_table(
        PROFILE_TABLE, _load_labelled_profiles(spark, data_dir)
    )
    return _train_and_score(warehouse, "churn_base", profiles, BASE_FEATURES)


@job
def exports_to_churn_scores(
    spark: SparkSession,
    data_dir: InputSource,
    warehouse: Warehouse | None = None,
    *,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the landed exports, build features, train the enhanced model and score subscribers.

    Each step reads the tables published by the upstream steps.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    subscription_export_load(spark, data_dir, warehouse, declared=list(AUDITED_EXPORTS))
    loaded_tables = LoadedTables(warehouse)
    viewings = watch_dedup(spark, loaded_tables, warehouse)
    features_df = _replace_feature_table(
        warehouse, _load_labelled_profiles(spark, loaded_tables), viewings, as_of
    )
    passthrough_cols = "plan_region_combo", "total_minutes", "days_since_last_watch"
    return _train_and_score(
        warehouse, "churn_enhanced", features_df, ENHANCED_FEATURES, *passthrough_cols
    )


@job
def churn_model_comparison(
    spark: SparkSession,
    data_dir: InputSource,
    warehouse: Warehouse | None = None,
    *,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Train the churn model with and without viewing features; compare both on the same users."""
    warehouse = warehouse or Warehouse.trial(spark)
    features_df = _add_features(
        _load_labelled_profiles(spark, data_dir), data_dir, as_of
    )
    feature_table = warehouse.replace_table(FEATURE_TABLE, features_df)
    split_df = feature_table.withColumn(IS_HOLDOUT, ml.id_holdout("user_id"))
    candidates = {
        "Base Model": ("churn_compared_base", BASE_FEATURES),
        "Enhanced Model": ("churn_compared_enhanced", ENHANCED_FEATURES),
    }
    training_tasks = (
        partial(
            train_and_publish,
            warehouse,
            name,
            ml.train_logistic,
            split_df,
            LABEL,
            feature_cols,
        )
        for name, feature_cols in candidates.values()
    )
    run_concurrently(spark, *training_tasks)
    models = {
        title: ml.load_model(warehouse, name) for title, (name, _) in candidates.items()
    }
    return ml.compare_models(models)


@job
def churn_feature_importance(
    spark: SparkSession, data_dir: InputSource, *, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Rank the enhanced model's features by drop-column importance (log loss increase on refit).

    Redundant features, such as the plan alongside its feature cross, have near-zero importance.
    """
    features_df = _add_features(
        _load_labelled_profiles(spark, data_dir), data_dir, as_of
    )
    training_rows, full_loss, ablation_losses = ml.losses_without_each(
        features_df, LABEL, ENHANCED_FEATURES
    )
    ranked_features = sorted(
        ablation_losses, key=lambda name: (full_loss - ablation_losses[name], name)
    )
    return create_local_df(
        spark,
        [
            (
                name,
                training_rows,
                full_loss,
                ablation_losses[name],
                ablation_losses[name] - full_loss,
                rank,
            )
            for rank, name in enumerate(ranked_features, 1)
        ],
        """feature string, training_rows bigint, full_log_loss double, log_loss_without double,
           importance double, importance_rank bigint""",
    )
