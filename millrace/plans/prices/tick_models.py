"""Price model and dashboard jobs using live ticks enriched with the latest bar."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, min_by, when

from millrace import ml
from millrace.operators import ticks
from millrace.operators.joins import LookupTable
from millrace.operators.ticks import ENRICHED_FEATURES
from millrace.plans.jobs import IS_HOLDOUT, job, train_and_publish
from millrace.plans.prices import history
from millrace.plans.prices.enrichment import append_enriched_ticks
from millrace.plans.prices.live import replace_comparison_view
from millrace.session import run_concurrently
from millrace.sources.tables import (
    FILES_PER_BATCH,
    InputSource,
    read_table,
    build_table_query,
)
from millrace.sources.warehouse import Warehouse

PRICE_MODEL = "combined_price"
LABEL = "price_usd"
LIVE_PREDICTIONS = "live_price_predictions"
RECENT_PREDICTIONS = "scored_recent_ticks"
SCORED_TICKS = "scored_ticks"
PREDICTIONS_VIEW = "price_predictions"
TRAINING_WINDOW = dt.timedelta(days=7)
# Without `as_of`, training uses all ticks with a non-null price from this timestamp onward.
DEFAULT_TRAINING_START = dt.datetime(2025, 11, 23, tzinfo=dt.timezone.utc)
# Number of most recent ticks per asset included in the dashboard's error metrics.
RECENT_TICK_COUNT = 25


def _inputs(spark: SparkSession, data_dir: InputSource) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "price_ticks"), read_table(
        spark, data_dir, "price_bars"
    )


def _load_enriched_ticks(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    ticks_df, bars_df = _inputs(spark, data_dir)
    return ticks.enrich_with_latest_bar(
        ticks_df, ticks.build_latest_priced_bar_lookup(bars_df)
    )


def _is_training_eligible(as_of: dt.datetime | None) -> Column:
    ingestion_time = col("ingestion_time")
    has_price = col(LABEL).isNotNull()
    if as_of is None:
        return has_price & (ingestion_time >= DEFAULT_TRAINING_START)
    return has_price & ingestion_time.between(as_of - TRAINING_WINDOW, as_of)


def _is_holdout() -> Column:
    return ml.hash_holdout(["tick_id"])


def _train_and_publish_model(
    warehouse: Warehouse,
    model_name: str,
    enriched: DataFrame,
    is_holdout: Column,
    as_of: dt.datetime | None = None,
    ridge: float = 0.0,
) -> ml.LinearModel:
    eligible_df = enriched.filter(_is_training_eligible(as_of)).withColumn(
        IS_HOLDOUT, is_holdout
    )
    train_fn = partial(ml.train_linear, ridge=ridge)
    return train_and_publish(
        warehouse, model_name, train_fn, eligible_df, LABEL, ENRICHED_FEATURES
    )


def _load_or_train_model(warehouse: Warehouse, enriched: DataFrame) -> ml.LinearModel:
    """Load the model saved by `price_combined_model`, training it first if it does not exist."""
    if not ml.has_model(warehouse, PRICE_MODEL):
        _train_and_publish_model(warehouse, PRICE_MODEL, enriched, _is_holdout())
    return ml.load_model(warehouse, PRICE_MODEL)


def _score_with_errors(model: ml.LinearModel, enriched: DataFrame) -> DataFrame:
    rename_map = {LABEL: "actual_price", model.prediction_column: "predicted_price"}
    scored_df = model.predict(enriched).withColumnsRenamed(rename_map)
    return ticks.add_prediction_errors(
        scored_df.drop(*ENRICHED_FEATURES), *rename_map.values()
    )


def _mean_error_aggregates() -> list[Column]:
    return [
        avg(name).alias(f"mean_{name}")
        for name in ("absolute_error", "error_percentage")
    ]


@job
def price_combined_model(
    spark: SparkSession,
    data_dir: InputSource,
    warehouse: Warehouse | None = None,
    *,
    as_of: dt.datetime | None = None,
    ridge: float = 0.0,
) -> DataFrame:
    """Train and save one price model for all assets, and return each tick's prediction and error.

    Training uses ticks with a non-null price from the seven days before `as_of`. The job reports
    input completeness, holdout metrics, and the mean error over all ticks.

    A bar's OHLC prices are highly collinear, so with few assets least squares produces large
    coefficients of opposite sign. A `ridge` of about 1e-5 spreads the weight across them at some
    cost in fit. Use it if the saved model will be used for feature attribution or on newer bars.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    completeness_totals, enriched = run_concurrently(
        spark,
        lambda: history.sum_over_assets(
            history.price_input_completeness(spark, data_dir)
        ),
        lambda: _load_enriched_ticks(spark, data_dir),
    )
    warehouse.report("price_inputs", completeness_totals)
    model = _train_and_publish_model(
        warehouse, PRICE_MODEL, enriched, _is_holdout(), as_of, ridge
    )

    data_split = (
        when(~_is_training_eligible(as_of), "unused")
        .when(_is_holdout(), "holdout")
        .otherwise("train")
    )
    predictions_df = _score_with_errors(
        model, enriched.withColumn("data_split", data_split)
    ).select(
        "tick_id",
        "asset",
        "ingestion_time",
        "actual_price",
        "data_split",
        "predicted_price",
        "absolute_error",
        "error_percentage",
    )
    warehouse.replace_table(SCORED_TICKS, predictions_df)
    view_df = warehouse.replace_view(
        PREDICTIONS_VIEW, f"SELECT * FROM {warehouse.identifier(SCORED_TICKS)}"
    )
    time_bounds = F.min("ingestion_time").alias("first_tick"), F.max(
        "ingestion_time"
    ).alias("last_tick")
    warehouse.report(
        "price_prediction_errors", view_df.agg(*_mean_error_aggregates(), *time_bounds)
    )
    return view_df


@job
def price_model_metrics(
    spark: SparkSession,
    data_dir: InputSource,
    warehouse: Warehouse | None = None,
    *,
    as_of: dt.datetime | None = None,
    ridge: float = 0.0,
) -> DataFrame:
    """Refit the price model with every fifth tick ID held out and return six regression metrics."""
    warehouse = warehouse or Warehouse.trial(spark)
    model_name = f"{PRICE_MODEL}_validation"
    enriched = _load_enriched_ticks(spark, data_dir)
    _train_and_publish_model(
        warehouse, model_name, enriched, ml.id_holdout("tick_id"), as_of, ridge
    )
    return ml.evaluate(ml.load_model(warehouse, model_name))


@job
def price_explanations(
    spark: SparkSession,
    data_dir: InputSource,
    warehouse: Warehouse | None = None,
    *,
    top_k: int = 5,
) -> DataFrame:
    """Return the saved price model's `top_k` feature attributions for each tick."""
    enriched = _load_enriched_ticks(spark, data_dir)
    model = _load_or_train_model(warehouse or Warehouse.trial(spark), enriched)
    return ml.explain_predict(model, enriched, top_k).select(
        "tick_id",
        "attribution_rank",
        "feature",
        "feature_value",
        "attribution",
        "other_attribution",
        col("baseline").alias("baseline_price"),
        col(model.prediction_column).alias("predicted_price"),
    )


@job
def tick_prediction_stream(
    spark: SparkSession,
    data_dir: InputSource,
    warehouse: Warehouse | None = None,
    *,
    timeout: float | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score streaming ticks with the saved price model and append the predictions and errors."""
    warehouse = warehouse or Warehouse.trial(spark)
    if not ml.has_model(warehouse, PRICE_MODEL):
        _train_and_publish_model(
            warehouse, PRICE_MODEL, _load_enriched_ticks(spark, data_dir), _is_holdout()
        )
    return append_enriched_ticks(
        warehouse,
        data_dir,
        LIVE_PREDICTIONS,
        partial(_score_with_errors, ml.load_model(warehouse, PRICE_MODEL)),
        timeout=timeout,
        files_per_batch=files_per_batch,
    )


@job
def recent_prediction_errors(
    spark: SparkSession,
    data_dir: InputSource,
    warehouse: Warehouse | None = None,
    *,
    n: int = RECENT_TICK_COUNT,
) -> DataFrame:
    """Replace the table of actual vs. predicted prices for each asset's latest `n` ticks."""
    warehouse = warehouse or Warehouse.trial(spark)
    ticks_df, bars_df = _inputs(spark, data_dir)
    latest_bar_lookup = ticks.build_latest_priced_bar_lookup(bars_df)
    model = _load_or_train_model(
        warehouse, ticks.enrich_with_latest_bar(ticks_df, latest_bar_lookup)
    )
    recent_ticks_df = ticks.enrich_with_latest_bar(
        ticks.recent_ticks(ticks_df, n), latest_bar_lookup
    )
    return warehouse.replace_table(
        RECENT_PREDICTIONS, _score_with_errors(model, recent_ticks_df)
    )


def _build_kpi_cards(
    recent_predictions_df: DataFrame, latest_bar_lookup: LookupTable
) -> DataFrame:
    def get_latest_value(col_name: str) -> Column:
        return min_by(col_name, "recency_rank")

    asset_kpis_df = recent_predictions_df.groupBy("asset").agg(
        get_latest_value("ingestion_time").alias("prediction_time"),
        get_latest_value("actual_price").alias("live_price"),
        count("*").alias("recent_ticks"),
        F.min("ingestion_time").alias("recent_from"),
        get_latest_value("predicted_price").alias("predicted_price"),
        get_latest_value("absolute_error").alias("absolute_error"),
        *_mean_error_aggregates(),
    )
    live_cols = asset_kpis_df.columns[:3]
    metric_cols = asset_kpis_df.columns[3:]
    last_close = col("close_price").alias("last_batch_close")
    return latest_bar_lookup.join(asset_kpis_df).select(
        *live_cols, last_close, *metric_cols
    )


@job
def price_dashboard_kpis(
    spark: SparkSession, data_dir: InputSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replace the four dashboard views and return the KPI cards for each asset.

    The cards show the live price, last close, latest prediction and recent error metrics.
    The two price views reflect new ticks as they arrive; the two model views refresh on each run.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    recent_predictions_df, latest_bar_lookup = run_concurrently(
        spark,
        lambda: recent_prediction_errors(spark, data_dir, warehouse),
        lambda: replace_comparison_view(warehouse, data_dir),
    )
    ticks_query = build_table_query(spark, data_dir, "price_ticks")
    predictions_query = f"""
        SELECT asset, ingestion_time AS prediction_time, actual_price, predicted_price,
               absolute_error, error_percentage
        FROM {warehouse.identifier(RECENT_PREDICTIONS)}"""
    warehouse.replace_view(
        "latest_live_price", ticks.build_latest_prices_query(ticks_query)
    )
    warehouse.replace_view("recent_price_predictions", predictions_query)
    warehouse.replace_view(
        "latest_model_metrics", f"{predictions_query} WHERE recency_rank = 1"
    )
    return _build_kpi_cards(recent_predictions_df, latest_bar_lookup)
