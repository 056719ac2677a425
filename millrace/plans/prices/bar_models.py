"""Forecasting models based on each bar's recent history and the latest quote as of its close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace import ml
from millrace.ml.models import AdditiveModel
from millrace.operators import bars, volatility
from millrace.operators.bars import HISTORY_FEATURES, QUOTE_FEATURES
from millrace.plans.jobs import IS_HOLDOUT, job, train_and_publish, training_rows
from millrace.sources.tables import InputSource, read_table
from millrace.sources.warehouse import Warehouse
from millrace.storage import materialize

BAR_KEY = ("asset", "epoch_s")
FEATURES = (*HISTORY_FEATURES, *QUOTE_FEATURES)
DIRECTION = "up_next_min"
NEXT_CLOSE = "next_close"


def _load_bars_with_quotes(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    raw_bars_df, ticks_df = (
        read_table(spark, data_dir, name) for name in ("price_bars", "price_ticks")
    )
    return bars.clean_bars_with_quotes(raw_bars_df, ticks_df, keep_blocks=True)


def _build_model_inputs(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Build features, labels and a holdout flag for bars with no missing history features."""
    features_df = bars.compute_price_features(
        _load_bars_with_quotes(spark, data_dir)
    ).dropna(subset=HISTORY_FEATURES)
    input_df = features_df.select(*BAR_KEY, *FEATURES, DIRECTION, NEXT_CLOSE).fillna(
        0.0, QUOTE_FEATURES
    )
    return input_df.withColumn(IS_HOLDOUT, ml.hash_holdout(BAR_KEY))


def _replace_input_table(
    warehouse: Warehouse, model_name: str, input_df: DataFrame
) -> DataFrame:
    """Persist a model's inputs for reuse across training passes and by its explanations view."""
    return warehouse.replace_table(f"{model_name}_inputs", input_df)


def _publish_attributions(
    warehouse: Warehouse, model_name: str, model: AdditiveModel, input_df: DataFrame
) -> None:
    """Replace the per-prediction attributions view and report mean attributions on the holdout."""
    explain_query = ml.explain_predict_query(
        model, warehouse.identifier(f"{model_name}_inputs"), BAR_KEY
    )
    warehouse.replace_view(f"{model_name}_explanations", explain_query)
    warehouse.report(
        f"{model_name}_importance",
        ml.feature_importance(model, input_df.filter(IS_HOLDOUT)),
    )


@job
def price_direction_model(
    spark: SparkSession, data_dir: InputSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train and save a model of whether the next bar closes higher; flag correct predictions."""
    warehouse = warehouse or Warehouse.trial(spark)
    model_name = "price_direction"
    input_df = _replace_input_table(
        warehouse, model_name, _build_model_inputs(spark, data_dir)
    )
    model = train_and_publish(
        warehouse, model_name, ml.train_logistic, input_df, DIRECTION, FEATURES
    )
    hit_rate_df = ml.evaluate(model).select(
        "holdout_rows", col("accuracy").alias("hit_rate")
    )
    warehouse.report(f"{model_name}_hit_rate", hit_rate_df)
    _publish_attributions(warehouse, model_name, model, input_df)
    prediction = col(model.prediction_column)
    return model.predict(input_df).select(
        *BAR_KEY,
        DIRECTION,
        IS_HOLDOUT,
        col(model.probability_column).alias("prob_up"),
        prediction.alias("predicted_up"),
        (prediction == col(DIRECTION)).alias("is_hit"),
    )


@job
def direction_threshold_tuning(
    spark: SparkSession, data_dir: InputSource, *, metric: str = "f1_score"
) -> DataFrame:
    """Evaluate the direction model on the holdout at each threshold and flag the best one."""
    input_df = materialize(_build_model_inputs(spark, data_dir))
    model = ml.train_logistic(training_rows(input_df), DIRECTION, FEATURES)
    return ml.tune_threshold(model, input_df.filter(IS_HOLDOUT), metric)


@job
def next_close_model(
    spark: SparkSession, data_dir: InputSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train, evaluate and save a linear regression of the next close, then score every bar."""
    warehouse = warehouse or Warehouse.trial(spark)
    input_df = _replace_input_table(
        warehouse, NEXT_CLOSE, _build_model_inputs(spark, data_dir)
    )
    model = train_and_publish(
        warehouse, NEXT_CLOSE, ml.train_linear, input_df, NEXT_CLOSE, FEATURES
    )
    _publish_attributions(warehouse, NEXT_CLOSE, model, input_df)
    return model.predict(input_df).select(
        *BAR_KEY, NEXT_CLOSE, IS_HOLDOUT, model.prediction_column
    )


@job
def volatility_cluster_forecast(
    spark: SparkSession, data_dir: InputSource, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict, for each bar, the probability of high volatility over the next fifteen bars.

    A window is labelled `is_spell` if its volatility is in the top quartile of the asset's training
    period. Each asset's history is split chronologically: earlier bars are used for training and
    later bars for evaluation.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    model_name = "volatility_spell"
    volatility_df = volatility.compute_realized_volatility(
        _load_bars_with_quotes(spark, data_dir)
    )
    data_split = col("data_split")
    labelled_df = volatility.label_high_volatility(volatility_df).withColumn(
        IS_HOLDOUT, data_split == "holdout"
    )
    input_df = _replace_input_table(warehouse, model_name, labelled_df)
    train_and_holdout_df = input_df.filter(data_split != "gap")
    model = train_and_publish(
        warehouse,
        model_name,
        ml.train_logistic,
        train_and_holdout_df,
        "is_spell",
        volatility.HIGH_VOLATILITY_FEATURES,
    )
    _publish_attributions(warehouse, model_name, model, input_df)
    return model.predict(input_df).select(
        *BAR_KEY,
        "data_split",
        col(f"volatility_{volatility.HORIZON}").alias("recent_volatility"),
        "coming_volatility",
        "spell_threshold",
        "is_spell",
        col(model.probability_column).alias("prob_spell"),
        col(model.prediction_column).alias("predicted_spell"),
    )
