"""Monthly churn models, trained on earlier months and evaluated on the latest 20% of months."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc

from millrace import ml
from millrace.frames import create_local_df
from millrace.functions.times import months_since_epoch
from millrace.ml import BoostSettings
from millrace.ml.models import Classifier
from millrace.operators.panel import (
    LABEL,
    PROFILE_COLUMNS,
    ROLLING_SUMS,
    MonthRange,
    build_direct_panel,
)
from millrace.plans.jobs import IS_HOLDOUT, job, train_and_publish, training_rows
from millrace.plans.subscriptions.churn_panels import PANEL_TABLE, load_panel_inputs
from millrace.session import run_concurrently
from millrace.sources.warehouse import Warehouse
from millrace.storage import materialize

BASELINE_FEATURES = (*ROLLING_SUMS, *PROFILE_COLUMNS)
EXTENDED_FEATURES = (
    *BASELINE_FEATURES,
    "unique_days_watched",
    "avg_watch_duration",
    "days_since_last_month_start",
)
# Default hyperparameter grid: max depth, number of trees and learning rate.
BOOST_PARAM_GRID = (
    BoostSettings(2, 8, 0.3),
    BoostSettings(3, 8, 0.3),
    BoostSettings(3, 8, 0.15),
    BoostSettings(4, 6, 0.3),
)
# Number of highest-risk users in an outreach list.
TOP_RISK_COUNT = 20
IS_VALIDATION = "is_validation"


def _is_holdout_month(months: MonthRange) -> Column:
    return ml.sequential_holdout(
        months_since_epoch("month"), months.first, months.length
    )


def _add_split_flags(panel_df: DataFrame, calendar: MonthRange) -> DataFrame:
    """Flag the last 20% of labelled months as holdout, and the last 20% of the rest as validation."""
    months = calendar.labelled()
    training_months = MonthRange(
        months.first, months.length - ml.holdout_periods(months.length)
    )
    is_holdout = _is_holdout_month(months)
    return panel_df.withColumns(
        {
            IS_HOLDOUT: is_holdout,
            IS_VALIDATION: _is_holdout_month(training_months) & ~is_holdout,
        }
    )


def _compute_validation_losses(
    training: DataFrame,
    label: str,
    features: Sequence[str],
    trials: Sequence[BoostSettings],
) -> list[float]:
    """Fit each trial on the months before the validation set and return its validation log loss."""

    def compute_log_loss(model: Classifier) -> float:
        return ml.evaluate(model, training.filter(IS_VALIDATION)).first().log_loss

    models = ml.train_boosted_models(
        training.filter(~col(IS_VALIDATION)), label, features, trials
    )
    return run_concurrently(
        training.sparkSession, *(partial(compute_log_loss, model) for model in models)
    )


def _tune_and_train_boosted_trees(
    training: DataFrame, label: str, features: Sequence[str]
) -> Classifier:
    """Train boosted trees with the hyperparameters that minimize validation log loss.

    Falls back to the defaults if there are too few months to tune on.
    """
    try:
        losses = _compute_validation_losses(training, label, features, BOOST_PARAM_GRID)
    except ml.TrainingError:
        return ml.train_boosted(training, label, features)
    return ml.train_boosted(
        training, label, features, BOOST_PARAM_GRID[losses.index(min(losses))]
    )


# Training function and features for each model. Models are saved as `churn_monthly_<name>`.
MODELS = {
    "baseline": (ml.train_logistic, BASELINE_FEATURES),
    "extended": (ml.train_logistic, EXTENDED_FEATURES),
    "boosted": (_tune_and_train_boosted_trees, EXTENDED_FEATURES),
}


def _publish_panel(
    warehouse: Warehouse, data_dir: Inputs, *, extended: bool
) -> tuple[DataFrame, MonthRange]:
    users_df, history_df, calendar = load_panel_inputs(warehouse.spark, data_dir)
    panel_df = build_direct_panel(users_df, history_df, calendar, extended=extended)
    return (
        _add_split_flags(warehouse.replace_table(PANEL_TABLE, panel_df), calendar),
        calendar,
    )


def _train_and_publish_model(
    warehouse: Warehouse, rows: DataFrame, name: str
) -> Classifier:
    train_fn, features = MODELS[name]
    return train_and_publish(
        warehouse, f"churn_monthly_{name}", train_fn, rows, LABEL, features
    )


def _train_baseline(
    spark: SparkSession, data_dir: Inputs
) -> tuple[Classifier, DataFrame]:
    """Train the baseline model and return it with its panel, without publishing either.

    The panel includes the final, unlabelled month.
    """
    users_df, history_df, calendar = load_panel_inputs(spark, data_dir)
    panel_df = materialize(
        build_direct_panel(users_df, history_df, calendar, keep_unlabelled=True)
    )
    flagged_df = _add_split_flags(panel_df, calendar)
    return (
        ml.train_logistic(training_rows(flagged_df), LABEL, BASELINE_FEATURES),
        flagged_df,
    )


def _score_panel(model: Classifier, rows: DataFrame) -> DataFrame:
    rename_map = {
        model.probability_column: "prob_churn",
        model.prediction_column: "yhat",
    }
    return model.predict(rows).withColumnsRenamed(rename_map)


@job
def churn_latest_scores(
    spark: SparkSession, data_dir: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the panel, train and save the baseline model, and score the panel's latest month.

    Replaces the `churn_predictions` table and reports the highest churn probabilities.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    panel_df, calendar = _publish_panel(warehouse, data_dir, extended=False)
    model = _train_and_publish_model(warehouse, panel_df, "baseline")
    last_month = calendar.labelled().tail(1).start_date()
    scores_df = _score_panel(model, panel_df.filter(col("month") == last_month)).select(
        "user_id", col("month").alias("score_month"), "prob_churn", "yhat"
    )
    predictions_df = warehouse.replace_table("churn_predictions", scores_df)
    top_risk_df = predictions_df.orderBy(desc("prob_churn"), "user_id").limit(
        TOP_RISK_COUNT
    )
    warehouse.report("churn_highest_probabilities", top_risk_df)
    return predictions_df


@job
def churn_top_risk_users(
    spark: SparkSession, data_dir: Inputs, *, n: int = TOP_RISK_COUNT
) -> DataFrame:
    """Return the `n` users most likely to churn in the month after the watch history ends.

    A user with multiple profiles appears once, with their highest churn probability.
    """
    model, panel_df = _train_baseline(spark, data_dir)
    rename_map = {"month": "score_month", model.probability_column: "prob_churn"}
    return ml.score_latest(model, panel_df, "user_id", "month", n).withColumnsRenamed(
        rename_map
    )


@job
def panel_roc_pr_curve(spark: SparkSession, data_dir: Inputs) -> DataFrame:
    """Return the baseline model's ROC and precision-recall points on the holdout months."""
    model, panel_df = _train_baseline(spark, data_dir)
    return ml.roc_curve(model, panel_df.filter(IS_HOLDOUT))


@job
def panel_confusion_matrix(
    spark: SparkSession, data_dir: Inputs, *, threshold: float = 0.5
) -> DataFrame:
    """Return the baseline model's confusion matrix over the full panel."""
    model, panel_df = _train_baseline(spark, data_dir)
    return ml.confusion_matrix(model, panel_df, threshold)


@job
def panel_boosted_scores(
    spark: SparkSession, data_dir: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train and save boosted trees on the extended panel, then score every row.

    Hyperparameters are tuned on the last training months. Reports the metrics, ROC and
    precision-recall curves, and confusion matrix for the holdout months.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    panel_df, _ = _publish_panel(warehouse, data_dir, extended=True)
    model = _train_and_publish_model(warehouse, panel_df, "boosted")
    warehouse.report("churn_monthly_boosted_roc", ml.roc_curve(model))
    warehouse.report("churn_monthly_boosted_pr", ml.pr_curve(model))
    warehouse.report("churn_monthly_boosted_confusion", ml.confusion_matrix(model))
    output_cols = "user_id", "month", "r3_sess", LABEL, IS_HOLDOUT, "prob_churn", "yhat"
    return _score_panel(model, panel_df).select(*output_cols)


@job
def panel_model_comparison(
    spark: SparkSession, data_dir: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train and save the baseline, extended and boosted models, and compare holdout metrics."""
    warehouse = warehouse or Warehouse.trial(spark)
    panel_df, _ = _publish_panel(warehouse, data_dir, extended=True)
    models = run_concurrently(
        spark,
        *(
            partial(_train_and_publish_model, warehouse, panel_df, name)
            for name in MODELS
        ),
    )
    return ml.compare_models(dict(zip(MODELS, models, strict=True)))


@job
def panel_boosted_tuning(
    spark: SparkSession,
    data_dir: Inputs,
    warehouse: Warehouse | None = None,
    *,
    trials: Sequence[BoostSettings] = BOOST_PARAM_GRID,
) -> DataFrame:
    """Tune the boosted model's hyperparameters, refit it, and evaluate it once on the holdout set.

    The last 20% of training months form the validation set. The trial with the lowest validation
    log loss is refitted on all training months and saved; only that model is evaluated on the
    holdout months.
    """
    warehouse = warehouse or Warehouse.trial(spark)
    panel_df, _ = _publish_panel(warehouse, data_dir, extended=True)
    is_validation = col(IS_VALIDATION)
    is_holdout = col(IS_HOLDOUT)
    splits = {
        "fit": ~is_validation & ~is_holdout,
        "validation": is_validation,
        "holdout": is_holdout,
    }
    split_counts = panel_df.agg(
        *(count_if(condition).alias(name) for name, condition in splits.items())
    ).first()
    if not (trials and all(split_counts)):
        raise ml.TrainingError(
            f"tuning needs trials and rows in all three sets: {split_counts.asDict()}"
        )

    losses = _compute_validation_losses(
        training_rows(panel_df), LABEL, EXTENDED_FEATURES, trials
    )
    best_index = losses.index(min(losses))
    train_fn = partial(ml.train_boosted, settings=trials[best_index])
    tuned_model = train_and_publish(
        warehouse, "churn_monthly_tuned", train_fn, panel_df, LABEL, EXTENDED_FEATURES
    )
    holdout_metrics = ml.evaluate(tuned_model).select("log_loss", "roc_auc").first()
    outcomes = [
        (True, *holdout_metrics) if i == best_index else (False, None, None)
        for i in range(len(trials))
    ]
    report_rows = [
        (i + 1, *astuple(trial), *split_counts, losses[i], *outcomes[i])
        for i, trial in enumerate(trials)
    ]
    schema = """
        trial_no bigint, max_depth bigint, trees bigint, learning_rate double, fit_rows bigint,
        validation_rows bigint, holdout_rows bigint, validation_log_loss double, is_best boolean,
        holdout_log_loss double, holdout_roc_auc double"""
    return create_local_df(spark, report_rows, schema)
