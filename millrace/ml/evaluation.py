"""Model evaluation on a given DataFrame or from the metrics saved with the model."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number

from millrace.frames import cached, create_local_df, union_by_name
from millrace.ml import metrics
from millrace.ml.models import DEFAULT_THRESHOLD, Classifier, SupervisedModel
from millrace.session import run_concurrently

# Metrics are rounded to this many decimal places when selecting the best threshold.
METRIC_DECIMAL_PLACES = 9

AnyModel = TypeVar("AnyModel", bound=SupervisedModel)


def _compute_score_histogram(model: Classifier, df: DataFrame) -> DataFrame:
    return metrics.score_histogram(
        model.with_probability(df), model.label, model.probability_column
    )


def _serialize_metrics(metrics_df: DataFrame) -> dict[str, Any]:
    schema = ", ".join(f"{name} {type_name}" for name, type_name in metrics_df.dtypes)
    return {"schema": schema, "rows": [row.asDict() for row in metrics_df.collect()]}


def _load_saved_metrics(model: SupervisedModel, key: str) -> DataFrame:
    if key not in model.evaluation:
        raise ValueError(
            f"the model of {model.label} was not evaluated; pass rows to evaluate on"
        )
    serialized = model.evaluation[key]
    rows = [list(row.values()) for row in serialized["rows"]]
    return create_local_df(SparkSession.active(), rows, serialized["schema"])


def with_evaluation(model: AnyModel, df: DataFrame) -> AnyModel:
    """Return a copy of the model with its metrics on `df`, plus a 101-point curve for classifiers."""
    if not isinstance(model, Classifier):
        return replace(
            model, evaluation={"metrics": _serialize_metrics(evaluate(model, df))}
        )
    with cached(_compute_score_histogram(model, df).repartition(1)) as histogram:
        summary, curve = run_concurrently(
            df.sparkSession,
            lambda: _serialize_metrics(metrics.classification_metrics(histogram)),
            lambda: _serialize_metrics(metrics.threshold_curve(histogram)),
        )
    return replace(model, evaluation={"metrics": summary, "curve": curve})


def evaluate(model: SupervisedModel, df: DataFrame | None = None) -> DataFrame:
    """Return one row of classification or regression metrics."""
    if df is None:
        return _load_saved_metrics(model, "metrics")
    if isinstance(model, Classifier):
        return metrics.classification_metrics(_compute_score_histogram(model, df))
    return metrics.regression_metrics(
        model.predict(df), model.label, model.prediction_column
    )


def compare_models(
    models: Mapping[str, SupervisedModel], df: DataFrame | None = None
) -> DataFrame:
    """Return metrics for several models of the same kind, one row per `model_name`."""
    return union_by_name(
        evaluate(model, df).select(lit(name).alias("model_name"), "*")
        for name, model in models.items()
    )


def _compute_threshold_curve(model: Classifier, df: DataFrame | None) -> DataFrame:
    if df is None:
        return _load_saved_metrics(model, "curve")
    return metrics.threshold_curve(_compute_score_histogram(model, df))


def roc_curve(model: Classifier, df: DataFrame | None = None) -> DataFrame:
    """Return confusion counts, recall, false positive rate and precision at 1% threshold steps."""
    rate_cols = "recall", "false_positive_rate", "precision"
    return _compute_threshold_curve(model, df).select(
        "threshold_pct", *metrics.CONFUSION_COLUMNS, *rate_cols
    )


def pr_curve(model: Classifier, df: DataFrame | None = None) -> DataFrame:
    """Return precision and recall at 1% threshold steps."""
    return _compute_threshold_curve(model, df).select(
        "threshold_pct", "precision", "recall"
    )


def tune_threshold(
    model: Classifier, df: DataFrame | None = None, metric: str = "f1_score"
) -> DataFrame:
    """Evaluate thresholds in 1% steps; `is_best` flags the lowest one that maximizes `metric`."""
    rank_window = Window.orderBy(
        F.round(metric, METRIC_DECIMAL_PLACES).desc(), "threshold_pct"
    )
    rate_cols = dict.fromkeys(["precision", "recall", "f1_score", metric])
    is_best = (row_number().over(rank_window) == 1).alias("is_best")
    return _compute_threshold_curve(model, df).select(
        "threshold_pct", *metrics.CONFUSION_COLUMNS, *rate_cols, is_best
    )


def confusion_matrix(
    model: Classifier, df: DataFrame | None = None, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the confusion matrix, predicting 1 when the probability exceeds `threshold`.

    Saved metrics only cover thresholds in 1% steps; any other threshold requires `df`.
    """
    if df is not None:
        scored = model.predict(df, threshold)
        counts = metrics.confusion_counts(scored, model.label, model.prediction_column)
    elif (threshold_pct := round(100 * threshold)) / 100 == threshold:
        counts = _load_saved_metrics(model, "curve").filter(
            col("threshold_pct") == threshold_pct
        )
    else:
        raise ValueError(
            f"no outcomes were saved for the threshold {threshold}; pass rows"
        )
    return metrics.to_confusion_matrix(counts)
