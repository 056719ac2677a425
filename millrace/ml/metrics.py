"""Model-agnostic evaluation metrics for scored DataFrames.

Ranking metrics require sorted scores. Scores are first aggregated into a fixed number of bins,
which bounds the size of the single global sort regardless of the input row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    log,
    log1p,
    percentile_approx,
    rint,
    struct,
    try_divide,
    var_pop,
    when,
)

from millrace.functions.numeric import QUANTILE_ACCURACY, null_to_zero, ratio_or_zero

# Scores in the same bin count as ties for ROC AUC. Bins have equal width in asinh(log odds), which
# preserves resolution near 0 and 1 and covers all doubles in fewer than 300,000 bins.
BINS_PER_UNIT = 20_000
# Clip likelihoods to this minimum to keep the log loss finite.
MIN_PROBABILITY = 1e-15

CONFUSION_COLUMNS = (
    "true_positives",
    "false_positives",
    "true_negatives",
    "false_negatives",
)


def score_histogram(
    scored: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Count positives and negatives and sum the log loss per score `bin`, over labelled rows.

    `threshold_pct` is the smallest integer percentage at or above the bin's scores.
    """
    probability = col(probability_col)
    is_positive = col(label_col).cast("long") == 1
    nearest_pct = rint(probability * 100)
    threshold_pct = nearest_pct.cast("long") + (probability > nearest_pct / 100).cast(
        "long"
    )
    log_odds = coalesce(
        log(probability) - log1p(-probability), (probability - 0.5) * float("inf")
    )
    likelihood = when(is_positive, probability).otherwise(1 - probability)
    return (
        scored.filter(col(label_col).isNotNull())
        .groupBy(
            threshold_pct.alias("threshold_pct"),
            rint(asinh(log_odds) * BINS_PER_UNIT).alias("bin"),
        )
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
            F.sum(-log(greatest(likelihood, lit(MIN_PROBABILITY)))).alias("loss"),
        )
    )


def _classification_rates() -> dict[str, Column]:
    tp, fp, tn, fn = map(col, CONFUSION_COLUMNS)
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "false_positive_rate": ratio_or_zero(fp, fp + tn),
        "accuracy": ratio_or_zero(tp + tn, tp + fp + tn + fn),
        "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def classification_metrics(histogram: DataFrame) -> DataFrame:
    """Compute one row of metrics from `score_histogram` output. Scores above 0.5 predict positive.

    Undefined rates are 0. ROC AUC gives ties half credit and is null unless both classes are present.
    """
    is_predicted_positive = col("threshold_pct") > 50
    lower_bins = Window.orderBy("threshold_pct", "bin").rowsBetween(
        Window.unboundedPreceding, -1
    )
    negatives_below = (
        null_to_zero(F.sum("negatives").over(lower_bins)) + col("negatives") / 2
    )

    def sum_if(column: str, condition: Column) -> Column:
        return null_to_zero(F.sum(when(condition, col(column))))

    row_count = F.sum(col("positives") + col("negatives"))
    pair_count = F.sum("positives").cast("double") * F.sum("negatives")
    totals = histogram.withColumn(
        "ordered_pairs", col("positives") * negatives_below
    ).agg(
        null_to_zero(row_count).alias("holdout_rows"),
        null_to_zero(F.sum("positives")).alias("holdout_positives"),
        sum_if("positives", is_predicted_positive).alias("true_positives"),
        sum_if("negatives", is_predicted_positive).alias("false_positives"),
        sum_if("negatives", ~is_predicted_positive).alias("true_negatives"),
        sum_if("positives", ~is_predicted_positive).alias("false_negatives"),
        try_divide(F.sum("loss"), row_count).alias("log_loss"),
        try_divide(F.sum("ordered_pairs"), pair_count).alias("roc_auc"),
    )
    rates = _classification_rates()
    return totals.select(
        "holdout_rows",
        "holdout_positives",
        "true_positives",
        "false_positives",
        *(
            rates[name].alias(name)
            for name in ("precision", "recall", "accuracy", "f1_score")
        ),
        "log_loss",
        "roc_auc",
    )


def threshold_curve(histogram: DataFrame) -> DataFrame:
    """Compute confusion counts and rates at every `threshold_pct` from 0 to 100."""
    thresholds = histogram.sparkSession.range(0, 101, 1, 1).toDF("threshold_pct")
    binned = (
        histogram.select("threshold_pct", "positives", "negatives")
        .unionByName(thresholds, allowMissingColumns=True)
        .groupBy("threshold_pct")
        .agg(
            F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
    )
    window = Window.orderBy("threshold_pct")
    above = window.rowsBetween(1, Window.unboundedFollowing)
    at_or_below = window.rowsBetween(Window.unboundedPreceding, 0)
    return binned.select(
        "threshold_pct",
        null_to_zero(F.sum("positives").over(above)).alias("true_positives"),
        null_to_zero(F.sum("negatives").over(above)).alias("false_positives"),
        null_to_zero(F.sum("negatives").over(at_or_below)).alias("true_negatives"),
        null_to_zero(F.sum("positives").over(at_or_below)).alias("false_negatives"),
    ).withColumns(_classification_rates())


def confusion_counts(
    scored: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Aggregate labelled rows into one row with the four `CONFUSION_COLUMNS` counts."""
    actual, predicted = (
        col(name).cast("boolean") for name in (label_col, prediction_col)
    )
    conditions = (
        actual & predicted,
        ~actual & predicted,
        ~actual & ~predicted,
        actual & ~predicted,
    )
    named_conditions = zip(CONFUSION_COLUMNS, conditions, strict=True)
    return scored.agg(
        *(count_if(condition).alias(name) for name, condition in named_conditions)
    )


def to_confusion_matrix(counts: DataFrame) -> DataFrame:
    """Reshape `CONFUSION_COLUMNS` into one row per `expected_label`, split by predicted label."""

    def build_row(expected_label: int, predicted_0: str, predicted_1: str) -> Column:
        return struct(
            lit(expected_label).cast("long").alias("expected_label"),
            (col(predicted_0) + col(predicted_1)).alias("label_rows"),
            col(predicted_0).alias("predicted_0"),
            col(predicted_1).alias("predicted_1"),
        )

    negatives = build_row(0, "true_negatives", "false_positives")
    positives = build_row(1, "false_negatives", "true_positives")
    return counts.select(inline(array(negatives, positives)))


def regression_metrics(
    scored: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute one row of regression metrics over labelled rows; undefined metrics are null.

    The log error is undefined if any value is -1 or less. Uses population variance.
    """
    actual = col(label_col)
    predicted = col(prediction_col)
    error = actual - predicted
    log_error = log1p(actual) - log1p(predicted)
    mse = avg(error * error)
    all_logs_defined = count(log_error) == count("*")
    # The median averages the two middle values, which coincide when the row count is odd.
    middle_values = percentile_approx(
        F.abs(error), [0.5, 0.5 + 1e-12], QUANTILE_ACCURACY
    )
    return scored.filter(actual.isNotNull()).agg(
        count("*").alias("holdout_rows"),
        avg(F.abs(error)).alias("mean_absolute_error"),
        mse.alias("mean_squared_error"),
        when(all_logs_defined, avg(log_error * log_error)).alias(
            "mean_squared_log_error"
        ),
        ((middle_values[0] + middle_values[1]) / 2).alias("median_absolute_error"),
        (1 - try_divide(mse, var_pop(actual))).alias("r2_score"),
        (1 - try_divide(var_pop(error), var_pop(actual))).alias("explained_variance"),
    )
