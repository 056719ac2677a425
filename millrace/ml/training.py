"""Model training. Each trainer takes the training rows and ignores those without a label."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    percentile_approx,
    stddev_pop,
    when,
)

from millrace.functions.columns import row_hash
from millrace.functions.numeric import finite
from millrace.ml import newton
from millrace.ml.encoding import (
    MAX_LEVELS,
    FEATURES_COL,
    WEIGHT_COL,
    Feature,
    Number,
    fit_features,
    with_feature_vector,
)
from millrace.ml.errors import TrainingError
from millrace.ml.models import BoostedModel, ClusterModel, LinearModel, LogisticModel
from millrace.session import run_concurrently
from millrace.storage import materialize

log = logging.getLogger(__name__)

SEED = 17
# Iterative fits gain nothing from tasks with fewer rows than this.
ROWS_PER_TASK = 25_000
# Maximum number of coefficients supported by MLlib's normal equation solver.
MAX_LINEAR_WEIGHTS = 4096
# Minimal ridge penalty that stabilises exactly collinear features without affecting other fits.
COLLINEARITY_RIDGE = 1e-12
# K-means converges when no centroid moves by more than this many standard deviations.
KMEANS_TOLERANCE = 0.005
KMEANS_ATTEMPTS = 10
# Failing to converge within this many iterations is an error.
MAX_ITERATIONS = 500

_TARGET = "_target"
_COLUMNS = {"featuresCol": FEATURES_COL, "labelCol": _TARGET, "weightCol": WEIGHT_COL}
_MEDIAN_ACCURACY = 100


@dataclass(frozen=True)
class BoostSettings:
    """Boosting hyperparameters. The defaults were tuned on a churn panel's validation months."""

    max_depth: int = 4
    trees: int = 6
    learning_rate: float = 0.3


@dataclass(frozen=True)
class _TrainingData:
    rows: DataFrame
    partitions: int
    features: list[Feature]
    distinct_rows: int = 0
    total: int = 0
    positives: int = 0
    negatives: int = 0
    target_mean: float | None = None
    target_deviation: float = 0.0

    @property
    def varying(self) -> list[Feature]:
        return [feature for feature in self.features if feature.width]

    def require_both_classes(self, label: str) -> None:
        if not self.total:
            raise TrainingError(
                f"there are no training rows, so neither class of {label} is present"
            )
        if self.positives + self.negatives < self.total:
            raise TrainingError(f"{label} must be boolean, or 0 and 1")
        if not (self.positives and self.negatives):
            raise TrainingError(
                f"both classes of {label} must be present, but the training rows hold "
                f"{self.negatives} of class 0 and {self.positives} of class 1"
            )

    def weights_by_feature(
        self, coefficients: Sequence[float], *, last_level_first: bool
    ) -> dict[str, list[float]]:
        """Split a solver's coefficients into per-feature weights in the original feature units."""
        remaining = iter(map(float, coefficients))
        weights = {}
        for feature in self.features:
            coefs = [next(remaining) for _ in range(feature.width)]
            if isinstance(feature, Number):
                weights[feature.name] = [coefs[0] / feature.scale if coefs else 0.0]
            else:
                weights[feature.name] = [
                    0.0,
                    *(reversed(coefs) if last_level_first else coefs),
                ]
        return weights


def _prepare_training_data(
    df: DataFrame,
    target: Column,
    feature_cols: Sequence[str],
    *,
    iterative: bool,
    max_levels: int,
) -> _TrainingData:
    """Drop rows without a finite target and fit the feature encodings.

    For iterative fits, duplicates are collapsed into weighted rows and materialised. This balances
    the partitions, and losing an executor costs a reread instead of recomputing the full lineage.
    """
    train_df = df.select(
        *feature_cols, finite(target.cast("double")).alias(_TARGET)
    ).dropna(subset=[_TARGET])
    if iterative:
        train_df = materialize(
            train_df.groupBy(*train_df.columns).agg(F.sum(lit(1.0)).alias(WEIGHT_COL))
        )
    else:
        train_df = train_df.withColumn(WEIGHT_COL, lit(1.0))

    def sum_weights_if(condition: Column) -> Column:
        return F.sum(when(condition, col(WEIGHT_COL)).otherwise(0)).cast("long")

    agg_exprs = [
        count("*").alias("distinct_rows"),
        sum_weights_if(lit(True)).alias("total"),
        sum_weights_if(col(_TARGET) == 1).alias("positives"),
        sum_weights_if(col(_TARGET) == 0).alias("negatives"),
        avg(_TARGET).alias("target_mean"),
        stddev_pop(_TARGET).alias("target_deviation"),
    ]
    features, stats = fit_features(train_df, feature_cols, agg_exprs, max_levels)
    if stats is None:
        log.warning("there are no training rows")
        return _TrainingData(train_df, 0, features)
    num_partitions = math.ceil(stats.distinct_rows / ROWS_PER_TASK)
    return _TrainingData(
        train_df.coalesce(num_partitions), num_partitions, features, **stats.asDict()
    )


def _prepare_binary_training_data(
    df: DataFrame, label: str, feature_cols: Sequence[str], max_levels: int
) -> _TrainingData:
    data = _prepare_training_data(
        df, col(label), feature_cols, iterative=True, max_levels=max_levels
    )
    data.require_both_classes(label)
    return data


def _build_classifier_metadata(
    df: DataFrame, label: str, data: _TrainingData
) -> dict[str, object]:
    return {
        "label": label,
        "label_type": df.schema[label].dataType.simpleString(),
        "features": data.features,
        "training_rows": data.total,
        "positive_rows": data.positives,
    }


def train_linear(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    *,
    ridge: float = 0.0,
    max_levels: int = MAX_LEVELS,
) -> LinearModel:
    """Train a least-squares regression with an intercept. The reported loss is the training MSE.

    `ridge` is added to the diagonal of the feature correlation matrix. The input is scanned three
    times. If there are no training rows, the model predicts null.
    """
    data = _prepare_training_data(
        df, col(label), features, iterative=False, max_levels=max_levels
    )
    if not math.isfinite(data.target_deviation):
        raise TrainingError(f"{label} holds values too large to square")
    if (width := sum(feature.width for feature in data.features)) > MAX_LINEAR_WEIGHTS:
        raise TrainingError(
            f"{width} weights are more than the {MAX_LINEAR_WEIGHTS} of an exact fit"
        )
    intercept = data.target_mean
    coefficients = []
    loss = data.target_deviation**2
    if data.varying:
        estimator = LinearRegression(
            **_COLUMNS,
            solver="normal",
            regParam=max(ridge, COLLINEARITY_RIDGE) * data.target_deviation,
            maxIter=MAX_ITERATIONS,
            tol=COLLINEARITY_RIDGE,
        )
        model = estimator.fit(
            with_feature_vector(data.rows, data.features, one_hot=True)
        )
        if model.summary.totalIterations >= MAX_ITERATIONS:
            raise TrainingError(
                f"the regression did not converge in {MAX_ITERATIONS} iterations"
            )
        intercept = model.intercept
        coefficients = model.coefficients.toArray()
        loss = model.summary.meanSquaredError
    return LinearModel(
        label=label,
        features=data.features,
        training_rows=data.total,
        loss_history=[loss] if data.total else [],
        intercept=intercept,
        weights=data.weights_by_feature(coefficients, last_level_first=True),
    )


def _compute_feature_medians(data: _TrainingData) -> dict[str, float]:
    """Compute the approximate median encoded value of each non-constant numeric feature.

    One extreme outlier can skew the mean so much that all other rows look constant after centring.
    """
    numeric_features = [
        feature for feature in data.varying if isinstance(feature, Number)
    ]
    medians = [
        percentile_approx(f.encoded(), 0.5, _MEDIAN_ACCURACY).alias(f.name)
        for f in numeric_features
    ]
    return data.rows.agg(*medians).first().asDict() if medians else {}


def _fit_logistic(
    data: _TrainingData, medians: dict[str, float], level_penalty: float
) -> tuple[np.ndarray, list[float]]:
    features = data.varying
    return newton.fit_logistic(
        data.rows.select(
            _TARGET, WEIGHT_COL, *(f.encoded().alias(f.name) for f in features)
        ),
        [f.width for f in features],
        [0.0 if isinstance(f, Number) else level_penalty for f in features],
        {f.name: medians[f.name] for f in features if isinstance(f, Number)},
        data.total,
        data.positives,
    )


def train_logistic(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    *,
    level_penalty: float = 0.0,
    max_levels: int = MAX_LEVELS,
) -> LogisticModel:
    """Train a logistic regression with an intercept, unpenalised by default. Requires both classes.

    `level_penalty` is the precision of a normal prior on the weight of each categorical level. It
    shrinks the weights of rare levels and has less effect as the row count grows. Exceeding
    `max_levels` levels in total across all categorical features is an error.
    """
    data = _prepare_binary_training_data(df, label, features, max_levels)
    coefficients, history = _fit_logistic(
        data, _compute_feature_medians(data), level_penalty
    )
    return LogisticModel(
        **_build_classifier_metadata(df, label, data),
        loss_history=history,
        intercept=float(coefficients[0]),
        weights=data.weights_by_feature(coefficients[1:], last_level_first=False),
    )


def losses_without_each(
    df: DataFrame, label: str, features: Sequence[str], *, max_levels: int = MAX_LEVELS
) -> tuple[int, float, dict[str, float]]:
    """Run a leave-one-feature-out ablation with logistic regression.

    Returns the training row count, the full model's log loss and the log loss without each feature.
    """
    data = _prepare_binary_training_data(df, label, features, max_levels)
    medians = _compute_feature_medians(data)

    def compute_loss_without(name: str | None) -> float:
        ablated_data = replace(
            data, features=[f for f in data.features if f.name != name]
        )
        return _fit_logistic(ablated_data, medians, 0.0)[1][-1]

    full_loss, *ablation_losses = run_concurrently(
        df.sparkSession, *(partial(compute_loss_without, n) for n in (None, *features))
    )
    return data.total, full_loss, dict(zip(features, ablation_losses, strict=True))


def train_boosted_models(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    trials: Sequence[BoostSettings],
    *,
    min_leaf_weight_fraction: float = 0.01,
    max_levels: int = MAX_LEVELS,
) -> list[BoostedModel]:
    """Train a gradient-boosted tree classifier per hyperparameter set. Requires both classes."""
    data = _prepare_binary_training_data(df, label, features, max_levels)
    if not data.varying:
        raise TrainingError("trees need at least one feature that varies")
    features_df = with_feature_vector(data.rows, data.features, one_hot=False)

    def train_trial(settings: BoostSettings) -> BoostedModel:
        model = GBTClassifier(
            **_COLUMNS,
            predictionCol="",
            maxIter=settings.trees,
            maxDepth=settings.max_depth,
            stepSize=settings.learning_rate,
            minWeightFractionPerNode=min_leaf_weight_fraction,
            maxBins=max(64, *(feature.width + 1 for feature in data.features)),
            seed=SEED,
        ).fit(features_df)
        # MLlib reports the deviance, which is twice the log loss.
        history = [
            deviance / 2 for deviance in model.evaluateEachIteration(features_df)
        ]
        model.setRawPredictionCol("").setProbabilityCol("_chances")
        metadata = _build_classifier_metadata(df, label, data)
        return BoostedModel(
            **metadata, loss_history=history, trees=model, settings=asdict(settings)
        )

    return run_concurrently(
        df.sparkSession, *(partial(train_trial, settings) for settings in trials)
    )


def train_boosted(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    settings: BoostSettings = BoostSettings(),
) -> BoostedModel:
    """Train one gradient-boosted tree classifier, recording the training loss after each tree."""
    return train_boosted_models(df, label, features, [settings])[0]


def _fit_standardized_centroids(
    data: _TrainingData, k: int
) -> tuple[list[np.ndarray], float]:
    """Fit k-means and return the standardised centroids and the within-cluster sum of squares."""
    if not data.varying:
        return [np.zeros(0)] * min(data.distinct_rows, 1), 0.0
    # Initialisation samples by position, so partitioning and order must depend only on the data.
    # Partition count and size both grow with the square root of the input to limit each of them.
    hash_key = row_hash([feature.name for feature in data.features])
    num_partitions = math.ceil(math.sqrt(8 * data.partitions))
    partitioned_df = data.rows.repartition(
        num_partitions, hash_key
    ).sortWithinPartitions(hash_key)
    features_df = with_feature_vector(
        partitioned_df, data.features, one_hot=False
    ).select(FEATURES_COL, WEIGHT_COL)
    expected_clusters = min(k, data.distinct_rows)
    for attempt in range(KMEANS_ATTEMPTS):
        # Extreme outliers can leave k-means|| with too few candidates; random init is unaffected.
        model = KMeans(
            featuresCol=FEATURES_COL,
            weightCol=WEIGHT_COL,
            k=k,
            initMode="random" if attempt else "k-means||",
            tol=KMEANS_TOLERANCE,
            maxIter=MAX_ITERATIONS,
            seed=SEED + attempt,
        ).fit(features_df)
        clusters = zip(model.clusterCenters(), model.summary.clusterSizes, strict=False)
        centroids = [centroid for centroid, size in clusters if size]
        if len(centroids) < expected_clusters:
            # Mean imputation of nulls can map distinct rows to the same feature vector.
            expected_clusters = len(
                features_df.select(FEATURES_COL).distinct().take(expected_clusters)
            )
        if (
            len(centroids) >= expected_clusters
            and model.summary.numIter < MAX_ITERATIONS
        ):
            return centroids, model.summary.trainingCost
    raise TrainingError(
        f"k-means did not converge to {expected_clusters} clusters from {KMEANS_ATTEMPTS} starts"
    )


def train_kmeans(df: DataFrame, features: Sequence[str], k: int = 5) -> ClusterModel:
    """Train k-means on standardised numeric features.

    Centroids are numbered in ascending order. Empty input produces no centroids.
    """
    data = _prepare_training_data(
        df, lit(0), features, iterative=True, max_levels=MAX_LEVELS
    )
    if not all(isinstance(feature, Number) for feature in data.features):
        raise TrainingError("k-means needs numeric features")
    scaled_centroids, cost = _fit_standardized_centroids(data, k)

    def unscale_centroid(centroid: np.ndarray) -> list[float]:
        z_scores = dict(
            zip((f.name for f in data.varying), centroid.tolist(), strict=True)
        )
        return [f.mean + f.scale * z_scores.get(f.name, 0.0) for f in data.features]

    return ClusterModel(
        features=data.features,
        training_rows=data.total,
        loss_history=[cost / data.total] if data.total else [],
        centres=sorted(map(unscale_centroid, scaled_centroids)),
    )
