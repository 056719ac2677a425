"""Fitted models. `predict` preserves all input rows and columns, and supports streaming input."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from typing import Any

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    expr,
    get,
    lit,
    struct,
)

from millrace.functions.columns import (
    array_literal,
    quoted,
    sql_array_literal,
    sql_double_literal,
)
from millrace.ml.encoding import Category, Feature, Number, with_feature_vector

DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True, kw_only=True)
class Model(ABC):
    """Base class holding a model's features, training statistics and version (assigned on save)."""

    features: list[Feature]
    training_rows: int
    loss_history: list[float]
    version: int = 0

    @abstractmethod
    def predict(self, df: DataFrame) -> DataFrame:
        """Return `df` with the model's output columns added."""


@dataclass(frozen=True, kw_only=True)
class SupervisedModel(Model):
    """A model that predicts one label. `evaluation` holds its saved evaluation results."""

    label: str
    evaluation: dict[str, Any] = field(default_factory=dict)

    @property
    def prediction_column(self) -> str:
        return f"predicted_{self.label}"


@dataclass(frozen=True, kw_only=True)
class Classifier(SupervisedModel):
    """A binary classifier. The label may be boolean or 0/1."""

    label_type: str
    positive_rows: int

    @property
    def probability_column(self) -> str:
        return f"{self.label}_probability"

    @abstractmethod
    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add `probability_column`, the probability of the positive class."""

    def predict(self, df: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
        """Add the positive-class probability, the predicted label and per-class probabilities."""
        probability = col(self.probability_column)
        class_probabilities = (
            struct(lit(label).cast(self.label_type).alias("label"), prob.alias("prob"))
            for label, prob in ((True, probability), (False, 1 - probability))
        )
        return self.with_probability(df).withColumns(
            {
                self.prediction_column: (probability > threshold).cast(self.label_type),
                f"{self.prediction_column}_probs": array(*class_probabilities),
            }
        )


@dataclass(frozen=True, kw_only=True)
class AdditiveModel(SupervisedModel):
    """A model whose margin is an intercept plus one term per feature.

    A numeric feature has one weight, applied to its mean-centred value; a categorical feature has
    one per level. A model without training rows has no intercept and predicts null.
    """

    intercept: float | None
    weights: dict[str, list[float]]

    def _mean_term(self, feature: Category) -> float:
        pairs = zip(feature.shares, self.weights[feature.name], strict=True)
        return sum(frequency * weight for frequency, weight in pairs)

    @property
    def baseline(self) -> float | None:
        """The margin at the training means."""
        if self.intercept is None:
            return None
        categorical_features = (f for f in self.features if isinstance(f, Category))
        return self.intercept + sum(map(self._mean_term, categorical_features))

    def attribution_sql(self, feature: Feature) -> str:
        """Return SQL for a feature's contribution to the margin, relative to `baseline`."""
        weights = self.weights[feature.name]
        if not feature.width:
            return sql_double_literal(0.0)
        if isinstance(feature, Number):
            return f"({sql_double_literal(weights[0])} * {feature.centred_sql()})"
        term = f"get({sql_array_literal(weights, 'double')}, {feature.place_sql()})"
        return f"({term} - {sql_double_literal(self._mean_term(feature))})"

    def margin_sql(self) -> str:
        """Return SQL for the baseline plus all attributions: the predicted value or log odds."""
        return " + ".join(
            [
                sql_double_literal(self.baseline),
                *map(self.attribution_sql, self.features),
            ]
        )

    @abstractmethod
    def output_sql(self) -> str:
        """Return the main output as an aliased SQL expression, with the weights as literals."""


@dataclass(frozen=True, kw_only=True)
class LinearModel(AdditiveModel):
    """Least-squares linear regression."""

    def output_sql(self) -> str:
        return f"{self.margin_sql()} AS {quoted(self.prediction_column)}"

    def predict(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.prediction_column, expr(self.output_sql()))


@dataclass(frozen=True, kw_only=True)
class LogisticModel(AdditiveModel, Classifier):
    """Logistic regression."""

    def output_sql(self) -> str:
        return f"1 / (1 + exp(-({self.margin_sql()}))) AS {quoted(self.probability_column)}"

    def with_probability(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.probability_column, expr(self.output_sql()))


@dataclass(frozen=True, kw_only=True)
class BoostedModel(Classifier):
    """A gradient-boosted tree classifier and its hyperparameters."""

    trees: GBTClassificationModel
    settings: dict[str, float]

    def with_probability(self, df: DataFrame) -> DataFrame:
        scored_df = self.trees.transform(
            with_feature_vector(df, self.features, one_hot=False)
        )
        probability = get(vector_to_array(col(self.trees.getProbabilityCol())), 1)
        return scored_df.select(*df.columns, probability.alias(self.probability_column))


@dataclass(frozen=True, kw_only=True)
class ClusterModel(Model):
    """K-means centroids in the original feature units. Distances use standardised features."""

    centres: list[list[float]]

    def _squared_distance(self, centroid: list[float]) -> Column:
        diffs = [
            feature.encoded() - (value - feature.mean) / feature.scale
            for feature, value in zip(self.features, centroid, strict=True)
            if feature.width
        ]
        return sum((diff * diff for diff in diffs), lit(0.0))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the nearest centroid's 1-based `centroid_id` and its `centroid_<feature>` values."""
        distances = array(*map(self._squared_distance, self.centres)).cast(
            "array<double>"
        )
        assigned_df = df.withColumn(
            "centroid_id", array_position(distances, array_min(distances))
        )
        centroid_index = (col("centroid_id") - 1).cast("int")
        return assigned_df.withColumns(
            {
                f"centroid_{feature.name}": get(
                    array_literal(values, "double"), centroid_index
                )
                for feature, *values in zip(self.features, *self.centres, strict=True)
            }
        )
