"""Model inspection: feature attributions, weights, centroids and training loss."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from millrace.frames import create_local_df
from millrace.functions.columns import (
    unpivot_metrics,
    quoted,
    sql_double_literal,
    sql_string_literal,
)
from millrace.ml.encoding import Feature, Number
from millrace.ml.models import AdditiveModel, ClusterModel, Model

INTERCEPT = "(intercept)"


def _build_attribution_query(
    model: AdditiveModel, predictions_sql: str, top_k: int
) -> str:
    def build_struct_sql(feature: Feature) -> str:
        attribution = model.attribution_sql(feature)
        is_non_date_numeric = isinstance(feature, Number) and not feature.is_date
        return f"""named_struct(
            'weakness', -abs({attribution}), 'feature', {sql_string_literal(feature.name)},
            'feature_value', double({quoted(feature.name) if is_non_date_numeric else "NULL"}),
            'attribution', {attribution})"""

    other_attributions = (
        f"_ranked[{index}].attribution" for index in range(top_k, len(model.features))
    )
    return f"""
        SELECT * EXCEPT (_ranked, _place, _entry), bigint(_place + 1) AS attribution_rank,
               _entry.feature AS feature, _entry.feature_value AS feature_value,
               _entry.attribution AS attribution,
               {" + ".join([sql_double_literal(0.0), *other_attributions])} AS other_attribution,
               {sql_double_literal(model.baseline)} AS baseline
        FROM (SELECT *, sort_array(array({", ".join(map(build_struct_sql, model.features))})) AS _ranked
              FROM {predictions_sql})
        LATERAL VIEW posexplode(slice(_ranked, 1, {top_k})) strongest AS _place, _entry"""


def explain_predict(model: AdditiveModel, df: DataFrame, top_k: int = 5) -> DataFrame:
    """Score `df` and explode each row into its `top_k` signed attributions, ranked by magnitude.

    Ties are broken by feature name. `baseline`, a row's top attributions and `other_attribution`
    sum to its prediction (log odds for a classifier). `feature_value` is null for date and
    categorical features.
    """
    return df.sparkSession.sql(
        _build_attribution_query(model, "{rows}", top_k), rows=model.predict(df)
    )


def explain_predict_query(
    model: AdditiveModel, table: str, key_cols: Sequence[str], top_k: int = 5
) -> str:
    """Build view SQL equivalent to `explain_predict` on a table's key and feature columns."""
    select_list = ", ".join(
        map(quoted, [*key_cols, *(feature.name for feature in model.features)])
    )
    return _build_attribution_query(
        model, f"(SELECT {select_list}, {model.output_sql()} FROM {table})", top_k
    )


def feature_importance(model: AdditiveModel, df: DataFrame) -> DataFrame:
    """Return each feature's mean absolute attribution over `df`, in descending order."""
    agg_exprs = (
        expr(f"avg(abs({model.attribution_sql(f)}))").alias(f.name)
        for f in model.features
    )
    means = df.agg(*agg_exprs)
    metric_cols = {name: col(name) for name in means.columns}
    importances = means.select(
        unpivot_metrics(metric_cols, "feature", "mean_absolute_attribution")
    )
    return importances.orderBy(desc("mean_absolute_attribution"), "feature")


def compute_uncentered_intercept(model: AdditiveModel) -> float:
    """Return the margin with numeric features at 0 and categoricals at their most frequent level."""
    numeric_features = (f for f in model.features if isinstance(f, Number))
    return model.intercept - sum(
        model.weights[f.name][0] * f.mean for f in numeric_features
    )


def weights(model: AdditiveModel) -> DataFrame:
    """Return the intercept, numeric weights in original units, and per-level categorical weights."""
    rows = [(INTERCEPT, None, compute_uncentered_intercept(model))]
    for feature in model.features:
        levels = [None] if isinstance(feature, Number) else feature.levels
        level_weights = zip(levels, model.weights[feature.name], strict=True)
        rows += [(feature.name, level, weight) for level, weight in level_weights]
    return create_local_df(
        SparkSession.active(), rows, "feature string, level string, weight double"
    )


def centroids(model: ClusterModel) -> DataFrame:
    """Return each cluster's centroid in the original feature units."""
    feature_fields = (f"{quoted(feature.name)} double" for feature in model.features)
    schema = ", ".join(["centroid_id bigint", *feature_fields])
    rows = [
        (centroid_id, *centroid)
        for centroid_id, centroid in enumerate(model.centres, start=1)
    ]
    return create_local_df(SparkSession.active(), rows, schema)


def training_info(model: Model) -> DataFrame:
    """Return the training loss per iteration, starting at 0. Non-iterative fits have one row."""
    rows = list(enumerate(model.loss_history))
    return create_local_df(SparkSession.active(), rows, "iteration bigint, loss double")
