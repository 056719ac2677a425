"""Test models and metrics on small synthetic datasets with known relationships."""

import datetime as dt
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofmonth, lit, when

from millrace import ml, storage
from millrace.frames import create_local_df
from millrace.ml import incremental, metrics, newton, training
from millrace.storage import materialize
from tests.support import exact_fits
from tests.support.plans import settings
from tests.support.tables import (
    assert_same_rows,
    collect_pandas,
    collect_dicts,
    collect_tuples,
)


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic data where `value` and the probability of `flag` increase with x and in group b."""
    rng = np.random.default_rng(1)
    x = rng.normal(size=1500)
    group = rng.choice(["a", "a", "b", None], 1500)
    value = 2 * x + 1 + 3 * (group == "b")
    columns = {
        "id": np.arange(1500),
        "x": x,
        "group": group,
        "constant": np.full(1500, 0.1),
        "absent": pa.nulls(1500, pa.float64()),
        "value": value,
        "flag": rng.logistic(size=1500) < value - 2,
    }
    return spark.createDataFrame(pa.table(columns))


def make_scored_df(spark, labels, scores):
    return create_local_df(
        spark, list(zip(labels, scores, strict=True)), "y double, score double"
    )


def compute_classification_metrics(spark, labels, scores):
    histogram = metrics.score_histogram(
        make_scored_df(spark, labels, scores), "y", "score"
    )
    return metrics.classification_metrics(histogram).first()


def test_classification_metrics_match_hand_computed_values(spark):
    row = compute_classification_metrics(
        spark, [0, 0, 1, 1, None], [0.1, 0.4, 0.35, 0.8, 0.9]
    )
    log_loss = -math.log(0.9 * 0.6 * 0.35 * 0.8) / 4
    assert tuple(row) == pytest.approx(
        (4, 2, 1, 0, 1.0, 0.5, 0.75, 2 / 3, log_loss, 0.75)
    )


def test_classification_metrics_edge_cases(spark):
    single_class = compute_classification_metrics(spark, [1, 1], [0.5, 0.0])
    assert (single_class.precision, single_class.f1_score, single_class.roc_auc) == (
        0,
        0,
        None,
    )
    assert math.isfinite(single_class.log_loss)
    assert (
        compute_classification_metrics(
            spark, [0, 1, 0, 1], [0.0, 1e-30, 1.0, 1.0]
        ).roc_auc
        == 0.625
    )
    assert tuple(compute_classification_metrics(spark, [], [])) == (
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        0,
        None,
        None,
    )


def test_score_equal_to_threshold_is_classified_negative(spark):
    scores = [
        math.nextafter(t / 100, toward)
        for t in range(101)
        for toward in (0, t / 100, 1)
    ]
    histogram = metrics.score_histogram(
        make_scored_df(spark, [1] * len(scores), scores), "y", "score"
    )
    curve_df = metrics.threshold_curve(histogram).select("true_positives")
    assert collect_tuples(curve_df) == [
        (sum(s > t / 100 for s in scores),) for t in range(101)
    ]


def test_regression_metrics_match_hand_computed_values(spark):
    row = metrics.regression_metrics(
        make_scored_df(spark, [0, 4, None], [1, 7, 9]), "y", "score"
    ).first()
    msle = (math.log(2) ** 2 + math.log(8 / 5) ** 2) / 2
    assert tuple(row) == pytest.approx((2, 2, 5, msle, 2, -0.25, 0.75))
    row = metrics.regression_metrics(
        make_scored_df(spark, [3, 3], [-1, 3]), "y", "score"
    ).first()
    assert (row.mean_squared_log_error, row.r2_score) == (None, None)


def test_linear_model_recovers_weights_and_explains_predictions(planted):
    model = ml.train_linear(planted, "value", ["x", "group", "constant", "absent"])
    weights = {
        (feature, level): weight
        for feature, level, weight in ml.weights(model).collect()
    }
    true_weights = {("(intercept)", None): 1, ("x", None): 2, ("group", "b"): 3}
    assert weights == pytest.approx(dict.fromkeys(weights, 0) | true_weights, abs=1e-8)

    pdf = collect_pandas(ml.explain_predict(model, planted, top_k=1))
    np.testing.assert_allclose(pdf.baseline, pdf.value.mean())
    total = pdf.baseline + pdf.attribution + pdf.other_attribution
    np.testing.assert_allclose(total, pdf.value)
    assert (pdf.attribution.abs() >= pdf.other_attribution.abs()).all()
    assert [row.feature for row in ml.feature_importance(model, planted).take(2)] == [
        "x",
        "group",
    ]


def test_imputes_mean_for_nulls_and_mode_for_unseen_levels(spark, planted):
    model = ml.train_linear(planted, "value", ["x", "group"])
    edge_cases_df = create_local_df(
        spark, [(None, "new"), (math.nan, "a")], "x double, group string"
    )
    expected = 1 + 2 * collect_pandas(planted).x.mean()
    assert list(
        collect_pandas(model.predict(edge_cases_df)).predicted_value
    ) == pytest.approx([expected] * 2)


def test_models_with_only_constant_features_predict_mean(planted):
    pdf = collect_pandas(planted)
    linear = ml.train_linear(planted, "value", ["constant"])
    logistic = ml.train_logistic(planted, "flag", ["constant"])
    assert linear.predict(planted).first().predicted_value == pytest.approx(
        pdf.value.mean()
    )
    assert logistic.predict(planted).first().flag_probability == pytest.approx(
        pdf.flag.mean()
    )
    assert len(logistic.loss_history) == 2


@pytest.mark.parametrize("partitions", [0, 32])
def test_direct_and_shuffled_aggregation_match_reference_fit(
    planted, monkeypatch, partitions
):
    monkeypatch.setattr(newton, "DIRECT_SUM_PARTITIONS", partitions)
    pdf = collect_pandas(
        ml.train_logistic(planted, "flag", ["x", "group"]).predict(planted)
    )
    expected = exact_fits.logistic(pdf, "flag", ["x"], ["group"])(pdf)
    np.testing.assert_allclose(pdf.flag_probability, expected, atol=1e-4)
    assert pdf.predicted_flag.dtype == bool
    positive, negative = pdf.predicted_flag_probs[0]
    assert (positive["label"], positive["prob"] + negative["prob"]) == (True, 1)


@pytest.mark.parametrize("size", [1e4, 1e8, 1e11])
def test_logistic_fit_converges_with_extreme_outlier(planted, size):
    inliers_df = planted.select("x", "value", "flag")
    outlier_df = inliers_df.limit(1).select(lit(size), lit(2.5 * size), lit(True))
    model = ml.train_logistic(inliers_df.union(outlier_df), "flag", ["x", "value"])
    pdf = collect_pandas(model.predict(inliers_df))
    expected = exact_fits.logistic(pdf, "flag", ["x", "value"])(pdf)
    np.testing.assert_allclose(pdf.flag_probability, expected, atol=1e-3)
    assert len(model.loss_history) < 20


def test_high_cardinality_fit_converges_with_extreme_outlier(spark):
    rng, num_rows = np.random.default_rng(2), 30_000
    x = rng.normal(size=num_rows)
    value = rng.normal(size=num_rows)
    shop = np.arange(num_rows) % 2000
    flag = rng.logistic(size=num_rows) < x - value / 2 + rng.normal(size=2000)[shop]
    columns = {
        "x": x,
        "value": value,
        "shop": shop.astype(str),
        "till": (shop % 7).astype(str),
    }
    inliers_df = spark.createDataFrame(pa.table({**columns, "flag": flag}))
    outlier_df = create_local_df(
        spark, [(1e11, 2.5e11, "0", "0", False)], inliers_df.schema
    )
    inliers_df = materialize(inliers_df)
    model = ml.train_logistic(inliers_df.union(outlier_df), "flag", list(columns))

    # At the optimum, residuals are orthogonal to each numeric feature and sum to zero within each level.
    pdf = collect_pandas(model.predict(inliers_df))
    residuals = pdf.flag_probability - pdf.flag
    assert max(abs(residuals @ pdf.x), abs(residuals @ pdf.value)) < 0.1
    assert residuals.groupby(pdf.shop).sum().abs().max() < 1e-2


def test_null_blank_and_special_character_levels_stay_distinct(spark):
    levels = [
        "it's",
        "a\\b",
        "${x}",
        "{rows}",
        "",
        " ",
        "é\n",
        "NULL",
        None,
        *"ABCDEFGHIJKLMNOP",
    ]
    df = create_local_df(spark, list(enumerate(levels)), "value double, level string")
    pdf = collect_pandas(
        ml.explain_predict(ml.train_linear(df, "value", ["level"]), df)
    )
    np.testing.assert_allclose(pdf.predicted_value, pdf.value, atol=1e-6)


def test_date_feature_is_numeric_not_categorical(spark):
    days = pd.date_range("2023-01-01", periods=730).date
    df = create_local_df(
        spark, [(day, 2.0 * n) for n, day in enumerate(days)], "day date, value double"
    )
    model = ml.train_linear(df, "value", ["day"])
    assert model.weights == {"day": [pytest.approx(2)]}


def test_training_raises_on_non_convergence_or_oversized_model(planted, monkeypatch):
    high_cardinality_df = planted.withColumn("name", col("id").cast("string"))
    with pytest.raises(ml.TrainingError, match="max_levels=1499"):
        ml.train_logistic(high_cardinality_df, "flag", ["name"], max_levels=1499)
    monkeypatch.setattr(newton, "MAX_PASSES", 2)
    with pytest.raises(ml.TrainingError, match="did not converge"):
        ml.train_logistic(planted, "flag", ["x"])
    monkeypatch.setattr(training, "MAX_LINEAR_WEIGHTS", 100)
    with pytest.raises(ml.TrainingError, match="1499 weights"):
        ml.train_linear(high_cardinality_df, "value", ["name"])
    monkeypatch.setattr(training, "MAX_ITERATIONS", 1)
    monkeypatch.setattr(training, "KMEANS_ATTEMPTS", 2)
    with pytest.raises(ml.TrainingError, match="did not converge"):
        ml.train_kmeans(planted, ["x", "value"])


def test_linear_fit_scans_input_at_most_three_times(spark, planted):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    ml.train_linear(
        planted.mapInArrow(count_rows, planted.schema), "value", ["x", "group"]
    )
    assert rows_read.value <= 3 * 1500


def test_untrained_model_predicts_null_and_cannot_overwrite_trained_model(
    planted, warehouse
):
    untrained = ml.train_linear(planted.limit(0), "value", ["x", "group"])
    assert untrained.predict(planted).where("predicted_value IS NOT NULL").isEmpty()
    ml.save_model(warehouse, "m", untrained)
    assert not ml.has_model(warehouse, "m")
    ml.save_model(warehouse, "m", ml.train_linear(planted, "value", ["x"]))
    with pytest.raises(ml.TrainingError, match="stays"):
        ml.save_model(warehouse, "m", untrained)
    assert ml.load_model(warehouse, "m").version == 2


def test_boosting_records_loss_after_each_tree(planted):
    model = ml.train_boosted(planted, "flag", ["x", "group"], ml.BoostSettings(trees=3))
    assert (
        len(model.loss_history) == 3
        and model.loss_history == sorted(model.loss_history)[::-1]
    )
    assert model.loss_history[-1] == pytest.approx(
        ml.evaluate(model, planted).first().log_loss
    )


def test_extreme_value_is_allowed_in_feature_but_rejected_in_label(planted):
    extreme_df = planted.withColumn(
        "huge", when(col("id") == 0, 1e300).otherwise(col("x"))
    )
    assert (
        ml.train_linear(extreme_df, "value", ["x", "group", "huge"]).loss_history[0]
        < 1e-12
    )
    with pytest.raises(ml.TrainingError, match="huge holds values too large"):
        ml.train_linear(extreme_df, "huge", ["x"])


def test_logistic_fit_has_perfect_accuracy_on_separable_classes(planted):
    df = planted.withColumn("is_positive", col("x") > 0)
    model = ml.train_logistic(df, "is_positive", ["x"])
    assert ml.evaluate(model, df).first().accuracy == 1


@pytest.mark.parametrize("train", [ml.train_logistic, ml.train_boosted])
def test_classifiers_require_exactly_two_classes(planted, train):
    with pytest.raises(ml.TrainingError, match="both classes of flag must be present"):
        train(planted.where("flag"), "flag", ["x"])
    with pytest.raises(ml.TrainingError, match="must be boolean"):
        train(planted, "id", ["x"])


@pytest.mark.parametrize(
    ("train", "label"),
    [
        (ml.train_linear, "value"),
        (ml.train_logistic, "flag"),
        (ml.train_boosted, "flag"),
    ],
)
def test_published_model_replaces_previous_version_and_persists_metrics(
    planted, warehouse, train, label
):
    assert not ml.has_model(warehouse, "m")
    ml.save_model(warehouse, "m", ml.train_linear(planted, "id", ["constant"]))
    model = train(planted, label, ["x", "group"])
    ml.publish_model(warehouse, "m", model, planted)
    loaded = ml.load_model(warehouse, "m")
    assert_same_rows(
        collect_dicts(loaded.predict(planted)),
        collect_dicts(model.predict(planted)),
        tolerance=0,
    )
    assert_same_rows(
        collect_dicts(ml.evaluate(loaded)), collect_dicts(ml.evaluate(model, planted))
    )
    with pytest.raises(ValueError, match="was not evaluated"):
        ml.evaluate(model)


def test_stored_curves_match_recomputed_curves(planted):
    model = ml.with_evaluation(ml.train_logistic(planted, "flag", ["x"]), planted)
    for report_fn in ml.roc_curve, ml.pr_curve, ml.tune_threshold, ml.confusion_matrix:
        assert_same_rows(
            collect_dicts(report_fn(model)), collect_dicts(report_fn(model, planted))
        )
    with pytest.raises(ValueError, match="pass rows"):
        ml.confusion_matrix(model, threshold=0.505)


def test_kmeans_is_independent_of_partitioning(spark, planted, warehouse):
    features = ["x", "value", "id"]
    ml.save_model(warehouse, "m", ml.train_kmeans(planted, features))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        retrained = ml.train_kmeans(planted.repartition(5), features)
    np.testing.assert_allclose(ml.load_model(warehouse, "m").centres, retrained.centres)


@pytest.mark.parametrize("points", [[4], [1, 1, 9], [0, 1, 2, 1e4, 1e8]])
def test_kmeans_with_few_distinct_points_creates_one_cluster_per_point(spark, points):
    df = create_local_df(spark, [(x, 7) for x in points], "x double, constant int")
    centroids = ml.centroids(ml.train_kmeans(df, df.columns)).collect()
    expected = [
        (cluster_id, x, 7) for cluster_id, x in enumerate(sorted(set(points)), 1)
    ]
    np.testing.assert_allclose(centroids, expected, atol=1e-6)


def test_incremental_refit_matches_full_fit(planted):
    features = ["x", "id", "constant"]
    batches = [
        planted.where(predicate) for predicate in ("id < 10", "id >= 10", "id < 0")
    ]
    first_df, second_df, empty_df = (
        incremental.compute_batch_moments(df, "value", features) for df in batches
    )
    model = incremental.refit_linear(first_df.union(second_df), "value", features)
    pdf = collect_pandas(model.predict(planted))
    expected = exact_fits.fit_least_squares(pdf, "value", features)(pdf)
    np.testing.assert_allclose(pdf.predicted_value, expected, atol=1e-9)
    assert incremental.refit_linear(empty_df, "value", features) is None


def test_hash_holdout_selects_about_20_percent(planted):
    assert 0.17 < planted.where(ml.hash_holdout(["id", "group"])).count() / 1500 < 0.23


def test_sequential_holdout_does_not_split_periods(spark):
    days = pd.date_range("2024-01-01", periods=10).date.repeat(3)
    df = create_local_df(spark, [(d,) for d in (*days, None)], "day date")
    holdout_df = df.where(ml.sequential_holdout(dayofmonth("day"), 1, 10))
    assert collect_tuples(holdout_df.agg(F.min("day"), count("*"))) == [
        (dt.date(2024, 1, 9), 6)
    ]
    assert df.where(~ml.sequential_holdout(dayofmonth("day"), 1, 3)).count() == 7


def test_rolling_saver_expires_only_its_own_versions(spark, warehouse):
    df = create_local_df(spark, [(0.0, 1.0), (1.0, 3.0)], "x double, y double")
    model = incremental.refit_linear(
        incremental.compute_batch_moments(df, "y", ["x"]), "y", ["x"]
    )
    previous_run_path = ml.save_model(warehouse, "live", model)

    save = ml.rolling_saver(warehouse, "live", kept=2)
    for intercept in range(5):
        save(replace(model, intercept=intercept))
    assert len(storage.list_child_names(spark, warehouse.folder("models", "live"))) == 3
    assert storage.exists(spark, previous_run_path)
    assert ml.load_model(warehouse, "live").intercept == 4
    assert ml.saved_version(warehouse, "live") == 6
