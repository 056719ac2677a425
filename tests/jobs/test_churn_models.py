"""Test the churn models against exact reference fits on data built with DuckDB."""

from functools import cache

import numpy as np
import pandas as pd
import pytest

from millrace import ml
from millrace.plans.subscriptions import churn_forecasts, churn_profiles, sql
from tests.support import exact_fits
from tests.support.tables import (
    assert_matches_sql,
    collect_pandas,
    query_pandas,
    collect_dicts,
)

PROFILE_NUMERIC_FEATURES = ["age", "monthly_spend", "household_size"]
PROFILE_CATEGORICAL_FEATURES = [
    "gender",
    "country",
    "subscription_plan",
    "primary_device",
]
PANEL_NUMERIC_FEATURES = ["r3_sess", "r3_min", "age"]
EXTRA_NUMERIC_FEATURES = [
    "unique_days_watched",
    "avg_watch_duration",
    "days_since_last_month_start",
]
PANEL_CATEGORICAL_FEATURES = ["subscription_plan", "country"]
LABEL = "churn_next_month"


@cache
def panel_of(data_dir):
    panel = query_pandas(data_dir, sql.CHURN_PANEL_EXTENDED)
    months = sorted(set(panel.month))
    return panel.assign(
        is_holdout=panel.month.isin(months[-max(1, len(months) // 5) :])
    )


@cache
def exact_baseline(data_dir):
    panel = panel_of(data_dir)
    return exact_fits.logistic(
        panel[~panel.is_holdout],
        LABEL,
        PANEL_NUMERIC_FEATURES,
        PANEL_CATEGORICAL_FEATURES,
    )


def assert_classification_metrics(metrics, labels, probabilities):
    """Assert that a metrics row matches the values computed from the labels and probabilities."""
    is_positive = np.asarray(labels) == 1
    is_predicted_positive = np.asarray(probabilities) > 0.5
    true_positives = (is_positive & is_predicted_positive).sum()
    predicted_positives = is_predicted_positive.sum()
    expected = {
        "holdout_rows": len(labels),
        "holdout_positives": is_positive.sum(),
        "true_positives": true_positives,
        "false_positives": predicted_positives - true_positives,
        "precision": true_positives / max(predicted_positives, 1),
        "recall": true_positives / max(is_positive.sum(), 1),
        "accuracy": (is_positive == is_predicted_positive).mean(),
        "f1_score": 2
        * true_positives
        / max(predicted_positives + is_positive.sum(), 1),
    }
    assert {name: metrics[name] for name in expected} == pytest.approx(expected)
    assert metrics["roc_auc"] == pytest.approx(
        exact_fits.roc_auc(labels, probabilities), abs=1e-3
    )
    assert metrics["log_loss"] == pytest.approx(
        exact_fits.log_loss(labels, probabilities), abs=1e-4
    )


def test_base_model(spark, data_dir, warehouse):
    result_df = churn_profiles.churn_base_model(spark, data_dir, warehouse)
    profiles_sql = f"SELECT user_id, churn_label FROM ({sql.CHURN_FEATURES})"
    assert_matches_sql(
        result_df.select("user_id", "churn_label"), data_dir, profiles_sql
    )

    rows = collect_pandas(result_df)
    assert rows.churn_probability.between(0, 1).all()
    assert (rows.predicted_churn_label == (rows.churn_probability > 0.5)).all()
    assert rows.groupby("user_id").is_holdout.nunique().max() == 1
    features = query_pandas(data_dir, sql.CHURN_FEATURES).dropna(subset=["churn_label"])
    training = features[~features.user_id.isin(rows.user_id[rows.is_holdout])]
    reference_model = exact_fits.logistic(
        training, "churn_label", PROFILE_NUMERIC_FEATURES, PROFILE_CATEGORICAL_FEATURES
    )
    scored_training, holdout = (
        split for _, split in rows.dropna().groupby("is_holdout")
    )
    assert exact_fits.log_loss(
        scored_training.churn_label, scored_training.churn_probability
    ) == pytest.approx(
        exact_fits.log_loss(training.churn_label, reference_model(training)), abs=1e-6
    )
    metrics = warehouse.last_report("churn_base_metrics")
    assert_classification_metrics(
        metrics, holdout.churn_label, holdout.churn_probability
    )


def test_profile_models_are_compared_on_the_same_users(spark, data_dir, warehouse):
    comparison = collect_dicts(
        churn_profiles.churn_model_comparison(spark, data_dir, warehouse)
    )
    metrics_by_model = {row["model_name"]: row for row in comparison}
    viewing_features = ["flag_binge", "days_since_last_watch", "is_missing_age_band"]
    model_specs = {
        "Base Model": (
            "churn_compared_base",
            PROFILE_NUMERIC_FEATURES,
            PROFILE_CATEGORICAL_FEATURES,
        ),
        "Enhanced Model": (
            "churn_compared_enhanced",
            [*PROFILE_NUMERIC_FEATURES, *viewing_features, "is_missing_avg_rating"],
            [*PROFILE_CATEGORICAL_FEATURES, "plan_region_combo", "watch_time_bucket"],
        ),
    }
    assert sorted(metrics_by_model) == sorted(model_specs)
    features_df = warehouse.table(churn_profiles.FEATURE_TABLE).dropna(
        subset=["churn_label"]
    )
    for title, (name, numeric_features, categorical_features) in model_specs.items():
        rows = collect_pandas(
            ml.load_model(warehouse, name).with_probability(features_df)
        )
        training = rows[rows.user_id % 5 != 0]
        holdout = rows[rows.user_id % 5 == 0]
        reference_model = exact_fits.logistic(
            training, "churn_label", numeric_features, categorical_features
        )
        np.testing.assert_allclose(
            training.churn_label_probability, reference_model(training), atol=1e-3
        )
        assert_classification_metrics(
            metrics_by_model[title],
            holdout.churn_label,
            holdout.churn_label_probability,
        )


def test_latest_scores(spark, data_dir, warehouse):
    panel = panel_of(data_dir)
    latest = panel[panel.month == panel.month.max()]
    latest = latest.assign(exact=exact_baseline(data_dir)).sort_values(
        ["user_id", "exact"]
    )
    scores = collect_pandas(
        churn_forecasts.churn_latest_scores(spark, data_dir, warehouse)
    )
    scores = scores.sort_values(["user_id", "prob_churn"])
    assert list(scores.user_id) == list(latest.user_id)
    assert list(scores.score_month) == list(latest.month)
    np.testing.assert_allclose(scores.prob_churn, latest.exact, atol=1e-3)
    assert (scores.yhat == (scores.prob_churn > 0.5)).all()
    reported_probabilities = [
        row["prob_churn"]
        for row in warehouse.last_report("churn_highest_probabilities")
    ]
    assert reported_probabilities == list(scores.prob_churn.nlargest(20))


def test_top_risk_users(spark, data_dir):
    last_month_sql = f"""
        WITH filled AS ({sql.MONTHLY_ACTIVITY_FILLED}),
        recent AS (
            SELECT user_id, max(month) AS month, sum(sessions)::BIGINT AS r3_sess,
                   sum(minutes) AS r3_min
            FROM filled
            WHERE month >= (SELECT max(month) - INTERVAL 2 MONTH FROM filled)
            GROUP BY user_id)
        FROM recent JOIN subscribers USING (user_id)"""
    profiles = query_pandas(data_dir, last_month_sql).assign(
        exact=exact_baseline(data_dir)
    )
    expected_risks = profiles.groupby("user_id").exact.max()

    top_users = collect_pandas(churn_forecasts.churn_top_risk_users(spark, data_dir))
    ranked = top_users.sort_values(["prob_churn", "user_id"], ascending=[False, True])
    assert list(ranked.risk_rank) == list(range(1, 21)) and top_users.user_id.is_unique
    assert set(top_users.score_month) == set(profiles.month)
    np.testing.assert_allclose(
        top_users.prob_churn, expected_risks[top_users.user_id], atol=1e-3
    )
    assert (
        expected_risks.drop(top_users.user_id).max()
        <= top_users.prob_churn.min() + 1e-3
    )


def test_roc_points(spark, data_dir):
    holdout = panel_of(data_dir).query("is_holdout")
    probabilities = exact_baseline(data_dir)(holdout)
    is_positive = holdout[LABEL].to_numpy() == 1
    curve = collect_pandas(churn_forecasts.panel_roc_pr_curve(spark, data_dir))
    assert list(curve.threshold_pct) == list(range(101))
    for column, class_mask in (
        ("true_positives", is_positive),
        ("false_positives", ~is_positive),
    ):
        min_counts, max_counts = (
            [
                (probabilities[class_mask] > threshold / 100 + tolerance).sum()
                for threshold in range(101)
            ]
            for tolerance in (1e-4, -1e-4)
        )
        assert curve[column].between(min_counts, max_counts).all()
    assert (curve.true_positives + curve.false_negatives == is_positive.sum()).all()
    assert (curve.false_positives + curve.true_negatives == (~is_positive).sum()).all()
    np.testing.assert_allclose(curve.recall, curve.true_positives / is_positive.sum())


def test_confusion_matrix(spark, data_dir):
    panel = panel_of(data_dir)
    expected = pd.crosstab(panel[LABEL], exact_baseline(data_dir)(panel) > 0.5)
    matrix = collect_pandas(churn_forecasts.panel_confusion_matrix(spark, data_dir))
    assert list(matrix.expected_label) == [0, 1]
    assert list(matrix.label_rows) == list(expected.sum(axis="columns"))
    np.testing.assert_allclose(
        matrix[["predicted_0", "predicted_1"]], expected, atol=len(panel) / 1e4
    )


def test_boosted_scores(spark, data_dir, warehouse):
    result_df = churn_forecasts.panel_boosted_scores(spark, data_dir, warehouse)
    passthrough_columns = ["user_id", "month", "r3_sess", LABEL]
    panel_sql = f"SELECT {', '.join(passthrough_columns)} FROM ({sql.CHURN_PANEL})"
    assert_matches_sql(result_df.select(*passthrough_columns), data_dir, panel_sql)

    rows = collect_pandas(result_df)
    holdout = rows[rows.is_holdout]
    assert set(holdout.month) == set(panel_of(data_dir).query("is_holdout").month)
    assert (
        rows.prob_churn.between(0, 1).all()
        and (rows.yhat == (rows.prob_churn > 0.5)).all()
    )
    session_baseline_auc = exact_fits.roc_auc(holdout[LABEL], -holdout.r3_sess)
    assert (
        exact_fits.roc_auc(holdout[LABEL], holdout.prob_churn)
        >= session_baseline_auc - 0.02
    )
    metrics = warehouse.last_report("churn_monthly_boosted_metrics")
    assert_classification_metrics(metrics, holdout[LABEL], holdout.prob_churn)
    assert len(warehouse.last_report("churn_monthly_boosted_roc")) == 101
    confusion_matrix = warehouse.last_report("churn_monthly_boosted_confusion")
    assert confusion_matrix[1]["predicted_1"] == metrics["true_positives"]


def test_monthly_models_are_compared_on_the_same_months(spark, data_dir, warehouse):
    comparison = collect_dicts(
        churn_forecasts.panel_model_comparison(spark, data_dir, warehouse)
    )
    training, holdout = (split for _, split in panel_of(data_dir).groupby("is_holdout"))
    scores_by_model = {}
    for metrics in comparison:
        model = ml.load_model(warehouse, f"churn_monthly_{metrics['model_name']}")
        rows = collect_pandas(model.with_probability(warehouse.table("churn_panel")))
        rows = rows[rows.month.isin(holdout.month)].rename(
            columns={model.probability_column: "p"}
        )
        assert len(rows) == len(holdout)
        assert_classification_metrics(metrics, rows[LABEL], rows.p)
        scores_by_model[metrics["model_name"]] = rows

    # Compare probabilities, not losses: a category level with a single class has no finite optimum.
    extended_model = exact_fits.logistic(
        training,
        LABEL,
        PANEL_NUMERIC_FEATURES + EXTRA_NUMERIC_FEATURES,
        PANEL_CATEGORICAL_FEATURES,
    )
    for name, reference_model in ("baseline", exact_baseline(data_dir)), (
        "extended",
        extended_model,
    ):
        np.testing.assert_allclose(
            scores_by_model[name].p, reference_model(scores_by_model[name]), atol=1e-3
        )

    # Deduplicate a small holdout set, where duplicates of one profile would dominate the AUC.
    boosted_scores = (
        scores_by_model["boosted"]
        if len(holdout) >= 2000
        else scores_by_model["boosted"].drop_duplicates()
    )
    baseline_auc = exact_fits.roc_auc(
        boosted_scores[LABEL], exact_baseline(data_dir)(boosted_scores)
    )
    assert (
        exact_fits.roc_auc(boosted_scores[LABEL], boosted_scores.p)
        >= baseline_auc - 0.03
    )


def test_feature_importance_matches_drop_column_log_loss(spark, data_dir):
    rows = collect_pandas(
        churn_profiles.churn_feature_importance(spark, data_dir)
    ).set_index("feature")
    labelled = query_pandas(data_dir, sql.CHURN_FEATURES).dropna(subset=["churn_label"])

    def compute_reference_loss(*excluded_features):
        inputs = labelled[list(churn_profiles.ENHANCED_FEATURES)].drop(
            columns=list(excluded_features)
        )
        numeric_features = inputs.select_dtypes("number")
        categorical_features = inputs.select_dtypes(exclude="number")
        reference_model = exact_fits.logistic(
            labelled, "churn_label", numeric_features, categorical_features
        )
        return exact_fits.log_loss(labelled.churn_label, reference_model(labelled))

    assert sorted(rows.index) == sorted(churn_profiles.ENHANCED_FEATURES)
    assert set(rows.training_rows) == {len(labelled)}
    np.testing.assert_allclose(rows.full_log_loss, compute_reference_loss(), atol=1e-6)
    np.testing.assert_allclose(
        rows.log_loss_without, list(map(compute_reference_loss, rows.index)), atol=1e-6
    )
    ranked = rows.sort_values(["importance", "feature"], ascending=[False, True])
    assert list(ranked.importance_rank) == list(range(1, 14))


def test_tuning_selects_on_validation_and_evaluates_holdout_once(
    spark, medium_dir, warehouse
):
    trials = collect_pandas(
        churn_forecasts.panel_boosted_tuning(spark, medium_dir, warehouse)
    )
    training, holdout = (
        split for _, split in panel_of(medium_dir).groupby("is_holdout")
    )
    months = sorted(set(training.month))
    validation_count = training.month.isin(months[-(len(months) // 5) :]).sum()
    split_sizes = trials[
        ["fit_rows", "validation_rows", "holdout_rows"]
    ].drop_duplicates()
    assert split_sizes.values.tolist() == [
        [len(training) - validation_count, validation_count, len(holdout)]
    ]
    assert list(trials.index[trials.is_best]) == [trials.validation_log_loss.idxmin()]
    assert (trials.holdout_roc_auc.notna() == trials.is_best).all()

    best_trial = trials[trials.is_best].iloc[0]
    assert (
        best_trial.holdout_roc_auc
        >= exact_fits.roc_auc(holdout[LABEL], -holdout.r3_sess) - 0.02
    )
    assert best_trial.holdout_log_loss < exact_fits.log_loss(
        holdout[LABEL], training[LABEL].mean()
    )
    saved_model = ml.load_model(warehouse, "churn_monthly_tuned")
    assert saved_model.training_rows == len(training) and saved_model.settings == dict(
        best_trial[list(saved_model.settings)]
    )


def test_tuning_raises_on_empty_splits(spark, empty_dir):
    with pytest.raises(ml.TrainingError, match="all three sets"):
        churn_forecasts.panel_boosted_tuning(spark, empty_dir)
