"""Test that jobs produce the same results when all executors are lost between steps."""

import pytest

from millrace.ml import newton
from millrace.plans.jobs import get_all_jobs
from tests.support.tables import assert_same_rows, collect_dicts


def simulate_executor_loss(spark):
    """Unregister all shuffle outputs and drop all cached blocks to simulate losing every executor."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs().keys()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name", ["flight_tracks", "bar_features", "watch_iqr_outliers"]
)
def test_result_is_recomputed_after_executor_loss(spark, roughened_dir, name):
    result_df = get_all_jobs()[name](spark, roughened_dir)
    expected = collect_dicts(result_df)
    simulate_executor_loss(spark)
    assert_same_rows(collect_dicts(result_df), expected)


def test_training_recovers_from_executor_loss_before_each_pass(
    spark, roughened_dir, monkeypatch
):
    train = get_all_jobs()["ground_model_training"]
    original_measure = newton._measure
    expected = collect_dicts(train(spark, roughened_dir))

    def measure_after_executor_loss(*args):
        simulate_executor_loss(spark)
        return original_measure(*args)

    monkeypatch.setattr(newton, "_measure", measure_after_executor_loss)
    assert_same_rows(collect_dicts(train(spark, roughened_dir)), expected)
