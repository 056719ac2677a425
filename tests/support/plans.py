"""Helpers for inspecting Spark execution plans and partition skew."""

from contextlib import contextmanager

from pyspark.sql.functions import spark_partition_id


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_final_plan(df):
    """Execute `df` and return its final physical plan after adaptive query execution (AQE)."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        df.toArrow()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()
