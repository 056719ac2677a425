"""Test that skew-aware joins and aggregations match the plain versions and spread hot keys across tasks."""

import pytest

from millrace.operators import joins
from millrace.operators.joins import LookupTable, apply_partitioned_by_key, salted_join
from millrace.storage import materialize
from tests.support.plans import get_final_plan, largest_partition_share, settings
from tests.support.tables import assert_same_rows, collect_dicts

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def few_rows_are_hot(monkeypatch):
    monkeypatch.setattr(joins, "HOT_ROWS", 50)


@pytest.fixture
def facts(spark):
    """Return a skewed table: half the rows are duplicates with key "hot", and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 5 != 0 THEN string(id % 50) END AS key"
    return spark.range(0, 4000, 1, 1).selectExpr(key_expr, "id * (id % 2) AS value")


@pytest.fixture
def names(spark):
    return spark.range(30).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "array(id) AS name"
    )


@pytest.mark.usefixtures("few_rows_are_hot")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, names, how):
    duplicated_df = names.union(names)
    salted_df = salted_join(facts, duplicated_df, "key", how)
    assert_same_rows(
        collect_dicts(salted_df), collect_dicts(facts.join(duplicated_df, "key", how))
    )


@pytest.mark.usefixtures("few_rows_are_hot")
def test_salting_spreads_exact_duplicates_across_partitions(spark, facts, names):
    with settings(spark, SHUFFLE_JOIN_CONF):
        assert largest_partition_share(facts.join(names, "key", "left")) >= 0.5
        assert largest_partition_share(salted_join(facts, names, "key", "left")) < 0.25


@pytest.mark.usefixtures("few_rows_are_hot")
def test_salted_partitioning_is_independent_of_row_order(spark, facts, names):
    def collect_with_partition_ids(left_df):
        joined_df = salted_join(left_df, names, "key", "left")
        return collect_dicts(joined_df.selectExpr("*", "spark_partition_id() AS task"))

    reordered_df = materialize(facts.sortWithinPartitions("value", ascending=False))
    with settings(spark, SHUFFLE_JOIN_CONF):
        assert_same_rows(
            collect_with_partition_ids(reordered_df), collect_with_partition_ids(facts)
        )


def test_salted_join_rejects_full_outer_join(facts, names):
    with pytest.raises(ValueError, match="full"):
        salted_join(facts, names, "key", "full")


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (100, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, facts, names, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    with settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = LookupTable(names, "key").join(facts)
        assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == is_broadcast
        assert_same_rows(
            collect_dicts(joined_df), collect_dicts(facts.join(names, "key"))
        )


def test_salted_join_preserves_conflicting_and_dotted_column_names(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_ROWS", 2)
    left_df = spark.range(9).selectExpr("1L AS key", "id AS _salt", "id AS `a.b`")
    right_df = spark.range(2).selectExpr("id AS key", "id AS _salts")
    salted_df = joins.salted_join(left_df, right_df, "key")
    expected_df = left_df.join(right_df, "key")
    assert salted_df.columns == expected_df.columns and sorted(
        salted_df.collect()
    ) == sorted(expected_df.collect())


@pytest.mark.parametrize(
    ("hot_rows", "kept"),
    [
        (10_000, "true"),
        (1000, "true"),
        (300, "true"),
        (300, "value > 0"),
        (300, "false"),
    ],
    ids=["no hot key", "one hot key", "null is hot too", "only null is hot", "no rows"],
)
def test_apply_partitioned_by_key_matches_plain_transform(
    facts, names, monkeypatch, hot_rows, kept
):
    def transform(df, labels_df):
        return df.distinct().groupBy("key").sum("value").join(labels_df, "key", "full")

    monkeypatch.setattr(joins, "HOT_ROWS", hot_rows)
    filtered_df = facts.filter(kept)
    labels_df = names.selectExpr("nullif(key, '2') AS key", "name")
    assert_same_rows(
        collect_dicts(
            apply_partitioned_by_key(transform, "key", filtered_df, labels_df)
        ),
        collect_dicts(transform(filtered_df, labels_df)),
    )


@pytest.mark.usefixtures("few_rows_are_hot")
def test_apply_partitioned_by_key_avoids_partition_skew(spark):
    skewed_df = spark.range(4000).selectExpr("id * (id % 2) AS key", "id")
    with settings(spark, SHUFFLE_JOIN_CONF):
        assert largest_partition_share(skewed_df.repartition("key").distinct()) >= 0.5
        assert (
            largest_partition_share(
                apply_partitioned_by_key(lambda df: df.distinct(), "key", skewed_df)
            )
            < 0.25
        )
