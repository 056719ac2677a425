"""Test near-duplicate detection against an all-pairs comparison. Inline texts are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, lit, size

from millrace.frames import create_local_df
from millrace.llm import minhash, near_duplicates, queries
from millrace.llm.components import connected_components
from millrace.llm.minhash import SimilarityConfig
from millrace.llm.near_duplicates import find_near_duplicate_groups
from millrace.llm.set_tiles import links_between_labels
from millrace.storage import materialize
from tests.llm import plain
from tests.support.plans import get_final_plan
from tests.support.tables import collect_tuples
from tests.test_lost_executors import simulate_executor_loss


def assert_groups(result, texts, threshold_pct):
    expected = plain.near_duplicate_groups(texts, threshold_pct).items()
    assert sorted(collect_tuples(result)) == sorted(
        (i, n, root, i == root) for i, (n, root) in expected
    )


def make_near_duplicates(words, count, edit_counts, seed):
    """Yield copies with a few words replaced from a small vocabulary, so that some edits recur."""
    rng = random.Random(seed)
    for _ in range(count):
        variant = list(words)
        for _ in range(rng.choice(edit_counts)):
            variant[rng.randrange(len(variant))] = rng.choice(["x", "y"])
        yield " ".join(variant)


def test_sample_documents_match_reference_after_executor_loss(spark, small_dir, given):
    result = queries.near_duplicates(spark, small_dir)
    assert result.filter("NOT kept").count() > 0
    simulate_executor_loss(spark)
    assert_groups(
        result, {row["doc_id"]: row["text"] for row in given("documents")}, 85
    )


def test_near_threshold_clusters_and_edge_cases_without_broadcast_joins(
    documents, cluttered, invented_words, as_if_large
):
    chain, shared_prefix, borderline, long_doc = (
        invented_words(n) for n in (400, 80, 24, 30_000)
    )
    texts = [
        *make_near_duplicates(invented_words(100), 150, [1, 2, 2, 3], seed=1),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 7)),
        *(" ".join(shared_prefix + invented_words(12)) for _ in range(30)),
        *(" ".join(borderline[:n]) for n in (24, 21, 17)),
        *(" ".join(long_doc[offset:]) for offset in (0, 99)),
        *["The same five words here", "THE\tsame five  words HERE"] * 40,
        *(
            None,
            "",
            " \n",
            "two words",
            "Two Words",
            "two words more",
            "É",
            "é",
            "a a a a a a a",
        ),
    ]
    random.Random(2).shuffle(texts)
    texts_by_id = dict(enumerate(texts, -5))
    docs = documents([*texts_by_id.items(), (0, texts_by_id[0]), (None, "two words")])
    assert_groups(
        find_near_duplicate_groups(cluttered(docs), SimilarityConfig(85)),
        texts_by_id,
        85,
    )


def test_large_group_and_near_misses_skip_tiled_comparison(
    documents, invented_words, monkeypatch
):
    original = invented_words(300)
    rng = random.Random(5)
    compared_counts = []

    def make_variant(n_edits):
        replacements = dict(
            zip(rng.sample(range(5, 295, 5), n_edits), invented_words(n_edits))
        )
        return " ".join(
            replacements.get(position, word) for position, word in enumerate(original)
        )

    def count_and_compare(shingle_sets, similarity):
        compared_counts.append(shingle_sets.count())
        return links_between_labels(shingle_sets, similarity)

    monkeypatch.setattr(near_duplicates, "links_between_labels", count_and_compare)
    texts = [
        *(make_variant(3) for _ in range(1500)),
        make_variant(0),
        *(make_variant(6) for _ in range(500)),
    ]
    groups = find_near_duplicate_groups(
        documents(enumerate(texts)), SimilarityConfig(85)
    )
    assert sorted(collect_tuples(groups.select("doc_id", "component_id"))) == [
        (i, i if i > 1500 else 0) for i in range(len(texts))
    ]
    assert compared_counts == [0]


def test_empty_input_returns_no_rows(documents):
    assert find_near_duplicate_groups(documents([])).collect() == []


def test_small_tiles_match_reference_and_are_repartitioned(documents, invented_words):
    texts = dict(
        enumerate(make_near_duplicates(invented_words(100), 60, [1, 2, 3], seed=3))
    )
    similarity = SimilarityConfig(85)
    shingle_sets = documents(texts.items()).select(
        "doc_id",
        lit(0).alias("area"),
        col("doc_id").alias("label"),
        minhash.shingle_set("text", similarity).alias("shingles"),
    )
    materialized_df = materialize(
        shingle_sets.withColumn("n_shingles", size("shingles"))
    )
    edges = links_between_labels(materialized_df, similarity, block_shingles=4000)
    expected = {
        i: root for i, (_, root) in plain.near_duplicate_groups(texts, 85).items()
    }
    assert plain.components(texts, collect_tuples(edges)) == expected
    assert "REPARTITION_BY_COL" in get_final_plan(edges)


def test_minhash_signatures_estimate_jaccard_similarity(spark, invented_words):
    words = invented_words(2004)
    pairs = [
        (" ".join(words[:1004]), " ".join(words[n : n + 1004]))
        for n in (0, 111, 333, 1000)
    ]
    signatures = create_local_df(spark, pairs, "a string, b string").select(
        *(
            minhash.sketch(name, SimilarityConfig())["signature"].alias(name)
            for name in "ab"
        )
    )
    estimates = [
        value
        for (value,) in collect_tuples(
            signatures.select(minhash.estimate_similarity("a", "b"))
        )
    ]
    assert estimates == pytest.approx([1, 0.8, 0.5, 0], abs=0.06)


def test_connected_components_on_path_star_and_degenerate_edges(spark):
    path = random.Random(4).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 300)),
        (7, 7),
        (500, 501),
    ]
    df = create_local_df(spark, [*edges, (501, 500), (None, 600)], "a bigint, b bigint")
    expected = plain.components(
        {node for edge in edges for node in edge}, edges
    ).items()
    assert sorted(collect_tuples(connected_components(df, "a", "b"))) == sorted(
        (node, root) for node, root in expected if node != root
    )
