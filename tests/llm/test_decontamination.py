"""Test decontamination against a brute-force search. Inline texts are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq

from millrace.frames import create_local_df
from millrace.llm import decontamination, queries
from millrace.storage import materialize
from tests.llm import plain
from tests.support.plans import get_final_plan
from tests.support.tables import collect_dicts, collect_tuples


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id bigint, text string")


def report(docs, items, **options):
    index = materialize(decontamination.build_postings(docs))
    result = decontamination.measure_contamination(
        index, make_benchmark_df(docs.sparkSession, items), **options
    )
    return {row["doc_id"]: row for row in collect_dicts(result)}


def test_sample_documents_match_reference(spark, small_dir, given):
    texts = {row["doc_id"]: row["text"] for row in given("documents")}
    reference = plain.compute_contamination(
        texts, [tuple(row.values()) for row in given("benchmark")]
    )
    expected = [
        (
            i,
            n_words,
            n_hit,
            len(item_ids),
            plain.digest(sorted(map(str, item_ids))),
            n_hit > 0,
        )
        for i, (n_words, n_hit, item_ids) in reference.items()
    ]
    assert any(row[-1] for row in expected)
    result = queries.benchmark_contamination(spark, small_dir).drop("n_near_items")
    assert sorted(collect_tuples(result)) == sorted(expected)


def test_dense_matches_and_edge_cases_without_broadcast_joins(
    documents, cluttered, as_if_large
):
    rng = random.Random(1)

    def make_text(n):
        return "".join(
            rng.choice(["a", "A", "b", "É", "é"]) + rng.choice(" ,_\n")
            for _ in range(n)
        )

    texts = {i: make_text(rng.randrange(150)) for i in range(25)}
    texts |= {30: None, 31: "", 32: " ,", 33: "c " * 20_000, 34: "x\u00a0y"}
    items = [(i, make_text(rng.randrange(2, 8))) for i in range(12)]
    items += [
        items[0],
        (20, None),
        (21, ""),
        (22, "C c c c c"),
        (None, "X\u00a0Y"),
        (23, "a unseen"),
    ]
    docs = documents([*texts.items(), (0, texts[0]), (None, "c c c c")])
    actual = report(cluttered(docs), items, window=4)
    assert {
        i: (r["n_words"], r["n_hit"], r["item_ids"]) for i, r in actual.items()
    } == (plain.compute_contamination(texts, items, window=4))


def test_inserted_and_swapped_words_are_proximity_matches(documents):
    item = "one two three four five six seven eight nine ten"
    texts = [
        f"Quote: {item.upper()}!",
        item.replace("five", "five and"),
        item.replace("five six", "six five"),
        item.replace("five", "five and a good deal more"),
        item.replace("five", "fünf"),
    ]
    actual = report(documents(enumerate(texts)), [(7, item)])
    assert [(actual[i]["item_ids"], actual[i]["near_item_ids"]) for i in range(5)] == [
        ([7], []),
        ([], [7]),
        ([], [7]),
        ([], []),
        ([], []),
    ]
    assert [actual[i]["contaminated"] for i in range(5)] == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_empty_benchmark_flags_no_documents(documents):
    assert not report(documents([(1, "some words")]), [])[1]["contaminated"]


def test_empty_input_returns_no_rows(documents):
    assert report(documents([]), [(1, "some words")]) == {}


def test_postings_plan_has_no_sort_aggregate_or_shuffle(documents):
    plan = get_final_plan(
        decontamination.build_postings(documents([(1, "some words")]))
    )
    assert not any(operator in plan for operator in ("Sort", "Aggregate", "Exchange"))


def test_materialized_index_preserves_duplicate_ids_and_empty_documents(documents):
    docs = documents([(1, "a b A"), (1, "a"), (2, None), (3, ""), (None, "a")])
    index = decontamination.materialize_index(decontamination.build_postings(docs))
    position_counts = Counter(collect_tuples(index.select("doc_id", "position")))
    assert position_counts == {
        (1, 0): 2,
        (1, 1): 1,
        (1, 2): 1,
        (2, None): 1,
        (3, None): 1,
    }
    assert decontamination.materialize_index(
        decontamination.build_postings(documents([]))
    ).isEmpty()


def test_large_vocabulary_is_dictionary_encoded(spark):
    text_expr = "repeat(concat('w', id, ' '), 3) AS text"
    docs = spark.range(0, 150_000, 1, 1).selectExpr("id AS doc_id", text_expr)
    (path,) = decontamination.materialize_index(
        decontamination.build_postings(docs)
    ).inputFiles()
    term_metadata = (
        pq.read_metadata(path.removeprefix("file://")).row_group(0).column(0)
    )
    assert "PLAIN" not in term_metadata.encodings
    assert spark.conf.get("parquet.dictionary.page.size", None) is None
