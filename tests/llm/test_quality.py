"""Test quality metrics against pure Python and filtering against labels. Junk text is synthetic."""

import random

import numpy as np
import pandas as pd
import pytest

from millrace.frames import create_local_df
from millrace.llm import quality, queries
from millrace.llm.tables import read_corpus_table
from tests.llm import plain
from tests.support.tables import collect_pandas, collect_dicts, collect_tuples

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@pytest.fixture(scope="module")
def references(spark, small_dir):
    return quality.fit_language_references(
        read_corpus_table(spark, small_dir, "documents")
    )


def test_sample_documents_match_reference_counts_and_labels(spark, medium_dir):
    docs, labels = (
        pd.read_parquet(f"{medium_dir}/{n}.parquet") for n in ("documents", "labels")
    )
    rows = collect_pandas(queries.document_quality(spark, medium_dir)).merge(docs)
    assert list(map(tuple, rows[COUNT_COLUMNS].values)) == list(
        map(plain.repetition_counts, rows.text)
    )
    is_repetitive = 100 * rows.n_repeat_words > 30 * rows.n_words
    assert rows.base_failed.equals((rows.n_words < 20) | is_repetitive)
    assert not rows.kept[rows.base_failed].any()

    pass_rates = rows[~rows.base_failed].merge(labels).groupby("quality").kept.mean()
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.15
    assert (rows.nearest_lang == rows.lang)[rows.kept].mean() > 0.95


def test_handles_edge_case_rows(documents, cluttered, references):
    rng = random.Random(1)
    parts = [
        "a",
        "b",
        "é",
        "🧪",
        "#",
        "<|>",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
        "\x1c",
    ]
    texts = [
        None,
        "",
        " \n \n",
        "x" * 300_000,
        "a b c d e f g h " * 20_000,
        "same",
        "same",
    ]
    texts += ["".join(rng.choices(parts, k=n % 40)) * (1 + n % 3) for n in range(400)]
    result = quality.evaluate_quality(
        cluttered(documents((None, t) for t in texts)), references
    )
    assert collect_tuples(result.select(COUNT_COLUMNS)) == list(
        map(plain.repetition_counts, texts)
    )
    first = collect_dicts(result.limit(1))[0]
    assert (first["class_distance"], first["kept"], first["a.b"]) == (
        None,
        False,
        "mine",
    )


def test_rejects_anomalous_distributions_unless_short_or_unknown_language(
    spark, given, references, invented_words
):
    high_quality_ids = {row["doc_id"] for row in given("labels") if row["quality"]}
    prose = max(
        (
            row["text"]
            for row in given("documents")
            if row["doc_id"] in high_quality_ids
        ),
        key=len,
    )
    cases = [
        (prose[:3000], None, True),
        (prose[:3000].upper(), None, False),
        (" ".join(invented_words(300)), "en", False),
        (" ".join(invented_words(300)), "fi", True),
        (" ".join(invented_words(25)), "en", True),
    ]
    df = create_local_df(spark, cases, "text string, lang string, expected boolean")
    assert (
        quality.evaluate_quality(df, references).where("kept != expected").collect()
        == []
    )


def test_only_base_rules_apply_without_reference_corpus(documents, invented_words):
    assert quality.fit_language_references(documents([])) == []
    assert quality.evaluate_quality(documents([]), []).collect() == []
    assert (
        quality.evaluate_quality(documents([(1, " ".join(invented_words(99)))]), [])
        .first()
        .kept
    )


def test_jensen_shannon_distance_matches_hand_computed_values():
    distances = quality.jensen_shannon_distance(
        np.array([[4, 0], [0, 3], [1, 1]]), np.array([1.0, 0.0])
    )
    assert distances == pytest.approx([0, 1, np.sqrt(1.5 - 0.75 * np.log2(3))])
