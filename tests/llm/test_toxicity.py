"""Test the toxicity classifier on held-out data. The labelled sentences are synthetic."""

import random
import zlib

import pandas as pd
import pytest

from millrace.frames import create_local_df
from millrace.llm import queries, toxicity
from millrace.llm.factorization import FitSettings
from tests.support import exact_fits
from tests.support.tables import collect_pandas, collect_tuples


def make_labels_df(spark, rows):
    return create_local_df(spark, list(rows), "doc_id bigint, toxic int")


def test_predicts_held_out_labels_without_leakage(spark, large_dir, tmp_path):
    labels = pd.read_parquet(f"{large_dir}/labels.parquet")
    is_held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    labels.assign(toxic=labels.toxic.where(~is_held_out, 1 - labels.toxic)).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")

    scores = collect_pandas(queries.toxicity_scores(spark, str(tmp_path)))
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    held_out = labels.merge(scores[scores.held_out])
    assert len(held_out) == is_held_out.sum()
    assert exact_fits.roc_auc(held_out.toxic, held_out.score) > 0.96
    assert (held_out.predicted == held_out.toxic).mean() > 0.97


def test_learns_term_interactions_that_linear_model_cannot(
    spark, documents, invented_words
):
    rng, filler = random.Random(1), invented_words(40)
    label_by_phrase = {
        "exterminate neighbours": 1,
        "exterminate germs": 0,
        "spread neighbours": 0,
        "spread germs": 1,
    }
    phrases = rng.choices(list(label_by_phrase), k=1000)
    docs_df = documents(
        (i, " ".join([p, *rng.sample(filler, 6)])) for i, p in enumerate(phrases)
    )
    labels_df = make_labels_df(
        spark, ((i, label_by_phrase[p]) for i, p in enumerate(phrases))
    )

    def compute_accuracy(rank):
        model = toxicity.train_toxicity_model(
            docs_df, labels_df.where("doc_id < 800"), settings=FitSettings(rank)
        )
        scored_df = toxicity.score_toxicity(docs_df.where("doc_id >= 800"), model).join(
            labels_df, "doc_id"
        )
        return scored_df.where("predicted = toxic").count() / 200

    assert compute_accuracy(rank=4) > 0.97 and compute_accuracy(rank=0) < 0.8


def test_handles_edge_case_rows_and_respects_max_examples(
    spark, documents, cluttered, invented_words, monkeypatch
):
    texts = [
        " ".join(invented_words(5)) + " Nitwit!" * (i % 4 == 0) for i in range(300)
    ]
    labels = [
        *((i, int(i % 4 == 0)) for i in range(300)),
        (0, 0),
        (None, 1),
        (1, None),
        (2, 7),
    ]
    real_fit, train_sizes = toxicity.fit_machine, []
    monkeypatch.setattr(
        toxicity,
        "fit_machine",
        lambda x, *args: train_sizes.append(len(x)) or real_fit(x, *args),
    )
    docs_df = cluttered(documents([*enumerate(texts), (0, texts[0]), (None, None)]))
    model = toxicity.train_toxicity_model(
        docs_df, cluttered(make_labels_df(spark, labels)), max_examples=200
    )
    assert train_sizes == [200]

    edge_case_df = cluttered(
        documents((None, t) for t in [None, "", "", "calm " * 100_000 + "nitwits"])
    )
    assert collect_tuples(
        toxicity.score_toxicity(edge_case_df, model).select("predicted")
    ) == [(0,)] * 3 + [(1,)]
    assert (
        collect_tuples(toxicity.drop_toxic(edge_case_df, model))
        == collect_tuples(edge_case_df)[:3]
    )
    assert toxicity.score_toxicity(documents([]), model).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_score_is_constant_with_fewer_than_two_classes(spark, documents, labels, score):
    docs_df = documents([(1, "some words"), (2, None)])
    model = toxicity.train_toxicity_model(docs_df, make_labels_df(spark, labels))
    assert (
        collect_tuples(toxicity.score_toxicity(docs_df, model).select("score"))
        == [(score,)] * 2
    )


def test_score_is_near_half_for_two_examples_without_shared_terms(spark, documents):
    docs_df = documents([(1, "yes"), (2, None)])
    model = toxicity.train_toxicity_model(
        docs_df, make_labels_df(spark, [(1, 1), (2, 0)])
    )
    assert toxicity.score_toxicity(docs_df, model).first().score == pytest.approx(
        0.5, abs=0.05
    )
