"""Test that each pipeline stage filters or transforms its input. Inline documents are synthetic."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from millrace.llm.piece_model import default_model_path
from millrace.storage import materialize
from tests.llm import plain
from tests.support.tables import collect_dicts


def test_each_stage_removes_only_targeted_documents(
    spark, medium_dir, documents, cluttered, invented_words
):
    def make_text():
        return " ".join(invented_words(100))

    benchmark_text = spark.read.parquet(f"{medium_dir}/benchmark.parquet").first().text
    original, null_id_text = make_text(), make_text()
    clean_docs = [
        (1, original),
        (2, None),
        (3, ""),
        (4, " ".join(invented_words(30_000))),
        (None, null_id_text),
    ]
    pii_doc = (5, f"{make_text()} jo@example.org")
    removed_by_stage = {
        "toxicity": [(6, f"{make_text()} idiot moron loser scum")],
        "near_duplicates": [
            (1, original),
            (7, f"{original} again"),
            (None, null_id_text),
        ],
        "decontamination": [
            (8, f"{make_text()} {benchmark_text}"),
            (None, f"{benchmark_text} {make_text()}"),
        ],
        "pii": [pii_doc],
    }
    expected = [
        *clean_docs,
        *(pair for pairs in removed_by_stage.values() for pair in pairs),
    ]
    docs = cluttered(documents(expected))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, materialize(stage(spark, docs, medium_dir))
        for pair in removed_by_stage[name]:
            expected.remove(pair)
        if name == "pii":
            expected.append((5, pii_doc[1].replace("jo@example.org", "[EMAIL]")))
        actual = [(row["doc_id"], row["text"]) for row in collect_dicts(docs)]
        assert (
            sorted(actual, key=str) == sorted(expected, key=str)
            and docs.columns == columns
        )

    reference_tokenizer = SentencePieceProcessor(model_file=default_model_path())
    for row in collect_dicts(corpus_pipeline.tokenize(spark, docs, medium_dir)):
        assert (
            row["ids"] == reference_tokenizer.encode(row["text"] or "")
            and row["_key"] == "mine"
        )
        assert (row["n_tokens"], row["n_chars"] or 0) == (
            len(row["ids"]),
            len(row["text"] or ""),
        )


def test_sample_output_has_no_duplicates_contamination_or_pii(spark, small_dir, given):
    texts = {
        row["doc_id"]: row["text"]
        for row in collect_dicts(corpus_pipeline.run(spark, small_dir))
    }
    assert len(texts) > 0.7 * len(given("documents"))
    assert all(
        i == root for i, (_, root) in plain.near_duplicate_groups(texts, 85).items()
    )
    contamination = plain.compute_contamination(
        texts, [tuple(row.values()) for row in given("benchmark")]
    )
    assert not any(n_hit for _, n_hit, _ in contamination.values())
    assert not any(map(plain.base_spans, texts.values()))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, small_dir, documents, name, stage):
    assert stage(spark, documents([]), small_dir).collect() == []
