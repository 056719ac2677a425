"""Corpus pipeline that converts raw documents to token ids using `millrace.llm`.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the
corpus tables. A stage consumes the previous stage's full output, and all but the last preserve the
input columns, regardless of name. Null text is treated as empty, rows with a null id are evaluated
by their text, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from millrace.llm import decontamination, near_duplicates, pii, tokenization, toxicity
from millrace.llm.piece_model import default_model_path, load_sentencepiece_model
from millrace.llm.tables import read_corpus_table
from millrace.storage import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`.

    Without labels, no rows are dropped. Only the text is scored, so duplicates get the same result.
    """
    labelled_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.train_toxicity_model(
        labelled_docs, labels.filter(~toxicity.is_held_out("doc_id"))
    )
    return toxicity.drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping one lowest-id row per cluster."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped."""
    redacted = pii.redact_pii(docs, pii.fit_pii_model(docs))
    return redacted.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece token `ids` and the token count, `n_tokens`, to each row."""
    encoded = tokenization.encode(docs, load_sentencepiece_model(default_model_path()))
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", redact_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
