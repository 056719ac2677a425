"""Reports that apply one operator to a whole corpus table and return one summary row per input.

Large results, such as token ids and spans, are reported as SHA-256 digests, so that two runs or two
versions of a corpus can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from millrace.functions.columns import with_column_evaluated_once
from millrace.llm import chat, decontamination, pii, quality, tokenization, toxicity
from millrace.llm.columns import null_to_empty
from millrace.llm.html_extraction import extract_main_text
from millrace.llm.minhash import SimilarityConfig
from millrace.llm.near_duplicates import find_near_duplicate_groups
from millrace.llm.piece_model import default_model_path, load_sentencepiece_model
from millrace.llm.sharding import assign_shards
from millrace.llm.tables import read_corpus_table
from millrace.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    train_url_model,
)

SITE_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def _sha256_digest(items: Column, separator: str = ",") -> Column:
    return sha2(array_join(items.cast("array<string>"), separator), 256)


def url_verdicts(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Allow or block each page by site rules, falling back to a model trained on labelled URLs."""
    classified = classify_urls(
        pages.select("page_id", "url"), train_url_model(labelled_urls), SITE_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: matched words and items."""
    postings = decontamination.build_postings(
        read_corpus_table(spark, data_dir, "documents")
    )
    index = decontamination.materialize_index(postings)
    report = decontamination.measure_contamination(
        index, read_corpus_table(spark, data_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256_digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Report each document's SentencePiece token count and digests of its ids and decoded text."""
    model = load_sentencepiece_model(model_path or default_model_path())
    return tokenization.encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), model
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256_digest(col("ids")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text metrics, nearest-language distances and filter result."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return quality.evaluate_quality(docs, quality.fit_language_references(docs)).select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split(),
        *"nearest_lang class_distance word_distance".split(),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: base span counts and digest, and all spans as `kind:start:end`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    base_spans = F.filter("pii_spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )

    return pii.find_pii(docs, pii.fit_pii_model(docs)).select(
        "doc_id",
        *(
            count_base_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        _sha256_digest(format_spans(base_spans)).alias("base_sha256"),
        array_join(format_spans(col("pii_spans")), ",").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout's labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = toxicity.is_held_out("doc_id")
    scored = toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, labels.filter(~held_out))
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 85% similarity threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, SimilarityConfig(percent=85))


def shard_plan(spark: SparkSession, data_dir: str, num_shards: int = 40) -> DataFrame:
    """Report each document's shard, slot, record size and checksum.

    Shards are balanced by row count (`law` is `rows`). The plan is recomputed when the shard count
    changes, so `grown_shard` is always null.
    """
    text = null_to_empty("text")
    record_header_bytes = 16
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + record_header_bytes).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
    )
    return assign_shards(records, num_shards).select(
        *records.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def chat_audit(windows: DataFrame) -> DataFrame:
    """Summarize each conversation's turns and loss target text, parsed back from its windows.

    A digest needs the full text in one row, so the windows of a conversation are concatenated.
    Single-window conversations skip this aggregation.
    """

    def parse_windows(df: DataFrame) -> DataFrame:
        new_turns = F.filter(
            chat.parse_turns(col("text")), lambda _, i: i >= col("n_repeated")
        )
        lines = transform(
            new_turns, lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
        )
        return with_column_evaluated_once(df, "lines", lines).select(
            "conv_id",
            "section",
            "window",
            size("lines").cast("long").alias("n_turns"),
            array_join("lines", "").alias("turns"),
            array_join(chat.extract_targets(col("text"), col("loss_spans")), "").alias(
                "loss"
            ),
            length("text").cast("long").alias("formatted_chars"),
        )

    sorted_windows = sort_array(
        collect_list(struct("section", "window", "turns", "loss"))
    )
    multi_window = (
        parse_windows(windows.filter(~col("is_only")))
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            array_join(sorted_windows["turns"], "").alias("turns"),
            array_join(sorted_windows["loss"], "").alias("loss"),
            F.sum("formatted_chars").alias("formatted_chars"),
            count("*").alias("n_windows"),
        )
    )
    single_window = parse_windows(windows.filter("is_only")).withColumn(
        "n_windows", lit(1)
    )
    return multi_window.union(single_window.select(*multi_window.columns)).select(
        "conv_id",
        "n_turns",
        sha2("turns", 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )
