"""Quality filters that compare a document's character and word distributions with a language's.

Each language in the corpus gets a reference: a character class histogram and a histogram of its
most frequent words. Documents are compared with them by Jensen-Shannon distance, from 0 to 1. Word
lists and keyword stuffing lack the common words; all-caps text, markup and tables have unusual
character distributions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    pmod,
    row_number,
    try_divide,
    xxhash64,
)

from millrace.llm import text_statistics as statistics
from millrace.llm.batches import (
    TokenizedTexts,
    limit_batch_bytes,
    map_slices,
    offsets_to_segment_ids,
    build_struct_array,
    iter_slices,
    sanitize_text,
)
from millrace.llm.columns import null_to_empty, with_struct_fields
from millrace.llm.text_statistics import CHAR_CLASSES
from millrace.storage import materialize

# Only alphabetic words qualify as common words, so other tokens are dropped before the shuffle.
_PLAIN_WORD_PATTERN = r"^\pL[\pL\pM'’-]{0,39}$"
# Besides word counts and their total, the count table holds a histogram for each character class:
# the number of documents by proportion of that class, in this many bins.
_WORD, _TOTAL = "word", "total"
_PROPORTION_BINS = 500
# A language's words are first ranked within this many salt buckets, so that only the top words of
# each bucket reach the single task that does the final ranking.
_NUM_SALTS = 256


@dataclass(frozen=True)
class LanguageReference:
    """Distributions over character classes, and over the common `words` plus a last "other" bin."""

    language: str
    class_shares: np.ndarray
    words: tuple[str, ...]
    word_shares: np.ndarray


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for length, repetition, and the character class and word distances.

    Sampling noise alone puts a small sample far from any reference. Each distance therefore applies
    only from a minimum word count, and its squared threshold is raised by `noise_allowance` times
    the squared distance expected from sampling noise at the document's length.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_class_distance: float = 0.18
    min_words_for_classes: int = 30
    max_word_distance: float = 0.25
    min_words_for_words: int = 50
    noise_allowance: float = 1.0


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance of each row of `counts` from `reference`."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    divergence = (
        entropy((probs + reference) / 2) - (entropy(probs) + entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _count_slice(language: str, texts: pa.Array) -> Iterator[pa.RecordBatch]:
    def build_count_batch(
        kind: str, names: pa.Array, counts: np.ndarray
    ) -> pa.RecordBatch:
        labels = (pa.repeat(label, len(counts)) for label in (language, kind))
        return pa.record_batch(
            [*labels, names, counts], ["language", "kind", "name", "n"]
        )

    words = statistics.split_words(texts)
    normalized = statistics.normalize_words(words.vocabulary)
    is_plain_word = pc.match_substring_regex(normalized, _PLAIN_WORD_PATTERN)
    yield build_count_batch(_WORD, normalized, np.bincount(words.ids)).filter(
        is_plain_word
    )
    yield build_count_batch(_TOTAL, pa.array([""]), np.array([len(words.ids)]))

    histograms = statistics.compute_char_class_histograms(words)[words.counts > 0]
    for name, bins in zip(
        CHAR_CLASSES, _PROPORTION_BINS * histograms.T / histograms.sum(axis=1)
    ):
        bins, doc_counts = np.unique(bins.round().astype(int), return_counts=True)
        yield build_count_batch(name, pa.array(bins).cast(pa.string()), doc_counts)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for text_slice in iter_slices(texts):
                yield from _count_slice(language, texts[text_slice])


def _build_language_reference(language: str, counts: list[Row]) -> LanguageReference:
    def median_bin(kind: str) -> int:
        bins, doc_counts = np.array(
            sorted((int(r.name), r.n) for r in counts if r.kind == kind)
        ).T
        return bins[np.searchsorted(doc_counts.cumsum(), doc_counts.sum() / 2)]

    medians = np.array([median_bin(name) for name in CHAR_CLASSES])
    total = next(row.n for row in counts if row.kind == _TOTAL)
    word_counts = {row.name: row.n for row in counts if row.kind == _WORD}
    probs = np.array([*word_counts.values(), total - sum(word_counts.values())]) / total
    return LanguageReference(
        language, medians / max(medians.sum(), 1), tuple(word_counts), probs
    )


def _top_n_words(word_counts: DataFrame, n: int, *partition_cols: Column) -> DataFrame:
    by_count = Window.partitionBy("language", *partition_cols).orderBy(
        desc("n"), "name"
    )
    ranked = word_counts.withColumn("rank", row_number().over(by_count))
    return ranked.filter(col("rank") <= n).drop("rank")


def fit_language_references(
    docs: DataFrame,
    common_words: int = 24,
    min_words: int = 1000,
    max_languages: int = 1000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> list[LanguageReference]:
    """Fit reference word and character class distributions for each language.

    Every language with at least `min_words` words gets a reference, limited to the `max_languages`
    largest to bound the model size. Documents without a language form their own group. Each class
    uses the median proportion across documents, so low-quality outliers do not skew the reference.
    """
    limit_batch_bytes(docs.sparkSession)
    texts = docs.select(
        sanitize_text(lang_col).alias("language"), sanitize_text(text_col).alias("text")
    )
    partial_counts = texts.mapInArrow(
        _count_batches, "language string, kind string, name string, n bigint"
    )
    counts = materialize(
        partial_counts.groupBy("language", "kind", "name").agg(F.sum("n").alias("n"))
    )
    is_word = col("kind") == _WORD
    salt = pmod(xxhash64("name"), lit(_NUM_SALTS))
    top_words = _top_n_words(
        _top_n_words(counts.filter(is_word), common_words, salt), common_words
    )

    language_totals = counts.filter(
        (col("kind") == _TOTAL) & (col("n") >= max(min_words, 1))
    )
    top_languages = language_totals.orderBy(desc("n"), "language").limit(max_languages)
    model_counts = top_words.union(counts.filter(~is_word))
    rows = sorted(
        model_counts.join(broadcast(top_languages), "language", "left_semi").collect()
    )
    return [
        _build_language_reference(lang, list(group))
        for lang, group in groupby(rows, lambda row: row.language)
    ]


def _compute_word_distances(
    words: TokenizedTexts, references: list[LanguageReference]
) -> np.ndarray:
    """Return the word histogram distances, with one row per reference and one column per text."""
    vocab = sorted({word for reference in references for word in reference.words})
    vocab_idx = pc.index_in(
        statistics.normalize_words(words.vocabulary), pa.array(vocab, pa.string())
    )
    word_idx = vocab_idx.fill_null(-1).to_numpy()[words.ids]
    keys, key_counts = np.unique(
        (offsets_to_segment_ids(words.offsets) << 32 | word_idx)[word_idx >= 0],
        return_counts=True,
    )
    text_idx, word_idx = np.divmod(keys, 1 << 32)

    def compute_distances(reference: LanguageReference) -> np.ndarray:
        word_to_bin = np.full(len(vocab), -1)
        word_to_bin[np.searchsorted(vocab, reference.words)] = range(
            len(reference.words)
        )
        counts = np.zeros((len(words.counts), len(reference.word_shares)))
        counts[text_idx, word_to_bin[word_idx]] = key_counts
        counts[:, -1] = words.counts - counts[:, :-1].sum(axis=1)
        return jensen_shannon_distance(counts, reference.word_shares)

    return np.array([compute_distances(reference) for reference in references])


def _find_nearest_reference(
    words: TokenizedTexts, class_counts: np.ndarray, references: list[LanguageReference]
) -> dict:
    """Find each text's nearest reference by summed distance; null without words or references."""
    if not references:
        nulls = pa.nulls(len(class_counts), pa.float64())
        return {
            "nearest_lang": nulls.cast(pa.string()),
            "class_distance": nulls,
            "word_distance": nulls,
        }
    class_distances = np.array(
        [jensen_shannon_distance(class_counts, r.class_shares) for r in references]
    )
    word_distances = _compute_word_distances(words, references)
    nearest_idx = (class_distances + word_distances).argmin(axis=0)
    text_idx = np.arange(len(class_counts))
    is_empty = words.counts == 0
    return {
        "nearest_lang": pa.array([r.language for r in references]).take(
            pa.array(nearest_idx, mask=is_empty)
        ),
        "class_distance": pa.array(
            class_distances[nearest_idx, text_idx], mask=is_empty
        ),
        "word_distance": pa.array(word_distances[nearest_idx, text_idx], mask=is_empty),
    }


_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    nearest_lang string, class_distance double, word_distance double"""


def _measure(texts: pa.Array, references: list[LanguageReference]) -> pa.StructArray:
    words = statistics.split_words(texts)
    class_counts = statistics.compute_char_class_histograms(words)
    return build_struct_array(
        n_words=words.counts,
        word_chars=class_counts.sum(axis=1),
        n_symbols=statistics.count_symbols(words),
        n_dup_lines=statistics.count_duplicate_lines(texts),
        n_repeat_words=statistics.count_repeated_words(words),
        **_find_nearest_reference(words, class_counts, references),
    )


def evaluate_quality(
    docs: DataFrame,
    references: list[LanguageReference],
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Add text metrics, the nearest reference and both distances to it, `base_failed` and `kept`.

    The metrics are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`. Texts
    that are too short or too repetitive are flagged `base_failed` and not kept. This includes null
    and empty texts, whose distances are null. All others are kept unless a distance exceeds its
    threshold. Distance checks are skipped for documents whose declared language has no reference.
    """
    metrics = map_slices(
        lambda texts: _measure(texts, references),
        sanitize_text(text_col),
        _METRICS_SCHEMA,
    )
    n_words = col("n_words")

    def exceeds_threshold(
        distance_col: str, threshold: float, min_words: int, bins: int
    ) -> Column:
        sampling_noise = try_divide(lit((bins - 1) / (8 * math.log(2))), n_words)
        is_outlier = (
            col(distance_col) ** 2
            > threshold**2 + rules.noise_allowance * sampling_noise
        )
        return coalesce((n_words >= min_words) & is_outlier, lit(False))

    word_bins = max((len(reference.word_shares) for reference in references), default=1)
    is_char_outlier = exceeds_threshold(
        "class_distance",
        rules.max_class_distance,
        rules.min_words_for_classes,
        len(CHAR_CLASSES),
    )
    is_word_outlier = exceeds_threshold(
        "word_distance", rules.max_word_distance, rules.min_words_for_words, word_bins
    )
    is_comparable = null_to_empty(lang_col).isin(
        "", *(reference.language for reference in references)
    )

    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    is_kept = ~base_failed & ~(is_comparable & (is_char_outlier | is_word_outlier))
    return with_struct_fields(docs, metrics).withColumns(
        {"base_failed": base_failed, "kept": is_kept}
    )
