"""Toxicity scoring with a factorization machine over hashed terms.

The model learns per-term weights and pairwise interactions, such as an insult co-occurring with
the name of a group. Terms are lowercased words and their prefixes, so an inflected form can match
even if only other forms were seen in training. Scoring requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    crc32,
    desc,
    explode,
    lit,
    log,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from millrace.llm.batches import (
    TokenizedTexts,
    non_separator_mask,
    hash_strings,
    build_list_array,
    map_slices,
    offsets_to_segment_ids,
    sanitize_text,
)
from millrace.llm.columns import with_struct_fields
from millrace.llm.factorization import FactorizationMachine, FitSettings, fit_machine
from millrace.storage import materialize

STEM_LENGTHS = (4, 5, 6)
DEFAULT_THRESHOLD = 0.5

# Minimum G statistic against the label for a term to count as informative (p < 0.001).
_G_STATISTIC_THRESHOLD = 10.8
_WORD_BYTE_MASK = non_separator_mask(bytes(range(33)) + punctuation.encode())


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and its vocabulary of term hashes, in feature index order."""

    terms: np.ndarray
    machine: FactorizationMachine


def is_held_out(id_col: str, folds: int = 5) -> Column:
    """Return whether a row is in the holdout fold, based on the CRC-32 of its ID as a string."""
    return crc32(col(id_col).cast("string").cast("binary")) % folds == 0


def _extract_distinct_terms(
    texts: pa.Array, kept: np.ndarray | None = None
) -> pa.ListArray:
    """Return each text's distinct 31-bit term hashes, or their indices in `kept` if provided."""
    tokens = TokenizedTexts.split(texts, _WORD_BYTE_MASK)
    lowercased = pc.utf8_lower(tokens.vocabulary)
    stems = [pc.utf8_slice_codeunits(lowercased, 0, length) for length in STEM_LENGTHS]
    full_words = pc.binary_join_element_wise(lowercased, "", " ")
    hashes = np.stack([hash_strings(form) for form in (full_words, *stems)])
    terms = (hashes >> np.uint64(33)).astype(np.int32)
    terms[1:][
        np.array(STEM_LENGTHS)[:, None] > pc.utf8_length(lowercased).to_numpy()
    ] = -1
    if kept is not None:
        indices = pc.index_in(terms.ravel(), pa.array(kept)).fill_null(-1)
        terms = indices.to_numpy().reshape(terms.shape)
    token_terms = terms[:, tokens.ids]
    packed_keys = np.sort(
        (offsets_to_segment_ids(tokens.offsets) << 32 | token_terms)[token_terms >= 0]
    )
    text_ids, term_ids = np.divmod(
        packed_keys[np.diff(packed_keys, prepend=-1) != 0], 1 << 32
    )
    return build_list_array(
        term_ids.astype(np.int32), np.searchsorted(text_ids, np.arange(len(texts) + 1))
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int, id_col: str, text_col: str
) -> DataFrame:
    """Return `toxic` and `terms` for up to `limit` labelled documents, sampled by ID hash."""
    labelled = (
        labels.filter(col(id_col).isNotNull() & col("toxic").isin(0, 1))
        .groupBy(id_col)
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("draw", shiftrightunsigned(xxhash64(id_col), 1) / 2.0**63)
    )
    # Downsample first so the final sort stays small regardless of the number of labels.
    candidates = labelled.filter(col("draw") * labelled.count() <= 2 * limit + 100)
    sample = broadcast(candidates.orderBy("draw", id_col).limit(limit))
    texts = docs.select(id_col, sanitize_text(text_col).alias("text")).join(
        sample, id_col
    )
    terms = map_slices(_extract_distinct_terms, col("text"), "array<int>")
    return materialize(texts.select("toxic", terms.alias("terms")).distinct())


def _g_statistic(
    with_term: Column, toxic_with_term: Column, rows: int, toxic: int
) -> Column:
    """Compute the G statistic for the term-by-label contingency table."""

    def sum_x_log_x(*counts: Column) -> Column:
        return sum(coalesce(count * log(count), lit(0.0)) for count in counts)

    clean_with_term = with_term - toxic_with_term
    cells = sum_x_log_x(
        toxic_with_term,
        clean_with_term,
        toxic - toxic_with_term,
        rows - toxic - clean_with_term,
    )
    marginals = sum_x_log_x(with_term, rows - with_term, lit(toxic), lit(rows - toxic))
    return 2 * (cells - marginals + sum_x_log_x(lit(rows)))


def _select_terms(
    examples: DataFrame, rows: int, toxic: int, max_informative: int, max_frequent: int
) -> np.ndarray:
    """Select the most informative terms, plus frequent ones that may matter only in interactions."""
    term_stats = materialize(
        examples.select("toxic", explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            F.count("*").alias("rows"),
            _g_statistic(F.count("*"), F.sum("toxic"), rows, toxic).alias("g"),
        )
        .filter(col("rows") > 1)
    )
    informative = (
        term_stats.filter(col("g") >= _G_STATISTIC_THRESHOLD)
        .orderBy(desc("g"), "term")
        .limit(max_informative)
    )
    frequent = term_stats.orderBy(desc("rows"), "term").limit(max_frequent)
    return np.unique(informative.union(frequent).toArrow()["term"].to_numpy())


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_informative_terms: int = 2048,
    max_frequent_terms: int = 256,
    settings: FitSettings = FitSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Train the model on documents whose `toxic` value in `labels` is 0 or 1.

    Spark samples up to `max_examples` documents, reads their full text and selects the vocabulary.
    The factorization machine is then fitted on the driver, using at most `max_examples` lists of up
    to `max_informative_terms` + `max_frequent_terms` feature indices. Examples are deduplicated,
    and an ID with conflicting labels is treated as toxic. With a single class the model always
    predicts that class; with no examples it predicts 0.
    """
    examples = _sample_training_examples(docs, labels, max_examples, id_col, text_col)
    row_count, toxic_count = examples.agg(
        F.count("*"), count_if(col("toxic") == 1)
    ).first()
    if toxic_count in (0, row_count):
        constant_model = FactorizationMachine(
            np.inf if toxic_count else -np.inf, np.zeros(0), np.zeros((0, 0))
        )
        return ToxicityModel(np.zeros(0, np.int32), constant_model)
    terms = _select_terms(
        examples, row_count, toxic_count, max_informative_terms, max_frequent_terms
    )

    def to_feature_indices(term_lists: pa.ListArray) -> pa.ListArray:
        indices = pc.index_in(term_lists.flatten(), pa.array(terms))
        example_ids = (
            term_lists.value_parent_indices().filter(indices.is_valid()).to_numpy()
        )
        return build_list_array(
            indices.drop_null(),
            np.searchsorted(example_ids, np.arange(len(term_lists) + 1)),
        )

    sample_key = xxhash64("terms", "toxic").alias("draw")
    features = examples.select(
        sample_key,
        "toxic",
        map_slices(to_feature_indices, col("terms"), "array<int>").alias("x"),
    )
    sample = materialize(features).orderBy("draw").limit(max_examples).toArrow()
    machine = fit_machine(
        sample["x"].combine_chunks(), sample["toxic"].to_numpy(), len(terms), settings
    )
    return ToxicityModel(terms, machine)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that the full text is toxic. Null or empty text uses only the bias."""

    def score_batch(texts: pa.Array) -> pa.Array:
        features = _extract_distinct_terms(texts, model.terms)
        return pa.array(
            model.machine.probabilities(
                features.values.to_numpy(), features.offsets.to_numpy()
            )
        )

    return map_slices(score_batch, sanitize_text(text), "double")


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add `score`, computed from the text alone, and `predicted`, which is 1 if `score >= threshold`.

    All rows are preserved, including duplicates. Existing columns with these names are overwritten.
    """
    scored = with_struct_fields(
        docs, struct(toxicity_score(text_col, model).alias("score"))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = DEFAULT_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Filter to rows that score below `threshold`, leaving their columns unchanged."""
    return docs.filter(toxicity_score(text_col, model) < threshold)
