"""Detect and redact personally identifiable information (PII) using weak supervision.

Patterns extract candidate spans, and regex, gazetteer and context labeling functions vote on each.
A single pass counts vote patterns across the corpus. Expectation-maximisation uses those counts to
estimate each labeling function's accuracy, and the resulting posteriors train the span classifier.

All text processing uses row-level column expressions, so texts are never shuffled and no id column
is needed. Null and empty texts have no spans. Offsets are in code points, zero-based and
end-exclusive.
"""

from __future__ import annotations

import operator
from codecs import BOM_UTF32_BE
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    count,
    decode,
    encode,
    exp,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    right,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from millrace.llm.columns import (
    bind_once,
    null_to_empty,
    prefix_scan,
    with_struct_fields,
)
from millrace.llm.logistic import fit_soft_logistic
from millrace.llm.pii_kinds import (
    CONTEXT_CHARACTERS,
    PII_TYPES,
    LABELING_FUNCTIONS,
    PiiType,
)
from millrace.llm.weak_supervision import estimate_accuracies, compute_posteriors

# Binary shape features, used by the classifier but not by the labeling functions.
SHAPE_PATTERNS = ("^.{16}", r"\p{Ll}", r"\p{Lu}", r"[^\p{L}\p{N}]")

# Prior log odds for a span with no positive votes.
_NO_SUPPORT_LOGIT = -6.0


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeling function accuracies and logistic regression weights for one PII type.

    Weight order: intercept, any-positive-vote indicator, one per vote, one per shape feature.
    """

    accuracies: Mapping[str, float]
    weights: tuple[float, ...]


PiiModel = Mapping[str, SpanClassifier]


def _extract_candidates(text: Column, kind: PiiType) -> Column:
    """Extract a PII type's candidates as `start, end, signals` structs.

    `signals` holds the votes followed by the shape features.
    """

    def build_candidates(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_candidate(value: Column, i: Column) -> Column:
            left_context = right(gaps[i], lit(CONTEXT_CHARACTERS))
            votes = (lf.vote(kind, value, left_context) for lf in LABELING_FUNCTIONS)
            signals = array(
                *votes,
                *(value.rlike(pattern).cast("int") for pattern in SHAPE_PATTERNS),
            )
            candidate = struct(
                (ends[i] - length(value)).alias("start"),
                ends[i].alias("end"),
                signals.alias("signals"),
            )
            return (
                when(kind.plausible(value), candidate) if kind.plausible else candidate
            )

        return F.filter(
            transform(matches, build_candidate), lambda candidate: candidate.isNotNull()
        )

    # Spark returns matches without offsets, so derive them from cumulative match and gap lengths.
    def locate_matches(matches: Column, gaps: Column) -> Column:
        lengths = transform(matches, lambda value, i: length(gaps[i]) + length(value))
        return bind_once(
            prefix_scan(lengths, operator.add),
            lambda ends: build_candidates(matches, gaps, ends),
        )

    def locate_if_nonempty(matches: Column) -> Column:
        candidates = bind_once(
            split(text, kind.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, candidates).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(kind.pattern), 0), locate_if_nonempty)


def _map_all_candidates(
    text: Column, func: Callable[[PiiType, Column], Column]
) -> Column:
    """Apply `func` to every candidate in a text, evaluating each distinct trigger regex once."""

    def map_for_type(kind: PiiType) -> Column:
        return transform(
            _extract_candidates(text, kind), lambda candidate: func(kind, candidate)
        )

    def map_for_trigger(trigger: str | None) -> Column:
        candidates = concat(
            *(map_for_type(kind) for kind in PII_TYPES if kind.trigger == trigger)
        )
        return (
            when(text.rlike(trigger), candidates).otherwise(array())
            if trigger
            else candidates
        )

    return concat(
        *map(map_for_trigger, dict.fromkeys(kind.trigger for kind in PII_TYPES))
    )


def _fit_classifier(signals: np.ndarray, counts: np.ndarray) -> SpanClassifier:
    votes = signals[:, : len(LABELING_FUNCTIONS)]
    prior_accuracies = np.array([lf.expected_accuracy for lf in LABELING_FUNCTIONS])
    accuracies = estimate_accuracies(votes, counts, prior_accuracies)

    has_positive_vote = (votes > 0).any(axis=1)
    features = np.column_stack((np.ones(len(counts)), has_positive_vote, signals))
    log_odds = np.log(accuracies / (1 - accuracies))
    initial_weights = np.array(
        [
            _NO_SUPPORT_LOGIT,
            -_NO_SUPPORT_LOGIT,
            *log_odds,
            *np.zeros(len(SHAPE_PATTERNS)),
        ]
    )
    weights = fit_soft_logistic(
        features,
        has_positive_vote * compute_posteriors(votes, accuracies),
        counts,
        initial_weights,
    )
    names = (lf.name for lf in LABELING_FUNCTIONS)
    return SpanClassifier(
        dict(zip(names, accuracies.tolist())), tuple(weights.tolist())
    )


def fit_pii_model(docs: DataFrame, text_col: str = "text") -> PiiModel:
    """Fit one classifier per PII type from the votes on every candidate in the corpus.

    Only counts of distinct signal vectors are collected to the driver, at most 1,296 per type. A
    type with no candidates, as in an empty corpus, keeps the labeling functions' prior accuracies.
    """

    def to_signal_pattern(kind: PiiType, candidate: Column) -> Column:
        return struct(
            lit(kind.name).alias("kind"), candidate["signals"].alias("signals")
        )

    patterns = docs.select(
        inline(_map_all_candidates(null_to_empty(text_col), to_signal_pattern))
    )
    rows = sorted(
        patterns.groupBy("kind", "signals").agg(count("*").alias("n")).collect()
    )

    def fit(type_rows: list) -> SpanClassifier:
        signals = np.array([row.signals for row in type_rows]).reshape(
            -1, len(LABELING_FUNCTIONS) + len(SHAPE_PATTERNS)
        )
        return _fit_classifier(signals, np.array([row.n for row in type_rows], float))

    return {
        kind.name: fit([row for row in rows if row.kind == kind.name])
        for kind in PII_TYPES
    }


def _probability(signals: Column, classifier: SpanClassifier) -> Column:
    intercept, positive_vote_weight, *weights = classifier.weights
    terms = zip_with(signals, lit(weights), lambda signal, weight: signal * weight)
    has_positive_vote = array_contains(
        F.slice(signals, 1, len(LABELING_FUNCTIONS)), 1
    ).cast("double")
    margin = aggregate(
        terms,
        intercept + positive_vote_weight * has_positive_vote,
        lambda acc, x: acc + x,
    )
    return 1 / (1 + exp(-margin))


def _map_with_max_prior_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Map `func` over spans sorted by start, passing the maximum end offset of preceding spans."""

    def map_spans(running_max_ends: Column) -> Column:
        return transform(
            spans,
            lambda span, i: func(span, coalesce(get(running_max_ends, i - 1), lit(0))),
        )

    return bind_once(prefix_scan(spans["end"], greatest), map_spans)


def _sort_spans_by(spans: Column, key: Callable[[Column], list[Column]]) -> Column:
    keyed = transform(
        spans, lambda span: struct(array(*key(span)).alias("key"), span.alias("span"))
    )
    return sort_array(keyed)["span"]


def pii_spans(text: Column | str, model: PiiModel, threshold: float = 0.5) -> Column:
    """Return `kind, start, end, is_base, probability` structs, sorted by start, then type order.

    Valid matches of base PII types are always included. Any other candidate is included if its
    probability exceeds `threshold` and it is not contained in another span.
    """
    type_names = lit([kind.name for kind in PII_TYPES])

    def classify(kind: PiiType, candidate: Column) -> Column:
        has_strict_format = candidate["signals"][0] == 1
        return struct(
            lit(kind.name).alias("kind"),
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            (has_strict_format & kind.is_base).alias("is_base"),
            _probability(candidate["signals"], model[kind.name]).alias("probability"),
        )

    def suppress_nested(span: Column, max_prior_end: Column) -> Column:
        return when(span["is_base"] | (span["end"] > max_prior_end), span)

    def get_type_rank(span: Column) -> Column:
        return array_position(type_names, span["kind"])

    accepted = F.filter(
        _map_all_candidates(null_to_empty(text), classify),
        lambda span: span["is_base"] | (span["probability"] > threshold),
    )
    outer_first = _sort_spans_by(
        accepted, lambda span: [span["start"], -span["end"], get_type_rank(span)]
    )
    filtered_spans = F.filter(
        bind_once(
            outer_first, lambda spans: _map_with_max_prior_end(spans, suppress_nested)
        ),
        lambda span: span.isNotNull(),
    )
    return _sort_spans_by(
        filtered_spans, lambda span: [span["start"], get_type_rank(span)]
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder such as `[EMAIL]`. Overlapping spans share one."""

    # Slicing UTF-8 by code point would rescan the text for every span; UTF-32 allows random access.
    def replace_spans(span_array: Column, utf32_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            chunk = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            # The decoder strips one leading BOM, so prepend one to preserve any in the text itself.
            return decode(concat(lit(BOM_UTF32_BE), chunk), "UTF-32")

        def redact_segment(span: Column, max_prior_end: Column) -> Column:
            segment = concat(
                decode_slice(max_prior_end, span["start"]),
                lit("["),
                upper(span["kind"]),
                lit("]"),
            )
            return when(span["start"] >= max_prior_end, segment)

        suffix = decode_slice(
            array_max(span_array["end"]), shiftright(length(utf32_bytes), 2)
        )
        return concat(
            array_join(_map_with_max_prior_end(span_array, redact_segment), ""), suffix
        )

    def redact_if_nonempty(span_array: Column) -> Column:
        redacted = bind_once(
            encode(text, "UTF-32"),
            lambda utf32_bytes: replace_spans(span_array, utf32_bytes),
        )
        return when(size(span_array) > 0, redacted).otherwise(text)

    return bind_once(spans, redact_if_nonempty)


def find_pii(docs: DataFrame, model: PiiModel, text_col: str = "text") -> DataFrame:
    """Add or replace the `pii_spans` column with the result of `pii_spans()`.

    Texts are searched in full regardless of length. All rows are preserved, including duplicates.
    """
    return with_struct_fields(
        docs, struct(pii_spans(text_col, model).alias("pii_spans"))
    )


def redact_pii(docs: DataFrame, model: PiiModel, text_col: str = "text") -> DataFrame:
    """Redact PII in the text column. Null texts and texts without PII are left unchanged.

    All rows, including duplicates, and all other columns are preserved.
    """
    return docs.withColumn(
        text_col, redact_spans(col(text_col), pii_spans(text_col, model))
    )
