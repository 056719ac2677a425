"""Column expressions for shingle sets and their MinHash signatures."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    lit,
    shiftrightunsigned,
    zip_with,
)

from millrace.llm.batches import (
    WHITESPACE,
    TokenizedTexts,
    non_separator_mask,
    build_list_array,
    map_slices,
    mix_hash64,
    offsets_to_segment_ids,
    build_struct_array,
    segment_sums,
    sanitize_text,
)

# Each MinHash value is truncated to one byte, so a band of eight fits in one 64-bit integer.
ROWS_PER_BAND = 8

_NON_WHITESPACE_MASK = non_separator_mask(WHITESPACE)
_LOW_BITS_MASK = 0x0101010101010101


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH false negative rate for near-duplicate detection.

    Words are split on ASCII whitespace, with A to Z lower-cased. A text's shingles are its distinct
    n-grams of `shingle_words` words; a shorter text has one shingle, and one with no words has none.
    Two texts match if their Jaccard similarity is at least `percent` percent. `miss_rate` is the
    probability that a pair exactly at the threshold shares no band; it sets the number of bands.
    """

    percent: int = 80
    shingle_words: int = 5
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not (
            50 <= self.percent < 100
            and self.shingle_words > 0
            and 0 < self.miss_rate < 1
        ):
            raise ValueError(f"banding cannot serve {self}")

    @property
    def bands(self) -> int:
        """Number of LSH bands: 37 at 85 percent and 63 at 80 percent with the default miss rate."""
        band_match_prob = (self.percent / 100) ** ROWS_PER_BAND
        return math.ceil(math.log(self.miss_rate) / math.log1p(-band_match_prob))

    @property
    def least_agreement(self) -> float:
        """Minimum fraction of equal MinHash values: three standard deviations below the threshold."""
        threshold = self.percent / 100
        return threshold - 3 * math.sqrt(
            threshold * (1 - threshold) / (self.bands * ROWS_PER_BAND)
        )

    def links(self, intersection_size, size, other_size):
        """Return whether the Jaccard similarity meets the threshold. Accepts columns or arrays."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )


def _compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets."""
    words = TokenizedTexts.split(pc.ascii_lower(texts), _NON_WHITESPACE_MASK)
    hashes, remaining = words.windows(shingle_words)
    text_ids = offsets_to_segment_ids(words.offsets)
    is_shingle = remaining >= np.minimum(shingle_words, words.counts)[text_ids]
    hashes = hashes[is_shingle]
    text_ids = text_ids[is_shingle]
    bounds = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    for start, end in zip(bounds[:-1], bounds[1:]):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_ids[1:] != text_ids[:-1])
    return hashes[is_first], np.searchsorted(
        text_ids[is_first], np.arange(len(texts) + 1)
    )


def _compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_bands: int
) -> np.ndarray:
    """Compute one banded MinHash signature per set using universal multiply-add hashing."""
    n_hashes = n_bands * ROWS_PER_BAND
    multipliers, increments = (
        mix_hash64(np.arange(2 * n_hashes)).astype(np.uint32).reshape(2, n_hashes)
    )
    values = shingles.astype(np.uint32)
    is_nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][is_nonempty]
    hashed = np.empty_like(values)
    signatures = np.zeros((len(is_nonempty), n_hashes), np.uint8)
    for k in range(n_hashes):
        np.multiply(values, multipliers[k] | np.uint32(1), out=hashed)
        hashed += increments[k]
        signatures[is_nonempty, k] = mix_hash64(np.minimum.reduceat(hashed, starts))
    return signatures.view("<i8")


def shingle_set(text: Column | str, config: SimilarityConfig) -> Column:
    """Return the text's full shingle set as an array of 64-bit hashes."""

    def shingle_batch(texts: pa.Array) -> pa.ListArray:
        shingles, offsets = _compute_shingle_sets(texts, config.shingle_words)
        return build_list_array(shingles.view(np.int64), offsets)

    return map_slices(shingle_batch, sanitize_text(text), "array<bigint>")


def sketch(text: Column | str, config: SimilarityConfig) -> Column:
    """Return a struct of the shingle set's size, 128-bit fingerprint and banded MinHash signature."""

    def sketch_batch(texts: pa.Array) -> pa.StructArray:
        shingles, offsets = _compute_shingle_sets(texts, config.shingle_words)
        signatures = _compute_signatures(shingles, offsets, config.bands)
        return build_struct_array(
            n_shingles=np.diff(offsets),
            print_high=segment_sums(shingles, offsets).view(np.int64),
            print_low=segment_sums(mix_hash64(shingles), offsets).view(np.int64),
            signature=build_list_array(
                signatures.ravel(), np.arange(len(texts) + 1) * config.bands
            ),
        )

    schema = "n_shingles bigint, print_high bigint, print_low bigint, signature array<bigint>"
    return map_slices(sketch_batch, sanitize_text(text), schema)


def estimate_similarity(left_col: str, right_col: str) -> Column:
    """Estimate Jaccard similarity as the fraction of equal MinHash values in two signatures."""

    def count_unequal_bytes(a: Column, b: Column) -> Column:
        difference = a.bitwiseXOR(b)
        for bits in (4, 2, 1):
            difference = difference.bitwiseOR(shiftrightunsigned(difference, bits))
        return bit_count(difference.bitwiseAND(_LOW_BITS_MASK))

    n_unequal = aggregate(
        zip_with(left_col, right_col, count_unequal_bytes),
        lit(0),
        lambda acc, x: acc + x,
    )
    return 1 - n_unequal / (F.size(left_col) * ROWS_PER_BAND)
