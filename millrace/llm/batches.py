"""Utilities for processing Arrow batches of text as flat NumPy arrays in Python workers."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from millrace.functions.columns import ColumnLike
from millrace.llm.columns import null_to_empty

# Target slice size in bytes or list elements; a larger row is processed as its own slice.
# Task memory usage is a small multiple of this, regardless of the session's batch size.
SLICE_SIZE = 1 << 20
# By default, Spark lets an Arrow batch grow to 64 MB, and an executor holds several off-heap
# copies of it per task.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

WHITESPACE = b" \t\n\v\f\r"


def non_separator_mask(separators: bytes) -> np.ndarray:
    """Build a boolean lookup table that is true for every byte value not in `separators`."""
    mask = np.ones(256, bool)
    mask[list(separators)] = False
    return mask


def get_offsets(rows: pa.Array) -> np.ndarray:
    """Return the start offset of each string or list, followed by the final end offset."""
    is_large_type = rows.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(rows.type)
    raw_offsets = np.frombuffer(
        rows.buffers()[1],
        np.int64 if is_large_type else np.int32,
        rows.offset + len(rows) + 1,
    )
    return raw_offsets[rows.offset :].astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], axis=0)
    return sums


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' bytes and each string's offset into it."""
    offsets = get_offsets(strings)
    data = np.frombuffer(strings.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build an Arrow string array from bytes and offsets; the inverse of `flatten_strings`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def decode_code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 bytes into code points and their starting byte offsets."""
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return code_points, np.flatnonzero(data & 0xC0 != 0x80)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string that is deterministic across processes."""
    data, offsets = flatten_strings(strings)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    return mix_hash64(segment_sums(mix_hash64(positions << 8 | data), offsets))


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts as dictionary-encoded words, so per-word values are computed once per distinct word."""

    vocabulary: pa.StringArray
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.StringArray, offsets: np.ndarray) -> TokenizedTexts:
        """Build from a flat, ordered array of words and the offset of each text's first word."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array, is_word_byte: np.ndarray) -> TokenizedTexts:
        """Split texts into words, defined as maximal runs of bytes where `is_word_byte` is true."""
        data, text_offsets = flatten_strings(texts)
        in_word = is_word_byte[data]
        follows_word = np.concatenate(([False], in_word))
        follows_word[text_offsets] = False
        is_start = in_word & ~follows_word[:-1]
        word_bytes = data[in_word]
        word_offsets = np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
        first_word_indices = np.searchsorted(np.flatnonzero(is_start), text_offsets)
        return cls.of(build_string_array(word_bytes, word_offsets), first_word_indices)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum over the words of each text, given one value per vocabulary entry."""
        return segment_sums(vocab_values[self.ids], self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the n-gram starting at each word, and the word count left in its text.

        Each n-gram covers `width` words, or the remaining words near the end of a text.
        """
        hashes = np.append(
            hash_strings(self.vocabulary)[self.ids], np.zeros(width, np.uint64)
        )
        remaining = np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.ids))
        combined = np.zeros(len(self.ids), np.uint64)
        for step, factor in enumerate(mix_hash64(np.arange(width)) | np.uint64(1)):
            combined += np.where(
                remaining > step, hashes[step : step - width] * factor, 0
            )
        return mix_hash64(combined), remaining


def iter_slices(rows: pa.Array) -> Iterator[slice]:
    """Yield slices of a string or list array, each covering about `SLICE_SIZE` bytes or elements."""
    offsets, start = get_offsets(rows), 0
    while start < len(rows):
        candidate_end = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_SIZE, "right")) - 1
        )
        end = max(candidate_end, start + 1)
        yield slice(start, end)
        start = end


def sanitize_text(text: ColumnLike) -> Column:
    """Prepare text for Python workers: nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory to the OS, since idle Python workers stay alive during later stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_slices(
    function: Callable[[pa.Array], pa.Array], rows: Column, result_type: str
) -> Column:
    """Apply `function` to a string or list column as an Arrow UDF, one slice at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch):
                yield function(batch[row_slice])
        release_memory()

    limit_batch_bytes(SparkSession.active())
    return arrow_udf(apply, result_type)(rows)
