"""Per-text word, symbol and repetition counts, computed on one slice of texts at a time."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.batches import (
    WHITESPACE,
    TokenizedTexts,
    non_separator_mask,
    decode_code_points,
    flatten_strings,
    mix_hash64,
    offsets_to_segment_ids,
    segment_sums,
)

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

# Character classes: lowercase or caseless letters, uppercase letters, digits, ordinary prose
# punctuation (excluding exclamation marks), and all other non-whitespace characters.
CHAR_CLASSES = ("letter", "capital", "digit", "punctuation", "symbol")
_PROSE_PUNCTUATION = ".,;:?'\"()-–—‘’“”„«»¿…。、，；：？،।"

_NON_WHITESPACE_MASK = non_separator_mask(WHITESPACE)
_NON_NEWLINE_MASK = non_separator_mask(b"\n")
_SYMBOL_MASK = ~non_separator_mask(SYMBOLS)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words on ASCII whitespace."""
    return TokenizedTexts.split(texts, _NON_WHITESPACE_MASK)


def normalize_words(words: pa.StringArray) -> pa.StringArray:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.utf8_lower(pc.utf8_trim(words, _PROSE_PUNCTUATION + "!¡"))


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return CHAR_CLASSES.index("capital" if category == "Lu" else "letter")
    if category[0] == "N":
        return CHAR_CLASSES.index("digit")
    return CHAR_CLASSES.index(
        "punctuation" if character in _PROSE_PUNCTUATION else "symbol"
    )


def compute_char_class_histograms(words: TokenizedTexts) -> np.ndarray:
    """Return one row per text with its character count for each of the `CHAR_CLASSES`."""
    data, offsets = flatten_strings(words.vocabulary)
    code_points, char_offsets = decode_code_points(data)
    class_lookup = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(class_lookup)
    class_lookup[distinct_code_points] = [
        _classify_char(chr(cp)) for cp in distinct_code_points
    ]
    flat_idx = (
        offsets_to_segment_ids(offsets)[char_offsets] * len(CHAR_CLASSES)
        + class_lookup[code_points]
    )
    counts_per_word = np.bincount(
        flat_idx, minlength=len(words.vocabulary) * len(CHAR_CLASSES)
    )
    return words.total(counts_per_word.reshape(-1, len(CHAR_CLASSES)))


def _count_matching_bytes(strings: pa.Array, byte_mask: np.ndarray) -> np.ndarray:
    data, offsets = flatten_strings(strings)
    return np.diff(np.searchsorted(np.flatnonzero(byte_mask[data]), offsets))


def count_symbols(words: TokenizedTexts) -> np.ndarray:
    """Count the occurrences of `SYMBOLS` characters in each text."""
    return words.total(_count_matching_bytes(words.vocabulary, _SYMBOL_MASK))


def count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = TokenizedTexts.split(texts, _NON_NEWLINE_MASK)
    has_word = ~pc.ascii_is_space(lines.vocabulary).to_numpy(zero_copy_only=False)
    text_line_keys = np.sort(
        (offsets_to_segment_ids(lines.offsets) << 32 | lines.ids)[has_word[lines.ids]]
    )
    duplicate_keys = text_line_keys[1:][np.diff(text_line_keys) == 0]
    return np.bincount(duplicate_keys >> 32, minlength=len(texts))


def count_repeated_words(
    words: TokenizedTexts, ngram_size: int = REPEAT_WINDOW
) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    hashes, remaining = words.windows(ngram_size)
    starts = np.flatnonzero(remaining >= ngram_size)
    keys = hashes[starts] ^ mix_hash64(offsets_to_segment_ids(words.offsets)[starts])
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[order[np.concatenate((duplicate_idx, duplicate_idx + 1))]]
    covered = np.zeros(len(hashes), np.int64)
    for offset in range(ngram_size):
        covered[repeated_starts + offset] = 1
    return segment_sums(covered, words.offsets)
