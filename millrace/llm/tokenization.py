"""SentencePiece BPE encoding and decoding, using vectorised merge rounds.

The distinct words in a slice of texts are stored in one flat symbol array. Each round finds every
word's best-ranked pair with one segmented minimum, merges the leftmost such pair in all words at
once, and compacts the array, dropping finished words. No shuffle is required.

Null or empty text encodes to no ids, and null or empty ids decode to an empty string. Texts are
never truncated. No BOS or EOS tokens are added, and no subword sampling is applied.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, struct

from millrace.llm.batches import (
    TokenizedTexts,
    decode_code_points,
    flatten_strings,
    build_list_array,
    map_slices,
    lengths_to_offsets,
    build_struct_array,
    build_string_array,
    sanitize_text,
)
from millrace.llm.columns import with_struct_fields
from millrace.llm.piece_model import SPACE_MARKER, SentencePieceModel, pack_pair_key

# A word needs about one round per character, so the cost of merge rounds is quadratic in its
# length. Words longer than this use a heap-based algorithm that produces the same merges.
LONGEST_WORD_IN_ROUNDS = 256

_SPACE_BYTE = ord(" ")
_EMPTY_SLOT = -1
_NO_MERGE = np.iinfo(np.int64).max
_ID_MASK = (1 << 32) - 1
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def _split_words(model: SentencePieceModel, texts: pa.Array) -> TokenizedTexts:
    """Split normalised texts before each run of spaces, since no piece spans that boundary."""
    data, offsets = flatten_strings(pc.replace_substring(texts, SPACE_MARKER, " "))
    if model.adds_prefix:
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], _SPACE_BYTE)
        offsets = offsets + lengths_to_offsets(is_nonempty)
    is_space = data == _SPACE_BYTE
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return TokenizedTexts.of(
        build_string_array(data, boundaries), np.searchsorted(boundaries, offsets)
    )


def _merge_in_rounds(
    model: SentencePieceModel,
    slots: np.ndarray,
    places: np.ndarray,
    word_ids: np.ndarray,
) -> None:
    """Merge `slots[places]` in place. `word_ids` maps each symbol to its word and is sorted."""
    symbols = slots[places]
    candidates = np.full(len(symbols), _NO_MERGE)

    def update_candidates(pairs: np.ndarray) -> None:
        candidates[pairs] = _NO_MERGE
        pairs = pairs[pairs < len(symbols) - 1]
        pairs = pairs[word_ids[pairs] == word_ids[pairs + 1]]
        candidates[pairs] = model.merges.get(
            pack_pair_key(symbols[pairs], symbols[pairs + 1]), _NO_MERGE
        )

    update_candidates(np.arange(len(symbols)))
    while len(symbols):
        starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
        rank_position_keys = candidates & ~_ID_MASK | np.arange(len(symbols))
        best_idx = np.minimum.reduceat(rank_position_keys, starts) & _ID_MASK
        has_merge = candidates[best_idx] != _NO_MERGE
        left = best_idx[has_merge]
        slots[places[left]] = symbols[left] = candidates[left] & _ID_MASK
        slots[places[left + 1]] = _EMPTY_SLOT

        is_active = np.repeat(has_merge, np.diff(starts, append=len(symbols)))
        is_active[left + 1] = False
        active = np.flatnonzero(is_active)
        symbols, candidates, places, word_ids = (
            symbols[active],
            candidates[active],
            places[active],
            word_ids[active],
        )
        merged_idx = np.searchsorted(active, left)
        update_candidates(np.concatenate((merged_idx, merged_idx[merged_idx > 0] - 1)))


def _merge_by_heap(merges: dict[int, int], symbols: list[int]) -> list[int]:
    """Apply BPE merges to one long word in rank order, breaking ties by leftmost position."""
    symbols = [*symbols, _EMPTY_SLOT]
    prev_idx = list(range(-1, len(symbols)))
    next_idx = list(range(1, len(symbols) + 1))
    heap: list[int] = []

    def get_merge(left: int) -> int | None:
        return merges.get(pack_pair_key(symbols[left], symbols[next_idx[left]]))

    def push_candidate(left: int) -> None:
        if left >= 0 and (merge := get_merge(left)) is not None:
            heapq.heappush(heap, merge & ~_ID_MASK | left)

    for left in range(len(symbols) - 1):
        push_candidate(left)
    while heap:
        entry = heapq.heappop(heap)
        left = entry & _ID_MASK
        merge = get_merge(left)
        if merge is not None and merge & ~_ID_MASK | left == entry:
            right = next_idx[left]
            symbols[left], symbols[right] = merge & _ID_MASK, _EMPTY_SLOT
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            push_candidate(prev_idx[left])
            push_candidate(left)
    return symbols[:-1]


def _encode_words(model: SentencePieceModel, words: pa.StringArray) -> pa.ListArray:
    """Encode words to token ids, using one slot per byte for the id of any piece starting there."""
    data, offsets = flatten_strings(words)
    code_points, char_offsets = decode_code_points(data)
    code_points = code_points.astype(np.int64)
    ids = model.characters.get(code_points, _EMPTY_SLOT)
    char_in_vocab = ids != _EMPTY_SLOT
    in_vocab_byte_mask = np.repeat(
        char_in_vocab, np.diff(char_offsets, append=len(data))
    )
    slots = np.where(in_vocab_byte_mask, _EMPTY_SLOT, model.byte_ids[data])
    slots[char_offsets[char_in_vocab]] = ids[char_in_vocab]

    # Characters that are not adjacent in any piece never merge, so words can also be split between
    # them. This keeps words short in scripts that are written without spaces.
    is_boundary = np.ones(len(code_points), bool)
    is_boundary[1:] = (
        model.neighbours.get(pack_pair_key(code_points[:-1], code_points[1:]), 0) == 0
    )
    is_boundary[np.searchsorted(char_offsets, offsets[:-1])] = True
    starts = np.flatnonzero(is_boundary)
    lengths = np.diff(starts, append=len(code_points))
    is_long = lengths > LONGEST_WORD_IN_ROUNDS

    use_rounds = np.repeat((lengths > 1) & ~is_long, lengths)
    _merge_in_rounds(
        model, slots, char_offsets[use_rounds], np.cumsum(is_boundary)[use_rounds]
    )
    if is_long.any():
        merges = dict(zip(model.merges.keys.tolist(), model.merges.values.tolist()))
        for start, length in zip(starts[is_long], lengths[is_long]):
            slot_idx = char_offsets[start : start + length]
            slots[slot_idx] = _merge_by_heap(merges, slots[slot_idx].tolist())

    piece_starts = np.flatnonzero(slots != _EMPTY_SLOT)
    return build_list_array(
        slots[piece_starts].astype(np.int32), np.searchsorted(piece_starts, offsets)
    )


def encode_texts(model: SentencePieceModel, texts: pa.Array) -> pa.ListArray:
    """Encode each text to a list of token ids. The Arrow array must not contain nulls."""
    words = _split_words(model, texts)
    ids_per_word = _encode_words(model, words.vocabulary).take(words.ids)
    return build_list_array(
        ids_per_word.values, ids_per_word.offsets.to_numpy()[words.offsets]
    )


def _replace_invalid_utf8(texts: pa.StringArray) -> pa.StringArray:
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = texts.view(pa.binary()).to_pylist()
        return pa.array(
            [
                b.decode(errors="surrogateescape").translate(_INVALID_BYTE_REPLACEMENTS)
                for b in raw
            ]
        )
    return texts


def decode_ids(model: SentencePieceModel, id_lists: pa.ListArray) -> pa.StringArray:
    """Decode each list of token ids to text, replacing each invalid UTF-8 byte with U+FFFD.

    Control tokens produce no text, but a multi-byte character cannot span one.
    """
    ids = id_lists.flatten().to_numpy()
    list_offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
    data, piece_offsets = flatten_strings(model.surfaces.take(ids))
    offsets, control_offsets = (
        piece_offsets[list_offsets],
        piece_offsets[1:][np.diff(piece_offsets) == 0],
    )
    if model.adds_prefix:
        has_prefix = np.diff(offsets) > 0
        first_nonempty = (
            np.searchsorted(piece_offsets, offsets[:-1][has_prefix], "right") - 1
        )
        has_prefix[has_prefix] = model.opens_word[ids[first_nonempty]]
        prefix_offsets = offsets[:-1][has_prefix]
        data = np.delete(data, prefix_offsets)
        offsets, control_offsets = (
            pos - np.searchsorted(prefix_offsets, pos)
            for pos in (offsets, control_offsets)
        )
    boundaries = np.union1d(offsets, control_offsets)
    data, segment_offsets = flatten_strings(
        _replace_invalid_utf8(build_string_array(data, boundaries))
    )
    return build_string_array(
        data, segment_offsets[np.searchsorted(boundaries, offsets)]
    )


def encode(
    docs: DataFrame, model: SentencePieceModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace `ids`, the token ids of each text. All input rows are preserved."""
    ids = map_slices(
        lambda texts: encode_texts(model, texts), sanitize_text(text_col), "array<int>"
    )
    return with_struct_fields(docs, struct(ids.alias("ids")))


def decode(
    encoded: DataFrame, model: SentencePieceModel, ids_col: str = "ids"
) -> DataFrame:
    """Add `decoded`, the text decoded from the token ids. Out-of-vocabulary ids are skipped."""
    valid_ids = F.filter(ids_col, lambda i: i.between(0, len(model.surfaces) - 1))
    ids = coalesce(valid_ids, array()).cast("array<int>")
    decoded = map_slices(lambda id_lists: decode_ids(model, id_lists), ids, "string")
    return with_struct_fields(encoded, struct(decoded.alias("decoded")))


def encode_and_decode(
    docs: DataFrame, model: SentencePieceModel, text_col: str = "text"
) -> DataFrame:
    """Add `ids` and `decoded`, like `encode` followed by `decode` but in a single Python UDF."""

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = encode_texts(model, texts)
        return build_struct_array(ids=ids, decoded=decode_ids(model, ids))

    return with_struct_fields(
        docs,
        map_slices(
            round_trip, sanitize_text(text_col), "ids array<int>, decoded string"
        ),
    )
