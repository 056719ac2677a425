"""Format conversations as training windows that fit a token budget.

Prefix sums of token counts select spans of whole turns. Each window starts with the system turn and
recent history. These are context only, so each assistant turn is a target in exactly one window.

Turns are formatted as `<turn><role>ROLE</role>TEXT</turn>` plus a newline, entirely in the JVM.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    array_position,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from millrace.functions.columns import with_column_evaluated_once
from millrace.functions.numeric import floor_div
from millrace.llm.columns import bind_once, null_to_empty, prefix_scan
from millrace.operators.joins import LookupTable
from millrace.operators.ordering import add_row_numbers

SYSTEM_ROLE, TARGET_ROLE = "system", "assistant"
OPEN_TURN = "<turn><role>"
END_ROLE = "</role>"
END_TURN = "</turn>\n"
MARKUP_TOKENS = 4

# Matches what follows the `<` of a control token, whether or not it is already escaped.
_CONTROL_TOKEN_LOOKAHEAD = r"(?=\\*+/?(?:turn|role)>)"


@dataclass(frozen=True)
class WindowBudget:
    """Limits on the total tokens per window, and on the turns and tokens of repeated history.

    Conversations are split into sections of `section_turns` turns, and a window never extends into
    the next section. This bounds per-task memory regardless of conversation length.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    section_turns: int = 1024

    def __post_init__(self) -> None:
        if not (self.tokens > 0 and 0 <= self.history_turns < self.section_turns - 1):
            raise ValueError(f"no windows can keep to {self}")


def escape(text: Column) -> Column:
    """Insert a backslash after the `<` of each control token, including already escaped ones."""
    return regexp_replace(text, f"<{_CONTROL_TOKEN_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    """Remove one level of control token escaping; the inverse of `escape`."""
    return regexp_replace(text, rf"<\\{_CONTROL_TOKEN_LOOKAHEAD}", "<")


def estimated_tokens(text: Column) -> Column:
    """Estimate one token per run of up to 4 letters or 3 digits, or other non-space character."""
    return regexp_count(text, lit(r"\p{L}{1,4}|\p{N}{1,3}|\S"))


def _build_sections(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Group turns as `conv_id, section, is_whole, turns`. Later sections begin with overlap turns."""
    turn_counts = turns.groupBy("conv_id").count()
    long_conversations = LookupTable(
        turn_counts.filter(col("count") > budget.section_turns).select("conv_id"),
        "conv_id",
    )
    sort_cols = ["is_unnumbered", "turn", "role", "text"]
    sectioned_turns = long_conversations.join(turns, "left_anti").select(
        "conv_id",
        lit(0).cast("long").alias("section"),
        lit(True).alias("is_whole"),
        lit(True).alias("is_own"),
        *sort_cols,
    )
    if not long_conversations.rows.isEmpty():
        sectioned_turns = sectioned_turns.union(
            _split_into_sections(
                long_conversations.join(turns, "left_semi"), sort_cols, budget
            )
        )
    sorted_turns = sort_array(collect_list(struct("is_own", *sort_cols)))
    return sectioned_turns.groupBy("conv_id", "section", "is_whole").agg(
        sorted_turns.alias("turns")
    )


def _split_into_sections(
    turns: DataFrame, sort_cols: list[str], budget: WindowBudget
) -> DataFrame:
    """Assign turns to sections, copying trailing turns to the next and the system turn to all."""
    numbered = add_row_numbers(turns, "conv_id", sort_cols, "number", "total")
    index = col("number") - 1
    source_section, last_section = (
        floor_div(value, budget.section_turns) for value in (index, col("total") - 1)
    )
    overlap_section = least(
        floor_div(index + budget.history_turns, budget.section_turns), last_section
    )
    is_system = (index == 0) & (col("role") == SYSTEM_ROLE)
    replicated = numbered.withColumn(
        "section",
        explode(
            sequence(
                source_section, when(is_system, last_section).otherwise(overlap_section)
            )
        ),
    )
    return replicated.select(
        "conv_id", "section", lit(False), col("section") == source_section, *sort_cols
    )


def _plan_window_spans(budget: WindowBudget) -> Column:
    """Compute a section's windows as turn indices: history start, first new turn and exclusive end.

    Requires the columns `offsets`, the cumulative token count before each turn and after the last,
    and `pinned`, which is 1 if the section starts with a system turn.
    """
    offsets = col("offsets")
    pinned = col("pinned")
    n_turns = size("turns")
    available_tokens = budget.tokens - offsets[pinned]

    def start_window(first: Column) -> Column:
        def fits_budget(start: Column) -> Column:
            history_fits = offsets[first] - offsets[start] <= budget.history_tokens
            return history_fits & (
                get(offsets, first + 1) - offsets[start] <= available_tokens
            )

        candidate_starts = sequence(
            greatest(first - budget.history_turns, pinned), first
        )
        history_start = coalesce(
            array_min(F.filter(candidate_starts, fits_budget)), first
        )
        return struct(history_start.alias("history"), first.alias("first"))

    def assign_turn(spans: Column, turn: Column) -> Column:
        current_span = element_at(spans, -1)
        required_tokens = offsets[turn + 1] - offsets[current_span["history"]]
        exceeds_budget = (turn > current_span["first"]) & (
            required_tokens > available_tokens
        )
        return when(exceeds_budget, concat(spans, array(start_window(turn)))).otherwise(
            spans
        )

    def add_span_ends(spans: Column) -> Column:
        return transform(
            spans,
            lambda span, i: span.withField(
                "end", coalesce(get(spans, i + 1)["first"], n_turns)
            ),
        )

    first_new_index = array_position(col("turns.is_own"), True).cast("int") - 1
    initial_spans = array(start_window(greatest(first_new_index, pinned)))
    return aggregate(
        sequence(lit(0), n_turns - 1), initial_spans, assign_turn, add_span_ends
    )


def _format_turn(turn: Column) -> Column:
    role = escape(turn["role"])
    text = escape(turn["text"])
    return concat(lit(OPEN_TURN), role, lit(END_ROLE), text, lit(END_TURN))


def _compute_loss_spans(formatted_turns: Column, n_repeated: Column) -> Column:
    """Return the character span of each target turn's text within the formatted window."""
    target_prefix = OPEN_TURN + TARGET_ROLE + END_ROLE

    def build_spans(end_offsets: Column) -> Column:
        def build_span(turn: Column, i: Column) -> Column:
            start = coalesce(get(end_offsets, i - 1), lit(0)) + len(target_prefix)
            bounds = struct(
                start.alias("start"), (end_offsets[i] - len(END_TURN)).alias("end")
            )
            return when((i >= n_repeated) & turn.startswith(target_prefix), bounds)

        return array_compact(transform(formatted_turns, build_span))

    return bind_once(
        prefix_scan(
            transform(formatted_turns, lambda turn: length(turn)), operator.add
        ),
        build_spans,
    )


def build_chat_windows(
    conversations: DataFrame,
    budget: WindowBudget = WindowBudget(),
    count_tokens: Callable[[Column], Column] = estimated_tokens,
) -> DataFrame:
    """Format rows of `conv_id, turn, role, text` as windows, ordered by `section` and `window`.

    Each window has `text`, `n_tokens`, `n_repeated` (leading turns repeated from earlier windows)
    and `loss_spans`, the end-exclusive code point ranges of the text of its new assistant turns.
    `is_only` flags single-window conversations. An oversized turn is never truncated; its window is
    flagged `over_budget`. A system turn is pinned only if it is the conversation's first turn.

    Null roles and texts are treated as empty. Null turn numbers sort last, and ties are broken by
    role and text. Duplicate rows are kept as separate turns, and rows with a null `conv_id` are
    dropped. Extra columns are ignored, and empty input produces no windows.
    """
    turns = conversations.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        isnull("turn").alias("is_unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )

    def count_turn_tokens(turn: Column) -> Column:
        return count_tokens(turn["role"]) + count_tokens(turn["text"]) + MARKUP_TOKENS

    token_counts = transform("turns", count_turn_tokens).cast("array<bigint>")
    offsets = array_prepend(
        prefix_scan(token_counts, operator.add), lit(0).cast("long")
    )
    sections = with_column_evaluated_once(
        _build_sections(turns, budget), "offsets", offsets
    )
    sections = sections.withColumn(
        "pinned", (col("turns")[0]["role"] == SYSTEM_ROLE).cast("int")
    )
    windows = with_column_evaluated_once(sections, "spans", _plan_window_spans(budget))
    windows = windows.select("*", posexplode("spans").alias("window", "span"))

    pinned = col("pinned")
    token_offsets = col("offsets")
    history_start, first, end = (
        col("span")[name] for name in ("history", "first", "end")
    )
    window_turns = concat(
        F.slice("turns", 1, pinned),
        F.slice("turns", history_start + 1, end - history_start),
    )
    is_first_window = (col("section") == 0) & (col("window") == 0)
    n_repeated = when(is_first_window, 0).otherwise(pinned + first - history_start)
    n_tokens = token_offsets[pinned] + token_offsets[end] - token_offsets[history_start]

    def render_window(formatted_turns: Column) -> Column:
        text = array_join(formatted_turns, "")
        loss_spans = _compute_loss_spans(formatted_turns, n_repeated)
        return struct(text.alias("text"), loss_spans.alias("loss_spans"))

    return windows.select(
        "conv_id",
        "section",
        "window",
        (col("is_whole") & (size("spans") == 1)).alias("is_only"),
        n_repeated.alias("n_repeated"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.tokens).alias("over_budget"),
        inline(array(bind_once(transform(window_turns, _format_turn), render_window))),
    )


def parse_turns(window_text: Column) -> Column:
    """Parse a window's text into an array of unescaped `role, text` structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(OPEN_TURN) + 1)), END_ROLE, 2)
        return bind_once(
            parts,
            lambda p: struct(
                unescape(p[0]).alias("role"), unescape(p[1]).alias("text")
            ),
        )

    return transform(array_remove(split(window_text, END_TURN), ""), parse_turn)


def extract_targets(window_text: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each loss span in a window."""

    def extract_span(span: Column) -> Column:
        return unescape(
            substr(window_text, span["start"] + 1, span["end"] - span["start"])
        )

    return transform(loss_spans, extract_span)
