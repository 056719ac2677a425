"""Test that chat windows round-trip losslessly. Inline conversations are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, regexp_count, size

from millrace.frames import create_local_df
from millrace.llm import chat
from millrace.llm.chat import WindowBudget, build_chat_windows
from millrace.llm.queries import chat_audit
from millrace.llm.tables import SCHEMAS, read_corpus_table
from millrace.storage import materialize
from tests.llm import plain
from tests.support.plans import get_final_plan
from tests.support.tables import collect_dicts, collect_tuples


def make_conversations_df(spark, rows):
    return create_local_df(spark, rows, SCHEMAS["conversations"])


def assert_round_trip(windows, rows):
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn, role or "", text or ""))
    turns_by_conv.pop(None, None)
    expected = []
    for conv_id, turns in turns_by_conv.items():
        lines = [f"{role}\n{text}\n" for *_, role, text in sorted(turns)]
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(turns),
                plain.digest(lines, ""),
                len(loss_text),
                plain.digest([loss_text]),
            )
        )
    assert sorted(row[:5] for row in collect_tuples(chat_audit(windows))) == sorted(
        expected
    )


def test_sample_conversations_round_trip(spark, small_dir, given):
    windows = build_chat_windows(
        read_corpus_table(spark, small_dir, "conversations"), WindowBudget(tokens=700)
    )
    assert_round_trip(windows, [tuple(row.values()) for row in given("conversations")])
    assert "Python" not in get_final_plan(windows)


@pytest.mark.parametrize(
    "budget",
    [WindowBudget(), WindowBudget(tokens=60, history_tokens=25, section_turns=5)],
)
def test_control_strings_and_edge_cases_round_trip(spark, cluttered, budget):
    rng = random.Random(1)
    parts = [
        "<turn>",
        "</turn>\n",
        "<role>",
        "</role>",
        "<",
        "\\",
        "/turn>",
        "\n",
        "é🧪",
        "$1",
        " ",
    ]
    roles = ["system", "user", "assistant", "assistant", None, "assistant</role>"]

    def make_turn(turn_no):
        text = "".join(rng.choices(parts, k=turn_no % 7))
        return rng.choice([turn_no] * 5 + [None, 0]), rng.choice(roles), text

    rows = [
        (conv_id, *make_turn(turn_no))
        for conv_id in range(40)
        for turn_no in range(conv_id % 20)
    ]
    rows += [rows[5], (50, 0, "system", None), (None, 0, "user", "lost")]
    rows += [
        (51, 0, "assistant", "long " * 50_000),
        *[(52, 1, "assistant", "again")] * 30,
    ]
    windows = materialize(
        build_chat_windows(cluttered(make_conversations_df(spark, rows)), budget)
    )
    assert_round_trip(windows, rows)
    turns_in_window = size(chat.parse_turns(col("text")))
    assert windows.filter(
        (col("n_tokens") > budget.tokens) & (turns_in_window > 2)
    ).isEmpty()


@pytest.mark.parametrize(
    ("section_turns", "expected"),
    [
        (1024, [("Sabc", "b"), ("Scde", "d"), ("Sef", "f"), ("SG", ""), ("Sh", "h")]),
        (5, [("Sabc", "b"), ("Scd", "d"), ("Sdef", "f"), ("SG", ""), ("Sh", "h")]),
    ],
)
def test_windows_match_hand_computed_values(spark, section_turns, expected):
    texts = ["S", *"abcdef", "G" * 30, "h"]
    roles = ["system", *["user", "assistant"] * 4]
    rows = [(1, 10 * i, role, text) for i, (role, text) in enumerate(zip(roles, texts))]
    # A one-letter turn costs 6 tokens, so a window fits the system turn and three more.
    budget = WindowBudget(
        tokens=24, history_turns=2, history_tokens=6, section_turns=section_turns
    )
    windows = build_chat_windows(
        make_conversations_df(spark, rows),
        budget,
        lambda t: 1 + regexp_count(t, lit("G")),
    )
    parsed_df = windows.orderBy("section", "window").select(
        chat.parse_turns(col("text"))["text"].alias("texts"),
        chat.extract_targets(col("text"), col("loss_spans")).alias("targets"),
        "over_budget",
    )
    actual = collect_dicts(parsed_df)
    assert [
        ("".join(t[0] for t in w["texts"]), "".join(w["targets"])) for w in actual
    ] == expected
    assert [window["over_budget"] for window in actual] == [
        False,
        False,
        False,
        True,
        False,
    ]


def test_empty_input_returns_no_windows(spark):
    assert (
        chat_audit(build_chat_windows(make_conversations_df(spark, []))).collect() == []
    )
