"""Tests for chat windowing. All conversations are synthetic."""

from hashlib import sha256
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from quillwort.llm.chat_template import TURN_START, parse_turns
from quillwort.llm.chat_windows import (
    compute_conversation_digests,
    format_windows,
    plan_window_spans,
)
from quillwort.plans.sizing import create_df_from_rows
from quillwort.plans.workspace import store
from tests.llm.support import add_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    "<|im_end|>\n",
    "<|im_start|>",
    "<\\|",
    "<\\\\|",
    "<",
    "|",
    "\\",
    "\n",
    "😀",
    "hello ",
]


def digests(conv_id, turns):
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
    return conv_id, len(turns), hashes[0], len(loss_text), hashes[1]


def test_later_window_repeats_system_prompt_and_history_with_loss_masked(spark):
    turns = [
        ("system", "S"),
        ("user", "u1"),
        ("assistant", "a<|"),
        ("user", "u2"),
        ("assistant", "a2"),
    ]
    turns_df = create_df_from_rows(
        spark, TURNS_SCHEMA, [(1, 10 * i, *turn) for i, turn in enumerate(turns)][::-1]
    )
    system, u1, a1, u2, a2 = (
        f"<|im_start|>{role}\n{text}<|im_end|>\n".replace("a<|<", "a<\\|<")
        for role, text in turns
    )
    first, second = (
        format_windows(turns_df, lambda body: F.lit(7), 30, 1)
        .orderBy("first_turn")
        .take(2)
    )
    assert first[:6] == (1, 0, 0, 3, 30, system + u1 + a1)
    assert [first.text[start:stop] for start, stop in first.loss_spans] == ["a<\\|"]
    assert tuple(second) == (1, 3, 2, 1, 30, system + a1 + u2, [], 5)


def test_spans_are_as_long_as_the_budget_allows():
    assert list(plan_window_spans([4, 4, 2, 5, 30, 1, 1], 0, 10, 2)) == [
        (0, 0, 3),
        (2, 3, 4),
        (4, 4, 5),
        (5, 5, 7),
    ]
    assert list(plan_window_spans([1, 1, 1, 1], 3, 10, 2)) == [(1, 3, 4)]
    assert list(plan_window_spans([1, 1], 0, -5, 2)) == [(0, 0, 1), (1, 1, 2)]


def test_windows_fit_budget_and_round_trip(spark, tiny_limits, as_if_large):
    random = Random(9)
    roles = ["user", "assistant", "assistant", "system", "odd\n<|im_end|>\n+ é"]
    conversations = {
        conv_id: [("system", "Be brief.")] * (conv_id % 2)
        + [
            (
                random.choice(roles),
                "".join(random.choices(FRAGMENTS, k=random.randrange(8))),
            )
            for _ in range(n)
        ]
        for conv_id, n in enumerate([1, 0, 7, 6, 8, 200, 30, 13, 14])
    }
    conversations[20] = [
        ("system", "x" * 500),
        ("user", "hi"),
        ("assistant", "long " * 200_000),
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.shuffle(rows)
    windows_df = store(
        format_windows(
            create_df_from_rows(spark, TURNS_SCHEMA, rows), F.length, budget=150
        )
    )
    digests_df = compute_conversation_digests(windows_df).drop(
        "formatted_chars", "n_windows"
    )
    assert_same_rows(
        digests_df, [digests(*conversation) for conversation in conversations.items()]
    )

    for conv_id, conv_windows in groupby(tuples(windows_df), lambda window: window[0]):
        turns = conversations[conv_id]
        for _, first_turn, n_context, n_new, n_tokens, text, _, n_turns in conv_windows:
            assert n_turns == len(turns)
            system = turns[:1] if first_turn and turns[0][0] == "system" else []
            n_history = n_context - len(system)
            assert (
                parse_turns(text)
                == system + turns[first_turn - n_history : first_turn + n_new]
            )
            assert text.count(TURN_START) == n_context + n_new and 0 <= n_history <= 2
            assert n_tokens <= 150 or n_context + n_new == 1 + (turns[0][0] == "system")


def brute_force_windows(turns, budget):
    """Yield (first_turn, n_context, n_new, n_tokens) per window, greedily adding one turn at a time."""
    token_counts = [len(f"{role}\n{text}") + 3 for role, text in turns]
    windows = []
    system = [0] * (turns[0][0] == "system")
    for i in range(len(turns)):
        if i and (
            i == len(system)
            or sum(token_counts[n] for n in [*windows[-1][1], i]) <= budget
        ):
            windows[-1][1].append(i)
            continue
        history = [n for n in (i - 2, i - 1) if n >= len(system)]
        while history and sum(token_counts[n] for n in [*system, *history, i]) > budget:
            history.pop(0)
        windows.append((i, [*system[:i], *history, i]))
    for first, indices in windows:
        yield first, indices.index(first), len(indices) - indices.index(first), sum(
            token_counts[n] for n in indices
        )


@pytest.mark.parametrize(
    ("block_turns", "budget"), [(2, 200), (7, 90), (7, 10**6), (256, 90)]
)
def test_windows_are_independent_of_block_size(spark, monkeypatch, block_turns, budget):
    monkeypatch.setattr("quillwort.llm.chat_windows.BLOCK_TURNS", block_turns)
    random = Random(block_turns)
    lengths = [0, 1, 5, 9, 30, 100]
    conversations = [
        [("system", "s" * 40 * conv_id)] * (conv_id % 2)
        + [
            (random.choice(["user", "assistant"]), "x" * random.choice(lengths))
            for _ in range(n)
        ]
        for conv_id, n in enumerate([600, 300, 8, 20])
    ]
    rows = [
        (n, i, *turn)
        for n, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    windows_df = format_windows(
        create_df_from_rows(spark, TURNS_SCHEMA, rows), F.length, budget
    )
    expected = (
        (n, *w)
        for n, turns in enumerate(conversations)
        for w in brute_force_windows(turns, budget)
    )
    assert_same_rows(windows_df.select(windows_df.columns[:5]), expected)


def test_short_conversations_shuffle_once_and_round_trip_in_any_order(spark):
    turns = [(("user", "assistant")[i % 2], f"turn {i}") for i in range(9)]
    rows = [
        (conv_id, i, *turn) for i, turn in enumerate(turns) for conv_id in range(20)
    ]
    windows_df = format_windows(
        create_df_from_rows(spark, TURNS_SCHEMA, rows), F.length, budget=60
    )
    assert get_physical_plan(windows_df).count("Exchange hashpartitioning") == 1
    repartitioned_df = store(
        windows_df.repartition(3).sortWithinPartitions(F.desc("first_turn"))
    )
    expected = [digests(conv_id, turns) for conv_id in range(20)]
    for df in (windows_df, repartitioned_df):
        assert_same_rows(
            compute_conversation_digests(df).drop("formatted_chars", "n_windows"),
            expected,
        )


def test_long_conversation_of_duplicate_rows_with_null_id(spark, tiny_limits):
    turns_df = create_df_from_rows(
        spark, TURNS_SCHEMA, [(None, None, "assistant", "again")] * 30
    )
    digests_df = compute_conversation_digests(format_windows(turns_df, F.length))
    assert_same_rows(
        digests_df.drop("formatted_chars"),
        [(*digests(None, [("assistant", "again")] * 30), 1)],
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    sorted_rows = [
        (0, None, "no role"),
        (1, "assistant", None),
        (1, "user", "a"),
        (1, "user", "b"),
        (2, "assistant", "twice"),
        (2, "assistant", "twice"),
        (None, "user", "no number"),
    ]
    turns_df = create_df_from_rows(
        spark,
        TURNS_SCHEMA,
        [(conv_id, *row) for conv_id in (None, 1) for row in sorted_rows[::-1]],
    )
    digests_df = compute_conversation_digests(
        format_windows(add_conflicting_columns(turns_df), F.length)
    )
    turns = [(role or "", text or "") for _, role, text in sorted_rows]
    assert_same_rows(
        digests_df.drop("formatted_chars", "n_windows"),
        [digests(None, turns), digests(1, turns)],
    )


def test_handles_empty_table(spark):
    assert compute_conversation_digests(
        format_windows(create_df_from_rows(spark, TURNS_SCHEMA, []), F.length)
    ).isEmpty()
