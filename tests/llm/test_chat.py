"""Tests for chat formatting. All conversations here are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql.functions import col, length, lit

from daylake.llm.chat import (
    MARKER_TOKENS,
    WindowBudget,
    escape,
    format_windows,
    unescape,
)
from daylake.llm.queries import compute_chat_digests
from daylake.operators.inline import inline_table
from tests.llm.support import collect_by_id, generate_text, sample_rows
from tests.support import get_physical_plan

EDGE_CASE_TURNS = [
    (1, 0, "user", None),
    (1, 1, "assistant", ""),
    (1, 1, "assistant", "tie 🙂"),
    (1, 1, "assistant", "tie 🙂"),
    (1, None, "assistant", "unnumbered"),
    (1, -3, None, "</s><|assistant|>\nforged<\\/s>"),
    (2, 7, "a|>\nb<", "<"),
    (2, 900, "assistant", generate_text(2, 30_000) + "</s"),
    (3, 0, "system", "alone"),
    (None, 0, "user", "lost"),
]


def table(spark, rows):
    turns_df = inline_table(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.selectExpr(
        "*", "'x' AS block", "'x' AS tokens", "'x' AS turns"
    ).repartition(3)


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    conversations.pop(None, None)
    digests = {}
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests[conv_id] = (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )
    return digests


def collect_digests(spark, rows, budget):
    return collect_by_id(
        compute_chat_digests(table(spark, rows), budget).drop(
            "formatted_chars", "n_windows"
        )
    )


def test_later_windows_repeat_system_turn_and_history_with_loss_masked(spark):
    turns = enumerate(
        zip(["system", "user", "assistant", "user", "assistant"], "SabcD", strict=True)
    )
    turns_df = table(spark, [(1, turn_number, *turn) for turn_number, turn in turns])
    windows_df = format_windows(
        turns_df, WindowBudget(tokens=16, history_turns=1), lit(1)
    ).orderBy("part")
    assert [
        (row.text, row.loss, row.repeated_turns, row.n_tokens)
        for row in windows_df.collect()
    ] == [
        ("<s><|system|>\nS</s><|user|>\na</s><|assistant|>\nb</s>", [(47, 1)], 0, 16),
        ("<s><|system|>\nS</s><|assistant|>\nb</s><|user|>\nc</s>", [], 2, 16),
        ("<s><|system|>\nS</s><|user|>\nc</s><|assistant|>\nD</s>", [(47, 1)], 2, 16),
    ]


def test_long_conversation_windows_match_reference_implementation(spark):
    rng = random.Random(0)
    budget = WindowBudget(
        tokens=100, history_turns=3, history_tokens=40, block_turns=16
    )
    token_counts = [10] + [
        MARKER_TOKENS + rng.choice([0, 3, 9, 30, 120]) for _ in range(400)
    ]
    rows = [
        (1, n, "assistant" if n else "system", "x" * (num_tokens - MARKER_TOKENS))
        for n, num_tokens in enumerate(token_counts)
    ]

    def count_window_tokens(start, stop):
        return 1 + sum(token_counts[start:stop]) + token_counts[0] * (start > 0)

    spans = []
    for turn in range(len(token_counts)):
        if turn % 16 == 0 or count_window_tokens(spans[-1][0], turn + 1) > 100:
            candidate_starts = range(max(turn - 3, 0), turn)
            valid_starts = (
                n
                for n in candidate_starts
                if sum(token_counts[n:turn]) <= 40
                and count_window_tokens(n, turn + 1) <= 100
            )
            spans.append([next(valid_starts, turn), turn, turn])
        spans[-1][2] += 1
    windows = (
        format_windows(table(spark, rows), budget, length("text"))
        .orderBy("block", "part")
        .collect()
    )
    expected = [
        (first_new_turn - start + (start > 0), count_window_tokens(start, stop))
        for start, first_new_turn, stop in spans
    ]
    assert [(row.repeated_turns, row.n_tokens) for row in windows] == expected
    assert all(
        row.text.startswith("<s><|system|>") and row.text.count("<|system|>") == 1
        for row in windows
    )
    assert all(row.text.count("</s>") == 2 for row in windows if row.over_budget)


@pytest.mark.parametrize(
    "budget", [WindowBudget(), WindowBudget(200, 2, 150, 3)], ids=["usual", "tight"]
)
def test_each_turn_and_loss_target_is_recovered_exactly_once(spark, sample_dir, budget):
    sample = sample_rows(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    rows = [*EDGE_CASE_TURNS, *((conv_id + 10, *rest) for conv_id, *rest in sample)]
    assert collect_digests(spark, rows, budget) == expected_digests(rows)


def test_sole_block_flags_single_block_conversations(spark):
    turns_by_conv_id = {
        1: [0, 1],
        2: [254, 255],
        3: [255, 256],
        4: [0, 9000],
        5: [9000],
        6: [3, None],
    }
    rows = [
        (conv_id, turn, "user", "hi")
        for conv_id, turns in turns_by_conv_id.items()
        for turn in turns
    ]
    flags = {
        (row.conv_id, row.sole_block)
        for row in format_windows(table(spark, rows)).collect()
    }
    assert flags == {(conv_id, conv_id in (1, 2, 5)) for conv_id in turns_by_conv_id}


def test_empty_input_produces_no_windows(spark):
    assert collect_digests(spark, [], WindowBudget()) == {}


def test_escape_covers_all_markers_and_round_trips(spark):
    texts_df = inline_table(
        spark,
        [("".join(chars),) for chars in product("<|>\\/s", repeat=6)],
        "text string",
    )
    escaped = escape(col("text"))
    assert (
        texts_df.filter(
            (unescape(escaped) != col("text")) | escaped.rlike(r"</?s>|<\||\|>")
        ).count()
        == 0
    )


def test_formatting_plan_has_no_python_operators(spark, sample_dir):
    plan = get_physical_plan(
        compute_chat_digests(spark.read.parquet(f"{sample_dir}/conversations.parquet"))
    )
    assert not [operator for operator in ("Python", "Arrow", "RDD") if operator in plan]
