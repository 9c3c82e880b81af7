"""Tests for prefix-target expansion. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from kickcast.llm.chat import (
    TURNS_PER_TASK,
    ChatTemplate,
    expand_examples,
    extract_loss_text,
)
from tests.llm.texts import has_python_operator, table

SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()


def test_each_reply_yields_an_example_with_loss_on_that_reply_only(spark):
    turns = [
        (1, 3, "assistant", "B"),
        (1, 0, "user", "é👍"),
        (1, 1, "assistant", "A"),
        (1, 2, "user", "?"),
    ]
    examples = expand_examples(
        table(spark, [*turns, (1, 4, "user", ""), (2, 0, "user", "alone")], SCHEMA)
    )
    first, second = sorted(examples.collect())
    assert (
        first.formatted
        == "<|start|>user<|message|>é👍<|end|><|start|>assistant<|message|>A<|end|>"
    )
    assert (
        second.formatted
        == first.formatted
        + "<|start|>user<|message|>?<|end|><|start|>assistant<|message|>B<|end|>"
    )
    assert [
        row.formatted[row.loss_start :][: row.loss_chars] for row in (first, second)
    ] == ["A<|end|>", "B<|end|>"]
    assert not has_python_operator(examples)


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    rng = random.Random(0)
    fragments = [
        *TEMPLATE.controls,
        "<",
        "[",
        "\\",
        "\\",
        "|end|>",
        "/s>",
        "INST]",
        "<|",
        "$1",
        "\n",
    ]
    texts = [
        "a\\b <i> [x]",
        *("".join(rng.choices(fragments, k=12)) for _ in range(500)),
    ]
    escaped_col = TEMPLATE.escape(F.col("text"))
    rows = (
        table(spark, enumerate(texts))
        .select(escaped_col, TEMPLATE.unescape(escaped_col))
        .collect()
    )
    assert [unescaped for _, unescaped in rows] == texts and rows[0][0] == texts[0]
    assert not any(
        control in escaped for escaped, _ in rows for control in TEMPLATE.controls
    )


def test_edge_case_and_long_conversations_round_trip(spark):
    conversations = {
        None: [(None, None, None), (0, "assistant", None)],
        1: [
            *[(0, "assistant", "a")] * 2,
            (0, "user", "tied"),
            (1, "tool<|message|>\n", "<|end|><|start|>"),
        ],
        2: [(0, "system", "never answered")],
        3: [(0, "user", "x" * 2_000_000), (1, "assistant", "</s>[INST] ok [/INST]")],
        4: [
            (turn, ("user", "assistant")[turn % 2], f"text {turn}")
            for turn in range(2 * TURNS_PER_TASK + 3)
        ],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    examples = expand_examples(
        table(spark, rows, SCHEMA), train_end_marker=False, keep_unanswered=True
    )
    parsed = examples.withColumns(
        {"turns": TEMPLATE.parse(F.col("formatted")), "loss": extract_loss_text()}
    ).collect()
    for conv_id, turns in conversations.items():
        messages = [(role or "", text or "") for _, role, text in turns]
        expected = [
            (
                messages[:n_turns],
                text if role == "assistant" else "",
                n_turns == len(messages),
            )
            for n_turns, (role, text) in enumerate(messages, 1)
            if role == "assistant" or n_turns == len(messages)
        ]
        assert (
            sorted(
                (row.turns, row.loss, row.is_whole)
                for row in parsed
                if row.conv_id == conv_id
            )
            == expected
        )


def test_empty_input_returns_no_rows(spark):
    assert expand_examples(table(spark, [], SCHEMA)).collect() == []


def test_rejects_overlapping_control_strings():
    with pytest.raises(ValueError, match="opening character"):
        ChatTemplate(reserved=("<<SYS>>",))
