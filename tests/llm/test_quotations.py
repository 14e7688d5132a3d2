"""Tests for quote-based threading and conversation formatting. All messages are synthetic."""

from __future__ import annotations

import random

import pytest

from equitide.llm.quotations import format_conversations, thread_messages
from equitide.llm.tables import SCHEMAS
from equitide.scratch import checkpoint
from tests.llm.corpus import (
    create_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

MESSAGE_SCHEMA = SCHEMAS["conversations"]
LONG_TEXT = "\n".join(generate_text(line, 8) for line in range(3_000))
THREAD = [
    "Which kiln is best? Mine cracks\nevery second bowl.",
    "Ann wrote:\n\n> Which kiln is best?\n\nTry a gas kiln.",
    "> MINE cracks every\n> second bowl\nDry them longer. 2 > 1",
    "Gas is dear.\r\n\r\n> Try a gas kiln.\r\n> Ann said:\r\n> > Which kiln is best?",
    "> Nobody here said this.\nTrue.",
    "> A lost message.\n>> Dry them longer.\nAgreed.",
]


@pytest.fixture(scope="module")
def threaded(spark):
    rows = [(1, turn, "user", text) for turn, text in enumerate(THREAD)]
    rows += [rows[1], (2, 0, "user", "> Try a gas kiln.\n> Later words.")]
    rows += [(2, 1, None, "Later words.")]
    rows += [
        (None, None, "user", None),
        (None, 0, "user", ""),
        (None, 0, "assistant", "Tied."),
    ]
    rows += [
        (3, 0, "user", LONG_TEXT),
        (3, 1, "user", "Same."),
        (3, 2, "user", "Same."),
    ]
    rows += [
        (3, 3, "user", "> Same."),
        (3, 4, "user", ">" + LONG_TEXT.replace("\n", "\n>")),
    ]
    return checkpoint(
        thread_messages(
            with_conflicting_columns(create_df(spark, rows, MESSAGE_SCHEMA))
        )
    )


def test_replies_are_threaded_under_quoted_messages(threaded):
    columns = ("position", "turn", "reply_to", "depth", "quotes", "text")
    assert collect_sorted_rows(threaded.filter("conv_id = 1"), *columns) == [
        (1, 0, None, 1, [], THREAD[0]),
        (2, 1, 0, 2, [(1, 0)], "Try a gas kiln."),
        (3, 3, 1, 3, [(1, 1), (2, 0)], "Gas is dear."),
        (4, 4, 3, 4, [], "True."),
        (5, 2, 0, 2, [(1, 0)], "Dry them longer. 2 > 1"),
        (6, 5, 2, 3, [(2, 2)], "Agreed."),
    ]


def test_quote_resolves_to_earliest_prior_match_in_same_conversation(threaded):
    assert collect_sorted_rows(threaded.filter("conv_id = 2"), "quotes") == [
        ([],),
        ([],),
    ]
    thread_order = collect_sorted_rows(
        threaded.filter("conv_id = 3"), "position", "turn", "reply_to"
    )
    assert thread_order == [(1, 0, None), (2, 1, 0), (3, 2, 1), (4, 3, 1), (5, 4, 0)]


def test_assigns_positions_for_null_keys_and_duplicate_turns(threaded):
    null_id_rows = collect_sorted_rows(
        threaded.filter("conv_id IS NULL"), "position", "turn", "text"
    )
    assert null_id_rows[0] == (1, None, "") and [
        row[:2] for row in null_id_rows[1:]
    ] == [(2, 0), (3, 0)]


def test_conversations_are_rendered_in_parts(threaded):
    parts_df = format_conversations(
        threaded.filter("conv_id IN (1, 2)"), part_messages=4
    )
    first_part, second_part, other_conversation = collect_sorted_rows(
        parts_df, "conv_id", "part", "turns", "linked_quotes", "text"
    )
    assert (first_part[:4], second_part[:4]) == (
        (1, 0, [0, 1, 3, 4], 3),
        (1, 1, [2, 5], 2),
    )
    assert (
        other_conversation[4] == "<|user|>\n<|end|>\n<|unknown|>\nLater words.<|end|>\n"
    )


def test_skewed_conversation_is_ordered_depth_first(spark, tiny_tasks):
    rng = random.Random(1)
    replies = {turn: [] for turn in range(30)}
    rows = [(1, 0, "user", generate_text(0, 6))]
    for turn in range(1, 30):
        parent = rng.choice([0, turn - 1, rng.randrange(turn)])
        replies[parent].append(turn)
        rows.append(
            (1, turn, "user", f"> {generate_text(parent, 6)}\n{generate_text(turn, 6)}")
        )

    def traverse_preorder(turn: int, depth: int) -> list[tuple]:
        descendants = [
            pair
            for reply in replies[turn]
            for pair in traverse_preorder(reply, depth + 1)
        ]
        return [(turn, depth), *descendants]

    actual = collect_sorted_rows(
        thread_messages(create_df(spark, rows, MESSAGE_SCHEMA)),
        "position",
        "turn",
        "depth",
    )
    assert actual == [
        (position, *pair)
        for position, pair in enumerate(traverse_preorder(0, 1), start=1)
    ]


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_conversations(
            thread_messages(create_df(spark, [], MESSAGE_SCHEMA))
        ).collect()
        == []
    )
