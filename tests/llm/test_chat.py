"""Test conversation deduplication and formatting. All turns are synthetic."""

import random

import pytest

from listenlake.llm.chat import ChatTemplate, format_conversations
from tests.comparison import create_df
from tests.llm.corpora import with_conflicting_columns

SIMPLE_TEMPLATE = ChatTemplate("[", "]", ";")


def collect_formatted_chats(spark, rows, **options):
    turns = create_df(spark, rows, "conv_id long, turn long, role string, text string")
    return sorted(
        format_conversations(
            with_conflicting_columns(turns).repartition(3), **options
        ).collect()
    )


def make_turn_rows(conversations: dict[int, list[str]], step: int = 1) -> list[tuple]:
    return [
        (conv_id, step * index, ("user", "assistant")[index % 2], text)
        for conv_id, texts in conversations.items()
        for index, text in enumerate(texts)
    ]


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_removes_duplicate_and_prefix_conversations(spark, turns_per_part):
    rng = random.Random(0)
    chats = {n: rng.choices("ab", k=rng.randint(1, 7)) for n in range(150)}
    # Conversations with identical turns are duplicates even if their turn numbers differ.
    rows = make_turn_rows(dict(list(chats.items())[:75])) + make_turn_rows(
        dict(list(chats.items())[75:]), step=3
    )
    expected = {
        min(n for n in chats if chats[n] == chat): list(chats.values()).count(chat)
        for chat in chats.values()
        if not any(
            len(other) > len(chat) and other[: len(chat)] == chat
            for other in chats.values()
        )
    }
    parts = collect_formatted_chats(
        spark, rows, template=SIMPLE_TEMPLATE, turns_per_part=turns_per_part
    )
    assert {part.conv_id: part.n_copies for part in parts} == expected
    assert max(part.n_turns for part in parts) <= turns_per_part
    for conv_id in expected:
        full_text = "".join(
            f"[{role}]{text};" for chat_id, _, role, text in rows if chat_id == conv_id
        )
        assert (
            "".join(part.text for part in parts if part.conv_id == conv_id) == full_text
        )


def test_prefix_match_requires_same_roles_and_complete_turns(spark):
    rows = make_turn_rows({1: ["hi", "hello there"], 2: ["hi", "hello"], 3: ["hi"]})
    rows.append((4, 0, "system", "hi"))
    assert [chat.conv_id for chat in collect_formatted_chats(spark, rows)] == [1, 2, 4]


def test_loss_spans_cover_assistant_turns(spark):
    long_reply = "ja " * 100_000
    (chat,) = collect_formatted_chats(
        spark, make_turn_rows({1: ["\U0001f600?", "é", "more", long_reply]})
    )
    span_texts = [chat.text[start:end] for start, end in chat.loss_spans]
    assert span_texts == ["é<|im_end|>\n", f"{long_reply}<|im_end|>\n"]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, 0, None, "a"),
        (1, 1, "user", None),
        (1, None, "user", "b"),
        (None, 0, "user", "c"),
    ]
    ties = [
        (2, 5, "user", "x"),
        (2, 5, "user", "y"),
        (3, 0, "user", "y"),
        (3, 0, "user", "x"),
    ]
    first, tied = collect_formatted_chats(
        spark, rows * 2 + ties, template=SIMPLE_TEMPLATE
    )
    assert (first.text, first.loss_spans) == ("[user]b;[unknown]a;[user];", [])
    assert (tied.conv_id, tied.n_turns, tied.n_copies) == (2, 2, 2)


def test_splits_turns_with_same_turn_number_into_parts(spark):
    rows = [(0, None if n % 2 else 0, "user", str(n)) for n in range(3000)]
    parts = collect_formatted_chats(
        spark, rows, template=SIMPLE_TEMPLATE, turns_per_part=100
    )
    assert [(part.part, part.n_turns) for part in parts] == [
        (n, 100) for n in range(30)
    ]
    formatted_turns = "".join(part.text for part in parts).split(";")[:-1]
    assert sorted(formatted_turns) == sorted(f"[user]{n}" for n in range(3000))


def test_empty_input_returns_no_rows(spark):
    assert collect_formatted_chats(spark, []) == []
