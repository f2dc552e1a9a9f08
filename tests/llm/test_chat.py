"""Tests for chat formatting. All conversation turns are synthetic."""

import random
from itertools import groupby

from pyspark.sql.functions import col

from ledgermatch.llm.chat import (
    CONTROL_STRINGS,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from ledgermatch.llm.tables import SCHEMAS
from ledgermatch.sources.tables import create_local_dataframe
from tests.llm.support import get_physical_plan, has_python_operators, add_extra_columns
from tests.support import collect_tuples


def create_turns_df(spark, rows):
    turns_df = create_local_dataframe(spark, rows, SCHEMAS["conversations"])
    return add_extra_columns(
        turns_df, ["window", "part", "key", "size", "turns", "messages", "pieces"]
    )


def parse_formatted_chats(formatted_df):
    text = col("text")
    return formatted_df.withColumns(
        {
            "turns": parse_turns(text),
            "masked": extract_loss_texts(text, col("loss_spans")),
        }
    ).collect()


def test_merges_consecutive_turns_with_same_role(spark):
    turns = [
        "system Brief",
        "user Hi",
        "user </s>",
        "assistant é",
        "assistant Bye",
        "tool 4",
    ]
    rows = [(1, turn_idx, *turn.split()) for turn_idx, turn in enumerate(turns)]

    assert collect_tuples(format_conversations(create_turns_df(spark, rows[::-1]))) == [
        (
            1,
            0,
            0,
            4,
            r"<s>[SYSTEM]Brief[/SYSTEM][INST]Hi[NEXT]<\/s>[/INST]"
            "[ANSWER]é[NEXT]Bye</s>[ROLE]tool[BODY]4[/ROLE]",
            [(59, 1), (66, 3)],
        )
    ]


def test_arbitrary_text_round_trips(spark):
    rng = random.Random(1)
    fragments = [
        *CONTROL_STRINGS,
        *(marker[1:] for marker in CONTROL_STRINGS),
        *"<[\\\\\\\n $😀",
        "$0",
    ]
    fragments += ["\ufeff", "\ufffe", "\x00"]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        "",
        "[BODY]",
        "[INST]x<",
    ]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 6))))
            for _ in range(rng.randint(1, 8))
        ]
        for conv_id in range(400)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)

    for row in parse_formatted_chats(
        format_conversations(create_turns_df(spark, rows))
    ):
        turns = conversations.pop(row.conv_id)
        assert row.turns == turns
        assert row.masked == [text for role, text in turns if role == "assistant"]
        assert row.n_messages == len(list(groupby(role for role, _ in turns)))
    assert not conversations


def test_handles_edge_case_rows(spark):
    long_text = "long " * 400_000
    rows = [
        (None, 2, "user", "b"),
        (None, 2, "user", "a"),
        (None, 2, "user", "a"),
        (None, 1, None, None),
        (None, None, "assistant", long_text),
    ]
    (row,) = parse_formatted_chats(format_conversations(create_turns_df(spark, rows)))

    assert row.turns == [
        ("assistant", long_text),
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
    ]
    assert format_conversations(create_turns_df(spark, [])).isEmpty()


def test_splits_long_conversation_into_windows(spark):
    rows = [(1, turn_idx, "user", str(turn_idx)) for turn_idx in range(25)]
    formatted_df = format_conversations(create_turns_df(spark, rows), window_turns=10)
    windows = [
        row.turns for row in parse_formatted_chats(formatted_df.orderBy("window"))
    ]

    assert list(map(len, windows)) == [10, 10, 5]
    assert sum(windows, []) == [row[2:] for row in rows]
    assert not has_python_operators(formatted_df)
    assert get_physical_plan(formatted_df).count("Exchange") == 1


def test_splits_many_tied_turns_into_ordered_parts(spark):
    tied_rows = [
        (None, None, "user", f"{i % 50} {'same ' * 20}{i}") for i in range(25_000)
    ]
    duplicate_rows = [(None, 7, "assistant", "again")] * 1500
    rows = [*duplicate_rows, *tied_rows, (2, 0, "user", "hi")]
    formatted_df = format_conversations(create_turns_df(spark, rows), window_turns=1000)
    *parts, unsplit_row = parse_formatted_chats(
        formatted_df.orderBy("conv_id", "window", "part")
    )

    assert [len(row.turns) for row in parts] == [1000] * 26 + [500]
    assert sum((row.turns for row in parts), []) == [
        row[2:] for row in sorted(tied_rows) + duplicate_rows
    ]
    assert sum((row.masked for row in parts), []) == ["again"] * 1500
    assert (unsplit_row.conv_id, unsplit_row.part, unsplit_row.turns) == (
        2,
        0,
        [("user", "hi")],
    )
    assert not has_python_operators(formatted_df)


def test_byte_limit_splits_only_at_turn_boundaries(spark):
    texts = ["a" * 600, "b" * 600, "c" * 5000, "d", "e"]
    rows = [(1, turn_idx, "assistant", text) for turn_idx, text in enumerate(texts)]
    formatted_df = format_conversations(create_turns_df(spark, rows), part_bytes=1000)
    parts = [row.masked for row in parse_formatted_chats(formatted_df.orderBy("part"))]

    assert parts == [texts[:2], texts[2:3], texts[3:]]
