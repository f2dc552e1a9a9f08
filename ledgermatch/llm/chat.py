"""Format chat transcripts as training text with a loss mask, using only Spark expressions.

A conversation is rendered as

    <s>[SYSTEM]Be brief.[/SYSTEM][INST]Hello[NEXT]Anyone there?[/INST][ANSWER]Yes.</s>

Adjacent turns with the same role are merged into one message, separated by ``[NEXT]``. Custom roles
are rendered as ``[ROLE]name[BODY]text[/ROLE]``. Control strings in the content are escaped by
inserting a backslash after their first character, even if there are backslashes there already. This
prevents content from injecting a turn, leaves other text unchanged, and makes parsing lossless.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    count,
    decode,
    encode,
    expr,
    flatten,
    get,
    left,
    length,
    lit,
    octet_length,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from ledgermatch.llm.frames import materialize_to_storage, text_or_empty
from ledgermatch.operators.ordered import OrderedGroups

WINDOW_TURNS = 4096
PART_BYTES = 16 * 1024 * 1024
TRAINED_ROLE = "assistant"

# Control strings used by the chat template.
BOS_TOKEN = "<s>"
TURN_SEPARATOR = "[NEXT]"
ROLE_DELIMITERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
OTHER_ROLE = "[ROLE]"
OTHER_BODY = "[BODY]"
OTHER_END = "[/ROLE]"

_START_DELIMITERS = [*(start for start, _ in ROLE_DELIMITERS.values()), OTHER_BODY]
_END_DELIMITERS = [*(end for _, end in ROLE_DELIMITERS.values()), OTHER_END]
CONTROL_STRINGS = [
    BOS_TOKEN,
    TURN_SEPARATOR,
    OTHER_ROLE,
    *_START_DELIMITERS,
    *_END_DELIMITERS,
]

_TURN_COLUMNS = ("turn", "role", "text")

# Length of the text prefix used to partition turns for numbering. Sorting uses the full text.
_PREFIX_CHARS = 64


def format_conversations(
    turns: DataFrame, window_turns: int = WINDOW_TURNS, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``window``, ``part``, ``n_messages``, ``text`` and ``loss_spans``. Each span
    is the zero-based ``start`` and ``length`` in code points of an assistant turn, excluding
    delimiters.

    A typical conversation produces one row, with window and part 0, and its text is shuffled once.
    Turns are bucketed into windows of ``window_turns`` turn numbers to distribute very long
    conversations across tasks. A window that exceeds ``window_turns`` turns (due to duplicate turn
    numbers) or ``part_bytes`` of text is split into parts at turn boundaries. Part numbers are
    increasing but not necessarily consecutive.

    Null roles and texts are treated as empty strings. A null ``turn`` sorts first in window 0, ties
    are broken by role and text, and duplicate rows are kept. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored.
    """
    if window_turns < 1 or part_bytes < 1:
        raise ValueError("window_turns and part_bytes must be positive")
    window = expr(f"coalesce(turn, 0) div {window_turns}").alias("window")
    content_cols = [text_or_empty(name).alias(name) for name in ("role", "text")]
    return (
        _assign_parts(
            turns.select("conv_id", window, "turn", *content_cols),
            window_turns,
            part_bytes,
        )
        .groupBy("conv_id", "window", "part")
        .agg(sort_array(collect_list(struct(*_TURN_COLUMNS))).alias("turns"))
        .withColumn("messages", _merge_adjacent_turns(col("turns")))
        .withColumn("pieces", flatten(transform("messages", _render_message_pieces)))
        .select(
            "conv_id",
            "window",
            "part",
            size("messages").alias("n_messages"),
            concat(lit(BOS_TOKEN), array_join("pieces.text", "")).alias("text"),
            _compute_loss_spans(col("pieces")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into the original ``role`` and ``text`` of each turn."""

    def parse_message(message: Column) -> Column:
        header = substring_index(message, OTHER_BODY, 1)
        role = unescape(substr(header, lit(len(OTHER_ROLE) + 1)))
        for name, (start_delimiter, _) in ROLE_DELIMITERS.items():
            role = when(message.startswith(start_delimiter), name).otherwise(role)
        return transform(
            split(
                split(message, _alternation_pattern(_START_DELIMITERS), 2)[1],
                re.escape(TURN_SEPARATOR),
            ),
            lambda text: struct(role.alias("role"), unescape(text).alias("text")),
        )

    messages = split(
        substr(formatted, lit(len(BOS_TOKEN) + 1)),
        _alternation_pattern(_END_DELIMITERS),
    )
    return flatten(transform(array_remove(messages, ""), parse_message))


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span."""

    def extract_span(utf32_bytes: Column, span: Column) -> Column:
        # The decoder strips a leading byte-order mark, so prepend one to preserve any in the text.
        bom = lit("\ufeff".encode("utf-32-be"))
        code_points = substr(utf32_bytes, 4 * span.start + 1, 4 * span.length)
        return unescape(decode(concat(bom, code_points), "UTF-32"))

    # UTF-32 is fixed-width, so a span can be located without scanning the preceding text.
    return _let(
        encode(formatted, "UTF-32"),
        lambda utf32_bytes: transform(
            loss_spans, lambda span: extract_span(utf32_bytes, span)
        ),
    )


def escape(text: Column) -> Column:
    """Escape all control strings in ``text``. Reversible with ``unescape``."""
    return regexp_replace(text, _control_start_pattern(), r"$0\\")


def unescape(text: Column) -> Column:
    """Restore the control strings escaped by ``escape``."""
    return regexp_replace(text, rf"({_control_start_pattern()})\\", "$1")


def _alternation_pattern(strings: list[str]) -> str:
    return "|".join(map(re.escape, strings))


def _control_start_pattern() -> str:
    """Build a regex matching the first character of a control string, whether escaped or not."""
    suffixes_by_char: dict[str, list[str]] = {}
    for control in CONTROL_STRINGS:
        suffixes_by_char.setdefault(control[0], []).append(control[1:])
    return "|".join(
        rf"{re.escape(c)}(?=\\*+(?:{_alternation_pattern(suffixes)}))"
        for c, suffixes in suffixes_by_char.items()
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if many array elements reference it."""
    return transform(array(value), func)[0]


def _assign_parts(turns: DataFrame, max_turns: int, max_bytes: int) -> DataFrame:
    """Add the ``part`` column. Only turns in oversized windows are numbered, in parallel slices."""
    turn_bytes = octet_length("role").cast("bigint") + octet_length("text")
    oversized_keys = materialize_to_storage(
        turns.groupBy("conv_id", "window")
        .agg(
            ((count("*") > max_turns) | (F.sum(turn_bytes) > max_bytes)).alias(
                "is_crowded"
            )
        )
        .filter("is_crowded")
        .select(struct("conv_id", "window").alias("key"))
    )
    first_part = lit(0).cast("bigint").alias("part")
    if oversized_keys.isEmpty():
        return turns.select("*", first_part)

    keyed = turns.withColumn("key", struct("conv_id", "window"))
    prefix = left("text", lit(_PREFIX_CHARS))
    to_split = materialize_to_storage(
        keyed.join(oversized_keys, "key", "left_semi").withColumn("opening", prefix)
    )
    groups = replace(
        OrderedGroups.of(to_split, ["key"], ["turn", "role", "opening"]),
        order=_TURN_COLUMNS,
    )
    numbered = groups.accumulate(sums={"nth": lit(1), "reach": turn_bytes}).rows()
    part = expr(f"(nth - 1) div {max_turns} + (reach - size) div {max_bytes}").alias(
        "part"
    )
    unsplit = keyed.join(oversized_keys, "key", "left_anti").select(
        *turns.columns, first_part
    )
    return unsplit.union(
        numbered.withColumn("size", turn_bytes).select(*turns.columns, part)
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge sorted, adjacent turns with the same role into messages of ``role`` and ``texts``.

    ``aggregate`` copies its accumulator at every step, so it holds positions rather than text.
    """

    def append_boundary(ends: Column, position: Column) -> Column:
        is_same_role = turns[position - 1].role == get(turns, position).role
        return when(is_same_role, ends).otherwise(array_append(ends, position))

    def build_message(start: Column, end: Column) -> Column:
        texts = F.slice(turns, start + 1, end - start).text
        return struct(turns[start].role.alias("role"), texts.alias("texts"))

    def build_messages(ends: Column) -> Column:
        return transform(
            ends, lambda end, i: build_message(zeroifnull(get(ends, i - 1)), end)
        )

    positions = sequence(lit(1), size(turns))
    return _let(
        aggregate(positions, array().cast("array<int>"), append_boundary),
        build_messages,
    )


def _render_message_pieces(message: Column) -> Column:
    """Render a message as delimiters and escaped texts, each with a ``trained`` loss-mask flag."""

    def build_piece(text: Column, trained: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(trained).alias("trained"))

    start_delimiter = concat(lit(OTHER_ROLE), escape(message.role), lit(OTHER_BODY))
    end_delimiter = lit(OTHER_END)
    for name, delimiters in ROLE_DELIMITERS.items():
        start_delimiter = when(message.role == name, delimiters[0]).otherwise(
            start_delimiter
        )
        end_delimiter = when(message.role == name, delimiters[1]).otherwise(
            end_delimiter
        )
    delimited_texts = transform(
        message.texts,
        lambda text, i: array(
            build_piece(when(i == 0, start_delimiter).otherwise(TURN_SEPARATOR)),
            build_piece(escape(text), message.role == TRAINED_ROLE),
        ),
    )
    return array_append(flatten(delimited_texts), build_piece(end_delimiter))


def _compute_loss_spans(pieces: Column) -> Column:
    def accumulate_offsets(acc: Column, piece: Column) -> Column:
        extended_starts = array_append(acc.starts, acc.end)
        starts = when(piece.trained, extended_starts).otherwise(acc.starts)
        return struct(
            (acc.end + length(piece.text)).alias("end"), starts.alias("starts")
        )

    initial = struct(
        lit(len(BOS_TOKEN)).alias("end"), array().cast("array<int>").alias("starts")
    )
    return zip_with(
        aggregate(pieces, initial, accumulate_offsets, lambda acc: acc.starts),
        F.filter(pieces, lambda piece: piece.trained),
        lambda start, piece: struct(
            start.alias("start"), length(piece.text).alias("length")
        ),
    )
