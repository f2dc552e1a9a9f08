"""Record boundary detection for CSV files of any size that are read in splits.

Each line maps a starting quote state (inside or outside quotes) to an ending state. The first pass
composes these transitions over each split, for both start states, so one row per split is enough to
resolve every split's actual start state. The second pass reassembles multiline records within each
split. Only the few records that cross a split boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    expr,
    is_valid_utf8,
    lit,
    octet_length,
    sort_array,
    struct,
)

from ledgermatch.functions import csv_text

_SPLIT_STATS_SCHEMA = (
    "file bigint, split bigint, bytes bigint, headers bigint, is_headed boolean, is_utf8 boolean, "
    "has_breaks boolean, ends_open array<boolean>, plain_size bigint, split_size bigint"
)

# Folds over a file's splits in order. For each split that starts inside quotes, records the split
# where its first record began (``origin``): the last preceding split in which a record ended.
_QUOTE_STATE_EXPR = """aggregate(
    splits,
    named_struct('is_open', false, 'origin', 0L,
                 'carries', CAST(array() AS array<struct<file:bigint,split:bigint,origin:bigint>>)),
    (state, next) -> named_struct(
        'is_open', next.ends_open[int(state.is_open)],
        'origin', if(state.is_open AND next.ends_open[2], state.origin, next.split),
        'carries', if(state.is_open,
                      array_append(state.carries, struct(file, next.split, state.origin)),
                      state.carries)))"""


def inspect_splits(lines: DataFrame, fields: Sequence[str]) -> Row:
    """Return a summary row with the first file failing each check and record boundary metadata.

    ``carries`` lists the splits that start inside quotes, so it is no larger than the split list
    already needed to plan the scan. No line text leaves the JVM.
    """
    group_by_split, get_quote_states = _task_helpers()

    def summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, split), chunks in group_by_split(batches):
            stats = {"file": file, "split": split, "bytes": 0, "headers": 0}
            # Track the state from outside and inside quotes, and whether the latter never closes.
            outside, inside, always_open = False, True, True
            for chunk in chunks:
                from_outside = get_quote_states(chunk, outside)
                from_inside = get_quote_states(chunk, inside)
                stats["bytes"] += pc.sum(chunk["bytes"]).as_py()
                stats["headers"] += chunk["is_header"].true_count
                stats.setdefault("is_headed", chunk["is_header"][0].as_py())
                stats["is_utf8"] = (
                    stats.get("is_utf8", True) and not chunk["is_utf8"].false_count
                )
                stats["has_breaks"] = stats.get("has_breaks") or bool(
                    from_outside.any()
                )
                outside = bool(from_outside[-1])
                inside = bool(from_inside[-1])
                always_open = always_open and bool(from_inside.all())
            stats["ends_open"] = [outside, inside, always_open]
            sizes = {name: chunk[name][0] for name in ("plain_size", "split_size")}
            yield pa.RecordBatch.from_pylist([stats | sizes])

    line = col("line")
    line_stats = lines.select(
        "file",
        "split",
        "plain_size",
        "split_size",
        (octet_length(line) + 1).alias("bytes"),
        csv_text.starts_with_header(line, fields).alias("is_header"),
        is_valid_utf8(line).alias("is_utf8"),
        *_quote_state_transitions(line),
    )
    file_stats = (
        line_stats.mapInArrow(summarize_splits, _SPLIT_STATS_SCHEMA)
        .groupBy("file", "plain_size")
        .agg(
            # The line reader silently drops a three-byte BOM; detect it from the size difference.
            expr(
                "min_by(is_headed, split) AND plain_size - sum(bytes) NOT IN (2, 3) AS headed"
            ),
            expr("if(count(*) > 1, max(split_size), NULL) AS split_size"),
            expr("bool_and(is_utf8) AS is_utf8"),
            expr("sum(headers) = 1 AND NOT bool_or(has_breaks) AS is_plain"),
            expr("sort_array(collect_list(struct(split, ends_open))) AS splits"),
        )
        .withColumn("state", expr(_QUOTE_STATE_EXPR))
    )
    return file_stats.selectExpr(
        "count(*) AS files",
        "min(file) FILTER (WHERE NOT headed) AS misheaded_file",
        "min(file) FILTER (WHERE NOT is_utf8) AS garbled_file",
        "min(file) FILTER (WHERE state.is_open) AS unclosed_file",
        "bool_and(is_plain) AS one_record_per_line",
        "min(split_size) AS split_size",
        "flatten(collect_list(state.carries)) AS carries",
    ).first()


def join_lines(lines: DataFrame, summary: Row) -> DataFrame:
    """Assemble each record into one, possibly multiline, ``line``, skipping each file's header."""
    origins = {(carry.file, carry.split): carry.origin for carry in summary.carries}
    split_size = summary.split_size
    group_by_split, get_quote_states = _task_helpers()

    def merge_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_batch(texts: pa.Array, origin: int | None = None) -> pa.RecordBatch:
            key_columns = [
                pa.repeat(pa.scalar(n, pa.int64()), len(texts)) for n in (*key, origin)
            ]
            return pa.record_batch(
                [texts, *key_columns], names=["line", "file", "split", "origin"]
            )

        for key, chunks in group_by_split(batches):
            if key[1] and (not split_size or key[1] % split_size):
                raise RuntimeError(
                    "The split size was changed while a CSV input was being read"
                )
            origin, buffer, header_count = origins.get(key), [], int(key[1] == 0)
            for chunk in chunks:
                texts = chunk["line"]
                ends = (
                    np.flatnonzero(
                        ~get_quote_states(chunk, bool(buffer) or origin is not None)
                    )
                    + 1
                )
                if len(ends):
                    first = pa.array(
                        ["\n".join(buffer + texts[: ends[0]].to_pylist())], texts.type
                    )
                    yield build_batch(first[header_count:], origin)
                    remaining = pa.ListArray.from_arrays(ends, texts)
                    yield build_batch(
                        pc.binary_join(remaining, pa.scalar("\n", texts.type))
                    )
                    origin, buffer, header_count, texts = None, [], 0, texts[ends[-1] :]
                buffer += texts.to_pylist()
            if buffer:
                tail = pa.array(["\n".join(buffer)], texts.type)
                yield build_batch(tail, key[1] if origin is None else origin)

    def assemble_records(df: DataFrame) -> DataFrame:
        flagged = df.select(
            "file", "split", "line", *_quote_state_transitions(col("line"))
        )
        return flagged.mapInArrow(
            merge_lines, "line string, file bigint, split bigint, origin bigint"
        )

    complete = assemble_records(lines).filter("origin IS NULL").select("line")
    if not origins:
        return complete
    files = ", ".join({str(file) for file, _ in origins})
    splits = ", ".join(
        {str(pos) for (_, split), origin in origins.items() for pos in (split, origin)}
    )
    fragments = assemble_records(
        lines.filter(f"file IN ({files}) AND split IN ({splits})")
    )
    ordered = sort_array(collect_list(struct("split", "line")))["line"]
    cross_split = fragments.filter("origin IS NOT NULL").groupBy("file", "origin")
    return complete.union(
        cross_split.agg(array_join(ordered, "\n").alias("line")).select("line")
    )


def _quote_state_transitions(line: Column) -> list[Column]:
    """Flag whether a line ends inside quotes when it starts outside and when it starts inside."""
    stays_open = ~line.contains('"') | csv_text.has_unclosed_quote(
        concat(lit('"'), line)
    )
    return [
        csv_text.has_unclosed_quote(line).alias("opens"),
        stays_open.alias("stays_open"),
    ]


def _task_helpers():
    """Return two helpers, nested so they are pickled by value and need no install on executors."""

    def group_by_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, Iterator]]:
        """Group lines by (file, split), with one or more batches per group."""

        def slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            file = batch["file"].to_numpy()
            split = batch["split"].to_numpy()
            starts = (
                np.flatnonzero((file[1:] != file[:-1]) | (split[1:] != split[:-1])) + 1
            )
            return (
                batch[start:end] for start, end in pairwise([0, *starts, len(batch)])
            )

        chunks = (
            chunk for batch in batches if len(batch) for chunk in slice_batch(batch)
        )
        return groupby(
            chunks, lambda chunk: (chunk["file"][0].as_py(), chunk["split"][0].as_py())
        )

    def get_quote_states(chunk: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
        """Compute the quote state after each line from the last reset and the toggles since."""
        opens, stays_open = (
            np.append(starts_in_quotes, chunk[name].to_numpy(zero_copy_only=False))
            for name in ("opens", "stays_open")
        )
        toggle_parity = np.logical_xor.accumulate(opens & ~stays_open)
        last_reset = np.maximum.accumulate(
            np.arange(len(opens)) * (opens == stays_open)
        )
        return (opens[last_reset] ^ toggle_parity[last_reset] ^ toggle_parity)[1:]

    return group_by_split, get_quote_states
