"""Exact substring deduplication: remove passages that already appear in an earlier document.

The corpus is partitioned into cells that co-locate identical windows (``find_shared_passages``).
Identical passages are deduplicated, and each cell's distinct passages are compared using a suffix
array and its Burrows-Wheeler transform (``bwt``). No index is larger than a few megabytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    isnotnull,
    isnull,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from ledgermatch.llm.arrays import (
    to_binary_array,
    byte_lengths,
    run_start_mask,
    split_by_size,
    flatten_bytes,
    expand_ranges,
    runs,
    rebatch_by_key,
)
from ledgermatch.llm.bwt import compute_window_ids
from ledgermatch.llm.frames import (
    materialize_to_storage,
    text_or_empty,
    with_computed_columns,
)
from ledgermatch.llm.shared_passages import find_shared_passages
from ledgermatch.operators.joins import lookup
from ledgermatch.session import shuffle_partitions

MIN_LENGTH = 50

# Small cells are batched into one index of about this size, which fits in the CPU cache.
BLOCK_BYTES = 128 * 1024

# Skew threshold: larger cells are salted across several indexes, and the results are then merged.
CROWDED_BYTES = 4 * 1024 * 1024

_WINDOWS_PER_BATCH = 100_000


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove every ``min_length``-byte window also found in a document with a smaller ``doc_id``.

    Matching uses the UTF-8 bytes of the original texts, before any removal. Repeats within a single
    document are kept. Every row of ``docs`` is returned with these columns added or replaced:

    - ``spans``: the ``start`` and ``length`` in bytes of each maximal removed span, in order.
    - ``kept_bytes``: the remaining bytes, concatenated.
    - ``kept_text``: the remaining bytes as text, dropping characters split by a span boundary.

    Null text is treated as empty. Rows with the same ``doc_id`` are not deduplicated against each
    other, and rows with a null ``doc_id`` are excluded from matching.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8 bytes")
    key_columns = [
        col("doc_id").cast("bigint"),
        xxhash64(text_or_empty()).alias("text_key"),
    ]
    texts = docs.select(*key_columns, col("text").cast("binary").alias("bytes"))
    passages = find_shared_passages(texts.filter(isnotnull("doc_id")), min_length)
    occurrences = materialize_to_storage(
        passages.withColumn("digest", unhex(sha2("passage", 256)))
    )
    spans_by_doc = materialize_to_storage(
        _find_repeated_spans(occurrences, min_length)
        .groupBy("doc_id", "text_key")
        .agg(sort_array(collect_set(struct("start", "length"))).alias("cuts"))
    )

    keyed_docs = docs.select(struct("*").alias("row"), *key_columns)
    joined = keyed_docs.join(spans_by_doc, ["doc_id", "text_key"], "left")
    passthrough_columns = [
        col("row")[name].alias(name) for name in docs.columns if name.lower() != "spans"
    ]
    return with_computed_columns(
        joined.select(*passthrough_columns, col("cuts").alias("spans")),
        "spans array<struct<start: bigint, length: bigint>>, kept_bytes binary, kept_text string",
        _remove_spans,
        text_or_empty().cast("binary"),
        col("spans"),
    )


def _find_repeated_spans(occurrences: DataFrame, length: int) -> DataFrame:
    """Find the spans to remove across all passage occurrences. They are unsorted and may overlap."""
    distinct_passages = materialize_to_storage(
        occurrences.groupBy("digest", "cell", "passage").agg(
            F.min("doc_id").alias("first_doc")
        )
    )
    search_results = materialize_to_storage(
        _assign_salted_groups(distinct_passages).mapInArrow(
            lambda batches: _search_groups(batches, length),
            "digest binary, doc_id bigint, offset bigint, length bigint, window binary",
        )
    )
    # A window's first occurrence in one salted group may have an earlier copy in another group.
    unresolved = search_results.filter(isnotnull("window"))
    first_doc_by_window = unresolved.groupBy("window").agg(
        F.min("doc_id").alias("first_doc")
    )
    cross_group_repeats = lookup(
        unresolved, first_doc_by_window, "window", "inner"
    ).filter("doc_id > first_doc")
    repeated_spans = search_results.filter(isnull("window")).unionByName(
        cross_group_repeats.drop("first_doc")
    )

    locations = occurrences.select(
        "digest", "doc_id", "text_key", "start", octet_length("passage").alias("size")
    )
    first_copy_spans = lookup(
        locations, repeated_spans, ["digest", "doc_id"], "inner"
    ).selectExpr("doc_id", "text_key", "start + offset AS start", "length")
    with_first_doc = lookup(
        locations, distinct_passages.select("digest", "first_doc"), "digest", "inner"
    )
    return first_copy_spans.union(
        with_first_doc.filter("doc_id > first_doc").select(
            "doc_id", "text_key", "start", "size"
        )
    )


def _assign_salted_groups(distinct_passages: DataFrame) -> DataFrame:
    """Partition and sort passages by ``group``: one per cell, salted if skewed (``crowded``)."""
    n_salts = ceil(F.sum(octet_length("passage")) / CROWDED_BYTES).alias("shares")
    skewed_cells = materialize_to_storage(
        distinct_passages.groupBy("cell").agg(n_salts).filter("shares > 1")
    )
    group_key = xxhash64("cell", pmod(xxhash64("digest"), "shares")).alias("group")
    return (
        lookup(distinct_passages, skewed_cells, "cell")
        .select(
            group_key,
            isnotnull("shares").alias("crowded"),
            "digest",
            "first_doc",
            "passage",
        )
        .repartition(shuffle_partitions(distinct_passages), "group")
        .sortWithinPartitions("group")
    )


def _search_groups(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for passages in rebatch_by_key(batches, "group"):
        group_starts = np.flatnonzero(run_start_mask(passages["group"].to_numpy()))
        group_sizes = np.add.reduceat(byte_lengths(passages["passage"]), group_starts)
        bounds = np.append(group_starts, len(passages))
        for start, stop in split_by_size(group_sizes, BLOCK_BYTES):
            yield from _search_block(passages[bounds[start] : bounds[stop]], length)


def _search_block(block: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that also occur in an earlier document within the block.

    For skewed cells, also yield a row for each remaining window, with its bytes in ``window``.
    """
    text, offsets = flatten_bytes(block["passage"])
    window_ids = compute_window_ids(text, length)
    n_windows = np.diff(offsets) - length + 1
    positions = expand_ranges(offsets[:-1], n_windows)
    window_ids = window_ids[positions]
    doc_ids = np.repeat(block["first_doc"].to_numpy(), n_windows)
    first_doc_by_window = np.full(len(text), np.iinfo(np.int64).max)
    np.minimum.at(first_doc_by_window, window_ids, doc_ids)
    is_repeat = doc_ids > first_doc_by_window[window_ids]

    def build_batches(
        starts: np.ndarray, sizes: np.ndarray, windows: pa.Array
    ) -> list[pa.RecordBatch]:
        passage_indices = np.searchsorted(offsets, starts, "right") - 1
        columns = {
            "digest": block["digest"].take(passage_indices),
            "doc_id": block["first_doc"].take(passage_indices),
            "offset": starts - offsets[passage_indices],
            "length": sizes,
            "window": windows,
        }
        return pa.table(columns).to_batches()

    repeat_positions = positions[is_repeat]
    run_starts, run_lengths = runs(
        run_start_mask(repeat_positions - np.arange(len(repeat_positions)))
    )
    yield from build_batches(
        repeat_positions[run_starts],
        run_lengths + length - 1,
        pa.nulls(len(run_starts), pa.binary()),
    )

    unresolved = positions[
        ~is_repeat & np.repeat(block["crowded"].to_numpy(), n_windows)
    ]
    for batch_start in range(0, len(unresolved), _WINDOWS_PER_BATCH):
        starts = unresolved[batch_start : batch_start + _WINDOWS_PER_BATCH]
        windows = np.lib.stride_tricks.sliding_window_view(text, length)[starts].ravel()
        bounds = np.arange(len(starts) + 1) * length
        yield from build_batches(
            starts, np.diff(bounds), to_binary_array(windows, bounds)
        )


def _remove_spans(texts: pa.Array, sorted_spans: pa.Array) -> tuple[list, list, list]:
    """Merge and remove each text's spans. Return the merged spans and remaining bytes and text."""
    merged_spans, kept_bytes, kept_texts = [], [], []
    for text, spans in zip(texts.to_pylist(), sorted_spans.to_pylist()):
        starts, ends = [], []
        for span in spans or ():
            end = span["start"] + span["length"]
            if ends and span["start"] <= ends[-1]:
                ends[-1] = max(ends[-1], end)
            else:
                starts.append(span["start"])
                ends.append(end)
        fragments = [
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        ]
        merged_spans.append([(start, end - start) for start, end in zip(starts, ends)])
        kept_bytes.append(b"".join(fragments))
        kept_texts.append(
            "".join(fragment.decode(errors="ignore") for fragment in fragments)
        )
    return merged_spans, kept_bytes, kept_texts
