"""Partition a corpus into small cells that can be searched for duplicate text independently.

Each text window has an anchor, or minimizer: the minimum hash of its shorter substrings. Identical
windows have the same anchor, so a window whose anchor is unique in the corpus cannot be a duplicate
and is not shuffled to a cell. Every other anchor is assigned to one cell, whose id is a hash of a
document region containing it. Adjacent anchors usually map to the same cell, so windows are
shuffled as whole passages rather than individually, while all copies of a window are still
co-located in one cell. Hash collisions only make cells larger.

Texts are shuffled once, into chunks. Each chunk emits one report per distinct anchor, and is then
cogrouped with the aggregated reports that identify its shared anchors.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
    zeroifnull,
)

from ledgermatch.llm.arrays import (
    to_binary_array,
    run_start_mask,
    split_by_size,
    flatten_bytes,
    lengths_to_offsets,
    expand_ranges,
    runs,
)
from ledgermatch.session import shuffle_partitions

# Split longer texts into overlapping parts so that a single text cannot skew chunk sizes.
PART_BYTES = 64 * 1024
CHUNK_BYTES = 8 * 1024 * 1024
CELL_BYTES = 1024

# Odd multipliers from the SplitMix64 generator, chosen for good bit mixing.
_MULTIPLIERS = tuple(
    map(np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
)

# A report packs into 64 bits: the anchor's low 32 bits, a cell id, and a flag for whether the anchor
# recurs in its chunk. The anchor's high 32 bits are the bucket that its reports are grouped by.
_CELL_BITS = np.uint64(0xFFFFFFFE)
_RECURS = np.uint64(1)


def find_shared_passages(texts: DataFrame, length: int) -> DataFrame:
    """Find candidate duplicate passages in ``texts`` (``doc_id``, ``text_key``, ``bytes``).

    Returns ``doc_id``, ``text_key``, ``start``, ``cell`` and ``passage``. Any ``length``-byte window
    shared by two documents is contained in a passage from each, and both are in the same cell.
    """
    size = octet_length("bytes")
    ((total_bytes,),) = texts.select(zeroifnull(F.sum(size))).collect()
    n_partitions = shuffle_partitions(texts)
    n_chunks = max(n_partitions, -(-total_bytes // CHUNK_BYTES))
    selector = _AnchorSelector(
        length, n_buckets=-(-n_chunks // 2), cell_bytes=CELL_BYTES
    )

    parts = transform(
        sequence(lit(0), size - length, lit(PART_BYTES)),
        lambda start: struct(
            start.alias("start"),
            substring("bytes", start + 1, PART_BYTES + length - 1).alias("part"),
        ),
    )
    chunks = (
        texts.filter(size >= length)
        .select("doc_id", "text_key", inline(parts))
        .withColumn(
            "chunk", pmod(xxhash64("doc_id", "text_key", "start"), lit(n_chunks))
        )
        .repartition(n_partitions, "chunk")
        .groupBy("chunk")
    )
    report_schema = "bucket bigint, chunk bigint, reports binary"
    reports = chunks.applyInArrow(lambda chunk: selector.report(chunk), report_schema)
    recurring_anchors = reports.groupBy("bucket").applyInArrow(
        _find_recurring_anchors, report_schema
    )
    return chunks.cogroup(recurring_anchors.groupBy("chunk")).applyInArrow(
        lambda chunk, chunk_anchors: selector.cut(chunk, chunk_anchors),
        "doc_id bigint, text_key bigint, start bigint, cell bigint, passage binary",
    )


class _Segments(NamedTuple):
    """Runs of consecutive windows with the same anchor, in text order."""

    position: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray


@dataclass(frozen=True)
class _AnchorSelector:
    length: int
    n_buckets: int
    cell_bytes: int

    def report(self, chunk: pa.Table) -> pa.Table:
        """Return the chunk's distinct anchors, each with a candidate cell id, packed by bucket."""
        data, offsets = flatten_bytes(chunk["part"])
        segments = self._segments(data, offsets)
        part_indices = np.searchsorted(offsets, segments.position, "right") - 1
        doc_offsets = (
            chunk["start"].to_numpy()[part_indices]
            + segments.position
            - offsets[part_indices]
        )
        doc_hashes = _mix_hash_bits(chunk["doc_id"].to_numpy().astype(np.uint64))[
            part_indices
        ]
        cell_ids = (
            _mix_hash_bits(
                doc_hashes + (doc_offsets // self.cell_bytes).astype(np.uint64)
            )
            & _CELL_BITS
        )

        order = np.argsort(segments.anchor)
        run_starts, run_lengths = runs(run_start_mask(segments.anchor[order]))
        anchors = segments.anchor[order[run_starts]]
        reports = (
            anchors << 32
            | np.minimum.reduceat(cell_ids[order], run_starts)
            | (run_lengths > 1)
        )
        bucket_starts, bucket_sizes = runs(run_start_mask(anchors >> 32))
        return pa.table(
            {
                "bucket": (anchors[bucket_starts] >> 32).astype(np.int64),
                "chunk": pa.repeat(chunk["chunk"][0], len(bucket_starts)),
                "reports": to_binary_array(reports, lengths_to_offsets(bucket_sizes)),
            }
        )

    def cut(self, chunk: pa.Table, recurring_anchors: pa.Table) -> pa.Table:
        """Extract the chunk's maximal passages whose anchors are all shared and map to one cell."""
        data, offsets = flatten_bytes(chunk["part"])
        reports, sizes = _flatten_reports(recurring_anchors)
        buckets = np.repeat(
            recurring_anchors["bucket"].to_numpy().astype(np.uint64), sizes
        )
        shared_anchors = buckets << 32 | reports >> 32
        order = np.argsort(shared_anchors)
        # Append a sentinel that matches no anchor to keep searchsorted indices in bounds.
        shared_anchors = np.append(shared_anchors[order], ~np.uint64(0))

        segments = self._segments(data, offsets)
        anchor_indices = np.searchsorted(shared_anchors, segments.anchor)
        is_shared = shared_anchors[anchor_indices] == segments.anchor
        cell_ids = reports[order[anchor_indices[is_shared]]] & _CELL_BITS
        starts = segments.position[is_shared]
        stops = starts + segments.n_windows[is_shared]

        run_starts, run_lengths = runs(
            run_start_mask(cell_ids) | (starts != np.roll(stops, 1))
        )
        starts, ends = (
            starts[run_starts],
            stops[run_starts + run_lengths - 1] + self.length - 1,
        )
        part_indices = np.searchsorted(offsets, starts, "right") - 1
        passages = [data[start:end].tobytes() for start, end in zip(starts, ends)]
        return pa.table(
            {
                "doc_id": chunk["doc_id"].take(part_indices),
                "text_key": chunk["text_key"].take(part_indices),
                "start": chunk["start"].to_numpy()[part_indices]
                + starts
                - offsets[part_indices],
                "cell": cell_ids[run_starts].astype(np.int64),
                "passage": pa.array(passages, pa.binary()),
            }
        )

    def _segments(self, data: np.ndarray, offsets: np.ndarray) -> _Segments:
        """Compute the segments of the given parts, in batches that fit in the CPU cache."""
        batch_results = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
        ]
        for batch_start, batch_stop in split_by_size(np.diff(offsets), PART_BYTES // 2):
            minimizers = self._least_hashes(
                data[offsets[batch_start] : offsets[batch_stop]]
            )
            part_boundaries = (
                offsets[batch_start + 1 : batch_stop] - offsets[batch_start]
            )
            overlaps = np.full(len(part_boundaries), self.length - 1)
            is_within_part = np.ones(len(minimizers), bool)
            is_within_part[expand_ranges(part_boundaries - overlaps, overlaps)] = False
            starts, counts = runs(
                run_start_mask(minimizers) | run_start_mask(is_within_part)
            )
            starts, counts = (
                starts[is_within_part[starts]],
                counts[is_within_part[starts]],
            )
            batch_results.append(
                (starts + offsets[batch_start], counts, minimizers[starts])
            )
        position, n_windows, minimizers = map(np.concatenate, zip(*batch_results))
        return _Segments(
            position,
            n_windows,
            _mix_hash_bits(minimizers) % np.uint64(self.n_buckets << 32),
        )

    def _least_hashes(self, data: np.ndarray) -> np.ndarray:
        """Return each window's minimum hash over substrings of up to two thirds of its length."""
        hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * _MULTIPLIERS[0]
        covered_bytes = 8
        while 3 * covered_bytes <= self.length:
            hashes ^= hashes >> 32
            hashes = hashes[:-covered_bytes] * _MULTIPLIERS[1] + hashes[covered_bytes:]
            covered_bytes *= 2
        n_compared = 1
        while covered_bytes < self.length:
            step = min(n_compared, self.length - covered_bytes)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            n_compared = n_compared + step
            covered_bytes = covered_bytes + step
        return hashes


def _find_recurring_anchors(bucket: pa.Table) -> pa.Table:
    """Return each chunk's recurring anchors, each with its minimum candidate cell id."""
    reports, sizes = _flatten_reports(bucket)
    order = np.argsort(reports)
    sorted_reports = reports[order]
    run_starts, run_lengths = runs(run_start_mask(sorted_reports >> 32))
    resolved_reports = np.empty_like(reports)
    resolved_reports[order] = np.repeat(
        sorted_reports[run_starts] | (run_lengths > 1), run_lengths
    )
    is_recurring = (resolved_reports & _RECURS).astype(bool)
    packed = to_binary_array(
        resolved_reports[is_recurring],
        lengths_to_offsets(is_recurring)[lengths_to_offsets(sizes)],
    )
    return bucket.drop_columns("reports").append_column("reports", packed)


def _flatten_reports(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return all reports as a flat array, along with the number of reports per row."""
    data, offsets = flatten_bytes(table["reports"])
    return data.view(np.uint64), np.diff(offsets) // 8


def _mix_hash_bits(values: np.ndarray) -> np.ndarray:
    for multiplier in _MULTIPLIERS[1:]:
        values = (values ^ values >> 30) * multiplier
    return values ^ values >> 31
