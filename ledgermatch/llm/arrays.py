"""NumPy and Arrow helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The size in bytes of each non-null string or binary value."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null values end to end, and the offsets of their starts and of the end."""
    texts = texts.cast(pa.large_binary())
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``: the bytes of ``data``, cut at offsets in elements."""
    buffers = [(offsets * data.itemsize).astype(np.int32), np.ascontiguousarray(data)]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of some ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first, or differs from the one before it."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def runs(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs whose first elements ``begins`` marks."""
    starts = np.flatnonzero(begins)
    return starts, np.diff(starts, append=len(begins))


def split_by_size(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Index ranges that cover ``sizes``; each stays below ``budget`` but for its last element."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(sizes)[:-1] // budget))
    return pairwise([*starts.tolist(), len(sizes)])


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Recut batches that are sorted by an integer ``key``, so that no group is divided."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group = np.flatnonzero(run_start_mask(batch[key].to_numpy()))[-1]
        if last_group or (held and held[-1][key][0] != batch[key][0]):
            yield pa.Table.from_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.Table.from_batches(held)
