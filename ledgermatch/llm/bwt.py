"""Find duplicate substrings in a block of text using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is computed from the BWT alone, in increasing order of length,
by backward interval extension (Beller, Gog, Ohlebusch and Schnattinger, 2013). Extension stops at
the minimum repeat length, so long repeats cost no more than short ones.

The block is treated as circular, so no sentinel is needed. Callers ignore windows that cross a
boundary between texts.
"""

from __future__ import annotations

import numpy as np

from ledgermatch.llm.arrays import run_start_mask, expand_ranges


def sort_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of a circular, non-empty ``text``, sorted on at least ``depth`` bytes.

    Uses a variant of prefix doubling in which each pass packs as many ranks as fit in a 64-bit key.
    """
    size = len(text)
    keys = np.ndarray(size, ">u8", np.resize(text, size + 7), strides=(1,)).astype(
        np.uint64
    )
    rank_bits, sorted_depth = size.bit_length(), 8
    suffix_array = np.argsort(keys)
    while sorted_depth < depth:
        ranks = np.empty(size, np.uint64)
        ranks[suffix_array] = np.cumsum(run_start_mask(keys[suffix_array]))
        shifts = range(sorted_depth, depth, sorted_depth)[: 64 // rank_bits - 1]
        keys = ranks
        for shift in shifts:
            keys = keys << rank_bits | np.roll(ranks, -shift)
        suffix_array = np.argsort(keys)
        sorted_depth = sorted_depth + shifts[-1]
    return suffix_array


def compute_bounded_lcp(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length in bytes of each sorted row and its predecessor, capped at ``max_lcp``.

    At level n, the queue holds intervals of rows that share an n-byte prefix. Each interval is
    extended backwards by every byte in its range of ``bwt``. If an extended interval ends at a
    boundary whose LCP is unset, that LCP is set to n and the interval is queued for the next level.
    Other intervals are pruned because they cannot yield new values.
    """
    size = len(bwt)
    byte_order = np.argsort(bwt, kind="stable")
    is_bucket_start = run_start_mask(bwt[byte_order])
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[byte_order] = np.arange(size, dtype=np.int32)
    prev_occurrence[byte_order] = np.where(is_bucket_start, -1, np.roll(byte_order, 1))
    next_occurrence[byte_order] = np.where(
        np.roll(is_bucket_start, -1), size, np.roll(byte_order, -1)
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[0] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for level in range(max_lcp):
        # The first and last occurrences of each byte map to the bounds of its extended interval.
        widths = ends - starts
        rows = expand_ranges(starts, widths)
        starts = np.sort(
            lf_mapping[rows[prev_occurrence[rows] < np.repeat(starts, widths)]]
        )
        ends = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= np.repeat(ends, widths)]])
            + 1
        )
        is_unset = lcp[ends] == max_lcp
        starts, ends = starts[is_unset], ends[is_unset]
        lcp[ends] = level
        if not len(ends):
            break
    return lcp[:size]


def compute_window_ids(text: np.ndarray, length: int) -> np.ndarray:
    """Assign an ID to each position. IDs match if and only if the next ``length`` bytes match."""
    suffix_array = sort_rotations(text, length)
    lcp = compute_bounded_lcp(text[suffix_array - 1], length)
    window_ids = np.empty(len(text), np.int32)
    window_ids[suffix_array] = np.cumsum(lcp < length) - 1
    return window_ids
