"""Longest common subsequence (LCS) of two sequences in linear space (Hirschberg, 1975)."""

from __future__ import annotations

from collections.abc import Hashable, Sequence

import numpy as np


def longest_common_subsequence(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[int]:
    """Return the indices in ``left`` of one longest common subsequence with ``right``."""
    item_ids = {
        item: item_id for item_id, item in enumerate(set(left).intersection(right))
    }
    positions = [i for i, item in enumerate(left) if item in item_ids]
    if not positions:
        return []
    left_ids = np.array([item_ids[left[i]] for i in positions])
    right_ids = np.array([item_ids[item] for item in right if item in item_ids])
    return [positions[i] for i in _align(left_ids, right_ids, 0)]


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> list[int]:
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    end = len(left) - suffix_len
    left = left[prefix_len:end]
    right = right[prefix_len : len(right) - suffix_len]
    middle = []
    if len(left) == 1 and left[0] in right:
        middle = [offset + prefix_len]
    elif len(left) > 1 and len(right):
        half = len(left) // 2
        scores = (
            _lcs_lengths(left[:half], right)
            + _lcs_lengths(left[half:][::-1], right[::-1])[::-1]
        )
        split = int(scores.argmax())
        middle = _align(left[:half], right[:split], offset + prefix_len)
        middle += _align(left[half:], right[split:], offset + prefix_len + half)
    return [
        *range(offset, offset + prefix_len),
        *middle,
        *range(offset + end, offset + end + suffix_len),
    ]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    return int(np.append(left[:size] != right[:size], True).argmax())


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for item in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == item)))
    return row
