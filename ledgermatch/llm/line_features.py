"""Non-lexical features of each line and its neighbours, used by the quality model."""

from __future__ import annotations

import string
from collections import Counter
from typing import NamedTuple

import numpy as np

from ledgermatch.llm.arrays import lengths_to_offsets

# Byte classes to count. All other bytes fall into an additional symbol class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:'\"-()",
    b"!?",
)
_BYTE_TO_CLASS = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
N_LINE_FEATURES = len(_BYTE_CLASSES) + 6

# Added to the line length in byte class ratios, so short lines don't produce extreme values.
_SMOOTHING = 10

# The model is piecewise linear in each feature, with knots at these values.
_HINGE_KNOTS = (0.1, 0.25, 0.5)


class LineFeatures(NamedTuple):
    """Features and lengths of all non-blank lines in a batch, and the line count of each text."""

    measures: np.ndarray
    lengths: np.ndarray
    sizes: np.ndarray


def extract_line_features(texts: list[bytes]) -> LineFeatures:
    """Compute ``N_LINE_FEATURES`` features in [0, 1] for each non-blank line of UTF-8 ``texts``."""
    lines, line_counts, line_stats = [], [], []
    for text in texts:
        text_lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
        occurrences = Counter(text_lines)
        lines += text_lines
        line_counts.append(len(text_lines))
        for line in text_lines:
            words = line.split()
            line_stats.append(
                (len(line), len(words), len(set(words)), occurrences[line])
            )
    lengths, words, distinct_words, occurrences = (
        np.array(line_stats, np.int64).reshape(-1, 4).T
    )
    class_ids = np.frombuffer(b"".join(lines).translate(_BYTE_TO_CLASS), np.uint8)
    line_starts = lengths_to_offsets(lengths)[:-1]
    class_ratios = [
        np.add.reduceat(class_ids == class_id, line_starts, dtype=np.int32)
        / (lengths + _SMOOTHING)
        for class_id in range(len(_BYTE_CLASSES) + 1)
    ]
    log_length = np.minimum(np.log1p(lengths) / 10, 1)
    repetition = (words - distinct_words) / (words + 2)
    word_length = np.minimum(lengths / words / 20, 1)
    other_features = [
        log_length,
        repetition,
        repetition * log_length,
        word_length,
        1 - 1 / occurrences,
    ]
    return LineFeatures(
        np.column_stack([*class_ratios, *other_features]),
        lengths,
        np.array(line_counts, np.int64),
    )


def build_chain_features(features: np.ndarray, line_counts: np.ndarray) -> np.ndarray:
    """Stack each line's features, hinge terms at ``_HINGE_KNOTS`` and adjacent lines' features."""
    current = np.column_stack([np.ones(len(features)), features])
    offsets = lengths_to_offsets(line_counts[line_counts > 0])
    previous = np.roll(current, 1, axis=0)
    following = np.roll(current, -1, axis=0)
    previous[offsets[:-1]] = following[offsets[1:] - 1] = 0
    return np.hstack(
        [
            current,
            *(np.maximum(features - knot, 0) for knot in _HINGE_KNOTS),
            previous,
            following,
        ]
    )
