"""Learned binary codes for vectors, and multi-index hashing to search a single shard of codes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ledgermatch.llm.arrays import lengths_to_offsets, expand_ranges

SUBSTRING_BITS = 16
KEYS_PER_TABLE = 1 << SUBSTRING_BITS


@dataclass(frozen=True)
class Quantizer:
    """Binary quantizer that centres and rotates vectors, then takes the sign of each component."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_bits: int, seed: int = 0, iterations: int = 20
    ) -> Quantizer:
        """Fit a quantizer using iterative quantization (Gong and Lazebnik, 2011).

        Rotates the principal components so the sample lies near the vertices of the binary
        hypercube. With more bits than dimensions, the rotation maps into the larger space.
        """
        centre = sample.mean(axis=0)
        centred = sample - centre
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -num_bits:]
        projected = centred @ components
        target = np.random.default_rng(seed).normal(
            size=(components.shape[1], num_bits)
        )
        for _ in range(iterations):
            u, _, vh = np.linalg.svd(target, full_matrices=False)
            rotation = u @ vh
            target = projected.T @ np.sign(projected @ rotation)
        return cls(centre, components @ rotation)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a binary code packed into a row of 64-bit words."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1).view(
            np.uint64
        )


def hamming_distance(codes: np.ndarray, other_codes: np.ndarray) -> np.ndarray:
    """Return the number of differing bits between codes."""
    return np.bitwise_count(codes ^ other_codes).sum(axis=-1, dtype=np.int32)


class MultiIndex:
    """Multi-index hashing with one table per code substring (Norouzi, Punjani and Fleet, 2012)."""

    def __init__(self, codes: np.ndarray) -> None:
        self._codes = codes
        self._tables = [
            (
                np.argsort(keys),
                lengths_to_offsets(np.bincount(keys, minlength=KEYS_PER_TABLE)),
            )
            for keys in codes.view(np.uint16).T
        ]
        hamming_weights = np.bitwise_count(np.arange(KEYS_PER_TABLE))
        self._flips = np.argsort(hamming_weights, kind="stable")
        self._flips_below = lengths_to_offsets(np.bincount(hamming_weights))

    def within(self, query: np.ndarray, radius: int) -> np.ndarray:
        """Return the indices of all codes at Hamming distance at most ``radius`` from ``query``.

        ``radius + 1`` is divided into per-substring thresholds. By the pigeonhole principle, any
        match is below the threshold in at least one substring, so probing below each finds them all.
        """
        is_candidate = np.zeros(len(self._codes), bool)
        base_threshold, remainder = divmod(radius + 1, len(self._tables))
        for i, (key, (rows, offsets)) in enumerate(
            zip(query.view(np.uint16), self._tables)
        ):
            threshold = min(base_threshold + (i < remainder), SUBSTRING_BITS + 1)
            probes = self._flips[: self._flips_below[threshold]] ^ key
            starts = offsets[probes]
            is_candidate[rows[expand_ranges(starts, offsets[probes + 1] - starts)]] = (
                True
            )
        candidates = np.flatnonzero(is_candidate)
        return candidates[hamming_distance(self._codes[candidates], query) <= radius]
