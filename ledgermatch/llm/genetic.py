"""Evolution of one island between migrations in the grouping genetic algorithm (Falkenauer, 1996).

A packing maps each item to a bin index. Its genes are the bins, not the items: a child inherits
whole bins from both parents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

UNPLACED = -1

_INJECTED_BINS = 8
_DISSOLVED_BINS = 4


@dataclass(frozen=True)
class Island:
    """Evolves bin packings of items whose ``lengths`` are positive and in descending order."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, then increasingly noisy orderings."""
        empty_packing = np.full(len(self.lengths), UNPLACED, np.int32)
        noisy_lengths = (
            self.lengths * self.random.normal(1, stddev, len(self.lengths))
            for stddev in np.linspace(0, 0.3, population_size)
        )
        return [
            self.best_fit(empty_packing, np.argsort(-lengths, kind="stable"))
            for lengths in noisy_lengths
        ]

    def evolve(
        self, population: list[np.ndarray], population_size: int, num_offspring: int
    ) -> list[np.ndarray]:
        """Return the top ``population_size`` packings, best first, after ``num_offspring`` crossovers."""
        min_bins = -(-self.lengths.sum() // self.capacity)
        packings_by_cost = {
            self.cost(packing): packing
            for packing in sorted(population, key=np.ndarray.tobytes)
        }
        for _ in range(num_offspring):
            best_costs = sorted(packings_by_cost)[:population_size]
            if best_costs[0][0] == min_bins:
                break
            # Tournament selection: each parent is the fitter of two random candidates.
            rank_a, rank_b = self.random.integers(len(best_costs), size=(2, 2)).min(
                axis=1
            )
            child = self.crossover(
                packings_by_cost[best_costs[rank_a]],
                packings_by_cost[best_costs[rank_b]],
            )
            packings_by_cost = {cost: packings_by_cost[cost] for cost in best_costs} | {
                self.cost(child): child
            }
        return [
            packings_by_cost[cost]
            for cost in sorted(packings_by_cost)[:population_size]
        ]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the cost to minimise: prefer fewer bins, then uneven loads (closer to freeing one)."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting well-filled bins from ``donor`` into ``recipient``.

        Bins that would duplicate an item are removed, as are a few with spare capacity as a
        mutation. The displaced items are reinserted using best-fit decreasing.
        """
        loads = self._fills(donor)
        free_space = self.capacity - self._fills(recipient)
        well_filled = np.flatnonzero(loads >= np.median(loads))
        injected = np.isin(donor, self.random.choice(well_filled, _INJECTED_BINS))
        mutated_bins = self.random.choice(
            len(free_space),
            _DISSOLVED_BINS,
            p=(free_space + 1) / (free_space + 1).sum(),
        )
        displaced = (
            np.isin(recipient, np.concatenate([recipient[injected], mutated_bins]))
            & ~injected
        )

        child = np.where(
            injected, donor + len(free_space), np.where(displaced, UNPLACED, recipient)
        )
        return self.best_fit(child, np.flatnonzero(displaced))

    def best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each of ``items``, in order, to the fullest bin it fits in, or to a new bin."""
        loads = self._fills(packing)
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        # Encode each open bin as (free space << 32 | index), so that bins sort by free space.
        bin_keys = np.sort(
            (self.capacity - loads[open_bins]) << 32 | open_bins
        ).tolist()
        num_bins, assigned_bins = len(loads), []
        for shifted_length in (self.lengths[items] << 32).tolist():
            i = bisect_left(bin_keys, shifted_length)
            if i < len(bin_keys):
                bin_key = bin_keys.pop(i) - shifted_length
            else:
                bin_key = (self.capacity << 32 | num_bins) - shifted_length
                num_bins = num_bins + 1
            assigned_bins.append(bin_key & 0xFFFFFFFF)
            if bin_key >> 32:
                insort(bin_keys, bin_key)
        packing = packing.copy()
        packing[items] = assigned_bins
        contiguous_ids = np.cumsum(np.bincount(packing) > 0) - 1
        return contiguous_ids[packing].astype(np.int32)

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)
