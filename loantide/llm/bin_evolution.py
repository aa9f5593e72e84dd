"""A single island of a grouping genetic algorithm for bin packing (based on Falkenauer, 1996).

A packing is an array that maps each item to its bin. Genes represent whole bins rather than items.
"""

import heapq
from dataclasses import dataclass

import numpy as np

_UNASSIGNED = -1
_MAX_CROSSOVER_BINS = 6
_MAX_MUTATION_BINS = 4


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Compute the Martello-Toth L2 lower bound on the number of bins."""
    lengths = np.arange(capacity + 1)
    counts = np.bincount(sizes, minlength=capacity + 1)
    cum_counts = np.cumsum(counts)
    cum_volume = np.cumsum(counts * lengths)
    thresholds = lengths[1 : max(capacity // 2, 1) + 1]
    solo_bins = cum_counts[-1] - cum_counts[capacity - thresholds]
    shared_bins = -(
        -(cum_volume[capacity - thresholds] - cum_volume[thresholds - 1]) // capacity
    )
    return int(
        max((solo_bins + shared_bins).max(), cum_counts[-1] - cum_counts[capacity // 2])
    )


@dataclass
class Island:
    """Context for evolving one population: item sizes, bin capacity and an independent RNG."""

    sizes: np.ndarray
    capacity: int
    chance: np.random.Generator

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the cost to minimize: the bin count, then the negated sum of squared bin loads.

        Ties favor uneven loads, which are closer to eliminating a bin.
        """
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population from one best-fit decreasing packing and randomized ones.

        The randomized packings supply many completely full bins for crossover.
        """
        return [
            self._best_fit_decreasing(),
            *(self._exact_fills() for _ in range(count - 1)),
        ]

    def evolve(
        self, population: list[np.ndarray], size: int, n_offspring: int
    ) -> list[np.ndarray]:
        """Generate up to `n_offspring` children and return the `size` best packings, best first.

        A child can only replace the least fit packing, so the best one is never lost. Evolution
        stops early once a packing is provably optimal.
        """
        lower_bound = bin_count_lower_bound(self.sizes, self.capacity)
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(n_offspring):
            ranking = sorted(by_cost)[:size]
            if ranking[0][0] <= lower_bound:
                break
            by_cost = {cost: by_cost[cost] for cost in ranking}
            *tournament, donor_rank = self.chance.integers(len(ranking), size=3)
            child = self.crossover(
                by_cost[ranking[min(tournament)]], by_cost[ranking[donor_rank]]
            )
            by_cost[self.cost(child)] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject a sample of the donor's well-filled bins, intact, into a copy of the receiver.

        Receiver bins that contain an injected item are removed. As a mutation, a few lightly
        loaded bins are also removed. The displaced items are then repacked.
        """
        loads = self._fills(receiver)
        donor_loads = self._fills(donor)
        well_filled = np.flatnonzero(donor_loads >= donor_loads.mean())
        injected = self.chance.choice(
            well_filled, self.chance.integers(_MAX_CROSSOVER_BINS) + 1
        )
        is_injected = np.isin(donor, injected)

        is_removed = np.zeros(len(loads), bool)
        is_removed[receiver[is_injected]] = True
        slack_scores = (self.capacity - loads) * self.chance.random(len(loads))
        is_removed[
            np.argsort(-slack_scores)[: self.chance.integers(_MAX_MUTATION_BINS) + 1]
        ] = True

        child = np.where(is_removed[receiver], _UNASSIGNED, receiver)
        child[is_injected] = (
            len(loads) + np.unique(donor[is_injected], return_inverse=True)[1]
        )
        return self._repack(child)

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing, self.sizes).astype(np.int64)

    def _best_fit_decreasing(self) -> np.ndarray:
        """Pack the items using the best-fit decreasing heuristic.

        Bit `r` of `slack_mask` is set if some bin has remaining capacity `r`.
        """
        order = np.argsort(-self.sizes, kind="stable")
        bins_by_slack: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        slack_mask, n_bins, assignments = 0, 0, []
        for size in self.sizes[order].tolist():
            if feasible_mask := slack_mask >> size:
                slack = size + (feasible_mask & -feasible_mask).bit_length() - 1
                assignments.append(bins_by_slack[slack].pop())
                if not bins_by_slack[slack]:
                    slack_mask ^= 1 << slack
            else:
                slack, n_bins = self.capacity, n_bins + 1
                assignments.append(n_bins - 1)
            bins_by_slack[slack - size].append(assignments[-1])
            slack_mask |= 1 << slack - size
        packing = np.empty(len(order), np.int64)
        packing[order] = assignments
        return packing

    def _exact_fills(self) -> np.ndarray:
        """Start each bin with the largest unpacked item, preferring exact fits of one or two more.

        Bit `s` of `size_mask` is set if an item of size `s` remains. `rev_mask` is the same mask
        with its bits reversed.
        """
        by_size: list[list[int]] = [[] for _ in range(self.capacity + 1)]
        for item, size in enumerate(self.sizes.tolist()):
            by_size[size].append(item)
        size_mask = sum(1 << size for size, items in enumerate(by_size) if items)
        rev_mask = sum(
            1 << self.capacity - size for size, items in enumerate(by_size) if items
        )
        packing = np.empty(len(self.sizes), np.int64)
        for bin_id, fraction in enumerate(
            self.chance.uniform(0.5, 1, len(packing)).tolist()
        ):
            slack = self.capacity
            while candidate_mask := size_mask & (2 << slack) - 1:
                pair_mask = candidate_mask & rev_mask >> self.capacity - slack
                if pair_mask and slack < self.capacity and not by_size[slack]:
                    candidate_mask = (
                        pair_mask & (2 << int(fraction * slack)) - 1 or pair_mask
                    )
                size = candidate_mask.bit_length() - 1
                packing[by_size[size].pop()] = bin_id
                slack -= size
                if not by_size[size]:
                    size_mask = size_mask ^ 1 << size
                    rev_mask = rev_mask ^ 1 << self.capacity - size
        return packing

    def _repack(self, packing: np.ndarray) -> np.ndarray:
        """Reinsert displaced items by best-fit decreasing and renumber the bins contiguously.

        Before opening a new bin, an item may replace a smaller one in a bin with capacity for the
        difference. This increases that bin's load and leaves an item that is easier to place.
        """
        is_placed = packing != _UNASSIGNED
        pending = [
            (-int(self.sizes[item]), item)
            for item in np.flatnonzero(~is_placed).tolist()
        ]
        heapq.heapify(pending)
        n_bins = packing.max() + 1
        loads = np.bincount(
            packing[is_placed], self.sizes[is_placed], n_bins + len(pending)
        )
        slack = np.where(loads > 0, self.capacity - loads, 0).astype(np.int64)
        movable = np.flatnonzero(is_placed & (slack[packing] > 0))
        while pending:
            _, item = heapq.heappop(pending)
            size = self.sizes[item]
            if len(feasible_bins := np.flatnonzero(slack >= size)):
                packing[item] = feasible_bins[slack[feasible_bins].argmin()]
            elif (
                swap_idx := self._best_swap(size, movable, slack[packing[movable]])
            ) is not None:
                evicted, movable[swap_idx] = movable[swap_idx], item
                packing[item] = packing[evicted]
                slack[packing[item]] += self.sizes[evicted]
                heapq.heappush(pending, (-int(self.sizes[evicted]), evicted))
            else:
                packing[item], slack[n_bins] = n_bins, self.capacity
                n_bins += 1
            slack[packing[item]] -= size
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def _best_swap(
        self, size: int, movable: np.ndarray, slack: np.ndarray
    ) -> int | None:
        gains = size - self.sizes[movable]
        gains[gains > slack] = 0
        return int(gains.argmax()) if gains.max(initial=0) > 0 else None
