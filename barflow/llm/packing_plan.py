"""Plan the bin packing of pieces into sequences from a histogram of piece lengths.

Runtime depends on the capacity rather than the number of pieces, because each packing pattern is reused as many
times as the counts allow.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """A packing pattern shared by `repeats` sequences, each containing ``pieces[length]`` pieces of each length."""

    pieces: Counter[int]
    repeats: int


def plan_sequences(counts: np.ndarray) -> list[Pattern]:
    """Return patterns that pack exactly ``counts[length]`` pieces of each length; the last index is the capacity.

    Lengths are processed in descending order, filling the remaining space exactly with up to three other pieces.
    Lengths with no exact fit fall back to best-fit decreasing. A piece longer than half the capacity needs a new
    sequence anyway, so that sequence is filled greedily right away, while shorter pieces are still available.
    """
    capacity = len(counts) - 1
    inventory = _PieceInventory(counts)
    patterns = []
    for length in range(capacity, 0, -1):
        while inventory.counts[length]:
            pieces = inventory.fill_around(length, capacity)
            if not pieces and 2 * length <= capacity:
                break
            pieces = pieces or inventory.fill_tightly(length, capacity)
            patterns.append(Pattern(pieces, inventory.consume(pieces)))
    return patterns + best_fit(inventory.counts)


def best_fit(counts: np.ndarray) -> list[Pattern]:
    """Pack using best-fit decreasing: place each piece, longest first, in the smallest gap that fits it."""
    capacity = len(counts) - 1
    by_gap: dict[int, list[Pattern]] = defaultdict(list)
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            gap = min(
                (gap for gap, patterns in by_gap.items() if patterns and gap >= length),
                default=capacity,
            )
            target = (
                by_gap[gap].pop() if gap < capacity else Pattern(Counter(), remaining)
            )
            copies = min(gap // length, remaining)
            n_sequences = min(target.repeats, remaining // copies)
            by_gap[gap - copies * length].append(
                Pattern(target.pieces + Counter({length: copies}), n_sequences)
            )
            if target.pieces and n_sequences < target.repeats:
                by_gap[gap].append(Pattern(target.pieces, target.repeats - n_sequences))
            remaining -= copies * n_sequences
    return [pattern for gap in sorted(by_gap) for pattern in by_gap[gap]]


class _PieceInventory:
    """Counts of unassigned pieces, with a subset-sum index over their lengths.

    ``_ways[n, total]`` counts the ordered ``n``-tuples of available lengths that sum to ``total``, so a single
    lookup shows whether one, two or three pieces might fill a gap exactly.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts.astype(np.int64)
        self._ways = np.zeros((4, len(counts)), np.int64)
        self._ways[0, 0] = 1
        for length in np.flatnonzero(counts).tolist():
            self._index(length, 1)

    def fill_around(self, length: int, capacity: int) -> Counter[int] | None:
        """Find an exact fit using as many pieces of `length` as possible plus up to three more, or return None."""
        for copies in range(min(int(self.counts[length]), capacity // length), 0, -1):
            for n_pieces in range(4):
                if pieces := self._complete(
                    Counter({length: copies}), capacity - copies * length, n_pieces, 1
                ):
                    return pieces
        return None

    def fill_tightly(self, length: int, capacity: int) -> Counter[int]:
        """Start with one piece of `length` and greedily add the longest available pieces that fit."""
        pieces, gap = Counter([length]), capacity - length
        for other_length in np.flatnonzero(self.counts[: gap + 1])[::-1].tolist():
            if copies := min(int(self.counts[other_length]), gap // other_length):
                pieces[other_length] = copies
                gap -= copies * other_length
        return pieces

    def consume(self, pieces: Counter[int]) -> int:
        """Remove as many complete sets of `pieces` as are available and return the number of sets removed."""
        repeats = min(
            int(self.counts[length]) // copies for length, copies in pieces.items()
        )
        for length, copies in pieces.items():
            self.counts[length] -= copies * repeats
            if not self.counts[length]:
                self._index(length, -1)
        return repeats

    def _complete(
        self, selected: Counter[int], gap: int, n_pieces: int, min_length: int
    ) -> Counter[int] | None:
        """Extend `selected` with `n_pieces` pieces summing to `gap`, preferring similar lengths to save short ones."""
        if not self._ways[n_pieces, gap]:
            return None
        if not n_pieces:
            return selected
        lengths = np.arange(gap // n_pieces, min_length - 1, -1)
        for length in lengths[
            (self.counts[lengths] > 0) & (self._ways[n_pieces - 1, gap - lengths] > 0)
        ].tolist():
            if selected[length] < self.counts[length]:
                if pieces := self._complete(
                    selected + Counter([length]), gap - length, n_pieces - 1, length
                ):
                    return pieces
        return None

    def _index(self, length: int, sign: int) -> None:
        """Add a length to the index (`sign` = 1) or remove it (`sign` = -1) using the binomial theorem."""
        ways, width = self._ways, self._ways.shape[1]
        for n_pieces, coefficients in ((3, (3, 3, 1)), (2, (2, 1)), (1, (1,))):
            for copies, coefficient in enumerate(coefficients, 1):
                if (shift := copies * length) < width:
                    ways[n_pieces, shift:] += (
                        coefficient
                        * sign**copies
                        * ways[n_pieces - copies, : width - shift]
                    )
