"""Sparse suffix arrays inside tasks.

A *window* is any run of bytes of the least length that counts as a repeat. Its *seed* is the substring of a fixed,
shorter length that hashes lowest, the leftmost if it recurs. Equal windows have the same seed at the same offset,
so it is enough to index the suffixes that begin at seeds. Neighbouring windows mostly share their seed, and the
bytes that they cover together are an *excerpt*.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from barflow.llm.kernels import (
    mix64,
    concat_ranges,
    run_starts,
    slice_by_size,
    to_bytes,
)

# Sizes that keep the working arrays small, however long a text or large a shard.
_WINDOW_BATCH_SIZE = 1 << 15
_SUFFIX_BATCH_SIZE = 1 << 13


class Excerpts(NamedTuple):
    """For each excerpt: its text, its place there, the place of its seed in it, and whether the seed recurs."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    seed_at: np.ndarray
    recurs: np.ndarray


def extract_excerpts(texts: pa.Array, window: int, seed_bytes: int) -> Excerpts:
    """Share out all windows of binary texts among excerpts, each at most twice as long as a window."""
    data, bounds = to_bytes(texts)
    choices = window - seed_bytes + 1
    n_windows = max(len(data) - window + 1, 0)
    # Windows that begin in a text's last bytes would reach into the next text.
    overhangs = np.maximum(bounds[1:] - window + 1, bounds[:-1])
    edges = np.sort(np.r_[bounds, overhangs])
    found = [np.zeros((4, 0), np.int64)]
    for base in range(0, n_windows, _WINDOW_BATCH_SIZE):
        count = min(_WINDOW_BATCH_SIZE, n_windows - base)
        hashes = _substring_hashes(data[base : base + count + window - 1], seed_bytes)
        inner_edges = edges[slice(*np.searchsorted(edges, [base, base + count]))] - base
        firsts = np.union1d(run_starts(_sliding_minima(hashes, choices)), inner_edges)
        parts = -(-np.diff(firsts, append=count) // choices)
        firsts = np.repeat(firsts, parts) + choices * concat_ranges(
            np.zeros_like(parts), parts
        )
        lasts = np.r_[firsts[1:], count] - 1
        seen = sliding_window_view(hashes, choices)
        found.append(
            base
            + np.array(
                [
                    firsts,
                    lasts,
                    *(at + seen[at].argmin(axis=1) for at in (firsts, lasts)),
                ]
            )
        )

    found = np.concatenate(found, axis=1)
    text = np.searchsorted(bounds, found[0], "right") - 1
    whole = found[0] < overhangs[text]
    (firsts, lasts, first_seeds, last_seeds), text = found[:, whole], text[whole]
    lengths = lasts - firsts + window
    return Excerpts(
        text,
        firsts - bounds[text],
        lengths,
        first_seeds - firsts,
        first_seeds != last_seeds,
    )


def repeated_spans(excerpts: pa.Array, seeds: pa.Array, window: int) -> np.ndarray:
    """Rows of excerpt, start and end that cover exactly the windows found twice or more among `excerpts`.

    The excerpts must be ordered by their `seeds`. Bytes are compared, not hashes.
    """
    data, bounds = to_bytes(excerpts)
    padded, seeds = np.pad(data, window), seeds.to_numpy(zero_copy_only=False)
    suffixes = np.array(
        [
            (row, *entry)
            for row, text in enumerate(excerpts.to_pylist())
            for entry in _seed_occurrences(text, seeds[row], window)
        ]
    )
    group_starts = np.r_[
        np.searchsorted(suffixes[:, 0], run_starts(seeds)), len(suffixes)
    ]
    repeated = np.zeros(len(data) + 1, bool)
    for groups in slice_by_size(np.diff(group_starts), _SUFFIX_BATCH_SIZE):
        row, at, nearest, farthest = suffixes[
            group_starts[groups.start] : group_starts[groups.stop]
        ].T
        repeated[
            _repeated_windows(
                padded, bounds[row] + at + window, nearest, farthest, window
            )
            - window
        ] = True

    firsts, ends = np.flatnonzero(np.diff(repeated, prepend=False)).reshape(-1, 2).T
    row = np.searchsorted(bounds, firsts, "right") - 1
    return np.array([row, firsts - bounds[row], ends - 1 + window - bounds[row]])


def _seed_occurrences(excerpt: bytes, seed: bytes, window: int):
    """Each place of the seed, with the least and greatest distance back to a window in which it is the leftmost."""
    previous, last_window = -1, len(excerpt) - window
    while previous < last_window and (at := excerpt.find(seed, previous + 1)) >= 0:
        yield at, max(at - last_window, 0), min(at - previous - 1, window - len(seed))
        previous = at


def _repeated_windows(
    data: np.ndarray,
    places: np.ndarray,
    nearest: np.ndarray,
    farthest: np.ndarray,
    window: int,
) -> np.ndarray:
    """The starts of the windows around the given suffixes that equal another of them.

    Two windows that begin ``back`` bytes before their suffixes are equal if the suffixes agree for
    ``window - back`` bytes and the texts before them, read backwards, for ``back`` bytes. Each condition is an
    interval of a suffix array, so a window repeats if another lies in the same pair of intervals.
    """
    rows = sliding_window_view(data, window)
    ranks_ahead, common_ahead = _suffix_array(rows[places])
    ranks_behind, common_behind = _suffix_array(
        np.ascontiguousarray(rows[places - window, ::-1])
    )
    # A suffix can match no further than its neighbours in either array do.
    nearest = np.maximum(
        nearest, window - np.maximum(common_ahead[:-1], common_ahead[1:])[ranks_ahead]
    )
    farthest = np.minimum(
        farthest, np.maximum(common_behind[:-1], common_behind[1:])[ranks_behind]
    )
    hopeful = np.flatnonzero(nearest <= farthest)
    nearest = nearest[hopeful]
    farthest = farthest[hopeful]

    starts = [np.zeros(0, np.int64)]
    for back in range(nearest.min(initial=window), farthest.max(initial=-1) + 1):
        active = hopeful[(nearest <= back) & (back <= farthest)]
        ahead = np.cumsum(common_ahead < window - back)[ranks_ahead[active]]
        behind = np.cumsum(common_behind < back)[ranks_behind[active]]
        _, interval_pair, sharers = np.unique(
            ahead << 32 | behind, return_inverse=True, return_counts=True
        )
        starts.append(places[active[sharers[interval_pair] > 1]] - back)
    return np.concatenate(starts)


def _suffix_array(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's rank in lexicographic order, and how many bytes each rank shares with the one before."""
    count, depth = suffixes.shape
    order = np.argsort(suffixes.view(f"S{depth}").ravel())
    ordered = suffixes[order]
    differs = ordered[1:] != ordered[:-1]
    ranks = np.empty(count, np.int64)
    ranks[order] = np.arange(count)
    return (
        ranks,
        np.r_[0, np.where(differs.any(axis=1), differs.argmax(axis=1), depth), 0],
    )


def _substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every `size` bytes in a row, built from those of ever longer, overlapping halves."""
    covered = 8 if size >= 8 else 1
    hashes = mix64(
        np.ndarray(len(data) - covered + 1, f"<u{covered}", data, strides=1).astype(
            np.uint64
        )
    )
    while covered < size:
        step = min(covered, size - covered)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        covered += step
    return hashes


def _sliding_minima(values: np.ndarray, size: int) -> np.ndarray:
    covered = 1
    while covered < size:
        step = min(covered, size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values
