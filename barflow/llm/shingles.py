"""Word shingles and their MinHash signatures, inside tasks."""

from __future__ import annotations

import numpy as np

from barflow.llm.kernels import Tokens, hash_strings, mix64, run_starts

# So many shingles are hashed at a time that all passes over them stay in the processor's cache.
_BLOCK_SIZE = 1 << 15


def shingle_sets(tokens: Tokens, width: int) -> list[np.ndarray]:
    """The sorted 64-bit hashes of each text's distinct runs of `width` tokens.

    A text with fewer tokens has its whole sequence as its one shingle, and a text without tokens has none.
    """
    hashes = hash_strings(tokens.values)[tokens.codes]
    chained = _rolling_hashes(hashes, width)
    sets = []
    for start, end in zip(tokens.bounds[:-1].tolist(), tokens.bounds[1:].tolist()):
        length = end - start
        own = np.sort(
            chained[start : end - width + 1]
            if length >= width
            else _rolling_hashes(hashes[start:end], length)
        )
        sets.append(np.concatenate([own[:1], own[1:][own[1:] != own[:-1]]]))
    return sets


def minhash_signatures(sets: list[np.ndarray], n_hashes: int) -> np.ndarray:
    """Each set's least value under each of `n_hashes` functions (a * x + b) mod 2**32, with random odd a.

    The functions are the same in every task. An empty set has the greatest value throughout.
    """
    factors, offsets = np.random.RandomState(0).randint(
        0, 1 << 32, (2, n_hashes), np.uint32
    )
    factors |= 1
    items = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    owners = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    least = np.full((len(sets), n_hashes), np.iinfo(np.uint32).max, np.uint32)
    for first in range(0, len(items), _BLOCK_SIZE):
        block = items[first : first + _BLOCK_SIZE]
        starts = run_starts(owners[first : first + _BLOCK_SIZE])
        found = np.empty((n_hashes, len(starts)), np.uint32)
        hashed = np.empty_like(block)
        for factor, offset, row in zip(factors, offsets, found):
            np.multiply(block, factor, out=hashed)
            hashed += offset
            np.minimum.reduceat(hashed, starts, out=row)
        present = owners[first + starts]
        least[present] = np.minimum(least[present], found.T)
    return least


def _rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    count = max(len(hashes) - max(width, 1) + 1, 0)
    chained = np.full(count, width, np.uint64)
    for step in range(width):
        chained = mix64(chained ^ hashes[step : step + count])
    return chained
