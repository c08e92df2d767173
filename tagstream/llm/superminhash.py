"""Vectorised shingling and SuperMinHash signatures (Ertl, 2017) for a batch of texts.

Standard MinHash draws an independent value for every element and slot. Here each element uses its
own random permutation of the slots and draws a value between ``j`` and ``j + 1`` for the ``j``-th.
An element that is the minimum in one slot is thus unlikely to be the minimum in another, which
lowers the variance. A set can stop early once all its slots are filled, as later values are larger.

The permutation is ``start + j * stride`` modulo a prime number of slots. It is stateless, and the
ranks of any two slots are distributed as in a full shuffle, which is all the variance depends on.
"""

import math
from itertools import count

import numpy as np

from tagstream.llm.arrays import (
    sizes_to_bounds,
    is_run_start,
    bounds_to_segment_ids,
    mix_hash64,
)
from tagstream.llm.words import WHITESPACE_LOWER_TABLE, Words

_EMPTY_SLOT = np.uint64(2**64 - 1)
_FRACTION_BITS = 48


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``size``-word shingles.

    A text with at least one but fewer than ``size`` words yields a single shingle.
    """
    words = Words(texts, WHITESPACE_LOWER_TABLE)
    shingles, sets = words.ngrams(size), []
    for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
        text_shingles = np.sort(shingles[max(start, min(start + size, end) - 1) : end])
        sets.append(text_shingles[is_run_start(text_shingles)])
    return sets


def next_prime(number: int) -> int:
    """Return the smallest prime greater than or equal to ``number``."""
    candidates = count(max(number, 2))
    return next(
        n for n in candidates if all(n % d for d in range(2, math.isqrt(n) + 1))
    )


def _random_ints_below(elements: np.ndarray, seed: int, limit: int) -> np.ndarray:
    return (mix_hash64(elements, seed) >> np.uint64(32)).view(np.int64) * limit >> 32


def compute_signatures(sets: list[np.ndarray], n_slots: int) -> np.ndarray:
    """Return one signature of ``n_slots`` values per set. ``n_slots`` must be prime.

    Two signatures match in a slot with probability equal to their sets' Jaccard similarity.
    """
    signatures = np.full((len(sets), n_slots), _EMPTY_SLOT)
    sizes = np.array([len(shingles) for shingles in sets])
    elements = np.concatenate(sets)
    set_ids = bounds_to_segment_ids(sizes_to_bounds(sizes))
    is_active = sizes > 0
    slots = _random_ints_below(elements, n_slots, n_slots)
    strides = 1 + _random_ints_below(elements, n_slots + 1, n_slots - 1)
    for rank in range(n_slots):
        fractions = mix_hash64(elements, rank) >> np.uint64(64 - _FRACTION_BITS)
        candidates = fractions | np.uint64(rank << _FRACTION_BITS)
        np.minimum.at(signatures.reshape(-1), set_ids * n_slots + slots, candidates)
        is_active[is_active] = signatures[is_active].max(axis=1) == _EMPTY_SLOT
        active_idx = np.flatnonzero(is_active[set_ids])
        if not active_idx.size:
            break
        elements = elements[active_idx]
        set_ids = set_ids[active_idx]
        strides = strides[active_idx]
        slots = slots[active_idx] + strides
        slots -= n_slots * (slots >= n_slots)
    return signatures


def band_hashes(sets: list[np.ndarray], n_bands: int, band_rows: int) -> np.ndarray:
    """Hash each set's LSH bands of ``band_rows`` slots, seeded so different bands do not match."""
    signatures = compute_signatures(sets, next_prime(n_bands * band_rows))
    hashes = np.arange(n_bands, dtype=np.uint64)
    for row in range(band_rows):
        hashes = mix_hash64(hashes) + signatures[:, row * n_bands : (row + 1) * n_bands]
    return hashes.view(np.int64)
