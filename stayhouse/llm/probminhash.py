"""Weighted shingle sets, their ProbMinHash signatures and their exact probability Jaccard similarity.

See Ertl, "ProbMinHash - A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard
Similarity", 2020, and Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of
Probability Distributions", 2018.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from stayhouse.llm.batches import sizes_to_offsets, ranges, run_offsets
from stayhouse.llm.words import WordHashes, mix64

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_ELEMENT_BITS = 48
_COLUMN_BATCH_SIZE = 2048


class WeightedSets(NamedTuple):
    """Weighted sets in CSR layout: set i is the sorted `elements[offsets[i]:offsets[i + 1]]`, with `weights` summing to 1."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def member(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        set_slice = slice(self.offsets[index], self.offsets[index + 1])
        return self.elements[set_slice], self.weights[set_slice]


def build_weighted_shingles(words: WordHashes, shingle_words: int) -> WeightedSets:
    """Build each text's weighted set of `shingle_words`-word shingles; a shorter or empty text is a single shingle.

    A shingle that occurs n times has weight 1 + ln n, so a frequently repeated line doesn't dominate.
    Supports up to 65,536 texts per call.
    """
    lengths = np.diff(words.offsets)
    shingle_counts = np.maximum(lengths - shingle_words + 1, 1)
    starts = sizes_to_offsets(shingle_counts + shingle_words - 1)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[ranges(starts[:-1], lengths)] = words.hashes
    hashes = np.zeros(starts[-1], np.uint64)
    for position in range(shingle_words):
        hashes = hashes * _GOLDEN_GAMMA + padded[position : position + len(hashes)]

    key_prefixes = np.arange(len(lengths), dtype=np.uint64) << _ELEMENT_BITS
    keys = np.sort(
        np.repeat(key_prefixes, shingle_counts)
        | mix64(hashes[ranges(starts[:-1], shingle_counts)]) >> (64 - _ELEMENT_BITS)
    )
    runs = run_offsets(keys)
    keys = keys[runs[:-1]]
    weights = 1 + np.log(np.diff(runs))
    offsets = np.append(np.searchsorted(keys, key_prefixes), len(keys))
    weights /= np.repeat(np.add.reduceat(weights, offsets[:-1]), np.diff(offsets))
    return WeightedSets(keys & (2**_ELEMENT_BITS - 1), weights, offsets)


def compute_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Compute a signature of `size` slots per set; a slot's collision probability equals the sets' similarity.

    Each element seeds a Poisson process whose rate is the element's weight. Every arrival is assigned
    to a random slot, and each slot keeps the element that arrived first. An element is pruned once its
    arrival time exceeds that of every slot in its set. This takes size · ln(size) arrivals per set
    plus one per element, whereas plain MinHash needs `size` hashes per element.
    """
    min_times = np.full((len(sets.offsets) - 1, size), np.inf)
    signatures = np.zeros(min_times.shape, np.uint64)
    elements = sets.elements
    weights = sets.weights
    set_ids = sets.owners
    last_times, num_draws = np.zeros(len(elements)), 0
    while len(elements):
        # Small sets need many arrivals per element, so draw them in batches of increasing size.
        draw_indices = np.arange(
            num_draws + 1, num_draws + 2 + num_draws // 4, dtype=np.uint64
        )
        random_bits = mix64(elements + (draw_indices * _GOLDEN_GAMMA)[:, None])
        intervals = (
            -np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2**40) / weights
        )
        times = last_times + (
            intervals if len(draw_indices) == 1 else intervals.cumsum(axis=0)
        )
        slots = (
            set_ids * size + ((random_bits & (2**24 - 1)).view(np.int64) * size >> 24)
        ).ravel()

        np.minimum.at(min_times.ravel(), slots, times.ravel())
        min_indices = np.flatnonzero(min_times.ravel()[slots] == times.ravel())
        signatures.ravel()[slots[min_indices]] = elements[min_indices % len(elements)]

        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[set_ids])
        elements = elements[active]
        weights = weights[active]
        set_ids = set_ids[active]
        last_times = times[-1][active]
        num_draws += len(draw_indices)
    return signatures


def compute_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a 64-bit key; keys of different bands are independent."""
    slot_hashes = mix64(
        signatures
        + np.arange(1, signatures.shape[1] + 1, dtype=np.uint64) * _GOLDEN_GAMMA
    )
    return slot_hashes.reshape(len(signatures), bands, -1).sum(axis=2).view(np.int64)


def similarity(sets: WeightedSets, x_index: int, y_index: int) -> float:
    """Compute the probability Jaccard similarity: the sum over shared elements i of 1 / Σ_j max(x_j / x_i, y_j / y_i).

    With elements sorted by x / y, the maximum is the y term before i and the x term from i onward. With
    equal weights this is the ordinary Jaccard similarity.
    """
    (x_elements, x), (y_elements, y) = sets.member(x_index), sets.member(y_index)
    _, x_shared_indices, y_shared_indices = np.intersect1d(
        x_elements, y_elements, assume_unique=True, return_indices=True
    )
    order = np.argsort(x[x_shared_indices] / y[y_shared_indices])
    x = x[x_shared_indices[order]]
    y = y[y_shared_indices[order]]
    x_suffix_sums = 1 - (x.cumsum() - x)
    y_prefix_sums = 1 - y.sum() + (y.cumsum() - y)
    return float((1 / (x_suffix_sums / x + y_prefix_sums / y)).sum())


def similarity_upper_bounds(sets: WeightedSets) -> np.ndarray:
    """Return a matrix of upper bounds on the pairwise `similarity`, which are exact for equal weights.

    If the shared elements have total weight a in one set and b in the other, the bound is 1 / (1/a + 1/b - 1).
    """
    _, columns, set_counts = np.unique(
        sets.elements, return_inverse=True, return_counts=True
    )
    shared = np.flatnonzero(set_counts[columns] > 1)
    shared = shared[np.argsort(columns[shared])]
    columns = ((set_counts > 1).cumsum() - 1)[columns[shared]]
    set_ids = sets.owners[shared]
    weights = sets.weights[shared]

    num_sets = len(sets.offsets) - 1
    shared_weight = np.zeros((num_sets, num_sets), np.float32)
    block_offsets = run_offsets(columns // _COLUMN_BATCH_SIZE)
    for start, stop in zip(block_offsets, block_offsets[1:]):
        weight_matrix = np.zeros(
            (num_sets, columns[stop - 1] - columns[start] + 1), np.float32
        )
        weight_matrix[set_ids[start:stop], columns[start:stop] - columns[start]] = (
            weights[start:stop]
        )
        shared_weight += weight_matrix @ np.sign(weight_matrix).T
    with np.errstate(divide="ignore"):
        reciprocal = 1 / shared_weight
    return 1 / (reciprocal + reciprocal.T - 1)
