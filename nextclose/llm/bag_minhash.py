"""BagMinHash (Ertl, 2018): signatures for estimating the weighted Jaccard similarity of bags.

Each element has a unit-rate Poisson process on each weight level 1, 2, 3, ..., and each point is
assigned to a random signature component. A bag includes the levels up to each element's weight,
and stores the earliest point on those levels for every component. Two bags match on a component
if and only if the earliest point of their union lies on a shared level, which happens with
probability ``sum(min(weights)) / sum(max(weights))``.

Levels are not simulated individually. Each range (0, 1], (1, 2], (2, 4], ... is a single process,
which is bisected only to locate the level of its first point. Subranges above the weight and
processes past the stop limit are pruned, so the cost per element is logarithmic in its weight.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from nextclose.llm import batches

# A bag's initial stop limit leaves some component without a point with probability e**-_SLACK.
_SLACK = 3
_POINTS_PER_STEP = 20_000
_RARE_ELEMENT_MAX_BAGS = 32
_COLUMNS_PER_PRODUCT = 1024
_SIDE, _LOWER, _UPPER = (np.uint64(salt << 56) for salt in (1, 2, 3))


class _PoissonProcesses(NamedTuple):
    """Poisson processes over the level ranges ``(low, high]``, with their first arrival times."""

    element: np.ndarray
    seed: np.ndarray
    low: np.ndarray
    high: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> _PoissonProcesses:
        indices = np.flatnonzero(mask)
        return _PoissonProcesses(*(values[indices] for values in self))


def shingle_bags(texts: pa.Array, words: int) -> pa.ListArray:
    """Return the sorted hashes of each text's shingles of ``words`` words, including duplicates.

    A shorter or empty text produces a single shingle.
    """
    word_lists = batches.split_words(texts)
    word_offsets = batches.get_offsets(word_lists)
    word_hashes = batches.hash_repeated_strings(word_lists.values)
    # Zero-pad short texts so that every text has at least one full window.
    pad_lengths = np.maximum(words - np.diff(word_offsets), 0)
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], pad_lengths), 0)
    bounds = word_offsets + batches.lengths_to_offsets(pad_lengths)

    n_windows = len(padded) - words + 1
    hashes = padded[:n_windows].copy()
    for shift in range(1, words):
        hashes *= batches.ROLLING_HASH_MULTIPLIER
        hashes += padded[shift : shift + n_windows]
    signed_hashes = hashes.view(np.int64)
    bags = [
        np.sort(signed_hashes[start : end - words + 1])
        for start, end in pairwise(bounds)
    ]
    return batches.to_list_array(
        batches.lengths_to_offsets(np.diff(bounds) - words + 1), np.concatenate(bags)
    )


def to_weighted_sets(bags: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run-length encode sorted bags into distinct elements, their weights and bag offsets."""
    values = bags.flatten().to_numpy()
    offsets = batches.get_offsets(bags)
    is_run_start = np.concatenate([[True], values[1:] != values[:-1], [True]])
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        values[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def pairwise_intersection_sizes(bags: pa.ListArray) -> np.ndarray:
    """Return the exact multiset intersection sizes as a strictly upper triangular matrix.

    Duplicates must be adjacent within a bag. Each occurrence of an element becomes a distinct
    token, which turns bags into sets. Rare tokens are counted directly, and frequent tokens by
    matrix multiplication.
    """
    elements, weights, _ = to_weighted_sets(bags)
    run_starts = np.repeat(batches.lengths_to_offsets(weights)[:-1], weights)
    tokens = np.repeat(elements, weights) + np.arange(len(run_starts)) - run_starts
    codes = pa.array(tokens).dictionary_encode().indices.to_numpy()
    doc_freq = np.bincount(codes)[codes]
    bag_ids = batches.offsets_to_segment_ids(batches.get_offsets(bags))
    intersections = np.zeros((len(bags),) * 2, np.int64)

    def build_postings(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.divmod(
            np.sort(codes[mask] * np.int64(len(bags)) + bag_ids[mask]), len(bags)
        )

    token_idx, bag_idx = build_postings(
        (doc_freq > 1) & (doc_freq <= _RARE_ELEMENT_MAX_BAGS)
    )
    for shift in range(1, min(_RARE_ELEMENT_MAX_BAGS, len(bags))):
        matches = np.flatnonzero(token_idx[shift:] == token_idx[:-shift])
        np.add.at(intersections, (bag_idx[matches], bag_idx[matches + shift]), 1)

    token_idx, bag_idx = build_postings(doc_freq > _RARE_ELEMENT_MAX_BAGS)
    block, column = np.divmod(
        np.unique(token_idx, return_inverse=True)[1], _COLUMNS_PER_PRODUCT
    )
    for start, end in pairwise(batches.lengths_to_offsets(np.bincount(block))):
        incidence = np.zeros((len(bags), column[end - 1] + 1), np.float32)
        incidence[bag_idx[start:end], column[start:end]] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return np.triu(intersections, 1)


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute one signature row of ``size`` components per bag, independent of the other bags.

    Args:
        elements: 64-bit hashes, distinct within each bag.
        weights: Positive integer weights (level counts). Quantize any other weights first.
        offsets: Start offset of each bag, followed by the end of the last. Bags must be non-empty.
    """
    bag_ids = batches.offsets_to_segment_ids(offsets)
    min_times = np.full((len(offsets) - 1, size), np.inf)
    limits = size * (np.log(size) + _SLACK) / batches.segment_sums(weights, offsets)
    pending = np.arange(len(elements))
    while len(pending):
        pending_bag_ids = bag_ids[pending]
        levels = _split_into_levels(
            elements[pending], weights[pending], limits[pending_bag_ids]
        )
        _update_min_times(levels, pending_bag_ids[levels.element], limits, min_times)
        # Once every component has a point within the limit, later ones cannot change the signature.
        is_unfinished = min_times.max(axis=1) > limits
        pending = pending[is_unfinished[pending_bag_ids]]
        limits = 2 * limits
    return min_times.view(np.uint64)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each signature into one LSH key per band of adjacent components."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64)
    for row in range(bands.shape[2]):
        keys = batches.mix64(keys) ^ bands[:, :, row]
    return batches.mix64(keys).view(np.int64)


def _to_exponential(random_bits: np.ndarray) -> np.ndarray:
    """Convert the high bits of random integers to exponential samples with mean 1."""
    return -np.log(((random_bits >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52)


def _split_into_levels(
    elements: np.ndarray, weights: np.ndarray, limits: np.ndarray
) -> _PoissonProcesses:
    """Find the levels, up to each element's weight, that have a point within its stop limit."""
    range_offsets = batches.lengths_to_offsets(np.frexp(weights - 1)[1] + 1)
    element = batches.offsets_to_segment_ids(range_offsets)
    high = 1 << (np.arange(range_offsets[-1]) - range_offsets[element])
    seed = batches.mix64(batches.mix64(elements)[element] + high.view(np.uint64))
    low = high // 2
    processes = _PoissonProcesses(
        element, seed, low, high, _to_exponential(seed) / (high - low)
    )

    levels = []
    while len(processes.element) or not levels:
        element, _, low, high, time = processes
        in_bounds = (time <= limits[element]) & (low < weights[element])
        levels.append(processes.where(in_bounds & (high - low == 1)))
        processes = _split_processes(processes.where(in_bounds & (high - low > 1)))
    return _PoissonProcesses(*map(np.concatenate, zip(*levels)))


def _split_processes(processes: _PoissonProcesses) -> _PoissonProcesses:
    """Bisect each process. A random half inherits the first point; the other draws a later one."""
    element, seed, low, high, time = processes
    middle = (low + high) // 2
    in_upper = batches.mix64(seed ^ _SIDE).view(np.int64) < 0

    def make_half(
        salt: np.uint64, low: np.ndarray, high: np.ndarray, has_point: np.ndarray
    ) -> tuple:
        child_seed = batches.mix64(seed ^ salt)
        next_time = time + _to_exponential(child_seed) / (high - low)
        return element, child_seed, low, high, np.where(has_point, time, next_time)

    halves = make_half(_LOWER, low, middle, ~in_upper), make_half(
        _UPPER, middle, high, in_upper
    )
    return _PoissonProcesses(*map(np.concatenate, zip(*halves)))


def _update_min_times(
    levels: _PoissonProcesses,
    bag_ids: np.ndarray,
    limits: np.ndarray,
    min_times: np.ndarray,
) -> None:
    """Generate each level's points up to the stop limit, updating component minimums in place."""
    size = min_times.shape[1]
    seed = levels.seed
    row_start = bag_ids * size
    limit = limits[bag_ids]
    times = levels.time[None]
    random_bits = seed[None]
    count = 0
    while True:
        components = ((random_bits & np.uint64(0xFFFFFF)).view(np.int64) * size) >> 24
        np.minimum.at(
            min_times.ravel(), (row_start + components).ravel(), times.ravel()
        )
        active = np.flatnonzero(times[-1] <= limit)
        if not len(active):
            return
        seed = seed[active]
        row_start = row_start[active]
        limit = limit[active]
        time = times[-1, active]
        # Generate more points per process in each step as fewer processes remain active.
        n_points = max(1, min(_POINTS_PER_STEP // len(active), count))
        counters = np.arange(count + 1, count + 1 + n_points, dtype=np.uint64)
        random_bits = batches.mix64(
            seed + counters[:, None] * batches.ROLLING_HASH_MULTIPLIER
        )
        times = _to_exponential(random_bits)
        times[0] += time
        times = np.cumsum(times, axis=0) if n_points > 1 else times
        count = count + n_points
