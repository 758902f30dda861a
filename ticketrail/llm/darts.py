"""DartMinHash signatures of weighted sets. See Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020).

Each element has a weight-rank plane containing random points ("darts" in the paper) from a unit-rate Poisson
process. The plane is divided into unit regions, and each region's hash determines the number and positions of its
darts, so all sets share the same darts. A dart hits a set if it falls below the element's weight in that set. Each
dart is assigned to one signature coordinate, which keeps its minimum-rank hit. The probability that two signatures
match in a coordinate then equals the weighted Jaccard similarity of their sets.

Regions are visited only up to the rank expected to fill all coordinates. The cost is the set's total weight plus
``size * log(size)``, whereas hashing every element for every coordinate would have multiplicative cost.
"""

import math

import numpy as np

from ticketrail.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    list_parent_indices,
    concat_ranges,
)

_QUANTILE_BITS = 12
_POISSON_QUANTILES = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(2**_QUANTILE_BITS) + 0.5) / 2**_QUANTILE_BITS,
)


def split_weight_units(
    elements: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split weights into unit intervals and return each interval's hash, element index and remaining weight."""
    unit_counts = np.ceil(weights).astype(np.int64)
    element_idx = list_parent_indices(unit_counts)
    weight_offsets = concat_ranges(0, unit_counts)
    return (
        mix64(elements[element_idx] + weight_offsets.view(np.uint64) * GOLDEN_GAMMA),
        element_idx,
        weights[element_idx] - weight_offsets,
    )


def dart_signatures(
    elements: np.ndarray, weights: np.ndarray, counts: np.ndarray, size: int
) -> np.ndarray:
    """Return the minimum hit rank in each of ``size`` coordinates for every set of ``counts[i]`` hashed elements.

    A rank has enough entropy to identify its dart. An empty set has infinity in every coordinate.
    """
    set_idx = list_parent_indices(counts)
    total_weights = np.bincount(set_idx, weights, len(counts))
    unit_hashes, element_idx, remaining_weights = split_weight_units(elements, weights)
    set_idx = set_idx[element_idx]
    min_ranks = np.full((len(counts), size), np.inf)
    expected_darts = size * (math.log(size) + 2)
    while len(unit_hashes):
        _throw_darts(
            min_ranks,
            unit_hashes,
            remaining_weights,
            set_idx,
            expected_darts / total_weights[set_idx],
        )
        is_incomplete = np.isinf(min_ranks).any(axis=1)[set_idx]
        unit_hashes = unit_hashes[is_incomplete]
        remaining_weights = remaining_weights[is_incomplete]
        set_idx = set_idx[is_incomplete]
        expected_darts *= 2
    return min_ranks


def _throw_darts(
    min_ranks: np.ndarray,
    unit_hashes: np.ndarray,
    remaining_weights: np.ndarray,
    set_idx: np.ndarray,
    rank_limits: np.ndarray,
) -> None:
    """Update ``min_ranks`` in place with the hits from all regions that start below their set's rank limit."""
    region_counts = np.ceil(rank_limits).astype(np.int64)
    unit_idx = list_parent_indices(region_counts)
    rank_offsets = concat_ranges(0, region_counts)
    region_hashes = mix64(unit_hashes[unit_idx] + rank_offsets.view(np.uint64))
    dart_counts = _POISSON_QUANTILES[
        (region_hashes >> 64 - _QUANTILE_BITS).view(np.int64)
    ]
    region_idx = list_parent_indices(dart_counts)
    dart_hashes = mix64(
        region_hashes[region_idx] + concat_ranges(1, dart_counts).view(np.uint64)
    )
    unit_idx = unit_idx[region_idx]
    ranks = rank_offsets[region_idx] + (dart_hashes >> 11).view(np.int64) * 2.0**-53
    coordinate_hashes = dart_hashes * GOLDEN_GAMMA
    ranks[
        (dart_hashes & 0xFFFF).view(np.int64) >= remaining_weights[unit_idx] * 0x10000
    ] = np.inf
    coordinates = (
        (coordinate_hashes >> 32) * np.uint64(min_ranks.shape[1]) >> 32
    ).view(np.int64)
    np.minimum.at(
        min_ranks.ravel(), set_idx[unit_idx] * min_ranks.shape[1] + coordinates, ranks
    )


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and return one hash per band."""
    bands = signatures.view(np.uint64).reshape(
        len(signatures), num_bands, signatures.shape[1] // num_bands
    )
    keys = np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for row in range(bands.shape[2]):
        keys = mix64(keys + bands[:, :, row])
    return keys.view(np.int64)
