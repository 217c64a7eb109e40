"""BagMinHash signatures for weighted sets. Components match with probability equal to the weighted Jaccard similarity.

Each element seeds a Poisson point process over time and weight level, and a bag includes the points up to its weight
for that element. Each point maps to one signature component, which keeps the earliest point. Two bags therefore match
in a component if and only if the earliest point of their union is in their intersection.

The weight axis is a hierarchy of intervals: (0, 1], (1, 2], (2, 4] and so on, each recursively bisected into single
levels. All levels in an interval share one process, and a point's level is chosen by one random bit per bisection. A
weight of w thus needs about log2(w) processes, each of which stops once its time exceeds every time in the signature.
"""

import numpy as np

from loadcrest.llm.arrays import GOLDEN_GAMMA, mix64, offsets_to_row_indices, ranges

_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute a row of ``num_hashes`` 32-bit values for each bag in a ragged array of distinct hashed ``elements``.

    ``weights`` must be positive integers, such as counts. Scale and round other weights first.
    """
    depths = np.frexp(weights - 1)[1].astype(np.int64) + 1
    element_idx = np.repeat(np.arange(len(elements)), depths)
    interval_idx = ranges(np.zeros_like(depths), depths)
    lower_bounds = 1 << interval_idx >> 1
    seeds = mix64(elements[element_idx] + interval_idx.astype(np.uint64))
    bags, rates, cutoffs = (
        offsets_to_row_indices(offsets)[element_idx],
        np.maximum(lower_bounds, 1),
        weights[element_idx] - lower_bounds,
    )

    # Each point packs the high 32 bits of its time above a 32-bit hash, so the minimum value is the earliest point.
    min_points = np.full((len(offsets) - 1, num_hashes), np.iinfo(np.uint64).max)
    last_times, num_draws = np.zeros(len(seeds)), 0
    while len(seeds):
        draw_idx = np.arange(num_draws, num_draws + 1 + num_draws // 2, dtype=np.uint64)
        random_bits = mix64(seeds + GOLDEN_GAMMA * draw_idx[:, None])
        uniform = ((random_bits >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40
        times = last_times + np.cumsum(-np.log(uniform), axis=0) / rates
        flat_idx = bags * num_hashes + (
            (random_bits & np.uint64(0xFFFFFF)).view(np.int64) * num_hashes >> 24
        )
        point_hashes = mix64(random_bits)
        is_within_weight = (point_hashes >> np.uint64(32)).view(np.int64) & (
            rates - 1
        ) < cutoffs
        points = times.view(np.uint64) & ~_LOW_32_MASK | point_hashes & _LOW_32_MASK
        np.minimum.at(
            min_points.reshape(-1), flat_idx[is_within_weight], points[is_within_weight]
        )

        active_idx = np.flatnonzero(
            times[-1].view(np.uint64) <= (min_points.max(axis=1) | _LOW_32_MASK)[bags]
        )
        seeds, bags, rates, cutoffs, last_times = (
            a[active_idx] for a in (seeds, bags, rates, cutoffs, times[-1])
        )
        num_draws += len(draw_idx)
    return min_points.astype(np.uint32)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and hash each band together with its index."""
    keys = np.broadcast_to(
        np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA,
        (len(signatures), num_bands),
    )
    for band_row in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = mix64(keys + band_row)
    return keys
