"""SetSketch (Ertl, 2021): a compact, mergeable sketch for similarity estimation and locality-sensitive hashing.

Each set element has an exponentially distributed value per register. A register stores the minimum, quantized to the
level floor(1 - log_b(value)), so higher levels mean smaller values. The sketch of a union is the element-wise maximum
of the sketches, and the fraction of equal registers in two sketches approximates their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from orderloom.llm import arrays

# With this base and rate, 16-bit levels cover sets of up to 10^18 elements.
_BASE = 1.001
_RATE = 20.0
_TOP_LEVEL = 2**16 - 1

_BISECTIONS = 8


def sketch(elements: np.ndarray, offsets: np.ndarray, n_registers: int) -> np.ndarray:
    """Return one row of registers per set of 64-bit element hashes. An empty set has all-zero registers.

    Each element's values are generated in ascending order with exponential spacings and assigned to random
    registers. Sampling stops once a value exceeds all of the set's minima, which takes one or two draws in a large set.
    """
    minima = np.full((len(offsets) - 1, n_registers), np.inf)
    set_ids = arrays.row_numbers(offsets)
    last_points = np.zeros(len(elements))
    n_draws = 0
    while len(elements):
        draw_indices = np.arange(n_draws, n_draws + n_draws // 2 + 1, dtype=np.uint64)
        random = arrays.mix64(
            draw_indices[:, None] * arrays.GOLDEN_GAMMA + elements
        ).view(np.uint32)
        spacings = np.log((random[:, 0::2] + 0.5) / 2**32) / (-_RATE * n_registers)
        points = last_points + (
            spacings.cumsum(axis=0) if len(draw_indices) > 1 else spacings
        )
        np.minimum.at(
            minima.ravel(),
            (set_ids * n_registers + random[:, 1::2] % n_registers).ravel(),
            points.ravel(),
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        n_draws += len(draw_indices)
    return np.clip(np.floor(1 - np.log(minima) / np.log(_BASE)), 0, _TOP_LEVEL).astype(
        "<u2"
    )


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def estimate_jaccard(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the maximum-likelihood Jaccard estimate for each pair of left and right sketches, given their set sizes.

    This joint estimator uses the counts of higher and lower registers as well as equal ones. The likelihood is
    concave, so its maximum is found by bisection on the sign of its derivative.
    """
    n_higher = (left[:, None] > right).sum(axis=2, dtype=np.int16)
    n_lower = (left[:, None] < right).sum(axis=2, dtype=np.int16)
    n_equal = left.shape[1] - n_higher - n_lower
    left_fraction = left_sizes[:, None] / (left_sizes[:, None] + right_sizes)
    size_fractions = np.stack([left_fraction, 1 - left_fraction])
    counts = np.stack([n_higher, n_lower])

    scale = (_BASE - 1) / _BASE
    log_base = np.log(_BASE)
    step = size_fractions.min(axis=0) / size_fractions.max(axis=0) / 2
    estimate = step.copy()
    for _ in range(_BISECTIONS):
        log_arg = 1 - scale * (size_fractions - size_fractions[::-1] * estimate)
        probs = -np.log(log_arg) / log_base
        slopes = size_fractions[::-1] / log_arg
        is_increasing = n_equal * slopes.sum(axis=0) / (1 - probs.sum(axis=0)) > (
            counts * slopes / probs
        ).sum(axis=0)
        step /= 2
        estimate += np.where(is_increasing, step, -step)
    return estimate
