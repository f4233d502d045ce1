"""HyperMinHash sketches (Yu and Weber, 2017): MinHash compressed to 16 bits per bucket.

A hash's top bits select its bucket. Each bucket stores its minimum hash in floating-point form:
the leading-zero count plus one, and the bits after the leading one. 0 marks an empty bucket.
"""

from __future__ import annotations

import numpy as np

from buycast.llm.arrays import mix64, run_starts
from buycast.llm.words import ShingleSets

BUCKET_BITS = 8
MANTISSA_BITS = 10
REGISTERS = 1 << BUCKET_BITS
SKETCH_BYTES = 2 * REGISTERS
_FRACTION_BITS = 52

# Fixed pseudorandom probe order for each register, used during densification.
_DONORS = np.argsort(
    mix64(np.arange(REGISTERS**2, dtype=np.uint64)).reshape(REGISTERS, -1), axis=0
)
_DONORS = _DONORS.astype(np.uint8)


def sketch(shingles: ShingleSets) -> np.ndarray:
    """Compute one row of HyperMinHash registers per shingle set."""
    buckets = shingles.hashes >> (64 - BUCKET_BITS)
    min_idx = run_starts(buckets, shingles.owners)
    fraction = (shingles.hashes[min_idx] << BUCKET_BITS >> (64 - _FRACTION_BITS)) | 1
    significand, exponent = np.frexp(fraction.astype(np.float64))
    mantissa = ((2 * significand - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros((len(shingles.sizes), REGISTERS), "<u2")
    leading_zeros = _FRACTION_BITS - exponent
    registers[shingles.owners[min_idx], buckets[min_idx]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def densify(registers: np.ndarray) -> np.ndarray:
    """Build signatures for LSH banding by filling each empty register from a non-empty one.

    Otherwise short texts would collide on bands of empty registers. Each value is tagged with its
    source register index. Every sketch must have at least one non-empty register.
    """
    tagged = registers | np.arange(REGISTERS, dtype=np.uint32) << 16
    signatures = tagged.copy()
    rows, empty_cols = np.nonzero(registers == 0)
    for probes in _DONORS:
        if not len(rows):
            break
        source_cols = probes[empty_cols]
        has_value = registers[rows, source_cols] != 0
        signatures[rows[has_value], empty_cols[has_value]] = tagged[
            rows[has_value], source_cols[has_value]
        ]
        rows = rows[~has_value]
        empty_cols = empty_cols[~has_value]
    return signatures


def expected_collisions(left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes."""
    # Each additional leading zero halves the covered part of a bucket's hash range.
    bounds = 2.0 ** -np.arange(BUCKET_BITS, BUCKET_BITS + _FRACTION_BITS + 1)
    num_draws = left_size + right_size - 1.0
    interval_probs = np.diff(np.exp(num_draws[:, None] * np.log1p(-bounds)), axis=1)
    bin_widths = bounds[1:] / 2**MANTISSA_BITS
    return (
        REGISTERS * (left_size / num_draws * right_size) * (interval_probs @ bin_widths)
    )


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate collision-corrected Jaccard similarity for pairs of non-empty sketches.

    Returns the estimates and, for each pair, the number of registers non-empty in either sketch.
    """
    num_filled = ((left | right) != 0).sum(axis=1)
    num_matching = ((left == right) & (left != 0)).sum(axis=1)
    return (
        num_matching - expected_collisions(left_size, right_size)
    ) / num_filled, num_filled
