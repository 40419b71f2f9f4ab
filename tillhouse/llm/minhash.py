"""Word shingling, MinHash signatures and Bayesian pruning thresholds for Jaccard similarity."""

import math
from itertools import accumulate

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Two bytes per MinHash value are enough: different values collide with probability 1 in 65,536.
SIGNATURE_TYPE = np.dtype("<u2")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 1024


def shingle_set(text: str, shingle_words: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles of ``shingle_words`` words, ignoring case.

    A text with fewer words produces a single shingle, and a blank text produces none.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, text.lower().split())), np.uint64
    )
    num_shingles = max(len(word_hashes) - shingle_words, 0) + 1
    shingles = word_hashes[:num_shingles]
    for offset in range(1, min(shingle_words, len(word_hashes))):
        shingles = (
            shingles * _HASH_MULTIPLIER + word_hashes[offset : offset + num_shingles]
        )
    shingles.sort()
    return np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))


def generate_permutations(num_permutations: int, seed: int) -> np.ndarray:
    """Generate random odd multipliers, each of which defines a permutation of the 32-bit integers."""
    return np.random.default_rng(seed).integers(
        0, 1 << 32, num_permutations, dtype=np.uint32
    ) | np.uint32(1)


def compute_signature(shingles: np.ndarray, multipliers: np.ndarray) -> bytes:
    """Compute a shingle set's MinHash signature from its minimum hash under each permutation."""
    hashes = (shingles >> np.uint64(32)).astype(np.uint32)
    min_hashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        np.minimum(
            min_hashes,
            (multipliers[:, None] * hashes[start : start + _SHINGLES_PER_BATCH]).min(
                axis=1
            ),
            out=min_hashes,
        )
    return min_hashes.astype(SIGNATURE_TYPE).tobytes()


def band_buckets(bands: int, band_values: int) -> Column:
    """Hash each band of the ``signature`` column to an LSH bucket."""
    band_bytes = band_values * SIGNATURE_TYPE.itemsize
    return F.array(
        *(
            F.xxhash64(F.substring("signature", band * band_bytes + 1, band_bytes))
            for band in range(bands)
        )
    )


def min_required_matches(num_compared: int, threshold: float, tolerance: float) -> int:
    """Return how many of ``num_compared`` values must match for P(similarity >= threshold) to reach ``tolerance``.

    Under a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior. Its mass above the threshold
    equals the CDF of Binomial(n + 1, threshold) at m.
    """
    trials = num_compared + 1
    pmf = (
        math.comb(trials, m) * threshold**m * (1 - threshold) ** (trials - m)
        for m in range(trials)
    )
    return next(
        (m for m, posterior in enumerate(accumulate(pmf)) if posterior >= tolerance),
        num_compared,
    )
