"""Build a sequence packing plan from a histogram of piece lengths (Krell et al., 2021).

The size of the plan depends on the context window, not on the size of the corpus.
"""

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into at most this many buckets, which keeps the solver fast for any window size.
_LENGTH_CLASSES = 256
_EPSILON = 1e-9


class Pack(NamedTuple):
    """A group of ``repeats`` sequences, each containing pieces of the given ``lengths``."""

    lengths: tuple[int, ...]
    repeats: int


def plan_packs(histogram: Mapping[int, int], window: int, depth: int = 3) -> list[Pack]:
    """Return packs of at most ``window`` tokens that cover the length histogram exactly.

    All combinations of up to ``depth`` lengths that fill the window are enumerated, and non-negative least squares
    fits their repeat counts to the histogram. The counts are rounded, and the remaining pieces are packed greedily.
    """
    bucket_width = math.ceil(window / _LENGTH_CLASSES)
    num_buckets = window // bucket_width
    remaining = Counter(histogram)
    lengths_by_bucket = defaultdict(list)
    for length in sorted(remaining):
        lengths_by_bucket[min(math.ceil(length / bucket_width), num_buckets)].append(
            length
        )
    combinations = list(integer_partitions(num_buckets, depth, num_buckets))
    packing_matrix = np.array(
        [
            np.bincount(combination, minlength=num_buckets + 1)
            for combination in combinations
        ],
        float,
    ).T
    demand = np.array(
        [
            sum(remaining[length] for length in lengths_by_bucket[bucket])
            for bucket in range(num_buckets + 1)
        ],
        float,
    )
    repeats = np.rint(non_negative_least_squares(packing_matrix, demand))
    packs = []
    for idx in np.flatnonzero(repeats):
        packs += _allocate_packs(
            [lengths_by_bucket[bucket] for bucket in combinations[idx]],
            int(repeats[idx]),
            remaining,
        )
    return _pack_best_fit_decreasing(packs, +remaining, window)


def integer_partitions(
    total: int, max_parts: int, max_part_size: int
) -> Iterator[tuple[int, ...]]:
    """Yield all partitions of ``total`` into at most ``max_parts`` non-increasing parts of up to ``max_part_size``."""
    if total == 0:
        yield ()
        return
    for part in range(min(total, max_part_size), math.ceil(total / max_parts) - 1, -1):
        yield from (
            (part, *rest)
            for rest in integer_partitions(total - part, max_parts - 1, part)
        )


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find the ``x >= 0`` that minimises ``|matrix @ x - target|`` using the Lawson-Hanson active-set method.

    The solution has no more positive entries than the matrix has rows, so rounding it introduces little error.
    """
    tolerance = _EPSILON * np.abs(target).max(initial=1)
    support, values = np.empty(0, int), np.empty(0)
    for _ in range(3 * matrix.shape[1]):
        gradient = (target - matrix[:, support] @ values) @ matrix
        gradient[support] = 0
        if gradient.max() <= tolerance:
            break
        support = np.append(support, gradient.argmax())
        values = np.append(values, 0)
        while True:
            submatrix = matrix[:, support]
            unconstrained = np.linalg.solve(submatrix.T @ submatrix, target @ submatrix)
            if (infeasible := unconstrained < 0).any():
                values += (unconstrained - values) * (
                    values[infeasible]
                    / (values[infeasible] - unconstrained[infeasible])
                ).min()
                support = support[values > tolerance]
                values = values[values > tolerance]
            else:
                values = unconstrained
                break
    solution = np.zeros(matrix.shape[1])
    solution[support] = values
    return solution


def _allocate_packs(
    buckets: list[list[int]], repeats: int, remaining: Counter
) -> Iterator[Pack]:
    """Allocate up to ``repeats`` sequences with one length from each bucket, decrementing ``remaining`` in place."""
    while repeats:
        selected = Counter()
        for lengths in buckets:
            available = [
                length for length in lengths if remaining[length] > selected[length]
            ]
            if not available:
                return
            selected[available[-1]] += 1
        count = min(
            repeats,
            *(
                remaining[length] // per_sequence
                for length, per_sequence in selected.items()
            ),
        )
        remaining.subtract(
            {length: per_sequence * count for length, per_sequence in selected.items()}
        )
        repeats -= count
        yield Pack(tuple(selected.elements()), count)


def _pack_best_fit_decreasing(
    packs: list[Pack], remaining: Counter, window: int
) -> list[Pack]:
    """Add each remaining piece, longest first, to the fullest pack it fits. Identical sequences are filled in bulk."""

    def free_capacity(pack: Pack) -> int:
        return window - sum(pack.lengths)

    packs = sorted([*packs, Pack((), remaining.total())], key=free_capacity)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            pack = packs.pop(bisect_left(packs, length, key=free_capacity))
            per_sequence = min(free_capacity(pack) // length, count)
            num_filled = min(pack.repeats, count // per_sequence)
            insort(
                packs,
                Pack(pack.lengths + (length,) * per_sequence, num_filled),
                key=free_capacity,
            )
            if num_filled < pack.repeats:
                insort(
                    packs,
                    Pack(pack.lengths, pack.repeats - num_filled),
                    key=free_capacity,
                )
            count -= num_filled * per_sequence
    return [pack for pack in packs if pack.lengths]
