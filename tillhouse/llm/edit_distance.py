"""Column expressions for edit distance with a small upper bound."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.arrays import evaluate_once

# The band plus one carry bit must fit in a signed 64-bit integer.
MAX_DISTANCE_BOUND = 30


def to_code_points(text: Column) -> Column:
    """Split a string into an array of code points."""
    return F.array_remove(F.split(text, ""), "")


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two arrays."""
    matches = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return F.array_position(F.array_append(matches, False), False).cast("int") - 1


def bigram_parity(text: Column) -> Column:
    """Compute a 64-bit signature in which each character bigram flips one bit. One edit changes at most four bits."""

    def compute_parity(chars: Column) -> Column:
        hashes = F.transform(
            chars, lambda char, index: F.hash(char, F.get(chars, index + 1))
        )
        zero = F.lit(0).cast("long")
        one = F.lit(1).cast("long")
        return F.aggregate(
            hashes,
            zero,
            lambda acc, bit: acc.bitwiseXOR(F.call_function("shiftleft", one, bit)),
        )

    return evaluate_once(F.split(text, ""), compute_parity)


def passes_parity_filter(
    left_parity: Column, right_parity: Column, max_distance: int
) -> Column:
    """Return false only if the :func:`bigram_parity` signatures prove the edit distance exceeds ``max_distance``."""
    return F.bit_count(left_parity.bitwiseXOR(right_parity)) <= 4 * max_distance


def banded_levenshtein(left: Column, right: Column, max_distance: int) -> Column:
    """Return the Levenshtein distance between two strings in code points, capped at ``max_distance + 1``."""
    if not 0 <= max_distance <= MAX_DISTANCE_BOUND:
        raise ValueError(
            f"The bound on edits must lie between 0 and {MAX_DISTANCE_BOUND}."
        )
    pair = F.struct(to_code_points(left).alias("a"), to_code_points(right).alias("b"))
    trimmed_pair = evaluate_once(
        evaluate_once(pair, _strip_prefix_and_reverse), _strip_prefix_and_reverse
    )
    return F.least(
        evaluate_once(
            trimmed_pair, lambda x: _myers_distance(x["a"], x["b"], max_distance)
        ),
        F.lit(max_distance + 1),
    )


def _strip_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix from two arrays and reverse them. Neither step changes their edit distance."""

    def reverse_suffixes(start: Column) -> Column:
        return F.struct(
            *(
                F.reverse(F.slice(pair[side], start, F.size(pair[side]))).alias(side)
                for side in "ab"
            )
        )

    return evaluate_once(
        common_prefix_length(pair["a"], pair["b"]) + 1, reverse_suffixes
    )


def _myers_distance(pattern: Column, text: Column, max_distance: int) -> Column:
    """Run Myers' bit-vector algorithm on the ``2 * max_distance + 1`` central matrix diagonals (Hyyrö, 2003).

    The bit vectors ``vp`` and ``vn`` mark a column's positive and negative vertical deltas, ``hp`` and ``hn`` its
    horizontal deltas, and ``d0`` its zero diagonal deltas. The band moves down one row per character, and the distance
    is tracked along the diagonal that ends in the last cell.
    """
    band_mask = (1 << 2 * max_distance + 1) - 1
    above_first_row_mask = (1 << max_distance) - 1
    length_diff = F.size(pattern) - F.size(text)

    def make_state(vp: Column, vn: Column, distance: Column) -> Column:
        bit_vectors = vp.cast("long").alias("rises"), vn.cast("long").alias("falls")
        return F.struct(*bit_vectors, distance.alias("distance"))

    def build_match_mask(index: Column) -> Column:
        matches = (
            F.get(pattern, index + bit - max_distance).eqNullSafe(F.get(text, index))
            for bit in range(2 * max_distance + 1)
        )
        return _bitwise_or_all(
            *(
                F.shiftleft(is_match.cast("long"), bit)
                for bit, is_match in enumerate(matches)
            )
        )

    def advance(state: Column, index: Column) -> Column:
        vp, vn = state["rises"], state["falls"]

        def compute_d0(match_mask: Column) -> Column:
            return _bitwise_or_all(
                (match_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp), match_mask, vn
            ).bitwiseAND(band_mask)

        def compute_next_state(d0: Column) -> Column:
            hp = _bitwise_or_all(vn, F.bitwise_not(_bitwise_or_all(d0, vp)))
            hn = d0.bitwiseAND(vp)
            shifted_d0 = F.shiftright(d0, 1)
            return make_state(
                _bitwise_or_all(
                    hn, F.bitwise_not(_bitwise_or_all(shifted_d0, hp))
                ).bitwiseAND(band_mask),
                shifted_d0.bitwiseAND(hp),
                state["distance"] + 1 - F.getbit(d0, length_diff + max_distance),
            )

        next_state = evaluate_once(
            evaluate_once(build_match_mask(index), compute_d0), compute_next_state
        )
        return F.when(state["distance"] > max_distance, state).otherwise(next_state)

    initial_state = make_state(
        F.lit(band_mask ^ above_first_row_mask),
        F.lit(above_first_row_mask),
        F.abs(length_diff),
    )
    return F.aggregate(
        F.transform(text, lambda _, index: index), initial_state, advance
    )["distance"]


def _bitwise_or_all(*masks: Column) -> Column:
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
