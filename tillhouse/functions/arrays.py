"""Array expressions that Spark has no built-in function for."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate each use inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def literal_array(values: Iterable[str | float], element_type: str) -> Column:
    """Build an array literal from numbers or strings that contain no commas.

    The values are passed to Spark as one delimited string because a JVM call per element is slow.
    """
    return F.array_remove(F.split(F.lit(",".join(map(str, values))), ","), "").cast(
        f"array<{element_type}>"
    )


def count_at_most(
    sorted_values: Sequence[str | int], element_type: str, value: Column
) -> Column:
    """Count the ascending ``sorted_values`` that are <= ``value`` using binary search. Return 0 for a null value."""
    sorted_array = literal_array(sorted_values, element_type)
    steps = literal_array(
        (1 << bit for bit in range(len(sorted_values).bit_length(), -1, -1)), "int"
    )

    def binary_search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            return F.when(
                F.get(sorted_array, count + step - 1) <= target, count + step
            ).otherwise(count)

        return F.aggregate(steps, F.lit(0), advance)

    return evaluate_once(value, binary_search)
