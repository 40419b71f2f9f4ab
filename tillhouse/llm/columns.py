"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.arrays import evaluate_once


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Build a non-null key that distinguishes documents with duplicate or null ids. It sorts by id, nulls last."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(text_or_empty()).alias("content"),
    )


def fingerprint(*cols: Column | str) -> Column:
    """Return a 128-bit hash of the columns, wide enough to make collisions negligible across trillions of values."""
    return F.struct(
        F.xxhash64(*cols).alias("high"), F.xxhash64(F.lit(1), *cols).alias("low")
    )


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's inclusive prefix sums by recursive doubling, since repeated appends take quadratic time."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        offset = F.pow(2, exponent).cast("int")
        return F.transform(
            sums,
            lambda value, index: value
            + F.coalesce(F.get(sums, index - offset), F.lit(0)),
        )

    def scan(values: Column) -> Column:
        max_exponent = F.floor(F.log2(F.greatest(F.size(values), F.lit(1))))
        return F.aggregate(F.sequence(F.lit(0), max_exponent), values, add_shifted)

    return evaluate_once(numbers, scan)
