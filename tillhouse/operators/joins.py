"""Union DataFrames and join them to lookup tables, with salting for skewed join keys."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import compress
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.sizing import fits_broadcast, get_shuffle_partitions

MAX_SALTED_KEYS = 200

_SAMPLE_FRACTION = 0.02
_SALT_COLUMN = "_salt"


class Lookup(NamedTuple):
    """A lookup table and its join keys, which must have the same names and types on both sides.

    If a key can match many lookup rows, ``spread_by`` names left-side columns that vary within a key, used for salting.
    """

    table: DataFrame
    keys: Sequence[str]
    spread_by: Sequence[str] = ()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def join_lookups(
    df: DataFrame, lookups: Sequence[Lookup], how: Literal["left", "inner"] = "left"
) -> DataFrame:
    """Equi-join ``df`` to each lookup in turn. The result matches plain joins, but column order is not guaranteed.

    Lookups within the session's broadcast threshold are left for Spark to broadcast. Larger ones use a shuffle join,
    with hot keys salted across many tasks.
    """
    large_mask = [not fits_broadcast(lookup.table) for lookup in lookups]
    hot_hashes = iter(_find_hot_key_hashes(df, list(compress(lookups, large_mask))))
    for lookup, is_large in zip(lookups, large_mask):
        if is_large:
            df = _salted_join(df, lookup, next(hot_hashes), how)
        else:
            df = df.join(lookup.table, list(lookup.keys), how)
    return df


def _find_hot_key_hashes(df: DataFrame, lookups: Sequence[Lookup]) -> list[list[int]]:
    """Sample key hashes and return, per lookup, up to ``MAX_SALTED_KEYS`` with the largest estimated join output.

    They only affect partitioning, so a poor estimate costs time but never changes the result.
    """
    if not lookups:
        return []
    key_hashes = [F.xxhash64(*lookup.keys) for lookup in lookups]
    samples = [_sample_key_hashes(df, dict(enumerate(key_hashes)), is_row=True)]
    samples += [
        _sample_key_hashes(lookup.table, {index: key_hashes[index]}, is_row=False)
        for index, lookup in enumerate(lookups)
    ]
    count_exprs = F.count_if("is_row").alias("rows"), F.count_if(
        ~F.col("is_row")
    ).alias("matches")
    repeated_keys_df = (
        union_all(samples).groupBy("lookup", "key").agg(*count_exprs).filter("rows > 1")
    )
    # The first sampled match may be the key's only one, so scale up only the additional matches.
    estimated_rows = F.col("rows") * (
        1 + F.greatest(F.col("matches") - 1, F.lit(0)) / _SAMPLE_FRACTION
    )
    rank = F.row_number().over(
        Window.partitionBy("lookup").orderBy(estimated_rows.desc(), "key")
    )
    hot_keys = (
        repeated_keys_df.withColumn("place", rank)
        .filter(F.col("place") <= MAX_SALTED_KEYS)
        .collect()
    )
    return [
        [row.key for row in hot_keys if row.lookup == index]
        for index in range(len(lookups))
    ]


def _sample_key_hashes(
    df: DataFrame, key_hashes: Mapping[int, Column], is_row: bool
) -> DataFrame:
    """Sample the key hashes from one side of a join as ``(lookup, key, is_row)``."""
    entries = F.array(
        *(
            F.struct(F.lit(index).alias("lookup"), key_hash.alias("key"))
            for index, key_hash in key_hashes.items()
        )
    )
    sample_df = df.select(entries.alias("entries")).sample(_SAMPLE_FRACTION, seed=0)
    return sample_df.select(F.inline("entries"), F.lit(is_row).alias("is_row"))


def _salted_join(
    df: DataFrame, lookup: Lookup, hot_hashes: list[int], how: str
) -> DataFrame:
    """Join with hot keys salted by source partition id, which also spreads exact duplicates, and by ``spread_by``.

    The salt is XORed into the key hash, which is the first join key: sorting by it is far cheaper than sorting by long
    ids with a common prefix.
    """
    num_salts = get_shuffle_partitions(df.sparkSession)
    key_hash = F.xxhash64(*lookup.keys)
    is_hot = key_hash.isin(hot_hashes)
    salt_offset = F.pmod(F.xxhash64(F.lit(0), *lookup.spread_by), F.lit(num_salts))
    row_salt = F.when(
        is_hot, (F.spark_partition_id() + salt_offset) % num_salts
    ).otherwise(0)
    lookup_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    salted_df = df.withColumn(_SALT_COLUMN, key_hash.bitwiseXOR(row_salt))
    replicated_lookup_df = lookup.table.withColumn(
        _SALT_COLUMN, lookup_salts
    ).withColumn(_SALT_COLUMN, key_hash.bitwiseXOR(F.col(_SALT_COLUMN)))
    return salted_df.join(replicated_lookup_df, [_SALT_COLUMN, *lookup.keys], how).drop(
        _SALT_COLUMN
    )
