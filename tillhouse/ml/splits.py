"""Train/test split utilities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEST_SHARE = 0.2
SEED = 42

_HASH_BUCKETS = 1_000_000


def split_name(is_holdout: Column) -> Column:
    """Return the ``split`` column value: ``test`` for holdout rows and ``train`` otherwise."""
    return F.when(is_holdout, "test").otherwise("train")


def is_test() -> Column:
    """Return a predicate that matches rows in the test set."""
    return F.col("split") == "test"


def random_split(
    df: DataFrame, keys: Sequence[str], test_share: float = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Add ``split`` by hashing the seed and the keys. Rows with equal keys are assigned to the same split.

    Unlike ``randomSplit``, the result does not depend on row order, file layout or task retries.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(_HASH_BUCKETS))
    return df.withColumn("split", split_name(bucket < test_share * _HASH_BUCKETS))
