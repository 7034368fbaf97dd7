"""Helpers for joins on skewed keys.

Prefer aggregating both sides to one row per key, which is enough for most reports. These helpers
are for joins that have to keep many rows per key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import quoted_column
from tillworks.operators.heavy_hitters import heavy_hitters
from tillworks.session import get_shuffle_partitions

# Keys below this share are left to adaptive query execution. This caps the hot keys at 2,000.
MIN_HOT_KEY_SHARE = 0.001


def hot_key_hashes(df: DataFrame, key: str, min_share: float) -> list[int]:
    """Return the ``xxhash64`` of each key, including null, in about ``min_share`` of rows or more."""
    min_share = max(min_share, MIN_HOT_KEY_SHARE)
    hot_keys = heavy_hitters(df, F.xxhash64(key), min_share, max_error=min_share / 2)
    return [row.item for row in hot_keys.collect()]


def deterministic_salt(df: DataFrame) -> Column:
    """Return a salt that spreads the rows of ``df``, including duplicates in different partitions.

    Unlike a random number or a row counter, it is stable across task retries.
    """
    hashable_cols = [
        quoted_column(name) for name, dtype in df.dtypes if "map<" not in dtype
    ]
    return F.xxhash64(F.spark_partition_id(), *hashable_cols)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join on ``key``, salting the hot keys of ``df`` across all shuffle partitions.

    A first pass over the join key finds the keys that would overload a partition. Only their
    ``lookup`` rows are replicated, once per salt.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A salted join cannot keep unmatched lookup rows, as {how!r} would."
        )
    num_salts = get_shuffle_partitions(df.sparkSession)
    hot_hashes = hot_key_hashes(df, key, min_share=1 / num_salts)
    left_key = F.col(key)
    right_key = F.col("_lookup_key")
    join_condition = (
        left_key.eqNullSafe(right_key) if nulls_match else left_key == right_key
    )
    if hot_hashes:
        is_hot = F.xxhash64(key).isin(hot_hashes)
        salt = F.when(
            is_hot, F.pmod(deterministic_salt(df), F.lit(num_salts))
        ).otherwise(0)
        salt_values = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
        df = df.withColumn("_salt", salt)
        lookup = lookup.withColumn("_lookup_salt", F.explode(salt_values))
        join_condition &= F.col("_salt") == F.col("_lookup_salt")
    joined = df.join(lookup.withColumnRenamed(key, "_lookup_key"), join_condition, how)
    return joined.drop("_lookup_key", "_salt", "_lookup_salt")


def prepare_for_skew_join(lookup: DataFrame) -> DataFrame:
    """Let adaptive query execution split the hot keys of a join with ``lookup``.

    Spark splits a skewed join only when both sides come directly from a shuffle. A side that was
    just grouped by the join key is not shuffled again, so the hot key stays in one task.
    ``coalesce`` moves no data here, but hides the existing partitioning from the planner.
    """
    return lookup.coalesce(get_shuffle_partitions(lookup.sparkSession))
