"""Exact frequent itemsets of any size, by pattern growth on DataFrames.

MLlib's FP-growth builds one tree per task and overflows the stack on a basket of about 500 items.
Here the conditional databases are rows instead: a frequent ``prefix`` and the suffix (``tail``) of
items that follow it in a basket, with duplicate rows counted in ``weight``. Each level counts the
suffix items, keeps the frequent extensions and prunes the suffixes to them.

A prefix's suffixes are counted within their partition, so the many rare pairs from large baskets
are dropped without being shuffled. Baskets are collected into arrays only after infrequent items
are removed, and at most (mean basket size / minimum support) items can be frequent, regardless of
table size.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.frames import union_all
from tillworks.operators.skew import prepare_for_skew_join
from tillworks.session import get_shuffle_partitions
from tillworks.workspace import cached, materialize, spill, temporary_spills

_MASK_BITS = 63
_POSITIONS_PER_CHUNK = 64


def frequent_itemsets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_baskets: int,
    min_support: float,
    lane_size: int = 100_000,
) -> DataFrame:
    """Find itemsets that occur in at least ``min_baskets`` and ``min_support`` of all baskets.

    Returns the sorted ``items``, the number of ``baskets`` that contain them and their ``lift``:
    the itemset's support divided by the product of its items' supports. Null ids are ignored.

    The largest baskets are never expanded. Fewer are excluded than the minimum support count, so
    every frequent itemset is still generated from a regular basket. Each item has a bitmask of the
    large baskets that contain it, which gives their exact contribution to an itemset's count. A
    prefix that occurs in more than ``lane_size`` baskets is salted across several buckets. Neither
    optimization affects the result.
    """
    with temporary_spills(df.sparkSession) as spill_temp:
        basket_items = spill_temp(
            df.select(basket_col, item_col).toDF("basket", "item").dropna().distinct()
        )
        basket_sizes = materialize(basket_items.groupBy("basket").count())
        num_baskets = max(basket_sizes.count(), 1)
        min_count = max(
            min_baskets, math.ceil(num_baskets * Fraction(str(min_support))), 1
        )
        large_baskets = basket_sizes.orderBy(F.desc("count"), "basket").limit(
            min(min_count - 1, _MASK_BITS)
        )
        large_basket_ids = [row.basket for row in large_baskets.collect()]

        items = spill_temp(_frequent_items(basket_items, large_basket_ids, min_count))
        levels = [items.select(F.array("member").alias("members"), "baskets")]
        suffixes = spill_temp(
            _build_sorted_baskets(
                basket_items.filter(~F.col("basket").isin(large_basket_ids)), items
            )
        )
        while not suffixes.isEmpty():
            with cached(_extend_prefixes(suffixes, lane_size)) as conditional_db:
                extensions = spill_temp(_frequent_extensions(conditional_db, min_count))
                suffixes = spill_temp(_prune_suffixes(extensions, conditional_db))
            members = F.array_append("prefix", F.col("member")).alias("members")
            levels.append(extensions.select(members, "baskets"))

        expected_support = F.aggregate(
            "members.baskets", F.lit(1.0), lambda acc, n: acc * n / num_baskets
        )
        return spill(
            union_all(levels).select(
                F.array_sort("members.item").alias("items"),
                "baskets",
                (F.col("baskets") / num_baskets / expected_support).alias("lift"),
            )
        )


def _frequent_items(
    basket_items: DataFrame, large_basket_ids: list, min_count: int
) -> DataFrame:
    """Return items in at least ``min_count`` baskets, with one ``mask`` bit per large basket."""
    bit = F.lit(0)
    if large_basket_ids:
        bits = F.lit([1 << position for position in range(len(large_basket_ids))])
        bit = F.coalesce(
            F.try_element_at(
                F.map_from_arrays(F.lit(large_basket_ids), bits), "basket"
            ),
            bit,
        )
    return (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"), F.bit_or(bit.cast("bigint")).alias("mask"))
        .filter(F.col("baskets") >= min_count)
        .withColumn("member", F.struct("baskets", "item", "mask"))
    )


def _build_sorted_baskets(basket_items: DataFrame, items: DataFrame) -> DataFrame:
    """Sort each basket by ascending item frequency, so popular items have few, short suffixes."""
    return (
        basket_items.join(items, "item")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("member")).alias("tail"))
        .filter(F.size("tail") > 1)
        .select(F.slice("tail", 1, 0).alias("prefix"), "tail", F.lit(1).alias("weight"))
    )


def _extend_prefixes(suffixes: DataFrame, lane_size: int) -> DataFrame:
    """Extend the prefix with each suffix item, keeping the items after it as the new suffix.

    Long suffixes are first split into chunks of positions and distributed across tasks. The result
    is partitioned by ``prefix`` and ``lane``.
    """
    num_partitions = get_shuffle_partitions(suffixes.sparkSession)
    length, position = F.size("tail"), F.col("place")
    chunk_starts = F.sequence(F.lit(1), length - 1, F.lit(_POSITIONS_PER_CHUNK))
    positions = F.sequence(
        "first", F.least(F.col("first") + _POSITIONS_PER_CHUNK, length) - 1
    )
    return (
        suffixes.withColumn("first", F.explode(chunk_starts))
        .repartition(num_partitions)
        .withColumn("place", F.explode(positions))
        .withColumn("prefix", F.array_append("prefix", F.element_at("tail", position)))
        .withColumn("tail", F.slice("tail", position + 1, length))
        .withColumn("lanes", F.ceil(F.col("prefix")[0]["baskets"] / lane_size))
        .withColumn("lane", F.spark_partition_id() % F.col("lanes"))
        .repartition(num_partitions, "prefix", "lane")
        .groupBy("prefix", "lane", "lanes", "tail")
        .agg(F.sum("weight").alias("weight"))
    )


def _frequent_extensions(conditional_db: DataFrame, min_count: int) -> DataFrame:
    """Return the (``prefix``, ``member``) pairs that co-occur in at least ``min_count`` baskets."""
    combined_mask = F.aggregate(
        "prefix.mask", F.col("member.mask"), lambda acc, mask: acc.bitwiseAND(mask)
    )
    support_count = F.col("weight") + F.bit_count(combined_mask)
    return (
        conditional_db.withColumn("member", F.explode("tail"))
        .groupBy("prefix", "lane", "lanes", "member")
        .agg(F.sum("weight").alias("weight"))
        .filter((F.col("lanes") > 1) | (support_count >= min_count))
        .groupBy("prefix", "member")
        .agg(F.sum("weight").alias("weight"))
        .select("prefix", "member", support_count.alias("baskets"))
        .filter(F.col("baskets") >= min_count)
    )


def _prune_suffixes(extensions: DataFrame, conditional_db: DataFrame) -> DataFrame:
    """Prune each suffix to the frequent extensions of its prefix. A popular prefix has few."""
    extensions_by_prefix = extensions.groupBy("prefix").agg(
        F.collect_list("member.item").alias("frequent")
    )
    pruned_suffix = F.filter(
        "tail", lambda member: F.array_contains("frequent", member["item"])
    )
    return (
        conditional_db.join(prepare_for_skew_join(extensions_by_prefix), "prefix")
        .select("prefix", pruned_suffix.alias("tail"), "weight")
        .filter(F.size("tail") > 1)
    )
