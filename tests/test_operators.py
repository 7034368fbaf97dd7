"""Compare distributed operators with brute-force results on inputs with hot keys, ties and nulls."""

import itertools
import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_rows_equal, create_df
from tillworks.operators.as_of import as_of_join
from tillworks.operators.graph import connected_components, page_rank
from tillworks.operators.heavy_hitters import heavy_hitters
from tillworks.operators.itemsets import frequent_itemsets
from tillworks.operators.median import exact_medians
from tillworks.operators.ordering import with_rank, with_running_totals
from tillworks.operators.skew import salted_join
from tillworks.operators.upsert import get_latest_row_per_key, upsert_by_key


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture
def many_partitions(configure):
    """Stop AQE from coalescing small inputs into one partition, which hides boundary bugs."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_rank_is_exact_when_ties_span_partitions(spark, rng, many_partitions):
    values = [rng.choice([None, 50, 50, rng.randrange(100)]) for _ in range(400)]
    ranked = with_rank(
        create_df(spark, "id int, v int", enumerate(values)), "v", "id", "rank"
    )
    assert_rows_equal(
        ranked,
        (
            (
                key,
                v,
                1
                + sum(
                    other is not None and (v is None or other > v) for other in values
                ),
            )
            for key, v in enumerate(values)
        ),
    )


def test_running_totals_continue_across_partitions(spark, rng, many_partitions):
    rows = sorted((rng.choice([7, rng.randrange(-20, 20)]), key) for key in range(300))
    actual = with_running_totals(
        create_df(spark, "v int, id int", rng.sample(rows, len(rows))),
        order=[F.col("v"), F.col("id")],
        totals={"place": F.lit(1), "sum": F.col("v")},
    )
    sums = list(itertools.accumulate(v for v, _ in rows))
    assert_rows_equal(
        actual, ((*row, i + 1, sums[i], 300, sums[-1]) for i, row in enumerate(rows))
    )


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rng, how, nulls_match):
    keys = [rng.choice([1, 2, None, rng.randrange(30)]) for _ in range(200)]
    df = create_df(spark, "k int, v int", [(key, rng.randrange(2)) for key in keys])
    lookup = create_df(
        spark, "k int, w int", [(1, 10), (1, 11), (None, 12), (5, 13), (99, 14)]
    )
    join_condition = df.k.eqNullSafe(lookup.k) if nulls_match else df.k == lookup.k
    expected = df.join(lookup, join_condition, how).drop(lookup.k)
    assert_rows_equal(salted_join(df, lookup, "k", how, nulls_match), expected)


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), "id", "full")


def test_heavy_hitters_stay_within_error_bounds_when_sketch_overflows(spark):
    n = F.col("id")
    item = (
        F.when(n % 3 == 0, -1)
        .when(n % 100 == 1, -2)
        .when(n % 500 == 2, -3)
        .otherwise(n)
    )
    df = spark.range(150_000).select(item.alias("item"))
    actual = heavy_hitters(
        df, F.col("item"), min_share=0.005, max_error=0.001
    ).collect()
    assert {row.item: row.estimate for row in actual} == pytest.approx(
        {-1: 50_000, -2: 1_000}, abs=150
    )
    assert {row.total for row in actual} == {150_000}


def test_as_of_join_matches_latest_row_within_tolerance(spark, rng):
    def sample_key_time():
        return rng.choice([1, 1, 2, None]), rng.choice([None, *range(-60, 60)])

    left_rows = [(*sample_key_time(), row_id) for row_id in range(300)]
    right_rows = [
        (*key_time, row_id)
        for row_id, key_time in enumerate({sample_key_time() for _ in range(25)})
    ]

    def find_latest_match(key, time):
        candidates = [
            (t, row_id)
            for k, t, row_id in right_rows
            if None not in (key, time, t) and k == key and time - 7 <= t <= time
        ]
        return max(candidates)[1] if candidates else None

    actual = as_of_join(
        create_df(spark, "k int, t bigint, probe int", left_rows),
        create_df(spark, "k int, t bigint, mark int", right_rows),
        keys=["k"],
        time="t",
        tolerance=7,
    )
    assert_rows_equal(
        actual,
        (
            (key, time, row_id, find_latest_match(key, time))
            for key, time, row_id in left_rows
        ),
    )


def test_medians_are_exact_within_and_across_buckets(spark, rng):
    rows = [
        (group, rng.randrange(-40, 40), rng.choice([1, 1, 2, 9]))
        for group in range(40)
        for _ in range(1 + group % 7)
    ]
    histogram = create_df(
        spark, "g int, v bigint, n bigint", [*rows, (0, None, 5), (99, None, 1)]
    )
    expected = [
        (
            group,
            float(
                statistics.median(v for g, v, n in rows if g == group for _ in range(n))
            ),
        )
        for group in range(40)
    ]
    assert_rows_equal(exact_medians(histogram, "g", "v", "n", band_bits=3), expected)


def test_upsert_replaces_all_rows_for_key_and_is_idempotent(spark):
    target = create_df(
        spark, "k int, v string", [(1, "a"), (1, "b"), (2, "c"), (2, "c"), (None, "d")]
    )
    updates = create_df(
        spark, "k int, v string", [(1, "x"), (3, "y"), (3, "y"), (None, "z")]
    )
    upserted = upsert_by_key(target, updates, "k")
    assert_rows_equal(
        upserted, [(1, "x"), (2, "c"), (2, "c"), (3, "y"), (3, "y"), (None, "z")]
    )
    assert_rows_equal(upsert_by_key(upserted, updates, "k"), upserted)


def test_latest_row_per_key_keeps_entire_row_and_breaks_ties_by_max_value(spark):
    rows = [(1, "old", 1), (1, None, 2), (2, None, 5), (2, "a", 5), (2, "b", 5)]
    latest = get_latest_row_per_key(
        create_df(spark, "k int, v string, version int", rows), "k", "version"
    )
    assert_rows_equal(latest, [(1, None, 2), (2, "b", 5)])


def test_connected_components_of_long_chain_star_and_ring(spark):
    chain = range(-300, 0)
    star = range(1, 100)
    ring = range(200, 210)
    edges = [*itertools.pairwise(chain), *((99, leaf) for leaf in star)]
    edges += [
        *itertools.pairwise(ring),
        (209, 200),
        (200, 209),
        (500, 500),
        (600, None),
    ]
    components = connected_components(create_df(spark, "src bigint, dst bigint", edges))
    members = components.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert_rows_equal(
        members.select("nodes"), [(list(nodes),) for nodes in (chain, star, ring)]
    )


@pytest.mark.parametrize("lane_size", [4, 1000])
def test_page_rank_with_hubs_and_dangling_nodes(spark, rng, lane_size):
    weights = Counter(
        (rng.choice([0, rng.randrange(15)]), rng.randrange(25)) for _ in range(150)
    )
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges = create_df(spark, "src bigint, dst bigint, weight bigint", rows)
    actual = page_rank(edges, iterations=6, lane_size=lane_size)
    assert_rows_equal(
        actual, brute_force.compute_pagerank(weights, iterations=6).items()
    )


@pytest.mark.parametrize(("min_baskets", "min_share"), [(1, 0.0), (4, 0.0), (2, 0.1)])
def test_frequent_itemsets_of_all_sizes(spark, rng, min_baskets, min_share):
    baskets = [set(rng.choices(range(7), k=rng.randint(1, 6))) for _ in range(70)]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    line_items = create_df(
        spark, "b bigint, i bigint", [*rows, *rows[:9], (None, 1), (999, None)]
    )

    def get_support(items):
        return sum(set(items) <= basket for basket in baskets) / 70

    expected = [
        (
            list(items),
            count,
            get_support(items) / math.prod(get_support([item]) for item in items),
        )
        for size in range(1, 8)
        for items in itertools.combinations(range(7), size)
        if (count := round(get_support(items) * 70))
        >= max(min_baskets, round(min_share * 70))
    ]
    assert_rows_equal(
        frequent_itemsets(line_items, "b", "i", min_baskets, min_share), expected
    )
    assert_rows_equal(
        frequent_itemsets(line_items, "b", "i", min_baskets, min_share, lane_size=5),
        expected,
    )


def test_large_basket_counts_towards_itemset_support(spark):
    large_basket_rows = [(-1, item) for item in range(5000)]
    single_item_rows = [(item, item) for item in range(5000)]
    line_items = create_df(
        spark,
        "b bigint, i bigint",
        [*large_basket_rows, *single_item_rows, (0, 1), (0, 2)],
    )
    itemsets = frequent_itemsets(line_items, "b", "i", 2, 0.0).filter(
        F.size("items") > 1
    )
    assert_rows_equal(
        itemsets.drop("lift"), [([0, 1], 2), ([0, 2], 2), ([1, 2], 2), ([0, 1, 2], 2)]
    )
