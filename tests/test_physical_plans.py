"""Tests for query scalability: pushdown, skew handling and avoiding single-task bottlenecks."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import data_dir, create_df, get_physical_plan, recorded_tasks
from tillworks.analytics import customers, journeys, products, sales
from tillworks.operators.skew import salted_join, prepare_for_skew_join
from tillworks.queries import customers as customer_queries
from tillworks.queries import sales as sales_queries
from tillworks.queries import storage
from tillworks.queries.clickstream import most_viewed_products
from tillworks.queries.inputs import read_raw, read_staged

NUM_ROWS = 60_000


@pytest.fixture
def sample(configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return data_dir("sf0.001")


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling auto-broadcast and lowering partition size thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


def create_skewed_df(spark, key_col):
    """Create rows with a unique ``id``, a third of which share the same ``key_col`` value."""
    skewed_key = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id"))
    return spark.range(NUM_ROWS, numPartitions=8).withColumn(key_col, skewed_key)


def get_max_partition_size(df):
    return max(row[1] for row in df.groupBy(F.spark_partition_id()).count().collect())


def test_report_prunes_unused_columns(spark, sample):
    plan = get_physical_plan(sales_queries.monthly_sales_growth(spark, sample))
    assert "ReadSchema: struct<order_time:string,total_usd:double>" in plan


def test_date_filter_is_pushed_down_for_string_timestamps(spark, sample):
    plan = get_physical_plan(customer_queries.revenue_by_customer_name(spark, sample))
    assert "GreaterThanOrEqual(order_time,2025-01-01 00:00:00)" in plan


def test_top_n_queries_push_down_filters_and_avoid_global_sort(spark, sample):
    most_viewed_plan = get_physical_plan(most_viewed_products(spark, sample))
    assert "EqualTo(event_type,page_view)" in most_viewed_plan
    for plan in (
        most_viewed_plan,
        get_physical_plan(customer_queries.top_customers(spark, sample)),
    ):
        assert "TakeOrderedAndProject" in plan
        assert "rangepartitioning" not in plan


def test_funnel_scans_events_and_parses_timestamps_once(spark, sample):
    result = journeys.funnel_depths(read_raw(spark, sample, "events"))
    result.collect()
    assert get_physical_plan(result).count("FileScan") == 1
    assert get_physical_plan(result).count("RLIKE") == 1


def test_incoming_csv_files_are_split_into_records_once(spark, sample):
    plan = get_physical_plan(storage.csv_schema_drift(spark, sample))
    assert len(re.findall(r"regexp_replace\(content", plan)) == 1
    assert "Python" not in plan


def test_salting_distributes_hot_key_across_partitions(spark, as_if_large, configure):
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    skewed_df = create_skewed_df(spark, "k").drop("id")
    lookup = spark.range(NUM_ROWS).toDF("k")
    assert get_max_partition_size(skewed_df.join(lookup, "k")) > NUM_ROWS / 3
    assert get_max_partition_size(salted_join(skewed_df, lookup, "k")) < NUM_ROWS / 4


def test_aqe_skew_join_applies_only_to_prepared_aggregate(spark, as_if_large):
    skewed_df = create_skewed_df(spark, "k")
    counts = skewed_df.groupBy("k").count()
    for lookup, expect_skew_join in [
        (counts, False),
        (prepare_for_skew_join(counts), True),
    ]:
        total = skewed_df.join(lookup, "k").agg(F.sum(F.col("id") * F.col("count")))
        total.collect()
        assert ("skew=true" in get_physical_plan(total)) == expect_skew_join


def test_category_order_revenue_uses_skew_join_for_hot_order_id(spark, as_if_large):
    items = create_skewed_df(spark, "order_id").withColumnRenamed("id", "product_id")
    orders = spark.range(NUM_ROWS).toDF("order_id").withColumn("total_usd", F.lit(1.0))
    catalogue = (
        spark.range(NUM_ROWS).toDF("product_id").withColumn("category", F.lit("Toys"))
    )
    report = products.category_order_revenue(orders, items, catalogue)
    assert report.collect() == [("Toys", NUM_ROWS)]
    assert "skew=true" in get_physical_plan(report)


def test_large_session_with_identical_timestamps_is_split_across_tasks(
    spark, tmp_path, as_if_large
):
    events = spark.range(NUM_ROWS).select(
        F.lit(1).alias("session_id"),
        F.lit("2025-10-01 00:00:00").alias("timestamp"),
        F.col("id").alias("event_id"),
        F.lit("page_view").alias("event_type"),
        (F.col("id") % 2 + 1).alias("product_id"),
    )
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        transitions = journeys.product_transitions(events).collect()
    assert sorted(transitions) == [(1, 2, NUM_ROWS // 2), (2, 1, NUM_ROWS // 2 - 1)]
    assert sum(task.sent > 1_000 for task in tasks) >= 8
    assert max(task.received for task in tasks) < NUM_ROWS / 4


def test_large_basket_pairs_are_generated_in_parallel_and_not_shuffled(spark, tmp_path):
    large_basket_rows = [
        (basket, item)
        for basket in range(12)
        for item in range(basket * 500, 6_000)[:500]
    ]
    single_item_rows = [(100 + i, i % 6_000) for i in range(4 * 6_000)]
    pair_rows = [(-basket, item) for basket in range(1, 5) for item in (5_998, 5_999)]
    line_items = create_df(
        spark,
        "order_id bigint, product_id bigint",
        large_basket_rows + single_item_rows + pair_rows,
    )
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        itemsets = products.frequent_product_sets(line_items).collect()
    assert [row[:3] for row in itemsets] == [("5998,5999", 2, 5)]
    # Eight of the baskets are exploded into a million pairs and about 4,000 basket suffixes.
    assert sum(task.sent for task in tasks) < 150_000
    assert (
        sum(100 < task.sent < 1_000 and 0 < task.received < 20 for task in tasks) >= 8
    )


def test_cube_expansion_adds_no_extra_shuffle(spark, sample):
    plan = get_physical_plan(
        sales.sales_breakdown(read_staged(spark, sample, "orders"))
    )
    after_expansion = plan.split("Generate explode")[0]
    assert not re.search(r"hashpartitioning\([^)]*customer_id", after_expansion)


def test_cube_partition_count_scales_with_order_count(spark):
    cores = spark.sparkContext.defaultParallelism
    for num_tasks in (2 * cores, 5 * cores):
        orders = spark.range(1, 100 * num_tasks + 1).select(
            F.col("id").alias("customer_id"),
            F.lit("2025-01-01").cast("timestamp_ntz").alias("order_time"),
            F.lit(1.0).alias("total_usd"),
            *(F.lit("x").alias(name) for name in ("country", "device", "source")),
        )
        cube = sales.sales_breakdown(orders, rows_per_task=1_600)
        assert [row.buyers for row in cube.collect()] == [100 * num_tasks] * 16
        assert re.search(
            rf"\(customer_id#\w+, {num_tasks}\), REPARTITION_BY_NUM",
            get_physical_plan(cube),
        )


def test_customers_are_ranked_in_parallel_despite_many_ties(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "32"})
    revenue = create_skewed_df(spark, "total_revenue").withColumnRenamed(
        "id", "customer_id"
    )
    ranked = customers.rank_customers(revenue).filter(F.col("customer_rank") > 0)
    assert get_max_partition_size(ranked) < NUM_ROWS / 4
