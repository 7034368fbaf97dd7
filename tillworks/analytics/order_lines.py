"""Sales fact table that allocates each order's total across its products."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.money import to_cents, to_dollars, line_cents
from tillworks.functions.text import normalize_code
from tillworks.functions.times import day_of
from tillworks.operators.cleaning import drop_missing, nans_to_nulls, parse_timestamps
from tillworks.operators.skew import prepare_for_skew_join
from tillworks.operators.upsert import get_latest_row_per_key
from tillworks.schemas import LOADED_AT


def order_line_fact(
    orders: DataFrame, items: DataFrame, products: DataFrame, block_bits: int = 16
) -> DataFrame:
    """Build one row per order and product from raw orders, raw products and cleaned order lines.

    Uses the latest version of each order and drops the order if that version has no total. Lines
    must have a positive quantity and price. ``gross_usd`` is the line value and ``net_usd`` is the
    prorated order total. Rounding is applied to the running sum by product id rather than to each
    allocation, so allocations sum exactly to the order total. An order with no valid lines keeps
    its total in a single row with a null product.

    The running sum is partitioned into blocks of 2^``block_bits`` product ids, so no single task
    has to sort all lines of a very large order.
    """
    order_versions = parse_timestamps(
        nans_to_nulls(drop_missing(orders, ["order_id"])), ["order_time"]
    )
    order_headers = get_latest_row_per_key(
        order_versions, "order_id", LOADED_AT
    ).select(
        "order_id",
        "customer_id",
        day_of("order_time").alias("order_date"),
        to_cents("total_usd").alias("total"),
    )
    lines = (
        items.filter((F.col("quantity") > 0) & (to_cents("unit_price_usd") > 0))
        .groupBy("order_id", "product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum(line_cents("quantity", "unit_price_usd")).alias("gross"),
        )
        .withColumn(
            "block", F.coalesce(F.shiftright("product_id", block_bits), F.lit(-(2**63)))
        )
    )
    order_window = Window.partitionBy("order_id")
    block_offsets = (
        lines.groupBy("order_id", "block")
        .agg(F.sum("gross").alias("gross"))
        .select(
            "order_id",
            "block",
            (F.sum("gross").over(order_window.orderBy("block")) - F.col("gross")).alias(
                "before"
            ),
            F.sum("gross").over(order_window).alias("order_gross"),
        )
    )
    block_window = Window.partitionBy("order_id", "block").orderBy("product_id")
    net_cents = _prorate_order_total(F.col("running")) - _prorate_order_total(
        F.col("running") - F.col("gross")
    )
    return (
        drop_missing(order_headers, ["total"])
        .join(block_offsets, "order_id", "left")
        .join(lines, ["order_id", "block"], "left")
        .withColumn("running", F.col("before") + F.sum("gross").over(block_window))
        .join(
            prepare_for_skew_join(_get_latest_categories(products)),
            "product_id",
            "left",
        )
        .select(
            "order_id",
            "product_id",
            "customer_id",
            "order_date",
            "category",
            F.zeroifnull("units").alias("units"),
            to_dollars(F.zeroifnull("gross")).alias("gross_usd"),
            to_dollars(F.coalesce(net_cents, "total")).alias("net_usd"),
        )
    )


def _prorate_order_total(gross: Column) -> Column:
    """Compute ``total * gross / order_gross`` in exact cents, rounding half away from zero."""
    total = F.col("total")
    order_gross = F.col("order_gross")
    share = F.call_function(
        "div", 2 * gross * F.abs(total) + order_gross, 2 * order_gross
    )
    return F.when(total < 0, -share).otherwise(share)


def _get_latest_categories(products: DataFrame) -> DataFrame:
    """Return each product's latest normalized category, taking the minimum on ties."""
    return (
        products.groupBy("product_id", LOADED_AT)
        .agg(F.min(normalize_code("category")).alias("category"))
        .groupBy("product_id")
        .agg(F.max_by("category", LOADED_AT).alias("category"))
    )
