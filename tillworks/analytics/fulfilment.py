"""Inventory and delivery reports."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.times import (
    SECONDS_PER_DAY,
    DateTimeLike,
    as_datetime,
    micros_between,
    month_start,
)
from tillworks.operators.cleaning import (
    CLEANING_SPECS,
    filter_valid_times,
    drop_missing,
    filter_time_range,
)
from tillworks.operators.median import exact_medians
from tillworks.operators.skew import salted_join
from tillworks.workspace import materialize

_MICROS_PER_DAY = SECONDS_PER_DAY * 1e6


def inventory_cover(
    inventory: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    as_of: DateTimeLike,
    lookback_days: int = 28,
) -> DataFrame:
    """Compute days of cover per product from demand in the ``lookback_days`` before ``as_of``.

    Takes raw tables and drops exact duplicate rows. ``days_of_cover`` is null if the product had no
    sales in that window, and ``never_ordered`` flags products with no order lines at all.
    """
    stock = (
        drop_missing(inventory, ["product_id"])
        .distinct()
        .groupBy("product_id")
        .agg(
            F.sum("stock").alias("stock"),
            F.sum("quantity_reserved").alias("quantity_reserved"),
        )
    )
    recent_orders = filter_time_range(
        orders, "order_time", as_datetime(as_of) - timedelta(days=lookback_days), as_of
    )
    # Deduplicate after the join, when only a few weeks of order lines remain.
    sales = drop_missing(items, ["order_id"]).filter(F.col("quantity") > 0)
    demand = (
        salted_join(
            sales, recent_orders.select("order_id").distinct(), "order_id", "left_semi"
        )
        .transform(CLEANING_SPECS["order_items"].clean)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_sold"))
    )
    ordered_products = (
        items.select("product_id").distinct().withColumn("never_ordered", F.lit(False))
    )
    return (
        stock.join(demand, "product_id", "left")
        .fillna(0, ["stock", "quantity_reserved", "units_sold"])
        .withColumn(
            "days_of_cover",
            F.try_divide(F.col("stock") * float(lookback_days), "units_sold"),
        )
        .join(ordered_products, "product_id", "left")
        .fillna(True, ["never_ordered"])
    )


def delivery_times(
    orders: DataFrame, shipments: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Compute the mean and exact median delivery time in days per order month.

    Also counts orders, delivered orders and orders with a ticket. Delivery time runs from an
    order's earliest ``order_time`` to its latest delivered shipment. A negative duration is a data
    error and does not count as a delivery.
    """
    order_times = (
        drop_missing(filter_valid_times(orders, "order_time"), ["order_id"])
        .groupBy("order_id")
        .agg(F.min("order_time").alias("placed"))
    )
    deliveries = (
        shipments.filter(F.col("status") == "delivered")
        .groupBy("order_id")
        .agg(F.max("delivery_date").alias("arrived"))
    )
    ticket_flags = (
        tickets.select("order_id").distinct().withColumn("has_ticket", F.lit(True))
    )
    duration = F.when(
        F.col("arrived") >= F.col("placed"), micros_between("placed", "arrived")
    )
    histogram = materialize(
        order_times.join(deliveries, "order_id", "left")
        .join(ticket_flags, "order_id", "left")
        .groupBy(month_start("placed").alias("order_month"), duration.alias("micros"))
        .agg(F.count("*").alias("orders"), F.count("has_ticket").alias("tickets"))
    )
    delivered_count = F.sum(
        F.when(F.col("micros").isNotNull(), F.col("orders")).otherwise(0)
    )
    total_micros = F.sum(F.col("micros").cast("decimal(19,0)") * F.col("orders")).cast(
        "double"
    )
    monthly_stats = histogram.groupBy("order_month").agg(
        F.sum("orders").alias("order_count"),
        delivered_count.alias("delivered_orders"),
        (F.try_divide(total_micros, delivered_count) / _MICROS_PER_DAY).alias(
            "mean_days"
        ),
        F.sum("tickets").alias("orders_with_ticket"),
    )
    medians = exact_medians(histogram, "order_month", "micros", "orders")
    return monthly_stats.join(medians, "order_month", "left").select(
        "order_month",
        "order_count",
        "delivered_orders",
        "mean_days",
        (F.col("median") / _MICROS_PER_DAY).alias("median_days"),
        "orders_with_ticket",
    )
