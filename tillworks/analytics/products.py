"""Product sales analytics. Order lines are aggregated by product before joining the catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.analytics.clickstream import ADD_TO_CART, PAGE_VIEW
from tillworks.analytics.sales import total_cents
from tillworks.functions.money import (
    to_cents,
    to_dollars,
    line_cents,
    multiply_cents,
    rounded_percentage,
)
from tillworks.operators.cleaning import drop_missing
from tillworks.operators.frames import grand_total
from tillworks.operators.itemsets import frequent_itemsets
from tillworks.operators.skew import prepare_for_skew_join
from tillworks.operators.upsert import get_latest_row_per_key
from tillworks.schemas import LOADED_AT


def products_never_ordered(products: DataFrame, items: DataFrame) -> DataFrame:
    """Return staged product rows with no matching order line."""
    ordered_ids = prepare_for_skew_join(items.select("product_id").distinct())
    return products.join(ordered_ids, "product_id", "left_anti").select(
        "product_id", "product_name"
    )


def category_revenue_share(products: DataFrame, items: DataFrame) -> DataFrame:
    """Return line revenue and percentage of total per staged product category, highest first.

    Both values are null for a category with no sales.
    """
    category_sales = _aggregate_sales_by(products, items, "category")
    share = rounded_percentage("cents", grand_total(category_sales, "cents"))
    return category_sales.select(
        "category",
        to_dollars("cents").alias("total_sales"),
        share.alias("revenue_contribution"),
    ).orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_last("category"))


def top_product_per_category(products: DataFrame, items: DataFrame) -> DataFrame:
    """Return the staged product name with the highest line revenue in each category.

    Products with the same name are grouped together. Ties are kept, so a category with no sales
    returns all its names. Joining on the category maximum avoids the single-task sort that
    ``rank`` would need for such a category.
    """
    product_sales = _aggregate_sales_by(products, items, "category", "product_name")
    category_max = product_sales.groupBy(F.col("category").alias("of_category")).agg(
        F.max("cents").alias("best")
    )
    is_top_seller = F.equal_null("category", "of_category") & F.equal_null(
        "cents", "best"
    )
    return product_sales.join(category_max, is_top_seller, "left_semi").select(
        "category", "product_name"
    )


def category_order_revenue(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Attribute the full order total to each line's category, using cleaned tables.

    This over-counts on purpose: an order of 100 with two lines in X and one in Y gives X 200 and
    Y 100. For additive revenue, use ``category_revenue_share``.
    """
    order_totals = orders.groupBy("order_id").agg(total_cents().alias("cents"))
    attributed_revenue = (
        items.join(prepare_for_skew_join(order_totals), "order_id")
        .groupBy("product_id")
        .agg(F.sum(F.col("cents").cast("decimal(28,0)")).alias("cents"))
    )
    return (
        _count_listings(products, "category")
        .join(prepare_for_skew_join(attributed_revenue), "product_id")
        .groupBy("category")
        .agg(
            to_dollars(F.sum(multiply_cents("cents", "listings"))).alias(
                "category_revenue"
            )
        )
    )


def product_performance(
    products: DataFrame, items: DataFrame, events: DataFrame
) -> DataFrame:
    """Return views, cart additions, units sold, revenue and margin per product id.

    Takes raw products, raw events and cleaned order lines. Cost comes from each product's latest
    catalogue load.
    """
    product_versions = drop_missing(products, ["product_id"]).select(
        "product_id", LOADED_AT, to_cents("cost_usd").alias("cost")
    )
    event_type = F.col("event_type")
    event_counts = (
        drop_missing(events, ["product_id", "event_id"])
        .filter(event_type.isin(PAGE_VIEW, ADD_TO_CART))
        .select("product_id", "event_id", (event_type == PAGE_VIEW).alias("is_view"))
        .distinct()
        .groupBy("product_id")
        .agg(
            F.count_if("is_view").alias("views"),
            F.count_if(~F.col("is_view")).alias("cart_adds"),
        )
    )
    product_sales = (
        items.filter(_line_cents().isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"), F.sum(_line_cents()).alias("cents"))
    )
    return (
        get_latest_row_per_key(product_versions, "product_id", LOADED_AT)
        .join(event_counts, "product_id", "left")
        .join(product_sales, "product_id", "left")
        .fillna(0, ["views", "cart_adds", "units", "cents"])
        .select(
            "product_id",
            "views",
            "cart_adds",
            "units",
            to_dollars("cents").alias("revenue"),
            to_dollars(F.col("cents") - multiply_cents("cost", "units")).alias(
                "margin"
            ),
        )
    )


def frequent_product_sets(
    items: DataFrame, min_baskets: int = 5, min_support: float = 0.0001
) -> DataFrame:
    """Return sets of two or more products frequently ordered together, with count and lift."""
    itemsets = frequent_itemsets(
        items, "order_id", "product_id", min_baskets, min_support
    )
    return itemsets.filter(F.size("items") > 1).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        "baskets",
        "lift",
    )


def _line_cents() -> Column:
    return line_cents("quantity", "unit_price_usd")


def _count_listings(products: DataFrame, *columns: str) -> DataFrame:
    return products.groupBy("product_id", *columns).agg(F.count("*").alias("listings"))


def _aggregate_sales_by(
    products: DataFrame, items: DataFrame, *columns: str
) -> DataFrame:
    """Sum line revenue as ``cents`` by catalogue columns. A product listed twice counts twice."""
    product_sales = items.groupBy("product_id").agg(F.sum(_line_cents()).alias("cents"))
    return (
        _count_listings(products, *columns)
        .join(prepare_for_skew_join(product_sales), "product_id", "left")
        .groupBy(*columns)
        .agg(F.sum(multiply_cents("cents", "listings")).alias("cents"))
    )
