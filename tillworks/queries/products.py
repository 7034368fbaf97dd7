"""Product sales, inventory and delivery time queries."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import fulfilment, order_lines, products
from tillworks.functions.times import DateTimeLike
from tillworks.queries import sql_parts as sql
from tillworks.queries.inputs import (
    read_cleaned,
    create_scratch_catalog,
    read_raw,
    read_staged,
)

_PRODUCT_LINES = f"""(
    SELECT upper(trim(category, ' ')) AS category, trim(name, ' ') AS product_name,
        quantity * {sql.round_to_cents("unit_price_usd")} AS amount
    FROM shop_products LEFT JOIN shop_order_items USING (product_id)
)"""


def products_never_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with no matching order lines."""
    return products.products_never_ordered(
        read_staged(spark, data_dir, "products"),
        read_raw(spark, data_dir, "order_items"),
    )


PRODUCTS_NEVER_ORDERED_SQL = """
SELECT product_id, trim(name, ' ') AS product_name FROM shop_products p
WHERE NOT EXISTS (SELECT 1 FROM shop_order_items i WHERE i.product_id = p.product_id)
"""


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order line revenue per category and its percentage of the total."""
    return products.category_revenue_share(
        read_staged(spark, data_dir, "products"),
        read_raw(spark, data_dir, "order_items"),
    )


CATEGORY_REVENUE_SHARE_SQL = f"""
SELECT category, CAST(sales AS DOUBLE) AS total_sales,
    {sql.rounded_percentage("sales", "all_sales")} AS revenue_contribution
FROM (
    SELECT category, sum(amount) AS sales, sum(sum(amount)) OVER () AS all_sales
    FROM {_PRODUCT_LINES} GROUP BY category)
ORDER BY sales DESC NULLS LAST
"""


def top_product_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a table of the top product name by revenue in each category."""
    top_products = products.top_product_per_category(
        read_staged(spark, data_dir, "products"),
        read_raw(spark, data_dir, "order_items"),
    )
    return create_scratch_catalog(spark).publish_table(
        top_products, "top_product_per_category"
    )


TOP_PRODUCT_PER_CATEGORY_SQL = f"""
SELECT category, product_name FROM {_PRODUCT_LINES} GROUP BY category, product_name
QUALIFY rank() OVER (PARTITION BY category ORDER BY sum(amount) DESC NULLS LAST) = 1
"""


def category_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily category report, attributing the full order total once per order line."""
    return products.category_order_revenue(
        read_cleaned(spark, data_dir, "orders"),
        read_cleaned(spark, data_dir, "order_items"),
        read_cleaned(spark, data_dir, "products"),
    )


CATEGORY_ORDER_REVENUE_SQL = f"""
SELECT category, CAST({sql.TOTAL_SALES} AS DOUBLE) AS category_revenue
FROM {sql.CLEAN_ORDERS} JOIN {sql.CLEAN_ORDER_ITEMS} USING (order_id)
JOIN {sql.CLEAN_PRODUCTS} USING (product_id)
GROUP BY category
"""


def product_performance_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a table of views, cart additions, units, revenue and margin per product."""
    performance = products.product_performance(
        read_raw(spark, data_dir, "products"),
        read_cleaned(spark, data_dir, "order_items"),
        read_raw(spark, data_dir, "events"),
    )
    return create_scratch_catalog(spark).publish_table(
        performance, "product_performance_mart"
    )


PRODUCT_PERFORMANCE_MART_SQL = f"""
WITH costs AS (
    SELECT product_id, {sql.round_to_cents("cost_usd")} AS unit_cost
    FROM shop_products WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY ingestion_timestamp DESC, unit_cost DESC NULLS LAST) = 1
),
interest AS (
    SELECT product_id, count(DISTINCT event_id) FILTER (event_type = 'page_view') AS views,
        count(DISTINCT event_id) FILTER (event_type = 'add_to_cart') AS cart_adds
    FROM shop_events GROUP BY product_id
),
sold AS (
    SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units,
        sum(quantity * {sql.round_to_cents("unit_price_usd")}) AS sales
    FROM {sql.CLEAN_ORDER_ITEMS} WHERE unit_price_usd IS NOT NULL GROUP BY product_id
)
SELECT product_id, coalesce(views, 0) AS views, coalesce(cart_adds, 0) AS cart_adds,
    coalesce(units, 0) AS units, CAST(coalesce(sales, 0) AS DOUBLE) AS revenue,
    CAST(coalesce(sales, 0) - coalesce(units, 0) * unit_cost AS DOUBLE) AS margin
FROM costs LEFT JOIN interest USING (product_id) LEFT JOIN sold USING (product_id)
"""


def order_line_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a fact table of sales by order and product, gross and net of the order discount."""
    fact = order_lines.order_line_fact(
        read_raw(spark, data_dir, "orders"),
        read_cleaned(spark, data_dir, "order_items"),
        read_raw(spark, data_dir, "products"),
    )
    return create_scratch_catalog(spark).publish_table(fact, "order_line_fact")


ORDER_LINE_FACT_SQL = f"""
WITH sold AS (
    SELECT order_id, product_id, sum(quantity) AS units,
        CAST(100 * sum(quantity * {sql.round_to_cents("unit_price_usd")}) AS HUGEINT) AS gross
    FROM {sql.CLEAN_ORDER_ITEMS} WHERE quantity > 0 AND {sql.round_to_cents("unit_price_usd")} > 0
    GROUP BY 1, 2
),
shared AS (
    SELECT order_id, product_id, customer_id, order_time, units, gross,
        CAST(100 * {sql.round_to_cents("total_usd")} AS HUGEINT) AS total,
        sum(gross) OVER (PARTITION BY order_id) AS whole,
        sum(gross) OVER (PARTITION BY order_id ORDER BY product_id NULLS FIRST) AS running
    FROM {sql.CURRENT_ORDERS} LEFT JOIN sold USING (order_id) WHERE total_usd IS NOT NULL
),
categories AS (
    SELECT product_id, min(upper(trim(category, ' '))) AS category
    FROM shop_products GROUP BY product_id, ingestion_timestamp
    QUALIFY ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY product_id)
)
SELECT order_id, product_id, customer_id, CAST(order_time AS DATE) AS order_date, category,
    CAST(coalesce(units, 0) AS BIGINT) AS units, coalesce(gross, 0) / 100 AS gross_usd,
    coalesce(sign(total) * ((2 * abs(total) * running + whole) // (2 * whole)
        - (2 * abs(total) * (running - gross) + whole) // (2 * whole)), total) / 100 AS net_usd
FROM shared LEFT JOIN categories USING (product_id)
"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of products purchased together, with no maximum set size."""
    return products.frequent_product_sets(read_raw(spark, data_dir, "order_items"))


FREQUENT_PRODUCT_SETS_SQL = """
WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, product_id FROM shop_order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n,
        count(DISTINCT order_id) OVER () AS total
    FROM contents QUALIFY n >= 5 AND n * 10000 >= total
),
occurrences(order_id, ids, expected, baskets, total) AS (
    SELECT order_id, [product_id], n / total, n, total FROM members
    UNION ALL
    SELECT o.order_id, list_append(ids, product_id), expected * n / m.total,
        count(*) OVER (PARTITION BY ids, product_id) AS together, m.total
    FROM occurrences o JOIN members m ON m.order_id = o.order_id AND product_id > ids[-1]
    QUALIFY together >= 5 AND together * 10000 >= m.total
)
SELECT DISTINCT array_to_string(ids, ',') AS product_ids, CAST(len(ids) AS INT) AS set_size,
    baskets, baskets / total / expected AS lift
FROM occurrences WHERE len(ids) > 1
"""


def inventory_cover(
    spark: SparkSession, data_dir: str, as_of: DateTimeLike = "2026-01-01"
) -> DataFrame:
    """Compute days of cover from the last four weeks of demand and flag never-ordered products."""
    return fulfilment.inventory_cover(
        read_raw(spark, data_dir, "inventory"),
        read_raw(spark, data_dir, "order_items"),
        read_raw(spark, data_dir, "orders"),
        as_of,
    )


INVENTORY_COVER_SQL = f"""
WITH held AS (
    SELECT product_id, CAST(sum(coalesce(stock, 0)) AS BIGINT) AS stock,
        CAST(sum(coalesce(quantity_reserved, 0)) AS BIGINT) AS quantity_reserved
    FROM (SELECT DISTINCT * FROM shop_inventory) WHERE product_id IS NOT NULL GROUP BY product_id
),
recent AS (
    SELECT order_id FROM {sql.PARSED_ORDERS}
    WHERE CAST(order_time AS DATE) BETWEEN DATE '2025-12-04' AND DATE '2025-12-31'
),
sold AS (
    SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units FROM {sql.CLEAN_ORDER_ITEMS}
    WHERE quantity > 0 AND order_id IN (SELECT order_id FROM recent) GROUP BY product_id
)
SELECT product_id, stock, quantity_reserved, coalesce(units, 0) AS units_sold,
    28 * stock / units AS days_of_cover,
    NOT EXISTS (SELECT 1 FROM shop_order_items i WHERE i.product_id = held.product_id)
        AS never_ordered
FROM held LEFT JOIN sold USING (product_id)
"""


def delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery times and the number of orders with support tickets per order month."""
    return fulfilment.delivery_times(
        read_raw(spark, data_dir, "orders"),
        read_raw(spark, data_dir, "shipments"),
        read_raw(spark, data_dir, "tickets"),
    )


DELIVERY_TIMES_SQL = f"""
WITH placed AS (
    SELECT order_id, min(order_time) AS placed_at FROM {sql.PARSED_ORDERS}
    WHERE order_id IS NOT NULL AND order_time IS NOT NULL GROUP BY order_id
),
arrived AS (
    SELECT order_id, max(delivery_date) AS arrived_at FROM shop_shipments
    WHERE status = 'delivered' GROUP BY order_id
),
journeys AS (
    SELECT placed_at, order_id IN (SELECT order_id FROM shop_tickets) AS has_ticket,
        CASE WHEN arrived_at >= placed_at
            THEN (epoch_us(arrived_at) - epoch_us(placed_at)) END AS micros
    FROM placed LEFT JOIN arrived USING (order_id)
)
SELECT {sql.month_start("placed_at")} AS order_month, count(*) AS order_count,
    count(micros) AS delivered_orders, avg(micros) / 86400e6 AS mean_days,
    median(micros) / 86400e6 AS median_days, count(*) FILTER (has_ticket) AS orders_with_ticket
FROM journeys GROUP BY 1
"""
