"""Spark SQL definitions of the intermediate models, since permanent views are stored as SQL text.

Each view matches the corresponding report in ``tillworks.analytics`` and uses the same plan,
aggregating before joining. ``{name}`` is a placeholder for the catalog name of a source or a
staging view.
"""

from tillworks.functions.sql_text import cents, to_dollars, rounded_percentage

CUSTOMER_REVENUE = f"""
SELECT customer_id, {to_dollars(f"sum({cents('total_usd')})")} AS total_revenue
FROM {{stg_orders}}
GROUP BY customer_id
ORDER BY total_revenue DESC NULLS LAST, customer_id NULLS LAST
"""

MONTHLY_SALES = f"""
WITH months AS (
    SELECT trunc(date(order_time), 'month') AS first_day, sum({cents("total_usd")}) AS cents
    FROM {{stg_orders}}
    GROUP BY 1
)
SELECT year(first_day) AS sales_year, month(first_day) AS sales_month,
    {to_dollars("cents")} AS total_sales, {to_dollars("previous")} AS previous_month_sales,
    {rounded_percentage("cents - previous", "previous")} AS sales_growth_percentage
FROM (SELECT *, lag(cents) OVER (ORDER BY first_day NULLS LAST) AS previous FROM months)
"""

CONSECUTIVE_MONTH_CUSTOMERS = """
WITH active AS (
    SELECT customer_id, collect_set(trunc(date(order_time), 'month')) AS months
    FROM {stg_orders}
    GROUP BY customer_id
)
SELECT customer_id
FROM active
WHERE arrays_overlap(months, transform(months, first_day -> add_months(first_day, 1)))
"""

PRODUCTS_NEVER_ORDERED = """
SELECT product_id, product_name
FROM {stg_products}
ANTI JOIN (SELECT DISTINCT product_id FROM {stg_order_items}) USING (product_id)
"""

# Reads order lines from the source: staging would lose quantities or prices that overflow its types.
CATEGORY_REVENUE = f"""
WITH sold AS (
    SELECT product_id, sum(cast(quantity AS decimal(19, 0)) * {cents("unit_price_usd")}) AS cents
    FROM {{order_items}}
    GROUP BY product_id
),
listed AS (
    SELECT product_id, category, count(*) AS listings
    FROM {{stg_products}}
    GROUP BY product_id, category
),
categories AS (
    SELECT category, sum(cents * listings) AS cents
    FROM listed LEFT JOIN sold USING (product_id)
    GROUP BY category
)
SELECT category, {to_dollars("cents")} AS total_sales,
    {rounded_percentage("cents", "all_cents")} AS revenue_contribution
FROM (SELECT *, (SELECT sum(cents) FROM categories) AS all_cents FROM categories)
ORDER BY total_sales DESC NULLS LAST, category NULLS LAST
"""
