"""Time-series sales queries."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import sales
from tillworks.analytics.attribution import source_attribution
from tillworks.queries import sql_parts as sql
from tillworks.queries.inputs import (
    read_cleaned,
    create_scratch_catalog,
    read_raw,
    read_staged,
)

_MONTHLY_SALES = f"""(
    SELECT CAST(year(order_time) AS INT) AS sales_year,
        CAST(month(order_time) AS INT) AS sales_month, {sql.TOTAL_SALES} AS sales
    FROM {sql.PARSED_ORDERS} GROUP BY 1, 2
)"""


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales and their growth over the previous month that had orders."""
    return sales.monthly_sales_growth(read_staged(spark, data_dir, "orders"))


MONTHLY_SALES_GROWTH_SQL = f"""
SELECT sales_year, sales_month, CAST(sales AS DOUBLE) AS total_sales,
    CAST(previous AS DOUBLE) AS previous_month_sales,
    {sql.rounded_percentage("sales - previous", "previous")} AS sales_growth_percentage
FROM (
    SELECT *, lag(sales) OVER (ORDER BY sales_year NULLS LAST, sales_month) AS previous
    FROM {_MONTHLY_SALES})
"""


def running_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of monthly sales and publish it as a table."""
    running_totals = sales.running_monthly_sales(
        sales.monthly_sales(read_staged(spark, data_dir, "orders"))
    )
    return create_scratch_catalog(spark).publish_table(
        running_totals, "running_monthly_sales"
    )


RUNNING_MONTHLY_SALES_SQL = f"""
SELECT sales_year, sales_month, CAST(sales AS DOUBLE) AS total_sales,
    CAST(sum(sales) OVER (ORDER BY sales_year NULLS LAST, sales_month) AS DOUBLE)
        AS running_total_sales_month
FROM {_MONTHLY_SALES}
"""


def rolling_sales_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and its rolling average over the last seven days that had orders."""
    return sales.rolling_sales_average(read_staged(spark, data_dir, "orders"))


ROLLING_SALES_AVERAGE_SQL = f"""
SELECT sales_date, CAST(sales AS DOUBLE) AS daily_revenue,
    avg(sales) OVER (ORDER BY sales_date NULLS LAST ROWS 6 PRECEDING) AS rolling_7day_avg
FROM (
    SELECT CAST(order_time AS DATE) AS sales_date, {sql.TOTAL_SALES} AS sales
    FROM {sql.PARSED_ORDERS} GROUP BY 1)
"""


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per calendar day from cleaned orders."""
    return sales.daily_sales(read_cleaned(spark, data_dir, "orders"))


DAILY_SALES_SQL = f"""
SELECT CAST(order_time AS DATE) AS date, CAST({sql.TOTAL_SALES} AS DOUBLE) AS daily_sales
FROM {sql.CLEAN_ORDERS} WHERE order_time IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def sales_breakdown_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over month, country, device and source, and publish it as a table."""
    cube = sales.sales_breakdown(read_cleaned(spark, data_dir, "orders"))
    return create_scratch_catalog(spark).publish_table(cube, "sales_breakdown_cube")


SALES_BREAKDOWN_CUBE_SQL = f"""
SELECT CAST(grouping(sales_month, country, device, source) AS INT) AS rolled_up,
    sales_month, country, device, source, count(*) AS order_count,
    count(DISTINCT nullif(customer_id, 0)) AS buyers, CAST({sql.TOTAL_SALES} AS DOUBLE) AS total_sales
FROM (
    SELECT {sql.month_start("order_time")} AS sales_month, upper(trim(country, ' ')) AS country,
        device, source, customer_id, total_usd
    FROM {sql.CLEAN_ORDERS})
GROUP BY CUBE (sales_month, country, device, source) HAVING count(*) > 0
"""


def order_source_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute orders to first-touch and last-touch sources with a one-week lookback window."""
    return source_attribution(
        read_cleaned(spark, data_dir, "orders"), read_raw(spark, data_dir, "sessions")
    )


ORDER_SOURCE_ATTRIBUTION_SQL = f"""
WITH placed AS MATERIALIZED (SELECT row_number() OVER () AS n, * FROM {sql.CLEAN_ORDERS}),
touches AS (
    SELECT customer_id, source, {sql.parse_timestamp("start_time")} AS started
    FROM shop_sessions WHERE customer_id <> 0 AND source IS NOT NULL
),
credited AS (
    SELECT n, total_usd,
        first(t.source ORDER BY started, t.source) AS first_touch,
        first(t.source ORDER BY started DESC, t.source) AS last_touch
    FROM placed p LEFT JOIN touches t ON t.customer_id = p.customer_id
        AND started BETWEEN order_time - INTERVAL 168 HOUR AND order_time
    GROUP BY n, total_usd
)
SELECT model, source, count(*) AS order_count, CAST({sql.TOTAL_SALES} AS DOUBLE) AS revenue
FROM (
    SELECT 'first_touch' AS model, first_touch AS source, total_usd FROM credited
    UNION ALL SELECT 'last_touch', last_touch, total_usd FROM credited)
GROUP BY model, source
"""


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of order value per month."""
    return sales.order_value_quantiles(read_cleaned(spark, data_dir, "orders"))
