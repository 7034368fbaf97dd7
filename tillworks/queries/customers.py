"""Customer revenue, ranking and retention queries."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import customers, identity, retention
from tillworks.functions.times import DateTimeLike
from tillworks.queries import sql_parts as sql
from tillworks.queries.inputs import (
    read_cleaned,
    create_scratch_catalog,
    read_raw,
    read_staged,
)


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue per customer, highest first."""
    return customers.customer_revenue(read_staged(spark, data_dir, "orders"))


CUSTOMER_REVENUE_SQL = f"""
SELECT customer_id, CAST({sql.TOTAL_SALES} AS DOUBLE) AS total_revenue
FROM shop_orders GROUP BY customer_id ORDER BY total_revenue DESC NULLS LAST, customer_id NULLS LAST
"""


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue."""
    return customers.top_customers(read_staged(spark, data_dir, "orders"))


TOP_CUSTOMERS_SQL = f"{CUSTOMER_REVENUE_SQL} LIMIT 10"


def rank_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by revenue and publish the result as a table."""
    ranked = customers.rank_customers(customer_revenue(spark, data_dir))
    return create_scratch_catalog(spark).publish_table(ranked, "rank_customers")


RANK_CUSTOMERS_SQL = f"""
SELECT *, rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS customer_rank
FROM ({CUSTOMER_REVENUE_SQL})
"""


def revenue_by_customer_name(
    spark: SparkSession, data_dir: str, since: DateTimeLike = "2025-01-01"
) -> DataFrame:
    """Return revenue per customer name for orders placed on or after ``since``."""
    return customers.revenue_by_customer_name(
        read_raw(spark, data_dir, "orders"),
        read_raw(spark, data_dir, "customers"),
        since,
    )


REVENUE_BY_CUSTOMER_NAME_SQL = f"""
SELECT name, CAST({sql.TOTAL_SALES} AS DOUBLE) AS total_revenue
FROM {sql.PARSED_ORDERS} JOIN shop_customers USING (customer_id)
WHERE order_time >= TIMESTAMP '2025-01-01' GROUP BY name
"""


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's total spend to date from cleaned orders."""
    return customers.customer_lifetime_value(read_cleaned(spark, data_dir, "orders"))


CUSTOMER_LIFETIME_VALUE_SQL = f"""
SELECT customer_id, CAST({sql.TOTAL_SALES} AS DOUBLE) AS lifetime_value
FROM {sql.CLEAN_ORDERS} GROUP BY customer_id
"""


def repeat_customer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of purchasing customers with more than one order."""
    return customers.repeat_customer_rate(read_cleaned(spark, data_dir, "orders"))


REPEAT_CUSTOMER_RATE_SQL = f"""
SELECT count(*) AS customers, count(*) FILTER (n > 1) AS repeat_customers,
    100 * count(*) FILTER (n > 1) / nullif(count(*), 0) AS repeat_customer_percentage
FROM (SELECT count(*) AS n FROM {sql.CLEAN_ORDERS} GROUP BY customer_id)
"""


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue share over customers ranked by revenue (a Pareto curve)."""
    return customers.revenue_concentration(read_cleaned(spark, data_dir, "orders"))


REVENUE_CONCENTRATION_SQL = f"""
SELECT customer_id, CAST(sales AS DOUBLE) AS total_revenue,
    row_number() OVER best_first AS customer_position,
    CAST(sum(sales) OVER best_first AS DOUBLE) AS cumulative_revenue,
    CAST(sum(sales) OVER best_first * 10000 AS DOUBLE) / CAST(sum(sales) OVER () * 100 AS DOUBLE)
        AS cumulative_pct
FROM (SELECT customer_id, {sql.TOTAL_SALES} AS sales FROM {sql.CLEAN_ORDERS} GROUP BY customer_id)
WHERE customer_id <> 0 AND sales > 0
WINDOW best_first AS (ORDER BY sales DESC, customer_id)
"""


def customer_profile_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a table of spend, order dates, and session and ticket counts per customer."""
    profiles = customers.customer_profiles(
        read_raw(spark, data_dir, "customers"),
        read_cleaned(spark, data_dir, "orders"),
        read_raw(spark, data_dir, "sessions"),
        read_raw(spark, data_dir, "tickets"),
    )
    return create_scratch_catalog(spark).publish_table(
        profiles, "customer_profile_mart"
    )


CUSTOMER_PROFILE_MART_SQL = f"""
SELECT c.customer_id, count(order_id) AS order_count,
    CAST(coalesce({sql.TOTAL_SALES}, 0) AS DOUBLE) AS lifetime_value,
    CAST(min(order_time) AS DATE) AS first_order_date,
    CAST(max(order_time) AS DATE) AS last_order_date,
    (SELECT count(DISTINCT session_id) FROM shop_sessions s WHERE s.customer_id = c.customer_id)
        AS session_count,
    (SELECT count(DISTINCT ticket_id) FROM shop_tickets t WHERE t.customer_id = c.customer_id)
        AS ticket_count
FROM (SELECT DISTINCT customer_id FROM shop_customers WHERE customer_id IS NOT NULL) c
LEFT JOIN {sql.CLEAN_ORDERS} o ON o.customer_id = c.customer_id
GROUP BY c.customer_id
"""

_ACTIVE_MONTHS = f"""(
    SELECT DISTINCT customer_id, {sql.month_start("order_time")} AS active_month
    FROM {sql.PARSED_ORDERS} WHERE order_time IS NOT NULL
)"""


def consecutive_month_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who ordered in two consecutive calendar months."""
    return retention.consecutive_month_customers(read_staged(spark, data_dir, "orders"))


CONSECUTIVE_MONTH_CUSTOMERS_SQL = f"""
SELECT DISTINCT a.customer_id
FROM {_ACTIVE_MONTHS} a JOIN {_ACTIVE_MONTHS} b
    ON a.customer_id IS NOT DISTINCT FROM b.customer_id
    AND b.active_month = a.active_month + INTERVAL 1 MONTH
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first order month."""
    return retention.cohort_retention(read_staged(spark, data_dir, "orders"))


COHORT_RETENTION_SQL = f"""
WITH members AS (
    SELECT customer_id, min(active_month) AS cohort_month,
        count(*) OVER (PARTITION BY min(active_month)) AS cohort_size
    FROM {_ACTIVE_MONTHS} WHERE customer_id <> 0 GROUP BY customer_id
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, active_month) AS INT) AS months_since,
    cohort_size, count(*) AS active_customers, 100 * count(*) / cohort_size AS retention_pct
FROM members JOIN {_ACTIVE_MONTHS} USING (customer_id)
GROUP BY cohort_month, active_month, cohort_size
"""


def customer_month_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's longest streak of consecutive months with orders."""
    return retention.month_streaks(read_staged(spark, data_dir, "orders"))


CUSTOMER_MONTH_STREAKS_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY active_month) AS n,
        count(*) OVER (PARTITION BY customer_id) AS active_months
    FROM {_ACTIVE_MONTHS} WHERE customer_id <> 0
)
SELECT a.customer_id, CAST(a.active_months AS INT) AS active_months,
    CAST(b.n - a.n + 1 AS INT) AS longest_streak, a.active_month AS streak_start
FROM numbered a JOIN numbered b ON a.customer_id = b.customer_id AND b.n >= a.n
    AND date_diff('month', a.active_month, b.active_month) = b.n - a.n
QUALIFY row_number() OVER (PARTITION BY a.customer_id ORDER BY b.n - a.n DESC, a.n) = 1
"""


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of accounts linked by shared email addresses."""
    return identity.identity_clusters(read_raw(spark, data_dir, "customers"))


CUSTOMER_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE held AS (
    SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS email
    FROM shop_customers WHERE customer_id IS NOT NULL
),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM held a JOIN held b USING (email) WHERE email NOT IN ('', 'guest@shop.example')
),
reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM held
    UNION SELECT customer_id, other FROM reach JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reach GROUP BY customer_id
"""
