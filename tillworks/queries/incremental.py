"""Backfill the incremental tables by replaying source rows in batches split by ingestion time."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.times import DateTimeLike
from tillworks.operators.cleaning import filter_time_range
from tillworks.plans.customer_history import CustomerHistory
from tillworks.plans.incremental import (
    CustomerRevenueSummary,
    OrderStore,
    RollingAverageMart,
)
from tillworks.queries import sql_parts as sql
from tillworks.queries.inputs import read_raw
from tillworks.schemas import LOADED_AT
from tillworks.workspace import new_scratch_path

FIRST_CUT, SECOND_CUT = "2025-12-01", "2025-12-16"


def rolling_average_refresh(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[DateTimeLike] = (FIRST_CUT, SECOND_CUT),
) -> DataFrame:
    """Refresh the rolling-average mart at each cutoff, then with all orders, and return it."""
    orders = read_raw(spark, data_dir, "orders")
    mart = RollingAverageMart(spark, new_scratch_path(spark, "rolling-average"))
    for run_id, cut in enumerate([*cuts, None], start=1):
        mart.refresh(filter_time_range(orders, LOADED_AT, end=cut), run_id=run_id)
    return mart.read()


def _refresh_sql(run: int, ingestion_filter: str) -> str:
    return f"""
    cutoff{run} AS (SELECT max(sales_date) - 7 AS since FROM state{run - 1}),
    fresh{run} AS (
        SELECT CAST(order_time AS DATE) AS sales_date, {sql.TOTAL_SALES} AS sales
        FROM {sql.PARSED_ORDERS}, cutoff{run}
        WHERE {ingestion_filter} AND (since IS NULL OR order_time >= since) GROUP BY 1
    ),
    state{run} AS MATERIALIZED (
        SELECT sales_date, sales, run, CASE WHEN run < {run} THEN mean
            ELSE avg(sales) OVER (ORDER BY sales_date NULLS LAST ROWS 6 PRECEDING) END AS mean
        FROM (
            SELECT * FROM state{run - 1} s WHERE NOT EXISTS (
                SELECT 1 FROM fresh{run} f WHERE f.sales_date IS NOT DISTINCT FROM s.sales_date)
            UNION ALL BY NAME SELECT *, {run} AS run FROM fresh{run})
    )"""


ROLLING_AVERAGE_REFRESH_SQL = f"""
WITH state0 AS (
    SELECT NULL::DATE AS sales_date, NULL::DECIMAL(38, 2) AS sales, 0 AS run, NULL::DOUBLE AS mean
    WHERE false
),
{_refresh_sql(1, f"ingestion_timestamp < '{FIRST_CUT}'")},
{_refresh_sql(2, f"ingestion_timestamp < '{SECOND_CUT}'")},
{_refresh_sql(3, "true")}
SELECT sales_date, CAST(sales AS DOUBLE) AS daily_revenue, mean AS rolling_7day_avg,
    run AS written_by_run
FROM state3
"""


def orders_upsert_by_key(
    spark: SparkSession, data_dir: str, cut: DateTimeLike = FIRST_CUT
) -> DataFrame:
    """Load orders ingested before the cutoff, upsert the later rows by key and return the result."""
    orders = read_raw(spark, data_dir, "orders")
    store = OrderStore(spark, new_scratch_path(spark, "order-store"))
    store.load(filter_time_range(orders, LOADED_AT, end=cut))
    store.apply(filter_time_range(orders, LOADED_AT, start=cut))
    return store.read()


ORDERS_UPSERT_BY_KEY_SQL = f"""
WITH keyed AS (FROM shop_orders WHERE order_id IS NOT NULL),
early AS (FROM keyed WHERE ingestion_timestamp < '{FIRST_CUT}'),
updates AS (FROM keyed WHERE ingestion_timestamp >= '{FIRST_CUT}')
SELECT *, 'kept' AS row_state FROM early WHERE order_id NOT IN (SELECT order_id FROM updates)
UNION ALL
SELECT *, CASE WHEN order_id IN (SELECT order_id FROM early) THEN 'replaced' ELSE 'inserted' END
FROM updates
"""


def customer_revenue_refresh(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[DateTimeLike] = (FIRST_CUT, SECOND_CUT),
) -> DataFrame:
    """Build the customer revenue summary incrementally from loads split at the cutoffs.

    Each run replays the previous load before its own, in case the previous run was interrupted.
    """
    orders = read_raw(spark, data_dir, "orders")
    loads = [
        filter_time_range(orders, LOADED_AT, *time_range)
        for time_range in pairwise([None, *cuts, None])
    ]
    summary = CustomerRevenueSummary(spark, new_scratch_path(spark, "customer-revenue"))
    for run in range(1, len(loads) + 1):
        for load_id in range(max(run - 1, 1), run + 1):
            summary.add_load(load_id, loads[load_id - 1])
    return summary.read()


CUSTOMER_REVENUE_REFRESH_SQL = f"""
SELECT customer_id, count(*) AS order_rows, CAST({sql.TOTAL_SALES} AS DOUBLE) AS total_revenue,
    max(CASE WHEN ingestion_timestamp < '{FIRST_CUT}' THEN 1
        WHEN ingestion_timestamp < '{SECOND_CUT}' THEN 2 ELSE 3 END) AS last_load
FROM shop_orders GROUP BY customer_id
"""


def customer_history(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[DateTimeLike] = (FIRST_CUT, SECOND_CUT),
) -> DataFrame:
    """Build the SCD Type 2 customer history incrementally from loads split at the cutoffs."""
    customers = read_raw(spark, data_dir, "customers")
    history = CustomerHistory(spark, new_scratch_path(spark, "customer-history"))
    for load_id, time_range in enumerate(pairwise([None, *cuts, None]), start=1):
        history.add_load(load_id, filter_time_range(customers, LOADED_AT, *time_range))
    return history.read()


_ATTRIBUTE_COLUMNS = sql.CUSTOMER_COLUMNS.removeprefix("customer_id, ")

CUSTOMER_HISTORY_SQL = f"""
WITH loaded AS (
    SELECT *, to_json(struct_pack({_ATTRIBUTE_COLUMNS}))::VARCHAR AS state
    FROM {sql.CLEAN_CUSTOMERS} WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, ingestion_timestamp
        ORDER BY {_ATTRIBUTE_COLUMNS.replace(",", " DESC NULLS LAST,")} DESC NULLS LAST) = 1
),
changed AS (
    FROM loaded QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp)
)
SELECT customer_id, CAST(row_number() OVER in_time AS INT) AS version, {_ATTRIBUTE_COLUMNS},
    ingestion_timestamp AS valid_from, lead(ingestion_timestamp) OVER in_time AS valid_to
FROM changed WINDOW in_time AS (PARTITION BY customer_id ORDER BY ingestion_timestamp)
"""
