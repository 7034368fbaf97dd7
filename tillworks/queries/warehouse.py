"""Warehouse queries: staging views, data quality checks and the full build."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.warehouse import describe_warehouse, list_layer_models
from tillworks.queries import customers, products, sales
from tillworks.queries import sql_parts as sql
from tillworks.queries.inputs import SCHEMA_PREFIX, create_warehouse


def _build_staging_model(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    model = f"stg_{table}"
    return create_warehouse(spark, data_dir, table).build([model]).published[model]


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``stg_customers`` view: rename columns, normalize country, parse sign-up date."""
    return _build_staging_model(spark, data_dir, "customers")


STAGE_CUSTOMERS_SQL = f"""
SELECT customer_id, name AS customer_name, email AS customer_email,
    upper(trim(country, ' ')) AS country, age,
    CAST({sql.parse_timestamp("signup_date || ' 00:00:00'")} AS DATE) AS signup_date, marketing_opt_in
FROM shop_customers
"""


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``stg_orders`` view: parse order time and normalize country."""
    return _build_staging_model(spark, data_dir, "orders")


STAGE_ORDERS_SQL = f"""
SELECT {sql.ORDER_COLUMNS}
FROM (SELECT * REPLACE (upper(trim(country, ' ')) AS country) FROM {sql.PARSED_ORDERS})
"""


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``stg_products`` view: trim names, normalize categories, round amounts to cents."""
    return _build_staging_model(spark, data_dir, "products")


STAGE_PRODUCTS_SQL = f"""
SELECT product_id, trim(name, ' ') AS product_name, upper(trim(category, ' ')) AS category,
    {sql.round_to_cents("price_usd", 10)} AS price_usd, {sql.round_to_cents("cost_usd", 10)} AS cost_usd
FROM shop_products
"""


def stage_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``stg_order_items`` view: cast quantity and price, and add a line total."""
    return _build_staging_model(spark, data_dir, "order_items")


STAGE_ORDER_ITEMS_SQL = f"""
SELECT order_id, product_id, TRY_CAST(i.quantity AS INT) AS quantity,
    {sql.round_to_cents("i.unit_price_usd", 10)} AS unit_price_usd,
    TRY_CAST({sql.line_total("i.quantity", "i.unit_price_usd")} AS DECIMAL(10, 2)) AS line_total_usd
FROM shop_order_items i
"""


_MODEL_SQL = {
    "stg_customers": STAGE_CUSTOMERS_SQL,
    "stg_orders": STAGE_ORDERS_SQL,
    "stg_products": STAGE_PRODUCTS_SQL,
    "stg_order_items": STAGE_ORDER_ITEMS_SQL,
    "int_customer_revenue": customers.CUSTOMER_REVENUE_SQL,
    "int_monthly_sales": sales.MONTHLY_SALES_GROWTH_SQL,
    "int_consecutive_month_customers": customers.CONSECUTIVE_MONTH_CUSTOMERS_SQL,
    "int_products_never_ordered": products.PRODUCTS_NEVER_ORDERED_SQL,
    "int_category_revenue": products.CATEGORY_REVENUE_SHARE_SQL,
    "mart_rank_customers": customers.RANK_CUSTOMERS_SQL,
    "mart_running_total_sales_month": sales.RUNNING_MONTHLY_SALES_SQL,
    "mart_highest_selling_product": products.TOP_PRODUCT_PER_CATEGORY_SQL,
    "mart_rolling_average_seven_days": sales.ROLLING_SALES_AVERAGE_SQL,
}


def _suite_sql(**checks_by_model: dict) -> str:
    return sql.union_all(
        f"SELECT '{model}' AS model, * FROM ({sql.check_failure_counts(_MODEL_SQL[model], **checks)})"
        for model, checks in checks_by_model.items()
    )


def staging_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts for the 24 declared checks on the staging views."""
    return create_warehouse(spark, data_dir).check(list_layer_models("staging"))


STAGING_CHECK_SUITE_SQL = _suite_sql(
    stg_customers=dict(
        not_null="customer_id customer_name customer_email",
        unique="customer_id customer_email",
    ),
    stg_orders=dict(
        not_null="order_id customer_id total_usd",
        unique="order_id",
        relationships={"customer_id": "shop_customers"},
        accepted_range={"total_usd": ">= 0.01"},
    ),
    stg_products=dict(not_null="product_id product_name category", unique="product_id"),
    stg_order_items=dict(
        not_null="order_id product_id quantity unit_price_usd line_total_usd",
        relationships={"order_id": "shop_orders", "product_id": "shop_products"},
        accepted_range={"quantity": ">= 1", "unit_price_usd": ">= 0.01"},
    ),
)


def intermediate_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts for the 18 declared checks on the intermediate views."""
    return create_warehouse(spark, data_dir).check(list_layer_models("intermediate"))


_CUSTOMER_KEY_CHECKS = dict(
    unique="customer_id", relationships={"customer_id": "shop_customers"}
)
_MONTHLY_TOTALS_CHECKS = dict(
    not_null="sales_year sales_month total_sales",
    accepted_range={"sales_month": "BETWEEN 1 AND 12"},
)

INTERMEDIATE_CHECK_SUITE_SQL = _suite_sql(
    int_category_revenue=dict(not_null="category total_sales"),
    int_consecutive_month_customers=dict(_CUSTOMER_KEY_CHECKS, not_null="customer_id"),
    int_customer_revenue=dict(
        _CUSTOMER_KEY_CHECKS,
        not_null="customer_id total_revenue",
        accepted_range={"total_revenue": ">= 0"},
    ),
    int_monthly_sales=_MONTHLY_TOTALS_CHECKS,
    int_products_never_ordered=dict(
        not_null="product_id product_name",
        unique="product_id",
        relationships={"product_id": "shop_products"},
    ),
)


def mart_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts for the 13 declared checks on the materialized marts."""
    return create_warehouse(spark, data_dir).check(list_layer_models("marts"))


MART_CHECK_SUITE_SQL = _suite_sql(
    mart_highest_selling_product=dict(not_null="category product_name"),
    mart_rank_customers=dict(
        _CUSTOMER_KEY_CHECKS, not_null="customer_id total_revenue"
    ),
    mart_rolling_average_seven_days=dict(
        not_null="sales_date daily_revenue", unique="sales_date"
    ),
    mart_running_total_sales_month=_MONTHLY_TOTALS_CHECKS,
)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 13 models in an empty warehouse; return row and check failure counts per model."""
    return create_warehouse(spark, data_dir).build().summary()


_ROW_COUNTS = sql.union_all(
    f"SELECT '{model}' AS model, count(*) AS row_count FROM ({statement})"
    for model, statement in _MODEL_SQL.items()
)

WAREHOUSE_BUILD_SQL = f"""
SELECT model,
    CASE WHEN model LIKE 'stg%' THEN 'staging' WHEN model LIKE 'int%' THEN 'intermediate'
        ELSE 'marts' END AS layer,
    CASE WHEN model NOT LIKE 'mart%' THEN 'view' WHEN model LIKE '%rolling%' THEN 'incremental'
        ELSE 'table' END AS materialized,
    row_count, CAST(sum(failures) AS BIGINT) AS failures
FROM ({_ROW_COUNTS})
JOIN (
    {sql.union_all([STAGING_CHECK_SUITE_SQL, INTERMEDIATE_CHECK_SUITE_SQL, MART_CHECK_SUITE_SQL])})
    USING (model)
GROUP BY model, row_count
"""


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse and return its data dictionary, read from a new session."""
    create_warehouse(spark, data_dir).build()
    return describe_warehouse(spark.newSession(), SCHEMA_PREFIX)
