"""Run the sales and clickstream report jobs, each against a newly written clean layer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.cleaning import drop_missing
from tillworks.operators.frames import literal_frame, make_struct, union_with_label
from tillworks.plans import reports
from tillworks.plans.clean_layer import store_clean_layer
from tillworks.queries import sql_parts as sql
from tillworks.queries.clickstream import BOUNCE_RATE_SQL, MOST_VIEWED_PRODUCTS_SQL
from tillworks.queries.customers import (
    CUSTOMER_LIFETIME_VALUE_SQL,
    REPEAT_CUSTOMER_RATE_SQL,
)
from tillworks.queries.inputs import read_raw_tables
from tillworks.queries.products import CATEGORY_ORDER_REVENUE_SQL
from tillworks.queries.sales import DAILY_SALES_SQL
from tillworks.workspace import new_scratch_path


def sales_kpi_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales report job and return its KPI and each report's row count and total."""
    clean_dir = new_scratch_path(spark, "clean")
    store_clean_layer(
        spark, read_raw_tables(spark, data_dir, *reports.SALES_TABLES), clean_dir
    )
    result = reports.run_sales_reports(
        spark, clean_dir, new_scratch_path(spark, "reports")
    )
    totals = {}
    for name, df in result.stored.items():
        _, amount_column = reports.REPORTS[name]
        total = F.sum(F.col(amount_column).cast("decimal(38,2)")).cast("double")
        totals[name] = df.agg(F.count("*").alias("row_count"), total.alias("total"))
    for name, value in result.kpis.items():
        kpi = make_struct(row_count=1, total=F.lit(value).cast("double"))
        totals[name] = literal_frame(spark, [kpi])
    return union_with_label("report", totals)


def _report_total_sql(name: str, query: str, amount_column: str) -> str:
    total = f"CAST(sum({sql.round_to_cents(amount_column)}) AS DOUBLE)"
    return f"SELECT '{name}' AS report, count(*) AS row_count, {total} AS total FROM ({query})"


SALES_KPI_REPORTS_SQL = sql.union_all(
    [
        _report_total_sql("daily_sales", DAILY_SALES_SQL, "daily_sales"),
        _report_total_sql(
            "customer_lifetime_value", CUSTOMER_LIFETIME_VALUE_SQL, "lifetime_value"
        ),
        _report_total_sql(
            "category_order_revenue", CATEGORY_ORDER_REVENUE_SQL, "category_revenue"
        ),
        f"""SELECT 'repeat_customer_rate', 1, repeat_customer_percentage
        FROM ({REPEAT_CUSTOMER_RATE_SQL})""",
    ]
)


def clickstream_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the clickstream report job and return its KPIs and summary metrics from its reports."""
    clean_dir = new_scratch_path(spark, "clean")
    raw_tables = read_raw_tables(spark, data_dir, *reports.CLICKSTREAM_TABLES)
    events = store_clean_layer(spark, raw_tables, clean_dir)["events"]
    result = reports.run_clickstream_reports(
        spark, clean_dir, new_scratch_path(spark, "reports")
    )
    no_traffic = drop_missing(events, ["session_id", "event_id"]).isEmpty()

    def get_traffic_pct(device: str) -> Column:
        device_traffic = result.stored["device_traffic"].filter(
            F.col("device") == device
        )
        traffic_pct = device_traffic.agg(F.max("traffic_pct")).scalar()
        return F.coalesce(traffic_pct, F.lit(None if no_traffic else 0.0)).alias(
            f"{device}_pct"
        )

    return (
        result.stored["most_viewed_products"]
        .filter(F.col("views") > 0)
        .agg(
            F.lit(result.kpis["session_count"]).cast("bigint").alias("total_sessions"),
            F.lit(result.kpis["bounce_rate"]).cast("double").alias("bounce_rate"),
            F.min_by("product_id", F.struct(-F.col("views"), "product_id")).alias(
                "top_product_id"
            ),
            F.sum("views").alias("top_ten_views"),
        )
        .select("*", get_traffic_pct("mobile"), get_traffic_pct("desktop"))
    )


CLICKSTREAM_REPORTS_SQL = f"""
WITH viewed AS (SELECT * FROM ({MOST_VIEWED_PRODUCTS_SQL}) WHERE views > 0),
traffic AS (
    SELECT device FROM {sql.CLEAN_EVENTS} LEFT JOIN {sql.CLEAN_SESSIONS} USING (session_id)
    WHERE session_id IS NOT NULL AND event_id IS NOT NULL
)
SELECT total_sessions, bounce_rate,
    (SELECT product_id FROM viewed ORDER BY views DESC, product_id LIMIT 1) AS top_product_id,
    (SELECT CAST(sum(views) AS BIGINT) FROM viewed) AS top_ten_views,
    (SELECT 100 * count(*) FILTER (device = 'mobile') / nullif(count(*), 0) FROM traffic)
        AS mobile_pct,
    (SELECT 100 * count(*) FILTER (device = 'desktop') / nullif(count(*), 0) FROM traffic)
        AS desktop_pct
FROM ({BOUNCE_RATE_SQL})
"""
