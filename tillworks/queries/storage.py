"""Queries for storage layouts, file formats and CSV ingestion from franchise stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.analytics.customers import revenue_by_account
from tillworks.analytics.sales import total_cents
from tillworks.functions.money import to_dollars
from tillworks.functions.times import DateTimeLike, period_column_name
from tillworks.operators.cleaning import parse_timestamps
from tillworks.operators.frames import union_with_label
from tillworks.plans import clean_layer
from tillworks.plans.csv_intake import LANDING_SCHEMAS, IngestResult, ingest_csv_files
from tillworks.queries import sql_parts as sql
from tillworks.queries.inputs import read_cleaned, create_scratch_catalog, read_raw
from tillworks.session import get_shuffle_partitions
from tillworks.sources import csv_drops, layouts
from tillworks.workspace import new_scratch_path


def _read_parsed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_timestamps(read_raw(spark, data_dir, "orders"), ["order_time"])


def orders_month_partitioned(
    spark: SparkSession, data_dir: str, since: DateTimeLike = "2025-01-01"
) -> DataFrame:
    """Partition orders by month; return monthly row counts, sales and counts from ``since`` on."""
    path = new_scratch_path(spark, "orders-by-month")
    stored_orders = layouts.write_time_partitioned(
        _read_parsed_orders(spark, data_dir), path, "order_time"
    )
    recent_orders = layouts.read_time_range(
        spark, path, "order_time", since, schema=stored_orders.schema
    )
    month = F.col(period_column_name("order_time", "month")).alias("order_month")
    return (
        stored_orders.groupBy(month)
        .agg(
            F.count("*").alias("row_count"),
            to_dollars(total_cents()).alias("total_sales"),
        )
        .join(
            recent_orders.groupBy(month).agg(F.count("*").alias("rows_since")),
            "order_month",
            "left",
        )
        .fillna(0, ["rows_since"])
    )


ORDERS_MONTH_PARTITIONED_SQL = f"""
SELECT {sql.month_start("order_time")} AS order_month, count(*) AS row_count,
    CAST({sql.TOTAL_SALES} AS DOUBLE) AS total_sales,
    count(*) FILTER (order_time >= TIMESTAMP '2025-01-01') AS rows_since
FROM {sql.PARSED_ORDERS} GROUP BY 1
"""


def orders_clustered_by_customer(
    spark: SparkSession, data_dir: str, since: DateTimeLike = "2025-01-01"
) -> DataFrame:
    """Write orders clustered by customer and time, then query recent revenue per account."""
    catalog = create_scratch_catalog(spark)
    table = "orders_by_customer"
    num_buckets = get_shuffle_partitions(spark)
    layouts.write_clustered(
        _read_parsed_orders(spark, data_dir),
        catalog,
        table,
        "customer_id",
        "order_time",
        num_buckets,
    )
    customers = read_raw(spark, data_dir, "customers")
    return layouts.query_clustered(
        catalog,
        table,
        "customer_id",
        lambda orders: revenue_by_account(orders, customers, since),
    )


ORDERS_CLUSTERED_BY_CUSTOMER_SQL = f"""
SELECT customer_id, name, count(*) AS order_rows, CAST({sql.TOTAL_SALES} AS DOUBLE) AS total_revenue
FROM {sql.PARSED_ORDERS}
JOIN (SELECT customer_id, min(name) AS name FROM shop_customers GROUP BY 1) USING (customer_id)
WHERE order_time >= TIMESTAMP '2025-01-01' GROUP BY customer_id, name
"""


def storage_size_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the storage size of the cleaned events as CSV and as Parquet."""
    events = read_cleaned(spark, data_dir, "events")
    return clean_layer.compare_format_sizes(events, new_scratch_path(spark, "formats"))


def _ingest(spark: SparkSession, data_dir: str, dataset: str) -> IngestResult:
    files = read_raw(spark, data_dir, "csv_files")
    return ingest_csv_files(
        files, dataset, new_scratch_path(spark, f"dropped-{dataset}")
    )


def csv_ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stores' order files into the declared schema, regardless of their headers."""
    return _ingest(spark, data_dir, "orders").accepted


def csv_ingest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stores' customer files into the declared schema, regardless of their headers."""
    return _ingest(spark, data_dir, "customers").accepted


def csv_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records rejected for having too many fields, with their file and record number."""
    rejected = {
        dataset: _ingest(spark, data_dir, dataset).rejected
        for dataset in LANDING_SCHEMAS
    }
    return union_with_label("dataset", rejected)


def csv_schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns and type mismatches in each CSV file."""
    return csv_drops.schema_violations(
        read_raw(spark, data_dir, "csv_files"), LANDING_SCHEMAS
    )


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each column's inferred type varies across the CSV files."""
    return csv_drops.detect_schema_drift(read_raw(spark, data_dir, "csv_files"))
