"""Queries for the six cleaned tables and their export."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.plans.clean_layer import export_clean_layer
from tillworks.queries import sql_parts as sql
from tillworks.queries.inputs import read_cleaned, read_raw_tables
from tillworks.schemas import TABLES
from tillworks.workspace import new_scratch_path


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated customers with a name, normalizing countries and filling missing emails."""
    return read_cleaned(spark, data_dir, "customers")


CLEAN_CUSTOMERS_SQL = f"SELECT * FROM {sql.CLEAN_CUSTOMERS}"


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have an id and a total, with exact duplicates removed.

    Timestamps are parsed, and guest orders get customer id 0.
    """
    return read_cleaned(spark, data_dir, "orders")


CLEAN_ORDERS_SQL = f"SELECT * FROM {sql.CLEAN_ORDERS}"


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that have a name, filling missing categories and removing exact duplicates."""
    return read_cleaned(spark, data_dir, "products")


CLEAN_PRODUCTS_SQL = f"SELECT * FROM {sql.CLEAN_PRODUCTS}"


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with exact duplicates removed."""
    return read_cleaned(spark, data_dir, "order_items")


CLEAN_ORDER_ITEMS_SQL = f"SELECT * FROM {sql.CLEAN_ORDER_ITEMS}"


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that have an event type, with exact duplicates removed.

    Timestamps are parsed, and non-product pages get product id 0.
    """
    return read_cleaned(spark, data_dir, "events")


CLEAN_EVENTS_SQL = f"SELECT * FROM {sql.CLEAN_EVENTS}"


def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions that have an id, with exact duplicates removed."""
    return read_cleaned(spark, data_dir, "sessions")


CLEAN_SESSIONS_SQL = f"SELECT * FROM {sql.CLEAN_SESSIONS}"


def clean_layer_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all six cleaned tables as CSV and Parquet, and reconcile row counts with the raw data."""
    raw_tables = read_raw_tables(spark, data_dir, *TABLES)
    return export_clean_layer(spark, raw_tables, new_scratch_path(spark, "clean"))


_DROP_CONDITIONS = {
    "customers": "name IS NULL",
    "orders": "order_id IS NULL OR total_usd IS NULL OR isnan(total_usd)",
    "products": "name IS NULL",
    "order_items": "false",
    "events": "event_type IS NULL",
    "sessions": "session_id IS NULL",
}

CLEAN_LAYER_EXPORT_SQL = sql.union_all(f"""
    SELECT '{table}' AS dataset, raw_rows, dropped_rows,
        raw_rows - dropped_rows - clean_rows AS duplicate_rows,
        clean_rows AS csv_rows, clean_rows AS parquet_rows
    FROM (
        SELECT count(*) AS raw_rows, count(*) FILTER ({drop_condition}) AS dropped_rows,
            (SELECT count(*) FROM {sql.CLEAN_TABLES[table]}) AS clean_rows
        FROM shop_{table})
    """ for table, drop_condition in _DROP_CONDITIONS.items())
