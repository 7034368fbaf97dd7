"""Machine learning models, trained on orders before a cutoff date and evaluated on later orders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.models import customers
from tillworks.models.categories import predict_categories
from tillworks.models.history import extract_purchases
from tillworks.models.recommendations import purchase_history, recommend
from tillworks.models.sales_forecast import forecast_daily_sales
from tillworks.queries.inputs import read_cleaned, read_raw

_LAST_QUARTER_START = date(2025, 10, 1)


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, as_of: date = _LAST_QUARTER_START
) -> DataFrame:
    """Return each customer's 90-day repeat purchase probability and the actual outcome."""
    return customers.repeat_purchase_scores(
        extract_purchases(read_cleaned(spark, data_dir, "orders")), as_of
    )


def customer_value_forecast(
    spark: SparkSession, data_dir: str, as_of: date = _LAST_QUARTER_START
) -> DataFrame:
    """Return each customer's predicted and actual spend over the next 90 days."""
    return customers.value_forecast(
        extract_purchases(read_cleaned(spark, data_dir, "orders")), as_of
    )


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 1, 1)
) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return customers.segment_customers(
        extract_purchases(read_cleaned(spark, data_dir, "orders")), as_of
    )


def daily_sales_forecast(
    spark: SparkSession, data_dir: str, as_of: date = _LAST_QUARTER_START
) -> DataFrame:
    """Return a four-week daily sales forecast with a constant baseline and actual sales."""
    return forecast_daily_sales(read_cleaned(spark, data_dir, "orders"), as_of)


def product_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 7, 1)
) -> DataFrame:
    """Recommend ten products per customer, excluding those already purchased."""
    orders = read_raw(spark, data_dir, "orders")
    items = read_raw(spark, data_dir, "order_items")
    return recommend(purchase_history(orders, items, end=as_of))


def product_category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for unlabeled products and a 20% holdout of labeled products."""
    return predict_categories(read_raw(spark, data_dir, "products"))
