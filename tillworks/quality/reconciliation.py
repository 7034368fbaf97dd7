"""Reconcile order headers with their line items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import to_cents, to_dollars, extended_cents
from tillworks.operators.cleaning import drop_missing
from tillworks.operators.upsert import get_latest_row_per_key
from tillworks.schemas import LOADED_AT


def reconcile_order_totals(raw_orders: DataFrame, clean_items: DataFrame) -> DataFrame:
    """Return orders whose latest header and line totals disagree, or where either is missing.

    ``problem`` is the first match among no_order, no_lines, missing_amount and mismatch. Each line
    is rounded to cents before summing, as on an invoice.
    """
    order_versions = drop_missing(raw_orders, ["order_id"]).select(
        "order_id", LOADED_AT, to_cents("subtotal_usd").alias("subtotal")
    )
    line_totals = (
        drop_missing(clean_items, ["order_id"])
        .groupBy("order_id")
        .agg(
            F.sum(extended_cents("quantity", "unit_price_usd")).alias("lines"),
            F.count("*").alias("line_count"),
        )
    )
    problem = (
        F.when(F.col(LOADED_AT).isNull(), "no_order")
        .when(F.col("line_count").isNull(), "no_lines")
        .when(F.col("subtotal").isNull() | F.col("lines").isNull(), "missing_amount")
        .when(F.col("subtotal") != F.col("lines"), "mismatch")
    )
    return (
        get_latest_row_per_key(order_versions, "order_id", LOADED_AT)
        .join(line_totals, "order_id", "full")
        .select(
            "order_id",
            problem.alias("problem"),
            to_dollars("subtotal").alias("subtotal_usd"),
            to_dollars("lines").alias("lines_usd"),
            F.zeroifnull("line_count").alias("line_count"),
        )
        .filter(F.col("problem").isNotNull())
    )
