"""Tests for cleaning specs and staging transforms."""

from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.odd_shop import NAN
from tests.support import assert_rows_equal, parse_datetime, create_df, table
from tillworks.operators import staging
from tillworks.operators.cleaning import (
    CLEANING_SPECS,
    clean_tables,
    parse_timestamps,
    filter_time_range,
)
from tillworks.queries.inputs import read_raw_tables
from tillworks.schemas import TABLES


def test_deduplicates_rows_after_normalization(spark):
    rows = [
        (1, "Ann", None, " us\t"),
        (1, "Ann", "Unknown", "US"),
        (2, None, "x", "US"),
    ]
    cleaned_df = CLEANING_SPECS["customers"].clean(
        table(spark, "customers", "customer_id name email country", rows)
    )
    assert_rows_equal(
        cleaned_df.select("customer_id", "email", "country"), [(1, "Unknown", "US")]
    )


def test_keeps_order_with_invalid_timestamp_and_drops_order_with_missing_total(spark):
    rows = [(1, "not a date", 5.0), (2, "2025-01-01 00:00:00", NAN), (None, None, 5.0)]
    cleaned_df = CLEANING_SPECS["orders"].clean(
        table(spark, "orders", "order_id order_time total_usd", rows)
    )
    assert_rows_equal(
        cleaned_df.select("order_id", "customer_id", "order_time"), [(1, 0, None)]
    )


def test_unknown_columns_are_preserved_and_used_in_deduplication(spark):
    raw_df = create_df(
        spark, "session_id bigint, `utm.tag` string", [(1, " a"), (1, " a"), (1, "b")]
    )
    assert_rows_equal(CLEANING_SPECS["sessions"].clean(raw_df), [(1, " a"), (1, "b")])


def test_cleaning_is_idempotent(spark, odd_dir):
    cleaned_tables = clean_tables(read_raw_tables(spark, odd_dir, *TABLES))
    for name, recleaned_df in clean_tables(cleaned_tables).items():
        assert recleaned_df.dtypes == cleaned_tables[name].dtypes
        assert_rows_equal(recleaned_df, cleaned_tables[name])


@pytest.mark.parametrize("typed", [False, True])
def test_time_range_includes_start_and_excludes_end(spark, typed):
    timestamps = [
        "2024-12-31 23:59:59",
        "2025-01-01 00:00:00",
        "2025-01-15",
        "2025-02-01 00:00:00",
    ]
    df = create_df(spark, "t string", [(timestamp,) for timestamp in timestamps])
    df = parse_timestamps(df, ["t"]) if typed else df
    assert_rows_equal(
        filter_time_range(df, "t", "2025-01-01", "2025-02-01"),
        [(parse_datetime("2025-01-01"),)],
    )


def test_line_total_uses_unrounded_price(spark):
    raw_df = table(
        spark, "order_items", "quantity unit_price_usd", [(3, 0.333), (2, NAN)]
    )
    assert_rows_equal(
        staging.stage_order_items(raw_df).select("unit_price_usd", "line_total_usd"),
        [(Decimal("0.33"), Decimal("1.00")), (None, None)],
    )


def test_fractional_quantity_is_rounded_not_truncated(spark):
    raw_df = table(spark, "order_items", "unit_price_usd", [(10.0,)])
    raw_df = raw_df.withColumn("quantity", F.lit(2.7))
    staged_df = staging.stage_order_items(raw_df).select("quantity", "line_total_usd")
    assert_rows_equal(staged_df, [(3, Decimal("27.00"))])


@pytest.mark.parametrize(
    ("name", "columns", "row", "lost"),
    [
        ("customers", "signup_date", ("",), "signup_date"),
        ("orders", "order_time", ("2025-02-30 10:00:00",), "order_time"),
        ("products", "price_usd", (99999999.995,), "price_usd"),
        ("products", "cost_usd", (float("inf"),), "cost_usd"),
        ("order_items", "quantity", (2**31,), "quantity"),
        ("order_items", "quantity unit_price_usd", (10**6, 100.0), "line_total_usd"),
    ],
)
def test_failed_cast_raises_if_strict_else_returns_null(
    spark, name, columns, row, lost
):
    raw_df = table(spark, name, columns, [row])
    assert staging.STAGING_TRANSFORMS[name](raw_df, strict=False).first()[lost] is None
    with pytest.raises(SparkRuntimeException, match=f"Cannot convert .* to {lost}"):
        staging.STAGING_TRANSFORMS[name](raw_df).collect()


@pytest.mark.parametrize("name", staging.STAGING_TRANSFORMS)
def test_strict_staging_allows_nulls(spark, name):
    assert set(
        staging.STAGING_TRANSFORMS[name](table(spark, name, "", [()])).first()
    ) == {None}
