"""Tests for column checks, raw data validation and source freshness, using hand-computed cases."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.odd_shop import NAN
from tests.support import assert_rows_equal, parse_datetime, create_df, table
from tillworks.quality import checks
from tillworks.quality.freshness import source_freshness
from tillworks.quality.raw import (
    GATE_CHECKS,
    ValidationGate,
    ValidationFailedError,
    find_duplicate_rows,
    invalid_order_amounts,
)
from tillworks.quality.rules import MODEL_CHECKS
from tillworks.quality.schema import schema_violations, text_schema_violations
from tillworks.queries.inputs import read_raw_tables
from tillworks.schemas import TABLE_SCHEMAS


@pytest.fixture
def customers(spark):
    # The email address is made up for the test.
    return table(
        spark, "customers", "customer_id name email", [(1, "Ann", "ann@mail.example")]
    )


@pytest.fixture
def orders(spark):
    return table(spark, "orders", "order_id customer_id total_usd", [(1, 1, 5.0)])


def test_nulls_count_as_duplicates_in_raw_validation_but_not_in_unique_check(spark):
    emails = create_df(
        spark, "email string", [("x",), ("x",), (None,), (None,), ("y",)]
    )
    assert_rows_equal(
        find_duplicate_rows(emails, "email"), [("x", 2), ("x", 2), (None, 2), (None, 2)]
    )
    assert_rows_equal(checks.check_unique(emails, "email"), [("x", 2)])
    assert_rows_equal(checks.check_not_null(emails, "email"), [(None,), (None,)])


def test_amount_checks_flag_zero_but_not_null_or_nan(spark):
    totals = [(1.0, total) for total in (0.0, 0.01, None, NAN)]
    orders = table(spark, "orders", "subtotal_usd total_usd", totals)
    assert_rows_equal(invalid_order_amounts(orders).select("total_usd"), [(0.0,)])
    assert_rows_equal(
        checks.check_range(orders, "total_usd", low=0.01).select("total_usd"), [(0.0,)]
    )


def test_range_bounds_are_inclusive(spark):
    months = create_df(spark, "m int", [(0,), (1,), (12,), (13,), (None,)])
    assert_rows_equal(checks.check_range(months, "m", 1, 12), [(0,), (13,)])
    assert_rows_equal(checks.check_range(months, "m", high=12), [(13,)])


def test_relationship_check_ignores_null_child_and_parent_keys(spark):
    child = create_df(spark, "buyer int", [(1,), (2,), (2,), (None,)])
    parent = create_df(spark, "id int", [(1,), (1,), (None,)])
    assert_rows_equal(
        checks.check_relationship(child, "buyer", parent, "id"), [(2,), (2,)]
    )


def test_warehouse_declares_55_checks():
    check_counts = Counter(
        check.name for rules in MODEL_CHECKS.values() for check in rules
    )
    assert check_counts == {
        "not_null": 33,
        "unique": 9,
        "relationships": 7,
        "accepted_range": 6,
    }


def test_schema_violations_ignore_order_and_extra_columns(customers):
    drifted = (
        customers.select(*reversed(customers.columns))
        .withColumnRenamed("email", "Email")
        .withColumn("age", F.col("age").cast("double"))
    )
    assert_rows_equal(
        schema_violations(drifted, TABLE_SCHEMAS["customers"]),
        [
            ("email", "missing_column", "string", None),
            ("age", "wrong_type", "bigint", "double"),
        ],
    )


def test_text_schema_reports_wrong_type_only_when_cast_fails(spark):
    rows = [("3.0", "forty", "True"), ("NA", "41", None)]
    text_df = create_df(
        spark, "customer_id string, age string, marketing_opt_in string", rows
    )
    text_df = text_df.withColumns(
        {name: F.lit("x") for name in ("name", "email", "country")}
    )
    assert_rows_equal(
        text_schema_violations(text_df, TABLE_SCHEMAS["customers"]).select(
            "column_name", "problem"
        ),
        [("age", "wrong_type"), ("signup_date", "missing_column")],
    )


def test_text_schema_reports_violations_when_no_columns_need_casting(spark):
    text_df = create_df(spark, "name string", [("Ann",), ("Bo",)])
    assert text_schema_violations(text_df, TABLE_SCHEMAS["customers"]).count() == 6


def test_valid_tables_pass_validation(customers, orders):
    gate = ValidationGate(customers, orders)
    assert gate.enforce() == dict.fromkeys(GATE_CHECKS, 0)
    assert gate.report().filter("stops_run").isEmpty()


def test_strict_validation_raises_first_failure_with_offending_rows(customers, orders):
    gate = ValidationGate(
        customers.union(customers), orders.withColumn("total_usd", F.lit(0.0))
    )
    with pytest.raises(
        ValidationFailedError, match="duplicate_customer_id has 2"
    ) as exc_info:
        gate.enforce()
    assert_rows_equal(
        exc_info.value.offending_rows.select("name", "copies"), [("Ann", 2), ("Ann", 2)]
    )
    assert gate.enforce(strict=False)["invalid_order_amounts"] == 1


def test_later_checks_still_report_when_a_column_is_missing(customers, orders):
    failures = ValidationGate(customers.drop("email"), orders).enforce(strict=False)
    assert (failures["customers_schema"], failures["incomplete_customers"]) == (1, 1)


def test_failure_counts_match_offending_row_counts(spark, odd_dir):
    gate = ValidationGate(**read_raw_tables(spark, odd_dir, "customers", "orders"))
    expected_counts = {name: gate.offending_rows(name).count() for name in GATE_CHECKS}
    assert gate.enforce(strict=False) == expected_counts


def test_freshness_status_changes_only_when_threshold_is_exceeded(spark):
    # These two days span a DST transition in the session time zone.
    as_of = parse_datetime("2025-03-10 02:30")
    sources = {
        str(age): table(
            spark, "orders", "ingestion_timestamp", [(as_of - timedelta(hours=age),)]
        )
        for age in (-1, 24, 25, 48, 49)
    }
    assert_rows_equal(
        source_freshness(sources, as_of).select("age_hours", "status"),
        [
            (-1.0, "pass"),
            (24.0, "pass"),
            (25.0, "warn"),
            (48.0, "warn"),
            (49.0, "error"),
        ],
    )
    relaxed = source_freshness(
        sources, as_of, warn_after_hours=48, error_after_hours=49
    )
    assert_rows_equal(relaxed.groupBy("status").count(), [("pass", 4), ("warn", 1)])


def test_audit_and_check_suite_accept_same_relationship_rules(spark):
    parent_rows = [(1, 2), (1, 2), (2, 9), (3, None), (None, 1)]
    tables = {
        "child": create_df(
            spark, "ref int, tag string", [(0, "a"), (0, "a"), (1, "b"), (None, None)]
        ),
        "parent": create_df(spark, "id long, boss long", parent_rows),
        "nothing": create_df(spark, "tag string", []),
    }
    rules = {
        "child": [
            checks.Relationship("ref", "parent", "id"),
            checks.Relationship("tag", "nothing"),
        ],
        "parent": [checks.Relationship("boss", "parent", "id"), checks.Unique("id")],
    }
    assert_rows_equal(
        checks.audit_relationships(tables, rules),
        [
            ("child", "ref", "parent", "id", 3, 2, 1, 2),
            ("child", "tag", "nothing", "tag", 3, 3, 2, 0),
            ("parent", "boss", "parent", "id", 4, 1, 1, 1),
        ],
    )
    assert_rows_equal(
        checks.run_check_suite(tables, rules).select("column_name", "failures"),
        [("ref", 2), ("tag", 3), ("boss", 1), ("id", 1)],
    )
