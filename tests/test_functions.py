"""Tests for money, time and text column expressions, using plain Python as the reference."""

import random
from datetime import date, datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.odd_shop import INVALID_TIMESTAMPS, EDGE_CASE_TIMESTAMPS, NAN
from tests.support import parse_datetime, create_df
from tillworks.functions import money, sql_text, times
from tillworks.functions.text import normalize_code, strip_white_space


def evaluate(spark, schema, rows, expression):
    return [
        row[0] for row in create_df(spark, schema, rows).select(expression).collect()
    ]


def round_half_up(number: Decimal) -> int:
    return int(number.quantize(Decimal(1), ROUND_HALF_UP))


@pytest.fixture(scope="module")
def amounts():
    rng = random.Random(7)
    samples = [
        rng.randint(-(10**digits), 10**digits) / 1000 for digits in [3, 6, 9, 14] * 400
    ]
    return [0.0, 0.005, -0.005, 1.005, 2.675, 0.0049999999999, 1e-30, *samples]


def test_to_cents_rounds_shortest_decimal_representation(spark, amounts):
    actual = evaluate(spark, "x double", [(x,) for x in amounts], money.to_cents("x"))
    assert actual == [round_half_up(Decimal(repr(x)) * 100) for x in amounts]


def test_to_cents_returns_null_for_null_and_non_finite_values(spark):
    rows = [(None,), (NAN,), (float("inf"),), (float("-inf"),)]
    assert evaluate(spark, "x double", rows, money.to_cents("x")) == [None] * 4


def test_large_amounts_convert_or_raise_instead_of_returning_null(spark):
    assert evaluate(spark, "x double", [(2e16,)], money.to_cents("x")) == [2 * 10**18]
    assert evaluate(
        spark, "x double", [(-1e300,), (1.005,)], money.round_dollars("x")
    ) == [-1e300, 1.01]
    with pytest.raises(Exception, match="OUT_OF_RANGE"):
        evaluate(spark, "x double", [(-1e300,)], money.to_cents("x"))


def test_sql_expressions_match_column_functions(spark, amounts):
    rows = [
        (n, x) for n, x in zip([-3, 1, 7] * 600, [None, NAN, float("inf"), *amounts])
    ]
    df = create_df(spark, "n bigint, x double", rows).withColumn(
        "c", money.to_cents("x")
    )
    line_cents = money.extended_cents("n", "x")
    for sql_expr, column in {
        sql_text.cents("x"): F.col("c"),
        sql_text.rounded_percentage("n", "c"): money.rounded_percentage("n", "c"),
        f"100 * {sql_text.extended_price('n', 'x')}": F.when(
            F.abs(line_cents) < 10**10, line_cents
        ),
    }.items():
        assert df.filter(~F.expr(sql_expr).eqNullSafe(column)).collect() == []


def test_extended_cents_rounds_once_after_multiplying(spark, amounts):
    rows = [(quantity, x) for x in amounts if abs(x) < 1e8 for quantity in (-3, 0, 5)]
    rows += [(3, 0.333), (50, 0.0001), (10**12, 0.25)]
    actual = evaluate(spark, "n bigint, x double", rows, money.extended_cents("n", "x"))
    assert actual == [
        round_half_up(quantity * Decimal(repr(x)) * 100) for quantity, x in rows
    ]


def test_rounded_percentage_rounds_half_away_from_zero(spark):
    just_under_half = (201 * 10**9 - 1, 20000 * 10**9)
    rows = [(201, 20000), (-201, 20000), just_under_half, (1, 3), (1, 0), (None, 1)]
    actual = evaluate(
        spark, "a bigint, b bigint", rows, money.rounded_percentage("a", "b")
    )
    assert actual == [1.01, -1.01, 1.0, 33.33, None, None]


def test_multiply_cents_does_not_overflow_with_large_multiplier(spark):
    part = money.multiply_cents("total", "times")
    whole = money.multiply_cents("total", F.col("times") * 3)
    result_struct = F.struct(
        money.to_dollars(part), money.rounded_percentage(part, whole)
    )
    actual = evaluate(
        spark, "total bigint, times bigint", [(10**12, 10**10)], result_struct
    )
    assert actual == [(1e20, 33.33)]


def test_parse_timestamp_accepts_only_valid_values_in_exact_format(spark):
    rows = [(text,) for text in EDGE_CASE_TIMESTAMPS + INVALID_TIMESTAMPS]
    actual = evaluate(spark, "t string", rows, times.parse_timestamp("t"))
    assert actual == [parse_datetime(text) for text in EDGE_CASE_TIMESTAMPS] + [
        None
    ] * len(INVALID_TIMESTAMPS)


def test_parse_timestamp_with_custom_format_preserves_time_in_dst_gap(spark):
    rows = [("09/03/2025 02:30",), ("31/02/2025 10:00",), ("soon",)]
    actual = evaluate(
        spark, "t string", rows, times.parse_timestamp("t", "dd/MM/yyyy HH:mm")
    )
    assert actual == [parse_datetime("2025-03-09 02:30"), None, None]


def test_timestamp_arithmetic_ignores_session_timezone(spark):
    timestamps = [parse_datetime(text) for text in EDGE_CASE_TIMESTAMPS]
    epoch = parse_datetime("1970-01-01")
    result_struct = F.struct(
        times.epoch_seconds("t"),
        times.micros_between(times.timestamp_literal(epoch), "t"),
        times.hour_start("t"),
        times.month_from_number(times.month_number("t")),
    )
    assert evaluate(
        spark, "t timestamp_ntz", [(t,) for t in timestamps], result_struct
    ) == [
        (
            (t - epoch).total_seconds(),
            (t - epoch).total_seconds() * 1e6,
            t.replace(minute=0, second=0),
            date(t.year, t.month, 1),
        )
        for t in timestamps
    ]


def test_as_datetime_rejects_timezone_aware_input():
    with pytest.raises(ValueError, match="no zone"):
        times.as_datetime(datetime(2025, 1, 1, tzinfo=timezone.utc))


def test_cleaning_strips_all_whitespace_and_staging_strips_only_spaces(spark):
    rows = [(" \t\u00a0a b\u2003\r\n",), (" us ",), (" ",), (None,)]
    assert evaluate(spark, "s string", rows, strip_white_space("s")) == [
        "a b",
        "us",
        "",
        None,
    ]
    normalized = evaluate(spark, "s string", rows, normalize_code("s"))
    assert normalized == ["\t\u00a0A B\u2003\r\n", "US", "", None]
