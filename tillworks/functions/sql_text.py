"""Spark SQL equivalents of the money and time functions, for views, which are stored as SQL text.

Arguments are SQL expressions. Functions without a docstring mirror the column function of the
same name, except ``cents``, which mirrors ``money.to_cents``.
"""

from tillworks.functions import money, times


def string_literal(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def nan_to_null(number: str) -> str:
    return f"nanvl({number}, NULL)"


def parse_timestamp(text: str) -> str:
    is_valid = f"{text} RLIKE {string_literal(times.TIMESTAMP_PATTERN)}"
    return f"if({is_valid}, try_cast({text} AS timestamp_ntz), NULL)"


def parse_date(text: str) -> str:
    return f"if({text} RLIKE {string_literal(times.DATE_PATTERN)}, try_cast({text} AS date), NULL)"


def cents(amount: str) -> str:
    exact_cents = f"bigint(cast(double({amount}) AS decimal(19, 2)) * 100)"
    return f"""CASE WHEN {_is_safe_to_round(amount)} THEN {_nearest_cents(amount)}
        WHEN abs({amount}) < double('Infinity') THEN {exact_cents} END"""


def to_dollars(amount_cents: str) -> str:
    return f"double({amount_cents}) / 100"


def to_price(amount: str) -> str:
    """Convert dollars to ``decimal(10,2)``, rounding like ``cents``; null on overflow."""
    return _round_price(amount, careful=f"try_cast(double({amount}) AS decimal(10, 2))")


def extended_price(quantity: str, unit_price: str) -> str:
    """Multiply quantity by the unrounded price, then round once like ``to_price``."""
    unit_price = f"double({unit_price})"
    exact = f"try_cast({quantity} AS decimal(10, 0)) * try_cast({unit_price} AS decimal(27, 19))"
    estimate = f"{quantity} * {unit_price}"
    decimal_fallback = f"""if({exact} IS NOT NULL AND {quantity} = rint({quantity}),
        try_cast({exact} AS decimal(10, 2)), try_cast({estimate} AS decimal(10, 2)))"""
    return _round_price(estimate, decimal_fallback)


def rounded_percentage(numerator: str, denominator: str) -> str:
    ratio = f"try_divide(try_cast({numerator} AS decimal(19, 0)), try_cast({denominator} AS decimal(19, 0)))"
    estimate = f"try_divide(double({numerator}) * 100, double({denominator}))"
    return f"coalesce(double(round({ratio}, 4) * 100), round({estimate}, 2))"


def _round_price(estimate: str, careful: str) -> str:
    fast_path = f"cast(try_cast({_nearest_cents(estimate)} AS decimal(10, 0)) * 0.01 AS decimal(10, 2))"
    return f"if({_is_safe_to_round(estimate)}, {fast_path}, {careful})"


def _nearest_cents(amount: str) -> str:
    return f"bigint(rint(double({amount}) * 100))"


def _is_safe_to_round(amount: str) -> str:
    """Build a predicate for amounts that round safely as doubles, with no slower decimal cast."""
    scaled = f"(double({amount}) * 100)"
    in_safe_range = f"abs({scaled}) < {money.SAFE_CENTS}"
    return f"abs({scaled} - rint({scaled})) < {money.SAFE_ROUNDING_THRESHOLD} AND {in_safe_range}"
