"""Exact money arithmetic.

Amounts arrive as doubles, whose sum depends on row order. Totals are therefore computed in bigint
cents and converted to dollars last, so results are independent of partitioning and equal revenues
compare exactly equal.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName, as_column, nan_to_null, percentage

# Below this many cents, floating-point error is well within the safety margin around half a cent.
SAFE_CENTS = 1e12
SAFE_ROUNDING_THRESHOLD = 0.49

# At or above this magnitude, adjacent doubles are more than a cent apart.
_CENT_PRECISION_LIMIT = 1e14
_EXACT_DECIMAL_TYPE = "decimal(19,2)"


def to_cents(amount: ColumnOrName) -> Column:
    """Convert dollars to integer cents, rounding half away from zero.

    Rounding uses the shortest decimal representation, so 1.005 is 101 cents. NaN and infinities
    become null. An amount whose cents overflow a bigint (beyond 9 * 10^16 dollars) fails the
    query, as a sum of that size would; it is never silently dropped.
    """
    amount = as_column(amount).cast("double")
    return _round_to_cents(estimate=amount, exact=amount)


def round_dollars(amount: ColumnOrName) -> Column:
    """Round an amount of any size like ``to_cents``, but return dollars. NaN becomes null."""
    amount = as_column(amount).cast("double")
    has_cent_precision = F.abs(amount) < _CENT_PRECISION_LIMIT
    rounded = amount.try_cast("decimal(18,2)").cast("double")
    return F.when(has_cent_precision, rounded).otherwise(nan_to_null(amount))


def line_cents(quantity: ColumnOrName, unit_price: ColumnOrName) -> Column:
    """Return the reported line value, quantity times rounded price, as a decimal for wide range."""
    return as_column(quantity).cast("decimal(19,0)") * to_cents(unit_price)


def extended_cents(quantity: ColumnOrName, unit_price: ColumnOrName) -> Column:
    """Multiply quantity by the unrounded price, then round once: 3 at 0.333 is 100 cents."""
    quantity = as_column(quantity)
    unit_price = as_column(unit_price).cast("double")
    estimate = quantity * unit_price
    exact = quantity.try_cast("decimal(10,0)") * unit_price.try_cast("decimal(27,19)")
    can_use_exact = exact.isNotNull() & (quantity == F.rint(quantity))
    rounded_amount = F.when(can_use_exact, exact.cast(_EXACT_DECIMAL_TYPE)).otherwise(
        estimate.cast(_EXACT_DECIMAL_TYPE)
    )
    return _round_to_cents(estimate, rounded_amount)


def to_dollars(amount_cents: ColumnOrName) -> Column:
    """Convert cents to dollars as a double."""
    return as_column(amount_cents).cast("double") / 100


def multiply_cents(total_cents: ColumnOrName, multiplier: ColumnOrName) -> Column:
    """Multiply a total by a count. Both can be huge for a hot key, so the result is a decimal."""
    return as_column(total_cents).cast("decimal(38,0)") * as_column(multiplier)


def rounded_percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a ratio of integers as a percentage, rounded half away from zero to two decimals."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    # Wider decimals would reduce the quotient's scale too far, so larger values fall back to double.
    ratio = F.try_divide(
        numerator.try_cast("decimal(19,0)"), denominator.try_cast("decimal(19,0)")
    )
    estimate = percentage(numerator.cast("double"), denominator.cast("double"))
    return F.coalesce((F.round(ratio, 4) * 100).cast("double"), F.round(estimate, 2))


def _round_to_cents(estimate: Column, exact: Column) -> Column:
    """Round as a double when safe; use the slower decimal cast for near-ties and large values."""
    scaled = estimate * 100
    nearest = F.rint(scaled)
    is_safe = (F.abs(scaled - nearest) < SAFE_ROUNDING_THRESHOLD) & (
        F.abs(scaled) < SAFE_CENTS
    )
    exact_cents = (exact.cast(_EXACT_DECIMAL_TYPE) * 100).cast("bigint")
    return F.when(is_safe, nearest.cast("bigint")).when(
        F.abs(estimate) < math.inf, exact_cents
    )
