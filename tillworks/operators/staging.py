"""Staging: rename and cast raw columns to the warehouse schema, one output row per input row.

Staging is independent of cleaning: it does not filter, impute or deduplicate. In strict mode a
value that cannot be cast fails the query that reads it; otherwise it becomes null.

Columns are defined as SQL expressions so that the warehouse can store them as persistent views.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillworks.functions import sql_text as sql


def stage_customers(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Prefix the name and email columns, normalize the country and parse the signup date."""
    return raw.selectExpr(*_customer_columns(raw, strict))


def stage_orders(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Parse the order timestamp and normalize the country."""
    return raw.selectExpr(*_order_columns(raw, strict))


def stage_products(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Trim product names, normalize categories and round amounts to two decimal places."""
    return raw.selectExpr(*_product_columns(raw, strict))


def stage_order_items(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Cast quantity and unit price, and compute the line total from the unrounded price."""
    return raw.selectExpr(*_order_item_columns(raw, strict))


def _customer_columns(raw: DataFrame, strict: bool) -> list[str]:
    return [
        "customer_id",
        "name AS customer_name",
        "email AS customer_email",
        "upper(trim(country)) AS country",
        "age",
        _checked_conversion_sql(
            "signup_date",
            _to_time_sql(raw, "signup_date", "date", sql.parse_date),
            strict,
        ),
        "marketing_opt_in",
    ]


def _order_columns(raw: DataFrame, strict: bool) -> list[str]:
    order_time = _to_time_sql(raw, "order_time", "timestamp_ntz", sql.parse_timestamp)
    return [
        "order_id",
        "customer_id",
        _checked_conversion_sql("order_time", order_time, strict),
        "payment_method",
        "discount_pct",
        *(
            f"{_numeric_sql(raw, col_name)} AS {col_name}"
            for col_name in ("subtotal_usd", "total_usd")
        ),
        "upper(trim(country)) AS country",
        "device",
        "source",
    ]


def _product_columns(raw: DataFrame, strict: bool) -> list[str]:
    return [
        "product_id",
        "trim(name) AS product_name",
        "upper(trim(category)) AS category",
        *(
            _checked_conversion_sql(
                col_name, sql.to_price(col_name), strict, _numeric_sql(raw, col_name)
            )
            for col_name in ("price_usd", "cost_usd")
        ),
    ]


def _order_item_columns(raw: DataFrame, strict: bool) -> list[str]:
    quantity = _numeric_sql(raw, "quantity")
    unit_price = _numeric_sql(raw, "unit_price_usd")
    line_total = sql.extended_price("quantity", "unit_price_usd")
    return [
        "order_id",
        "product_id",
        _checked_conversion_sql(
            "quantity", "try_cast(round(quantity) AS int)", strict, quantity
        ),
        _checked_conversion_sql(
            "unit_price_usd", sql.to_price("unit_price_usd"), strict, unit_price
        ),
        _checked_conversion_sql(
            "line_total_usd", line_total, strict, f"{quantity} * {unit_price}"
        ),
    ]


STAGING_TRANSFORMS = {
    "customers": stage_customers,
    "orders": stage_orders,
    "products": stage_products,
    "order_items": stage_order_items,
}

# Maps each raw table to a function of ``(raw, strict)`` that returns its staging SELECT list.
STAGED_COLUMNS = {
    "customers": _customer_columns,
    "orders": _order_columns,
    "products": _product_columns,
    "order_items": _order_item_columns,
}


def _to_time_sql(
    raw: DataFrame, col_name: str, time_type: str, parse: Callable[[str], str]
) -> str:
    return (
        parse(col_name)
        if dict(raw.dtypes)[col_name] == "string"
        else f"cast({col_name} AS {time_type})"
    )


def _numeric_sql(raw: DataFrame, col_name: str) -> str:
    return (
        sql.nan_to_null(col_name)
        if dict(raw.dtypes)[col_name] in ("double", "float")
        else col_name
    )


def _checked_conversion_sql(
    col_name: str, expr: str, strict: bool, source_expr: str | None = None
) -> str:
    """Alias ``expr`` as ``col_name``. In strict mode, the query fails if a non-null input becomes null."""
    if strict:
        source_expr = source_expr or col_name
        message = sql.string_literal(f"Cannot convert '%s' to {col_name}")
        error_expr = f"raise_error(format_string({message}, string({source_expr})))"
        expr = f"coalesce({expr}, if({source_expr} IS NULL, NULL, {error_expr}))"
    return f"{expr} AS {col_name}"
