"""Data quality rules for the warehouse models and operational tables."""

from tillworks.quality.checks import (
    Check,
    Relationship,
    RowCheck,
    Unique,
    accepted_range,
    accepted_values,
    max_length,
    not_null,
)


def _required(*columns: str) -> list[RowCheck]:
    return [not_null(column) for column in columns]


def _primary_key(column: str) -> list[Check]:
    return [not_null(column), Unique(column)]


_CUSTOMER_FOREIGN_KEY = Relationship("customer_id", "stg_customers")
_PRODUCT_FOREIGN_KEY = Relationship("product_id", "stg_products")
_MONTHLY_TOTALS_CHECKS = [
    *_required("sales_year", "sales_month", "total_sales"),
    accepted_range("sales_month", 1, 12),
]

ORDER_LINE_CHECKS = [
    *_required("order_id", "product_id", "quantity", "unit_price_usd"),
    accepted_range("quantity", low=1),
    accepted_range("unit_price_usd", low=0.01),
]

MODEL_CHECKS: dict[str, list[Check]] = {
    "stg_customers": [
        *_primary_key("customer_id"),
        *_required("customer_name", "customer_email"),
        Unique("customer_email"),
    ],
    "stg_orders": [
        *_primary_key("order_id"),
        *_required("customer_id", "total_usd"),
        _CUSTOMER_FOREIGN_KEY,
        accepted_range("total_usd", low=0.01),
    ],
    "stg_products": [
        *_primary_key("product_id"),
        *_required("product_name", "category"),
    ],
    "stg_order_items": [
        *ORDER_LINE_CHECKS,
        not_null("line_total_usd"),
        _PRODUCT_FOREIGN_KEY,
        Relationship("order_id", "stg_orders"),
    ],
    "int_customer_revenue": [
        *_primary_key("customer_id"),
        _CUSTOMER_FOREIGN_KEY,
        not_null("total_revenue"),
        accepted_range("total_revenue", low=0),
    ],
    "int_monthly_sales": _MONTHLY_TOTALS_CHECKS,
    "int_consecutive_month_customers": [
        *_primary_key("customer_id"),
        _CUSTOMER_FOREIGN_KEY,
    ],
    "int_products_never_ordered": [
        *_primary_key("product_id"),
        _PRODUCT_FOREIGN_KEY,
        not_null("product_name"),
    ],
    "int_category_revenue": _required("category", "total_sales"),
    "mart_rank_customers": [
        *_primary_key("customer_id"),
        _CUSTOMER_FOREIGN_KEY,
        not_null("total_revenue"),
    ],
    "mart_running_total_sales_month": _MONTHLY_TOTALS_CHECKS,
    "mart_highest_selling_product": _required("category", "product_name"),
    "mart_rolling_average_seven_days": [
        *_primary_key("sales_date"),
        not_null("daily_revenue"),
    ],
}

# Key, allowed-status and string length constraints that a database would enforce on write.
TABLE_CONSTRAINTS: dict[str, list[Check]] = {
    "shipments": [
        *_primary_key("shipment_id"),
        not_null("order_id"),
        Relationship("order_id", "orders"),
        Unique("tracking_number"),
        max_length("tracking_number", 20),
        accepted_values("status", "delivered", "in transit", "out for delivery"),
        max_length("status", 50),
        max_length("location", 100),
    ],
    "inventory": [
        *_primary_key("inventory_id"),
        not_null("product_id"),
        Relationship("product_id", "products"),
        max_length("warehouse", 100),
    ],
    "tickets": [
        *_primary_key("ticket_id"),
        not_null("customer_id"),
        Relationship("customer_id", "customers"),
        Relationship("order_id", "orders"),
        max_length("ticket_category", 100),
        accepted_values("status", "Open", "Pending", "Resolved", "Closed"),
        max_length("status", 50),
        max_length("priority", 50),
    ],
}
