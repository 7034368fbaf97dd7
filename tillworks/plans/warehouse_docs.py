"""Model and column descriptions that the warehouse stores in the catalog."""

from tillworks.sources.catalog import TableDescription


def _describe_model(summary: str, **columns: str) -> TableDescription:
    return TableDescription(summary, columns)


_CUSTOMER_ID_DOC = "The account that ordered; null stands for all orders without one."
_CATEGORY_DOC = (
    "Catalogue category, trimmed and in upper case; null if the catalogue gives none."
)
_PRODUCT_NAME_DOC = (
    "Catalogue name without surrounding spaces; different products can share one."
)
_CUSTOMER_REVENUE_DOC = (
    "Sum of the customer's order totals in US dollars, repeated rows included."
)
_MONTH_COLUMN_DOCS = {
    "sales_year": "Calendar year of the orders; null for those without a readable time.",
    "sales_month": "Calendar month, 1 to 12; null for orders without a readable time.",
    "total_sales": "Sum of the month's order totals in US dollars.",
}

DESCRIPTIONS = {
    "stg_customers": _describe_model(
        "Every raw customer row, renamed and typed. Copies and repeated ids are still there.",
        customer_id="Account number given by the shop.",
        customer_name="Name as the customer entered it.",
        customer_email="E-mail address as entered; several accounts can share one.",
        country="Home country, trimmed and in upper case.",
        age="Age in years, unchecked.",
        signup_date="Day on which the account was opened; null if unreadable.",
        marketing_opt_in="Whether the customer agreed to receive advertising.",
    ),
    "stg_orders": _describe_model(
        "Every raw order row with a typed time. A corrected order has several rows.",
        order_id="Order number given by the shop.",
        customer_id="The account that ordered; null for a guest.",
        order_time="When the order was placed, without a time zone; null if unreadable.",
        payment_method="How the order was paid for.",
        discount_pct="Discount on the subtotal, in percent.",
        subtotal_usd="Value before the discount, in US dollars.",
        total_usd="Value after the discount, in US dollars.",
        country="Country of the order, trimmed and in upper case.",
        device="Kind of device that the order came from.",
        source="Marketing channel that brought the order.",
    ),
    "stg_products": _describe_model(
        "Every raw catalogue row with tidied text and amounts in whole cents.",
        product_id="Article number; it comes again when a price changes.",
        product_name=_PRODUCT_NAME_DOC,
        category=_CATEGORY_DOC,
        price_usd="List price of one unit in US dollars.",
        cost_usd="What one unit costs the shop, in US dollars.",
    ),
    "stg_order_items": _describe_model(
        "Every raw order line with a typed quantity and price, and its total.",
        order_id="The order that the line belongs to.",
        product_id="The article that was bought.",
        quantity="Number of units bought.",
        unit_price_usd="Price paid for one unit in US dollars, rounded to cents.",
        line_total_usd="Quantity times the unrounded price, rounded to cents once.",
    ),
    "int_customer_revenue": _describe_model(
        "What each customer has spent, highest first.",
        customer_id=_CUSTOMER_ID_DOC,
        total_revenue=_CUSTOMER_REVENUE_DOC,
    ),
    "int_monthly_sales": _describe_model(
        "Sales of each month that had orders, and their change from the month before.",
        **_MONTH_COLUMN_DOCS,
        previous_month_sales="Sales of the latest earlier month with orders; null for the first.",
        sales_growth_percentage="Change from that month in percent, to two decimals.",
    ),
    "int_consecutive_month_customers": _describe_model(
        "Customers who ordered in two adjacent calendar months at least once.",
        customer_id=_CUSTOMER_ID_DOC,
    ),
    "int_products_never_ordered": _describe_model(
        "Catalogue rows whose article is on no order line.",
        product_id="Number of the unsold article.",
        product_name=_PRODUCT_NAME_DOC,
    ),
    "int_category_revenue": _describe_model(
        "The value of the order lines in each category, before order discounts.",
        category=_CATEGORY_DOC,
        total_sales="Sum of quantity times price in US dollars; null if nothing was sold.",
        revenue_contribution="Share of all categories' sales in percent, to two decimals.",
    ),
    "mart_rank_customers": _describe_model(
        "All customers, ranked by what they have spent.",
        customer_id=_CUSTOMER_ID_DOC,
        total_revenue=_CUSTOMER_REVENUE_DOC,
        customer_rank="1 for the highest revenue. Ties share a rank and leave a gap after it.",
    ),
    "mart_running_total_sales_month": _describe_model(
        "Monthly sales, added up since the first order.",
        **_MONTH_COLUMN_DOCS,
        running_total_sales_month="Sales of this and all earlier months in US dollars.",
    ),
    "mart_highest_selling_product": _describe_model(
        "The product name with the highest line revenue in each category, with all ties.",
        category=_CATEGORY_DOC,
        product_name="The best-selling name; products that share it are counted together.",
    ),
    "mart_rolling_average_seven_days": _describe_model(
        "Daily sales and their moving average. A build recomputes only the latest week.",
        sales_date="Day of the orders; null for those without a readable time.",
        daily_revenue="Sum of the day's order totals in US dollars.",
        rolling_7day_avg="Mean revenue of this day and the six before it that had orders.",
    ),
}
