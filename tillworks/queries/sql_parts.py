"""DuckDB SQL fragments shared by the ``*_SQL`` statements."""

from collections.abc import Iterable


def parse_timestamp(expr: str) -> str:
    """Return SQL that parses ``expr`` as a timestamp, or null unless the format matches exactly."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    matches_format = f"strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr}"
    return f"(CASE WHEN {matches_format} AND year({parsed}) > 0 THEN {parsed} END)"


def nan_to_null(amount: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"(CASE WHEN NOT isnan({amount}) THEN {amount} END)"


def round_to_cents(amount: str, precision: int = 18) -> str:
    """Return SQL that rounds an amount to cents using its shortest decimal representation."""
    return f"TRY_CAST(CAST({amount} AS VARCHAR) AS DECIMAL({precision}, 2))"


def line_total(quantity: str, unit_price: str) -> str:
    """Return SQL for quantity times the unrounded unit price, rounded to cents."""
    return f"round({quantity} * TRY_CAST(CAST({unit_price} AS VARCHAR) AS DECIMAL(28, 12)), 2)"


def rounded_percentage(part: str, total: str) -> str:
    """Return SQL for ``100 * part / total`` to two decimals, computed in exact integer cents."""
    numerator = f"CAST(({part}) * 100 AS HUGEINT)"
    denominator = f"CAST(nullif({total}, 0) * 100 AS HUGEINT)"
    basis_points = (
        f"(20000 * abs({numerator}) + abs({denominator})) // (2 * abs({denominator}))"
    )
    return f"CAST(sign({numerator}) * sign({denominator}) * ({basis_points}) AS DOUBLE) / 100"


def month_start(timestamp: str) -> str:
    """Return SQL that truncates ``timestamp`` to the first day of its month."""
    return f"CAST(date_trunc('month', {timestamp}) AS DATE)"


def union_all(statements: Iterable[str]) -> str:
    """Combine ``statements`` with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def check_failure_counts(
    statement: str,
    not_null: str = "",
    unique: str = "",
    relationships: dict[str, str] | None = None,
    max_length: dict[str, int] | None = None,
    **conditions: dict[str, str],
) -> str:
    """Return SQL that counts the failures of each column check on the result of ``statement``.

    ``not_null`` and ``unique`` are space-separated column names. Each keyword in ``conditions``
    names a check and maps columns to the predicates their values must satisfy.
    """
    failure_clauses = [
        (name, "not_null", f"WHERE {name} IS NULL") for name in not_null.split()
    ]
    for name in unique.split():
        failure_clauses.append(
            (name, "unique", f"GROUP BY {name} HAVING count({name}) > 1")
        )
    for name, parent in (relationships or {}).items():
        orphan_clause = f"ANTI JOIN {parent} USING ({name}) WHERE {name} IS NOT NULL"
        failure_clauses.append((name, "relationships", orphan_clause))
    for name, limit in (max_length or {}).items():
        failure_clauses.append((name, "max_length", f"WHERE length({name}) > {limit}"))
    for check, columns in conditions.items():
        failure_clauses += [
            (name, check, f"WHERE NOT {name} {predicate}")
            for name, predicate in columns.items()
        ]
    counts = union_all(
        f"""SELECT '{name}' AS column_name, '{check}' AS check_name, count(*) AS failures
        FROM (SELECT 1 FROM checked {clause})"""
        for name, check, clause in failure_clauses
    )
    return f"WITH checked AS ({statement}) {counts}"


ORDER_COLUMNS = """order_id, customer_id, order_time, payment_method, discount_pct,
    subtotal_usd, total_usd, country, device, source"""

CUSTOMER_COLUMNS = (
    "customer_id, name, email, country, age, signup_date, marketing_opt_in"
)

RAW_ORDERS = f"""(
    SELECT * REPLACE ({nan_to_null("subtotal_usd")} AS subtotal_usd, {nan_to_null("total_usd")} AS total_usd)
    FROM shop_orders
)"""

PARSED_ORDERS = f"(SELECT * REPLACE ({parse_timestamp('order_time')} AS order_time) FROM {RAW_ORDERS})"

CURRENT_ORDERS = f"""(
    SELECT * FROM {PARSED_ORDERS} WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC,
        {ORDER_COLUMNS.replace(",", " DESC NULLS LAST,")} DESC NULLS LAST) = 1
)"""

PARSED_EVENTS = (
    f"(SELECT * REPLACE ({parse_timestamp('timestamp')} AS timestamp) FROM shop_events)"
)

CLEAN_CUSTOMERS = r"""(
    SELECT DISTINCT * REPLACE (
        upper(regexp_replace(country, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS country,
        coalesce(email, 'Unknown') AS email)
    FROM shop_customers WHERE name IS NOT NULL
)"""

CLEAN_ORDERS = f"""(
    SELECT DISTINCT * REPLACE (coalesce(customer_id, 0) AS customer_id)
    FROM {PARSED_ORDERS} WHERE order_id IS NOT NULL AND total_usd IS NOT NULL
)"""

CLEAN_PRODUCTS = f"""(
    SELECT DISTINCT * REPLACE (
        coalesce(category, 'Unknown') AS category,
        {nan_to_null("price_usd")} AS price_usd,
        {nan_to_null("cost_usd")} AS cost_usd)
    FROM shop_products WHERE name IS NOT NULL
)"""

CLEAN_ORDER_ITEMS = f"""(
    SELECT DISTINCT * REPLACE ({nan_to_null("unit_price_usd")} AS unit_price_usd) FROM shop_order_items
)"""

CLEAN_EVENTS = f"""(
    SELECT DISTINCT * REPLACE (coalesce(product_id, 0) AS product_id)
    FROM {PARSED_EVENTS} WHERE event_type IS NOT NULL
)"""

CLEAN_SESSIONS = "(SELECT DISTINCT * FROM shop_sessions WHERE session_id IS NOT NULL)"

CLEAN_TABLES = {
    "customers": CLEAN_CUSTOMERS,
    "orders": CLEAN_ORDERS,
    "products": CLEAN_PRODUCTS,
    "order_items": CLEAN_ORDER_ITEMS,
    "events": CLEAN_EVENTS,
    "sessions": CLEAN_SESSIONS,
}

SESSION_DEVICES = (
    "(SELECT session_id, min(device) AS device FROM shop_sessions GROUP BY 1)"
)

TOTAL_SALES = f"sum({round_to_cents('total_usd')})"
