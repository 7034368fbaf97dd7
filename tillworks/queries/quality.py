"""Data quality queries for the raw extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.money import round_dollars
from tillworks.functions.times import DateTimeLike
from tillworks.operators.frames import union_all, union_with_label
from tillworks.quality import checks, freshness
from tillworks.quality import raw as raw_checks
from tillworks.quality.checks import Relationship
from tillworks.quality.reconciliation import reconcile_order_totals
from tillworks.quality.rules import ORDER_LINE_CHECKS, TABLE_CONSTRAINTS
from tillworks.queries import sql_parts as sql
from tillworks.queries.inputs import read_cleaned, read_raw, read_raw_tables
from tillworks.schemas import TABLE_SCHEMAS
from tillworks.session import run_concurrently
from tillworks.sources.parquet import read_parquet

_UNIQUE_COLUMNS = [
    ("customers", "customer_id"),
    ("customers", "email"),
    ("orders", "order_id"),
    ("products", "product_id"),
]

_FOREIGN_KEYS = [
    ("orders", "customer_id", "customers"),
    ("order_items", "order_id", "orders"),
    ("order_items", "product_id", "products"),
]

_SOURCES = ("customers", "orders", "order_items", "products")


def _read_declared_columns(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_raw(spark, data_dir, table).select(*TABLE_SCHEMAS[table].names)


def _with_source_labels(df: DataFrame, dataset: str, column: str) -> DataFrame:
    return df.select(
        F.lit(dataset).alias("dataset"), F.lit(column).alias("column_name"), "*"
    )


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer rows with a duplicate ID or email, once per duplicated key."""
    customers = _read_declared_columns(spark, data_dir, "customers")
    duplicates = {
        key: raw_checks.find_duplicate_rows(customers, key)
        for key in ("customer_id", "email")
    }
    return union_with_label("repeated_key", duplicates).select(
        "repeated_key", "copies", *customers.columns
    )


DUPLICATE_CUSTOMERS_SQL = sql.union_all(f"""
    SELECT '{key}' AS repeated_key, count(*) OVER (PARTITION BY {key}) AS copies,
        {sql.CUSTOMER_COLUMNS}
    FROM shop_customers QUALIFY copies > 1
    """ for key in ("customer_id", "email"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column of orders and customers."""
    tables = read_raw_tables(spark, data_dir, "orders", "customers")
    profiles = {name: raw_checks.null_profile(df) for name, df in tables.items()}
    return union_with_label("dataset", profiles)


NULL_PROFILE_SQL = sql.union_all(
    f"""
    SELECT '{dataset}' AS dataset, * FROM (SELECT count(*) - count(COLUMNS(*)) FROM {relation})
    UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
    """
    for dataset, relation in (
        ("orders", sql.RAW_ORDERS),
        ("customers", "shop_customers"),
    )
)


def invalid_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with a zero or negative subtotal or total."""
    return raw_checks.invalid_order_amounts(
        _read_declared_columns(spark, data_dir, "orders")
    )


INVALID_ORDER_AMOUNTS_SQL = f"""
SELECT {sql.ORDER_COLUMNS} FROM {sql.RAW_ORDERS} WHERE subtotal_usd <= 0 OR total_usd <= 0
"""


def orders_without_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with a null customer ID."""
    return raw_checks.orders_without_customer(
        _read_declared_columns(spark, data_dir, "orders")
    )


ORDERS_WITHOUT_CUSTOMER_SQL = f"""
SELECT {sql.ORDER_COLUMNS} FROM {sql.RAW_ORDERS} WHERE customer_id IS NULL
"""


def incomplete_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with a null name or email."""
    return raw_checks.incomplete_customers(
        _read_declared_columns(spark, data_dir, "customers")
    )


INCOMPLETE_CUSTOMERS_SQL = f"""
SELECT {sql.CUSTOMER_COLUMNS} FROM shop_customers WHERE name IS NULL OR email IS NULL
"""


def raw_validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily batch's seven validation checks and flag the one that would abort the run."""
    return raw_checks.ValidationGate(
        **read_raw_tables(spark, data_dir, "customers", "orders")
    ).report()


def _schema_mismatch_sql(table: str, **expected: str) -> str:
    expected_columns = ", ".join(
        f"('{name}', '{data_type}')"
        for data_type, names in expected.items()
        for name in names.split()
    )
    return f"VALUES {expected_columns} EXCEPT SELECT column_name, column_type FROM (DESCRIBE {table})"


_GATE_VIOLATION_QUERIES = {
    "customers_schema": _schema_mismatch_sql(
        "shop_customers",
        BIGINT="customer_id age",
        BOOLEAN="marketing_opt_in",
        VARCHAR="name email country signup_date",
    ),
    "orders_schema": _schema_mismatch_sql(
        "shop_orders",
        BIGINT="order_id customer_id discount_pct",
        DOUBLE="subtotal_usd total_usd",
        VARCHAR="order_time payment_method country device source",
    ),
    "duplicate_customer_id": f"FROM ({DUPLICATE_CUSTOMERS_SQL}) WHERE repeated_key = 'customer_id'",
    "duplicate_email": f"FROM ({DUPLICATE_CUSTOMERS_SQL}) WHERE repeated_key = 'email'",
    "invalid_order_amounts": INVALID_ORDER_AMOUNTS_SQL,
    "orders_without_customer": ORDERS_WITHOUT_CUSTOMER_SQL,
    "incomplete_customers": INCOMPLETE_CUSTOMERS_SQL,
}

_GATE_FAILURE_COUNTS = sql.union_all(
    f"""SELECT {check_order} AS check_order, '{name}' AS check_name, count(*) AS failures
    FROM ({violations_sql})"""
    for check_order, (name, violations_sql) in enumerate(
        _GATE_VIOLATION_QUERIES.items(), start=1
    )
)

RAW_VALIDATION_GATE_SQL = f"""
SELECT *,
    check_order IS NOT DISTINCT FROM min(check_order) FILTER (failures > 0) OVER () AS stops_run
FROM ({_GATE_FAILURE_COUNTS})
"""


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IDs and email addresses that violate uniqueness constraints."""
    tables = read_raw_tables(spark, data_dir, "customers", "orders", "products")
    return union_all(
        checks.check_unique(tables[dataset], column)
        .withColumn("value", F.col("value").cast("string"))
        .transform(_with_source_labels, dataset, column)
        for dataset, column in _UNIQUE_COLUMNS
    )


UNIQUE_VIOLATIONS_SQL = sql.union_all(f"""
    SELECT '{dataset}' AS dataset, '{column}' AS column_name, CAST({column} AS VARCHAR) AS value,
        count(*) AS n_records
    FROM shop_{dataset} WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1
    """ for dataset, column in _UNIQUE_COLUMNS)


def relationship_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key values in orders and order lines that have no parent row."""
    tables = read_raw_tables(spark, data_dir, *_SOURCES)
    return union_all(
        _with_source_labels(
            checks.find_missing_parent_keys(tables[child], column, tables[parent]),
            child,
            column,
        )
        for child, column, parent in _FOREIGN_KEYS
    )


RELATIONSHIP_VIOLATIONS_SQL = sql.union_all(f"""
    SELECT '{child}' AS dataset, '{column}' AS column_name, {column} AS missing_id,
        count(*) AS n_records
    FROM shop_{child} ANTI JOIN shop_{parent} USING ({column})
    WHERE {column} IS NOT NULL GROUP BY {column}
    """ for child, column, parent in _FOREIGN_KEYS)


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full order line rows with no matching order or product, once per missing parent."""
    tables = read_raw_tables(spark, data_dir, "order_items", "orders", "products")
    orphans = {
        parent: checks.check_relationship(tables[child], column, tables[parent])
        for child, column, parent in _FOREIGN_KEYS
        if child == "order_items"
    }
    return union_with_label("missing_from", orphans)


ORPHAN_ORDER_LINES_SQL = sql.union_all(f"""
    SELECT '{parent}' AS missing_from, * FROM shop_{child} ANTI JOIN shop_{parent} USING ({column})
    WHERE {column} IS NOT NULL
    """ for child, column, parent in _FOREIGN_KEYS if child == "order_items")


_AUDITED_RELATIONSHIPS = {
    "shop_events": [
        Relationship("session_id", "shop_sessions"),
        Relationship("product_id", "shop_products"),
    ],
    "shop_sessions": [Relationship("customer_id", "shop_customers")],
    "orders": [
        Relationship("o_custkey", "customer", "c_custkey"),
        Relationship("o_orderkey", "lineitem", "l_orderkey"),
    ],
    "lineitem": [Relationship("l_partkey", "part", "p_partkey")],
}


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows and unreferenced parent keys in the clickstream and wholesale tables."""
    table_names = {
        *_AUDITED_RELATIONSHIPS,
        *(fk.parent for fks in _AUDITED_RELATIONSHIPS.values() for fk in fks),
    }
    tables = run_concurrently(
        spark, lambda t: read_parquet(spark, f"{data_dir}/{t}.parquet"), table_names
    )
    return checks.audit_relationships(tables, _AUDITED_RELATIONSHIPS)


FOREIGN_KEY_AUDIT_SQL = sql.union_all(
    f"""
    SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table,
        '{parent_column}' AS parent_column, (SELECT count({column}) FROM {child}) AS checked_rows,
        count(c.{column}) AS failures, count(DISTINCT c.{column}) AS missing_keys,
        (SELECT count(DISTINCT p.{parent_column}) FROM {parent} p
            ANTI JOIN {child} d ON d.{column} = p.{parent_column}) AS unreferenced_keys
    FROM {child} c ANTI JOIN {parent} p ON c.{column} = p.{parent_column}
    """
    for child, fks in _AUDITED_RELATIONSHIPS.items()
    for column, (parent, parent_column) in ((fk.column, fk.parent_key) for fk in fks)
)


def order_line_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines once per failed not-null or range check, with prices rounded to cents."""
    lines = _read_declared_columns(spark, data_dir, "order_items")
    rounded_lines = lines.withColumn("unit_price_usd", round_dollars("unit_price_usd"))
    return checks.get_failing_rows(rounded_lines, ORDER_LINE_CHECKS)


ORDER_LINE_VIOLATIONS_SQL = sql.union_all(
    f"""
    SELECT '{column}' AS column_name, '{check}' AS check_name, * FROM (
        SELECT order_id, product_id, quantity,
            CAST({sql.round_to_cents("unit_price_usd")} AS DOUBLE) AS unit_price_usd
        FROM shop_order_items)
    WHERE {column} {failure_condition}
    """
    for column, check, failure_condition in [
        ("order_id", "not_null", "IS NULL"),
        ("product_id", "not_null", "IS NULL"),
        ("quantity", "not_null", "IS NULL"),
        ("unit_price_usd", "not_null", "IS NULL"),
        ("quantity", "accepted_range", "< 1"),
        ("unit_price_usd", "accepted_range", "< 0.01"),
    ]
)


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: DateTimeLike = "2026-01-01 02:00:00"
) -> DataFrame:
    """Return each warehouse source's freshness status, based on its latest ingestion timestamp."""
    return freshness.source_freshness(
        read_raw_tables(spark, data_dir, *_SOURCES), as_of
    )


SOURCE_FRESHNESS_SQL = sql.union_all(f"""
    SELECT '{source}' AS source, max(ingestion_timestamp) AS max_loaded_at,
        (epoch_us(TIMESTAMP '2026-01-01 02:00:00') - epoch_us(max_loaded_at)) / 3600e6 AS age_hours,
        CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END
            AS status
    FROM shop_{source}
    """ for source in _SOURCES)


def order_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of order ingestion lag in days, for sizing a lookback window."""
    return freshness.order_lateness(read_raw(spark, data_dir, "orders"))


ORDER_LATENESS_SQL = f"""
SELECT *,
    100 * sum(order_rows) OVER (ORDER BY days_late) / sum(order_rows) OVER () AS loaded_pct
FROM (
    SELECT CAST(date_diff('day', order_time::DATE, ingestion_timestamp::DATE) AS INT) AS days_late,
        count(*) AS order_rows, CAST({sql.TOTAL_SALES} AS DOUBLE) AS sales
    FROM {sql.PARSED_ORDERS} WHERE order_time IS NOT NULL GROUP BY 1)
"""


def _check_table_constraints(
    spark: SparkSession, data_dir: str, table: str, *parents: str
) -> DataFrame:
    tables = read_raw_tables(spark, data_dir, table, *parents)
    return checks.count_failures(tables[table], TABLE_CONSTRAINTS[table], tables)


def shipments_design_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check shipment constraints: keys, unique tracking numbers, statuses and string lengths."""
    return _check_table_constraints(spark, data_dir, "shipments", "orders")


SHIPMENTS_DESIGN_CHECK_SQL = sql.check_failure_counts(
    "FROM shop_shipments",
    not_null="shipment_id order_id",
    unique="shipment_id tracking_number",
    relationships={"order_id": "shop_orders"},
    max_length={"tracking_number": 20, "status": 50, "location": 100},
    accepted_values={"status": "IN ('delivered', 'in transit', 'out for delivery')"},
)


def inventory_design_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check inventory constraints: primary key, product foreign key and warehouse name length."""
    return _check_table_constraints(spark, data_dir, "inventory", "products")


INVENTORY_DESIGN_CHECK_SQL = sql.check_failure_counts(
    "FROM shop_inventory",
    not_null="inventory_id product_id",
    unique="inventory_id",
    relationships={"product_id": "shop_products"},
    max_length={"warehouse": 100},
)


def tickets_design_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check ticket constraints: keys, statuses and string lengths.

    The customer foreign key is required; the order foreign key is nullable.
    """
    return _check_table_constraints(spark, data_dir, "tickets", "customers", "orders")


TICKETS_DESIGN_CHECK_SQL = sql.check_failure_counts(
    "FROM shop_tickets",
    not_null="ticket_id customer_id",
    unique="ticket_id",
    relationships={"customer_id": "shop_customers", "order_id": "shop_orders"},
    max_length={"ticket_category": 100, "status": 50, "priority": 50},
    accepted_values={"status": "IN ('Open', 'Pending', 'Resolved', 'Closed')"},
)


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose header subtotal and line total differ, or where either is missing."""
    return reconcile_order_totals(
        read_raw(spark, data_dir, "orders"),
        read_cleaned(spark, data_dir, "order_items"),
    )


ORDER_TOTAL_RECONCILIATION_SQL = f"""
WITH headers AS (
    SELECT order_id, {sql.round_to_cents("subtotal_usd")} AS subtotal
    FROM shop_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY ingestion_timestamp DESC, subtotal DESC NULLS LAST) = 1
),
items AS (
    SELECT order_id, sum({sql.line_total("quantity", "unit_price_usd")}) AS total, count(*) AS n
    FROM {sql.CLEAN_ORDER_ITEMS} WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT order_id,
    CASE WHEN headers.order_id IS NULL THEN 'no_order'
        WHEN items.order_id IS NULL THEN 'no_lines'
        WHEN subtotal IS NULL OR total IS NULL THEN 'missing_amount'
        WHEN subtotal <> total THEN 'mismatch' END AS problem,
    CAST(subtotal AS DOUBLE) AS subtotal_usd, CAST(total AS DOUBLE) AS lines_usd,
    coalesce(n, 0) AS line_count
FROM headers FULL JOIN items USING (order_id) WHERE problem IS NOT NULL
"""
