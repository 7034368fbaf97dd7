"""Declared schemas of the shop's raw extracts. Sources enforce no key or NOT NULL constraints."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LOADED_AT = "ingestion_timestamp"

# Sentinel that cleaning substitutes for null ids. No real customer or product has this id.
MISSING_ID = 0

_BIGINT = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The columns each source system sends. Timestamps and dates arrive as strings.
TABLE_SCHEMAS = {
    "customers": _build_schema(
        customer_id=_BIGINT,
        name=_TEXT,
        email=_TEXT,
        country=_TEXT,
        age=_BIGINT,
        signup_date=_TEXT,
        marketing_opt_in=BooleanType(),
    ),
    "orders": _build_schema(
        order_id=_BIGINT,
        customer_id=_BIGINT,
        order_time=_TEXT,
        payment_method=_TEXT,
        discount_pct=_BIGINT,
        subtotal_usd=_DOUBLE,
        total_usd=_DOUBLE,
        country=_TEXT,
        device=_TEXT,
        source=_TEXT,
    ),
    "products": _build_schema(
        product_id=_BIGINT,
        name=_TEXT,
        category=_TEXT,
        price_usd=_DOUBLE,
        cost_usd=_DOUBLE,
    ),
    "order_items": _build_schema(
        order_id=_BIGINT, product_id=_BIGINT, quantity=_BIGINT, unit_price_usd=_DOUBLE
    ),
    "events": _build_schema(
        event_id=_BIGINT,
        session_id=_BIGINT,
        timestamp=_TEXT,
        event_type=_TEXT,
        product_id=_BIGINT,
        referrer=_TEXT,
    ),
    "sessions": _build_schema(
        session_id=_BIGINT,
        device=_TEXT,
        customer_id=_BIGINT,
        start_time=_TEXT,
        source=_TEXT,
    ),
}

TABLES = tuple(TABLE_SCHEMAS)


def get_ingested_schema(table: str) -> StructType:
    """Return the declared schema of ``table`` with the loader's ingestion timestamp appended."""
    return StructType(
        [*TABLE_SCHEMAS[table], StructField(LOADED_AT, TimestampNTZType())]
    )
