"""Checks on raw customers and orders, and the validation gate that runs them before cleaning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillworks.functions.columns import quoted_column
from tillworks.operators.cleaning import nans_to_nulls
from tillworks.operators.frames import make_struct, explode_structs, union_all
from tillworks.operators.skew import salted_join
from tillworks.quality.schema import (
    schema_violations,
    text_schema_violations,
    cast_failure_mask,
)
from tillworks.schemas import TABLE_SCHEMAS
from tillworks.sources.csv import conform_to_schema

GATE_CHECKS = (
    "customers_schema",
    "orders_schema",
    "duplicate_customer_id",
    "duplicate_email",
    "invalid_order_amounts",
    "orders_without_customer",
    "incomplete_customers",
)


def find_duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicated ``key``, with the count in ``copies``. Nulls compare equal."""
    duplicate_keys = (
        df.groupBy(key).agg(F.count("*").alias("copies")).filter(F.col("copies") > 1)
    )
    return salted_join(df, duplicate_keys, key, nulls_match=True)


def null_profile(df: DataFrame) -> DataFrame:
    """Compute the ``null_count`` of every column in a single pass. NaN counts as null."""
    counts = (
        make_struct(
            column_name=name, null_count=F.count_if(quoted_column(name).isNull())
        )
        for name in df.columns
    )
    return nans_to_nulls(df).agg(explode_structs(counts))


def invalid_order_amounts(orders: DataFrame) -> DataFrame:
    """Return orders with a zero or negative subtotal or total. A missing amount alone passes."""
    return nans_to_nulls(orders.filter(has_invalid_amount()))


def orders_without_customer(orders: DataFrame) -> DataFrame:
    """Return orders with a null customer id. Referential integrity is checked separately."""
    return nans_to_nulls(orders.filter(has_no_customer()))


def incomplete_customers(customers: DataFrame) -> DataFrame:
    """Return customers with a null name or email. Empty strings pass."""
    return customers.filter(is_incomplete())


def has_invalid_amount() -> Column:
    """Return a predicate for orders with a zero or negative subtotal or total.

    NaN does not match, because Spark treats it as greater than any number.
    """
    return (F.col("subtotal_usd") <= 0) | (F.col("total_usd") <= 0)


def has_no_customer() -> Column:
    """Return a predicate for orders with a null customer id."""
    return F.col("customer_id").isNull()


def is_incomplete() -> Column:
    """Return a predicate for customers with a null name or email."""
    return F.col("name").isNull() | F.col("email").isNull()


class ValidationFailedError(Exception):
    """Raised when validation stops a run. ``offending_rows`` holds the violations of ``check_name``."""

    def __init__(self, check_name: str, failures: int, offending_rows: DataFrame):
        super().__init__(f"Check {check_name} has {failures} failure(s).")
        self.check_name = check_name
        self.failures = failures
        self.offending_rows = offending_rows


class _InputTable:
    """A table under validation. ``rows`` has the expected types even if the input schema is wrong."""

    def __init__(self, df: DataFrame, expected: StructType, from_text: bool):
        self._df = df
        self._expected = expected
        self._from_text = from_text
        failure_mask = cast_failure_mask(df, expected) if from_text else F.lit(0)
        self.flagged = conform_to_schema(
            df.withColumn("_unreadable", failure_mask), expected
        )
        self.rows = self.flagged.drop("_unreadable")

    def misfit_columns(self) -> Column:
        """Return an aggregate over ``flagged`` that counts the ``schema_violations``."""
        actual_types = {field.name: field.dataType for field in self._df.schema}
        schema_mismatch_count = sum(
            actual_types.get(field.name)
            != (StringType() if self._from_text else field.dataType)
            for field in self._expected
        )
        return schema_mismatch_count + F.zeroifnull(
            F.bit_count(F.bit_or("_unreadable"))
        )

    def schema_violations(self) -> DataFrame:
        """Return the columns that are missing or have the wrong type."""
        find_violations = (
            text_schema_violations if self._from_text else schema_violations
        )
        return find_violations(self._df, self._expected)


class ValidationGate:
    """Runs the seven checks that decide whether a batch of customers and orders may be processed.

    With ``from_text``, the inputs are CSVs read as strings, and types are validated by casting the
    values.
    """

    def __init__(
        self, customers: DataFrame, orders: DataFrame, from_text: bool = False
    ):
        self._customers = _InputTable(customers, TABLE_SCHEMAS["customers"], from_text)
        self._orders = _InputTable(orders, TABLE_SCHEMAS["orders"], from_text)

    def report(self) -> DataFrame:
        """Return every check in order with its ``failures``; ``stops_run`` marks the first to fail.

        Orders are scanned once, and customers twice (by ``customer_id`` and by ``email``).
        """
        customers, orders = self._customers, self._orders
        row_count = F.count("*").alias("rows")
        duplicate_count = F.sum(F.when(F.col("rows") > 1, F.col("rows")))
        counts_by_id = customers.flagged.groupBy("customer_id").agg(
            row_count,
            F.count_if(is_incomplete()).alias("incomplete"),
            F.bit_or("_unreadable").alias("_unreadable"),
        )
        failure_counts = [
            _aggregate_failures(
                counts_by_id,
                customers_schema=customers.misfit_columns(),
                duplicate_customer_id=duplicate_count,
                incomplete_customers=F.sum("incomplete"),
            ),
            _aggregate_failures(
                customers.rows.groupBy("email").agg(row_count),
                duplicate_email=duplicate_count,
            ),
            _aggregate_failures(
                orders.flagged,
                orders_schema=orders.misfit_columns(),
                invalid_order_amounts=F.count_if(has_invalid_amount()),
                orders_without_customer=F.count_if(has_no_customer()),
            ),
        ]
        failed = F.col("failures") > 0
        is_first_failure = failed & (
            F.count_if(failed).over(Window.orderBy("check_order")) == 1
        )
        return (
            union_all(failure_counts)
            .withColumn("stops_run", is_first_failure)
            .orderBy("check_order")
        )

    def offending_rows(self, check_name: str) -> DataFrame:
        """Return the violations of the given check."""
        customers, orders = self._customers, self._orders
        finders = {
            "customers_schema": customers.schema_violations,
            "orders_schema": orders.schema_violations,
            "duplicate_customer_id": lambda: find_duplicate_rows(
                customers.rows, "customer_id"
            ),
            "duplicate_email": lambda: find_duplicate_rows(customers.rows, "email"),
            "invalid_order_amounts": lambda: invalid_order_amounts(orders.rows),
            "orders_without_customer": lambda: orders_without_customer(orders.rows),
            "incomplete_customers": lambda: incomplete_customers(customers.rows),
        }
        return finders[check_name]()

    def enforce(self, strict: bool = True) -> dict[str, int]:
        """Run the checks and return failure counts; if ``strict``, raise on the first failed check."""
        failures = {row.check_name: row.failures for row in self.report().collect()}
        for check_name, count in failures.items():
            if strict and count:
                raise ValidationFailedError(
                    check_name, count, self.offending_rows(check_name)
                )
        return failures


def _aggregate_failures(df: DataFrame, **counts: Column) -> DataFrame:
    return df.agg(
        explode_structs(
            make_struct(
                check_order=GATE_CHECKS.index(name) + 1,
                check_name=name,
                failures=F.zeroifnull(count).cast("bigint"),
            )
            for name, count in counts.items()
        )
    )
