"""Customer spend reports. ``orders`` are staged or cleaned orders unless stated otherwise.

Every report first aggregates orders to one row per customer. Partial aggregation runs map-side, so
a hot key, such as a reseller with a third of all orders, does not skew later joins or sorts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.analytics.sales import total_cents
from tillworks.functions.columns import is_known_id, percentage
from tillworks.functions.money import to_dollars, multiply_cents
from tillworks.functions.times import DateTimeLike, day_of
from tillworks.operators.cleaning import drop_missing, filter_time_range
from tillworks.operators.ordering import with_rank, with_running_totals
from tillworks.operators.skew import prepare_for_skew_join


def customer_revenue(orders: DataFrame) -> DataFrame:
    """Return ``total_revenue`` per customer id, highest first. Null ids form one group."""
    return (
        _aggregate_customer_spend(orders)
        .select("customer_id", to_dollars("cents").alias("total_revenue"))
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("customer_id"))
    )


def top_customers(orders: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by revenue, breaking ties by ascending id."""
    return customer_revenue(orders).limit(n)


def rank_customers(revenue: DataFrame) -> DataFrame:
    """Add ``customer_rank`` to the output of ``customer_revenue``.

    Ties share a rank and nulls rank last: revenues of 30, 30, 10 and null get ranks 1, 1, 3 and 4.
    """
    return with_rank(revenue, "total_revenue", key="customer_id", name="customer_rank")


def revenue_by_customer_name(
    orders: DataFrame, customers: DataFrame, since: DateTimeLike
) -> DataFrame:
    """Sum revenue per customer ``name`` for orders placed at or after ``since``.

    Takes raw or typed orders and raw customers. Customers with the same name are grouped together,
    and duplicate customer rows double-count revenue. ``revenue_by_account`` avoids both.
    """
    spend = _aggregate_customer_spend(filter_time_range(orders, "order_time", since))
    customer_row_counts = customers.groupBy("customer_id", "name").agg(
        F.count("*").alias("listings")
    )
    return (
        customer_row_counts.join(prepare_for_skew_join(spend), "customer_id")
        .groupBy("name")
        .agg(
            to_dollars(F.sum(multiply_cents("cents", "listings"))).alias(
                "total_revenue"
            )
        )
    )


def revenue_by_account(
    orders: DataFrame, customers: DataFrame, since: DateTimeLike
) -> DataFrame:
    """Return order count and revenue per known customer id from ``since`` onwards.

    If an id has several names, the minimum is used.
    """
    accounts = customers.groupBy("customer_id").agg(F.min("name").alias("name"))
    return (
        _aggregate_customer_spend(filter_time_range(orders, "order_time", since))
        .join(accounts, "customer_id")
        .select(
            "customer_id",
            "name",
            "order_rows",
            to_dollars("cents").alias("total_revenue"),
        )
    )


def customer_lifetime_value(orders: DataFrame) -> DataFrame:
    """Return each customer's total spend to date. In cleaned orders, all guests share id 0."""
    return _aggregate_customer_spend(orders).select(
        "customer_id", to_dollars("cents").alias("lifetime_value")
    )


def repeat_customer_rate(orders: DataFrame) -> DataFrame:
    """Return a single row with the customer count, repeat customer count and repeat percentage."""
    return (
        _aggregate_customer_spend(orders)
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("order_rows") > 1).alias("repeat_customers"),
        )
        .withColumn(
            "repeat_customer_percentage", percentage("repeat_customers", "customers")
        )
    )


def revenue_concentration(orders: DataFrame) -> DataFrame:
    """Compute cumulative revenue share over known customers with positive spend, highest first."""
    spend = _aggregate_customer_spend(orders.filter(is_known_id("customer_id"))).filter(
        F.col("cents") > 0
    )
    running_totals = with_running_totals(
        spend.select("customer_id", "cents"),
        order=[F.desc("cents"), F.asc("customer_id")],
        totals={"customer_position": F.lit(1), "cumulative": F.col("cents")},
    )
    return running_totals.select(
        "customer_id",
        to_dollars("cents").alias("total_revenue"),
        "customer_position",
        to_dollars("cumulative").alias("cumulative_revenue"),
        percentage("cumulative", "cumulative_overall").alias("cumulative_pct"),
    )


def customer_profiles(
    customers: DataFrame, orders: DataFrame, sessions: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Return spend, order dates, and session and ticket counts per customer, even if inactive."""
    order_stats = orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        total_cents().alias("cents"),
        day_of(F.min("order_time")).alias("first_order_date"),
        day_of(F.max("order_time")).alias("last_order_date"),
    )
    session_counts = sessions.groupBy("customer_id").agg(
        F.count_distinct("session_id").alias("sessions")
    )
    ticket_counts = tickets.groupBy("customer_id").agg(
        F.count_distinct("ticket_id").alias("tickets")
    )
    return (
        drop_missing(customers.select("customer_id"), ["customer_id"])
        .distinct()
        .join(order_stats, "customer_id", "left")
        .join(session_counts, "customer_id", "left")
        .join(ticket_counts, "customer_id", "left")
        .select(
            "customer_id",
            F.zeroifnull("order_count").alias("order_count"),
            to_dollars(F.zeroifnull("cents")).alias("lifetime_value"),
            "first_order_date",
            "last_order_date",
            F.zeroifnull("sessions").alias("session_count"),
            F.zeroifnull("tickets").alias("ticket_count"),
        )
    )


def _aggregate_customer_spend(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(
        F.count("*").alias("order_rows"), total_cents().alias("cents")
    )
