"""End-to-end query tests on small synthetic inputs, with hand-calculated expected results."""

from datetime import date

import pytest

from tests.odd_shop import NAN
from tests.support import assert_rows_equal, parse_datetime, create_df, table
from tillworks.queries import customers, products, quality, sales
from tillworks.schemas import TABLE_SCHEMAS
from tillworks.sources.parquet import get_extract_path

NOV = date(2024, 11, 1)
DEC = date(2024, 12, 1)
JAN = date(2025, 1, 1)
FEB = date(2025, 2, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on Parquet extracts, each given as a column spec followed by its rows."""

    def run_query(query, **extracts):
        for name, (columns, *rows) in extracts.items():
            if name in TABLE_SCHEMAS:
                df = table(spark, name, columns, rows)
            else:
                df = create_df(spark, columns, rows)
            df.coalesce(1).write.parquet(
                get_extract_path(str(tmp_path), name), mode="overwrite"
            )
        return query(spark, str(tmp_path))

    return run_query


def make_noon_timestamp(day: date | str) -> str:
    return f"{day} 12:00:00"


ACTIVE_MONTHS = [
    "customer_id order_time",
    *(
        (1, make_noon_timestamp(day))
        for day in (NOV, "2024-11-30", DEC, JAN, "2025-03-01")
    ),
    *((2, make_noon_timestamp(day)) for day in (NOV, JAN)),
    (3, make_noon_timestamp(DEC)),
    (0, make_noon_timestamp(NOV)),
    (None, make_noon_timestamp(NOV)),
    (4, "2024-11-31 12:00:00"),
]


def test_cohort_retention(run):
    assert_rows_equal(
        run(customers.cohort_retention, orders=ACTIVE_MONTHS),
        [
            (NOV, 0, 2, 2, 100.0),
            (NOV, 1, 2, 1, 50.0),
            (NOV, 2, 2, 2, 100.0),
            (NOV, 4, 2, 1, 50.0),
            (DEC, 0, 1, 1, 100.0),
        ],
    )


def test_month_streaks(run):
    streaks = run(customers.customer_month_streaks, orders=ACTIVE_MONTHS)
    assert_rows_equal(streaks, [(1, 4, 3, NOV), (2, 2, 1, NOV), (3, 1, 1, DEC)])


def test_customer_profiles(run):
    profiles = run(
        customers.customer_profile_mart,
        customers=["customer_id", (1,), (1,), (2,), (None,)],
        orders=[
            "order_id customer_id order_time total_usd",
            *[(1, 1, make_noon_timestamp(NOV), 1.005)] * 2,
            (2, 1, make_noon_timestamp(JAN), 2.0),
            (3, 1, "undated", 4.0),
            (4, 2, make_noon_timestamp(FEB), NAN),
            (None, 1, make_noon_timestamp(FEB), 8.0),
        ],
        sessions=["session_id customer_id", (1, 1), (1, 1), (2, 1), (None, 2)],
        tickets=["ticket_id long, customer_id long", (1, 2), (1, 2), (2, 9)],
    )
    assert_rows_equal(
        profiles, [(1, 3, 7.01, NOV, JAN, 2, 0), (2, 0, 0.0, None, None, 0, 1)]
    )


def test_product_performance(run):
    performance = run(
        products.product_performance_mart,
        products=[
            "product_id cost_usd ingestion_timestamp",
            (1, 9.0, parse_datetime("2025-01-01")),
            (1, 0.5, parse_datetime("2025-02-01")),
            (1, 1.005, parse_datetime("2025-02-01")),
            (2, None, parse_datetime("2025-01-01")),
        ],
        order_items=[
            "product_id quantity unit_price_usd",
            *[(1, 3, 2.004)] * 2,
            (1, -1, 2.0),
            (1, 5, None),
        ],
        events=[
            "event_id product_id event_type",
            *[(1, 1, "page_view")] * 2,
            (2, 1, "add_to_cart"),
            (3, 2, "PAGE_VIEW"),
            (None, 2, "page_view"),
        ],
    )
    assert_rows_equal(performance, [(1, 1, 1, 2, 4.0, 1.98), (2, 0, 0, 0, 0.0, None)])


def test_sales_cube(run):
    cube = run(
        sales.sales_breakdown_cube,
        orders=[
            "order_id customer_id order_time country device source total_usd",
            *[(1, 1, make_noon_timestamp(JAN), " us", "mobile", "paid", 1.0)] * 2,
            (2, 1, make_noon_timestamp(FEB), "US", "mobile", "paid", 2.0),
            (3, None, make_noon_timestamp(FEB), "US", None, "paid", 4.0),
        ],
    )
    # The month/device grouping sets yield 3, 2, 2 and 1 rows for all 4 country/source subsets.
    assert cube.count() == 8 * 4
    assert_rows_equal(
        cube.filter("rolled_up IN (0, 13, 15)"),
        [
            (0, JAN, "US", "mobile", "paid", 1, 1, 1.0),
            (0, FEB, "US", "mobile", "paid", 1, 1, 2.0),
            (0, FEB, "US", None, "paid", 1, 0, 4.0),
            (13, None, None, "mobile", None, 2, 1, 3.0),
            (13, None, None, None, None, 1, 0, 4.0),
            (15, None, None, None, None, 3, 1, 7.0),
        ],
    )


def test_inventory_cover(run):
    cover = run(
        products.inventory_cover,
        inventory=[
            "inventory_id long, product_id long, stock long, quantity_reserved long",
            *[(1, 1, 12, 1)] * 2,
            (1, 1, -2, None),
            (2, 2, None, 3),
            (3, 3, 5, 0),
            (4, None, 5, 0),
        ],
        orders=[
            "order_id order_time",
            (1, "2025-12-04 00:00:00"),
            (1, "2025-12-31 23:59:59"),
            (2, "2025-12-03 23:59:59"),
        ],
        order_items=[
            "order_id product_id quantity",
            *[(1, 1, 7)] * 2,
            (1, 1, -7),
            (2, 2, 1),
        ],
    )
    assert_rows_equal(
        cover,
        [
            (1, 10, 1, 7, 40.0, False),
            (2, 0, 3, 0, None, False),
            (3, 5, 0, 0, None, True),
        ],
    )


def test_delivery_times(run):
    delivered_at = {
        1: "01-02 12:00",
        2: "01-03 12:00",
        3: "01-04 12:00",
        4: "01-11 12:00",
    }
    delivery_stats = run(
        products.delivery_times,
        orders=[
            "order_id order_time",
            *((n, make_noon_timestamp(JAN)) for n in range(1, 6)),
            (1, make_noon_timestamp(FEB)),
        ]
        + [(6, make_noon_timestamp(FEB)), (7, "undated")],
        shipments=[
            "order_id long, status string, delivery_date timestamp_ntz",
            *(
                (n, "delivered", parse_datetime(f"2025-{time}"))
                for n, time in delivered_at.items()
            ),
            (4, "delivered", parse_datetime("2025-01-02")),
            (5, "delivered", parse_datetime("2025-01-01 11:59")),
            (6, "Delivered", parse_datetime("2025-02-02")),
        ],
        tickets=["order_id long", (1,), (1,), (7,), (None,)],
    )
    assert_rows_equal(
        delivery_stats, [(JAN, 5, 4, 4.0, 2.5, 1), (FEB, 1, 0, None, None, 0)]
    )


def test_order_total_reconciliation(run):
    old_ts = parse_datetime("2025-01-01")
    new_ts = parse_datetime("2025-01-02")
    discrepancies = run(
        quality.order_total_reconciliation,
        orders=[
            "order_id subtotal_usd ingestion_timestamp",
            *[
                (1, 9.0, old_ts),
                (1, 1.0, new_ts),
                (2, 5.0, old_ts),
                (3, NAN, old_ts),
                (4, 1.0, old_ts),
            ],
        ],
        order_items=[
            "order_id quantity unit_price_usd",
            *[(1, 3, 0.333)] * 2,
            *[(2, 2, 2.0), (2, None, 1.0), (3, 1, 1.0), (5, 1, 1.0), (None, 1, 1.0)],
        ],
    )
    assert_rows_equal(
        discrepancies,
        [
            (2, "mismatch", 5.0, 4.0, 2),
            (3, "missing_amount", None, 1.0, 1),
            (4, "no_lines", 1.0, None, 0),
            (5, "no_order", None, 1.0, 1),
        ],
    )


def test_null_profile(run):
    profile = run(
        quality.null_profile,
        orders=[
            "order_id order_time total_usd",
            *[(0, "", NAN)] * 2,
            (None, "NA", 1.0),
        ],
        customers=["name", ("",)],
    )
    assert profile.count() == 11 + 8
    assert_rows_equal(
        profile.filter("null_count < if(dataset = 'orders', 3, 1)"),
        [
            ("orders", "order_id", 1),
            ("orders", "order_time", 0),
            ("orders", "total_usd", 2),
            ("orders", "ingestion_timestamp", 0),
            ("customers", "name", 0),
            ("customers", "ingestion_timestamp", 0),
        ],
    )


def test_order_lateness(run):
    lateness = run(
        quality.order_lateness,
        orders=[
            "order_time total_usd ingestion_timestamp",
            *[(make_noon_timestamp(JAN), 1.0, parse_datetime("2025-01-01 23:59"))] * 2,
            ("2025-01-01 23:59:59", 4.0, parse_datetime("2025-01-02 00:00")),
            (make_noon_timestamp(JAN), None, parse_datetime("2025-01-11")),
            ("undated", 8.0, parse_datetime("2025-01-11")),
        ],
    )
    assert_rows_equal(
        lateness, [(0, 2, 2.0, 50.0), (1, 1, 4.0, 75.0), (10, 1, None, 100.0)]
    )


def test_shipments_constraint_violations(run):
    violations = run(
        quality.shipments_design_check,
        orders=["order_id", (1,), (None,)],
        shipments=[
            "shipment_id long, order_id long, tracking_number string,"
            " status string, location string",
            *[(1, 9, "😀" * 20, "Delivered", "x" * 101)] * 3,
            (None, None, "t" * 21, None, None),
            (None, 1, None, "in transit", "x" * 100),
        ],
    )
    assert_rows_equal(
        violations,
        [
            ("shipment_id", "not_null", 2),
            ("shipment_id", "unique", 1),
            ("order_id", "not_null", 1),
            ("order_id", "relationships", 3),
            ("tracking_number", "unique", 1),
            ("tracking_number", "max_length", 1),
            ("status", "accepted_values", 3),
            ("status", "max_length", 0),
            ("location", "max_length", 3),
        ],
    )


def test_inventory_constraint_violations(run):
    violations = run(
        quality.inventory_design_check,
        products=["product_id", (1,), (1,)],
        inventory=[
            "inventory_id long, product_id long, warehouse string",
            *[(1, 1, "w"), (1, 0, "w" * 101), (2, 0, None), (2, None, "w")],
        ],
    )
    assert_rows_equal(
        violations,
        [
            ("inventory_id", "not_null", 0),
            ("inventory_id", "unique", 2),
            ("product_id", "not_null", 1),
            ("product_id", "relationships", 2),
            ("warehouse", "max_length", 1),
        ],
    )


def test_tickets_constraint_violations(run):
    violations = run(
        quality.tickets_design_check,
        customers=["customer_id", (1,)],
        orders=["order_id", (2,)],
        tickets=[
            "ticket_id long, customer_id long, order_id long, ticket_category string,"
            " status string, priority string",
            (1, 1, None, "c" * 101, "Open", "Low"),
            (1, 2, 1, "c", "open", "p" * 51),
            (2, None, 1, None, "s" * 51, None),
        ],
    )
    assert_rows_equal(
        violations,
        [
            ("ticket_id", "not_null", 0),
            ("ticket_id", "unique", 1),
            ("customer_id", "not_null", 1),
            ("customer_id", "relationships", 1),
            ("order_id", "relationships", 2),
            ("ticket_category", "max_length", 1),
            ("status", "accepted_values", 2),
            ("status", "max_length", 1),
            ("priority", "max_length", 1),
        ],
    )


def test_order_line_fact(run):
    old_ts = parse_datetime("2025-01-01")
    new_ts = parse_datetime("2025-01-02")
    fact = run(
        products.order_line_fact,
        orders=[
            "order_id customer_id order_time total_usd ingestion_timestamp",
            (1, 7, make_noon_timestamp(JAN), 99.0, old_ts),
            (1, 7, make_noon_timestamp(JAN), 1.0, new_ts),
            (2, None, "undated", -0.01, old_ts),
            (3, 7, make_noon_timestamp(FEB), 5.0, old_ts),
            (4, 7, make_noon_timestamp(FEB), 5.0, old_ts),
            (4, 7, make_noon_timestamp(FEB), NAN, new_ts),
        ],
        order_items=[
            "order_id product_id quantity unit_price_usd",
            *[(1, 5, 1, 0.5)] * 2,
            *[(1, None, 1, 2.0), (1, 5, 3, 0.5), (1, 2**40, 2, 1.0)],
            *[
                (2, 5, 1, 1.0),
                (2, 6, 1, 1.0),
                (3, 5, 0, 1.0),
                (3, 5, 1, 0.004),
                (4, 5, 1, 5.0),
            ],
        ],
        products=[
            "product_id category ingestion_timestamp",
            *[
                (5, "Art", old_ts),
                (5, "toys ", new_ts),
                (5, "Zoo", new_ts),
                (6, "Art", old_ts),
                (6, None, new_ts),
            ],
        ],
    )
    assert_rows_equal(
        fact,
        [
            (1, None, 7, JAN, None, 1, 2.0, 0.33),
            (1, 5, 7, JAN, "TOYS", 4, 2.0, 0.34),
            (1, 2**40, 7, JAN, None, 2, 2.0, 0.33),
            (2, 5, None, None, "TOYS", 1, 1.0, -0.01),
            (2, 6, None, None, None, 1, 1.0, 0.0),
            (3, None, 7, FEB, None, 0, 0.0, 5.0),
        ],
    )


def test_large_quantities_and_prices_do_not_overflow(run):
    items_extract = [
        "order_id product_id quantity unit_price_usd",
        (1, 1, 10**16, 60.0),
        (1, 2, 10, 2e16),
    ]
    products_extract = ["product_id category", (1, "a"), (2, "b")]
    shares = run(
        products.category_revenue_share,
        products=products_extract,
        order_items=items_extract,
    )
    assert_rows_equal(shares, [("A", 6e17, 75.0), ("B", 2e17, 25.0)])
    violations = run(
        quality.order_line_violations, order_items=[*items_extract, (1, 1, 1, -1e300)]
    )
    assert_rows_equal(
        violations, [("unit_price_usd", "accepted_range", 1, 1, 1, -1e300)]
    )
