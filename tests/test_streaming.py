"""Test streaming jobs against batch results, with out-of-order rows, a crash and a restart."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    Stopped,
    assert_rows_equal,
    parse_datetime,
    stop_while_publishing,
    table,
)
from tillworks.analytics.sales import rolling_sales_average
from tillworks.functions.times import hour_start
from tillworks.operators.cleaning import nans_to_nulls, parse_timestamps
from tillworks.queries.inputs import read_cleaned, read_raw
from tillworks.sources.sharding import DateSharding, IdBlockSharding
from tillworks.streaming.events import EventCleaningJob, HourlyTopProductsJob
from tillworks.streaming.job import read_table_stream
from tillworks.streaming.orders import (
    CurrentOrdersJob,
    DailySalesJob,
    OrderLineEnrichmentJob,
    OrderQuarantineJob,
)
from tillworks.streaming.visits import SessionVisitsJob

SMALL_ID_BLOCKS = IdBlockSharding(block_size=50, shards=3)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def run(spark, odd_dir):
    """Run a job with one file per micro-batch, crashing after the second batch and restarting."""

    def run_with_restart(job):
        def start():
            streams = (
                read_table_stream(spark, f"{odd_dir}/shop_{t}.parquet", t, 1)
                for t in job.tables
            )
            job.start(*streams).awaitTermination()

        batch_ids, original_process = [], job.process

        def crash_once(batch, batch_id):
            original_process(batch, batch_id)
            batch_ids.append(batch_id)
            if batch_ids == [0, 1]:
                raise Stopped

        job.process = crash_once
        with pytest.raises(StreamingQueryException, match="Stopped"):
            start()
        start()
        assert batch_ids == [0, 1, 1]
        uncompacted_rows = job.read().collect()
        job.compact()
        assert_rows_equal(job.read(), uncompacted_rows)
        return job.read()

    return run_with_restart


@pytest.fixture
def timed_orders(spark, odd_dir):
    return parse_timestamps(
        nans_to_nulls(read_raw(spark, odd_dir, "orders")), ["order_time"]
    )


def test_event_cleaning_removes_duplicates(spark, odd_dir, folder, run):
    expected = (
        read_cleaned(spark, odd_dir, "events").drop("ingestion_timestamp").distinct()
    )
    assert_rows_equal(run(EventCleaningJob(spark, folder)), expected)


def test_redelivered_file_adds_no_rows(spark, odd_dir, tmp_path, folder):
    counts = []
    for day in ("monday", "friday"):
        (tmp_path / "landing" / day).mkdir(parents=True)
        shutil.copy(
            Path(odd_dir, "shop_events.parquet", "a.parquet"),
            tmp_path / "landing" / day,
        )
        job = EventCleaningJob(spark, folder)
        query = job.start(read_table_stream(spark, str(tmp_path / "landing"), "events"))
        query.awaitTermination()
        counts.append((query.lastProgress["batchId"], job.read().count()))
    assert counts == [(0, counts[0][1]), (1, counts[0][1])]


def test_start_fails_when_tables_exist_without_checkpoint(
    spark, odd_dir, tmp_path, folder
):
    stream = read_table_stream(spark, f"{odd_dir}/shop_events.parquet", "events")
    query = EventCleaningJob(spark, folder).start(stream, interval="1 second")
    query.processAllAvailable()
    query.stop()
    shutil.copytree(
        folder, tmp_path / "copy", ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(RuntimeError, match="new folder"):
        EventCleaningJob(spark, str(tmp_path / "copy")).start(stream)


def test_late_views_update_hourly_top_products(spark, odd_dir, folder, run):
    rank_window = Window.partitionBy("hour_start").orderBy(
        F.desc("views"), "product_id"
    )
    expected = (
        read_cleaned(spark, odd_dir, "events")
        .filter(
            "event_type = 'page_view' AND event_id IS NOT NULL AND timestamp IS NOT NULL"
        )
        .groupBy(hour_start("timestamp").alias("hour_start"), "product_id")
        .agg(F.count_distinct("event_id").alias("views"))
        .select(
            "hour_start",
            F.row_number().over(rank_window).alias("n"),
            "product_id",
            "views",
        )
        .filter("n <= 3")
    )
    assert_rows_equal(run(HourlyTopProductsJob(spark, folder, n=3)), expected)


def test_every_order_is_accepted_or_quarantined_unchanged(spark, odd_dir, folder, run):
    customers = read_raw(spark, odd_dir, "customers")
    orders = read_raw(spark, odd_dir, "orders").collect()
    customer_ids = {row.customer_id for row in customers.collect()}

    def get_reject_reason(order):
        if any(x is not None and x <= 0 for x in (order.subtotal_usd, order.total_usd)):
            return "invalid_amount"
        if order.customer_id is None:
            return "no_customer"
        return None if order.customer_id in customer_ids else "unknown_customer"

    job = OrderQuarantineJob(spark, folder, customers)
    assert run(job).agg(F.sum("row_count")).first()[0] == len(orders)
    assert_rows_equal(
        job.accepted.read(), [order for order in orders if not get_reject_reason(order)]
    )
    assert_rows_equal(
        job.quarantine.read(),
        [(*o, get_reject_reason(o)) for o in orders if get_reject_reason(o)],
    )


def test_daily_sales_include_late_orders_and_exclude_duplicates(
    spark, odd_dir, folder, run
):
    expected = rolling_sales_average(
        read_cleaned(spark, odd_dir, "orders").dropna(subset="order_time")
    )
    assert_rows_equal(
        run(DailySalesJob(spark, folder, DateSharding(10))).drop("order_count"),
        expected,
    )


def test_current_orders_keep_latest_version(spark, folder, run, timed_orders):
    sort_columns = ["ingestion_timestamp", *timed_orders.columns]
    version_window = Window.partitionBy("order_id").orderBy(
        *map(F.desc_nulls_last, sort_columns)
    )
    expected = timed_orders.withColumn("n", F.row_number().over(version_window))
    expected = expected.filter("n = 1 AND order_id IS NOT NULL").drop("n")
    assert_rows_equal(run(CurrentOrdersJob(spark, folder, SMALL_ID_BLOCKS)), expected)


def test_orders_and_lines_join_regardless_of_arrival_order(
    spark, odd_dir, folder, run, timed_orders
):
    order_items = nans_to_nulls(read_raw(spark, odd_dir, "order_items"))
    expected = (
        timed_orders.join(
            order_items.withColumnRenamed("ingestion_timestamp", "loaded"), "order_id"
        )
        .filter("abs(loaded - ingestion_timestamp) <= INTERVAL 72 HOURS")
        .select(
            "order_id",
            "customer_id",
            "order_time",
            "product_id",
            "quantity",
            "unit_price_usd",
        )
    )
    assert_rows_equal(run(OrderLineEnrichmentJob(spark, folder)), expected)


def test_late_event_merges_visits_with_shared_event_id(spark, folder):
    def make_batch(*rows):
        event_rows = [
            (5, event_id, f"2025-10-01 {time}", event_type)
            for event_id, time, event_type in rows
        ]
        return table(
            spark, "events", "session_id event_id timestamp event_type", event_rows
        )

    def make_visit(start, end, event_count, purchased):
        times = (
            parse_datetime(f"2025-10-01 {start}"),
            parse_datetime(f"2025-10-01 {end}"),
        )
        return (5, *times, event_count, event_count == 1, purchased, "desktop")

    sessions = table(
        spark, "sessions", "session_id device", [(5, "mobile"), (5, "desktop")]
    )
    job = SessionVisitsJob(spark, folder, sessions, sharding=SMALL_ID_BLOCKS)
    job.process(
        make_batch((1, "10:00:00", "page_view"), (70, "11:30:01", "page_view")), 0
    )
    job.process(
        make_batch((1, "11:00:00", "page_view"), (70, "11:30:01", "purchase")), 1
    )
    last_visit = make_visit("11:30:01", "11:30:01", 1, True)
    assert_rows_equal(
        job.read(),
        [
            make_visit("10:00", "10:00", 1, False),
            make_visit("11:00", "11:00", 1, False),
            last_visit,
        ],
    )

    late_batch = make_batch(
        (120, "10:30:00", "page_view"), (None, "11:15:00", "page_view")
    )
    with stop_while_publishing(), pytest.raises(Stopped):
        job.process(late_batch, 2)
    job.process(late_batch, 2)
    assert_rows_equal(job.read(), [make_visit("10:00", "11:00", 2, False), last_visit])


def test_visits_match_batch_sessionization(spark, odd_dir, folder, run):
    sessions = read_raw(spark, odd_dir, "sessions")
    session_window = Window.partitionBy("session_id").orderBy("timestamp")
    gap = F.col("timestamp") - F.lag("timestamp").over(session_window)
    expected = (
        read_cleaned(spark, odd_dir, "events")
        .dropna(subset=["session_id", "event_id", "timestamp"])
        .withColumn("after_pause", gap > F.expr("INTERVAL 30 MINUTES"))
        .withColumn("visit", F.count_if("after_pause").over(session_window))
        .groupBy("session_id", "visit")
        .agg(
            F.min("timestamp"),
            F.max("timestamp"),
            F.count_distinct("event_id"),
            F.count_distinct("event_id") == 1,
            F.bool_or(F.col("event_type") == "purchase"),
        )
        .join(sessions.groupBy("session_id").agg(F.min("device")), "session_id", "left")
        .drop("visit")
    )
    assert_rows_equal(
        run(SessionVisitsJob(spark, folder, sessions, sharding=SMALL_ID_BLOCKS)),
        expected,
    )
