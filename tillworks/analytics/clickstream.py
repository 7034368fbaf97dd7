"""Traffic reports on cleaned ``events``. Event counts exclude rows with a null ``event_id``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import percentage
from tillworks.functions.times import day_of, month_start
from tillworks.operators.cleaning import filter_valid_times, drop_missing
from tillworks.operators.frames import grand_total, make_struct, explode_structs
from tillworks.operators.heavy_hitters import heavy_hitters
from tillworks.workspace import materialize

# The shop's event types. Matching is exact and case-sensitive.
PAGE_VIEW = "page_view"
ADD_TO_CART = "add_to_cart"
CHECKOUT = "checkout"
PURCHASE = "purchase"

# 2^14 registers: a standard error of 0.8% in at most 16 KB.
_SKETCH_REGISTER_BITS = 14


def most_viewed_products(events: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by views. In cleaned events, id 0 means a non-product page."""
    return (
        events.filter(F.col("event_type") == PAGE_VIEW)
        .groupBy("product_id")
        .agg(F.count("event_id").alias("views"))
        .orderBy(F.desc("views"), F.asc_nulls_last("product_id"))
        .limit(n)
    )


def approx_most_viewed(
    events: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find products with at least ``min_share`` of all page views, without a shuffle by product.

    There are no false negatives, and no product below ``min_share - tolerance`` is returned. The
    error in ``views`` is less than ``tolerance`` times ``total_views``, which is exact.
    """
    views = drop_missing(events, ["event_id", "product_id"]).filter(
        F.col("event_type") == PAGE_VIEW
    )
    top_products = heavy_hitters(
        views, F.col("product_id"), min_share - tolerance / 2, tolerance / 2
    )
    return top_products.toDF("product_id", "views", "total_views")


def session_count(events: DataFrame) -> DataFrame:
    """Return a single row with the exact number of distinct sessions in ``events``."""
    return events.agg(F.count_distinct("session_id").alias("total_sessions"))


def session_sizes(events: DataFrame) -> DataFrame:
    """Return ``event_count`` per session, the input to ``bounce_rate`` and ``device_traffic``."""
    return (
        drop_missing(events, ["session_id"])
        .groupBy("session_id")
        .agg(F.count("event_id").alias("event_count"))
    )


def bounce_rate(event_counts: DataFrame) -> DataFrame:
    """Return a single row with the percentage of single-event sessions in ``session_sizes``."""
    return event_counts.agg(
        F.count("*").alias("total_sessions"),
        F.count_if(F.col("event_count") == 1).alias("bounced_sessions"),
    ).withColumn("bounce_rate", percentage("bounced_sessions", "total_sessions"))


def device_traffic(event_counts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute each device's share of events from ``session_sizes`` and cleaned sessions.

    A session is counted once per matching row in ``sessions``. Sessions with no known device are
    included in the total but omitted from the output, so the shares can sum to less than 100.
    """
    session_row_counts = sessions.groupBy("session_id", "device").agg(
        F.count("*").alias("listings")
    )
    weighted_count = F.col("event_count") * F.coalesce("listings", F.lit(1))
    traffic = materialize(
        event_counts.join(session_row_counts, "session_id", "left")
        .groupBy("device")
        .agg(F.sum(weighted_count).alias("device_events"))
    )
    share = percentage("device_events", grand_total(traffic, "device_events"))
    return drop_missing(traffic, ["device"]).withColumn("traffic_pct", share)


def session_devices(sessions: DataFrame) -> DataFrame:
    """Return one ``device`` per session, taking the minimum when its rows conflict."""
    return sessions.groupBy("session_id").agg(F.min("device").alias("device"))


def daily_session_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of session ids per ``day`` from raw or cleaned events."""
    return (
        drop_missing(
            filter_valid_times(events, "timestamp"), ["session_id", "event_type"]
        )
        .groupBy(day_of("timestamp").alias("day"))
        .agg(F.hll_sketch_agg("session_id", _SKETCH_REGISTER_BITS).alias("sketch"))
    )


def estimate_sessions(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sessions per day, per month and overall by merging the daily sketches."""
    periods = [
        make_struct(grain="day", period_start=F.col("day")),
        make_struct(grain="month", period_start=month_start("day")),
        make_struct(grain="all", period_start=F.lit(None).cast("date")),
    ]
    return (
        sketches.select(explode_structs(periods), "sketch")
        .groupBy("grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sessions"))
    )
