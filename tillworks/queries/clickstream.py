"""Clickstream analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import clickstream, journeys
from tillworks.queries import sql_parts as sql
from tillworks.queries.inputs import (
    read_cleaned,
    read_raw,
    read_cleaned_with_duplicates,
)
from tillworks.sources.parquet import write_parquet
from tillworks.workspace import new_scratch_path

_SESSION_SIZES = f"""(
    SELECT session_id, count(event_id) AS n FROM {sql.CLEAN_EVENTS}
    WHERE session_id IS NOT NULL GROUP BY session_id
)"""


def most_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by page views."""
    return clickstream.most_viewed_products(read_cleaned(spark, data_dir, "events"))


MOST_VIEWED_PRODUCTS_SQL = f"""
SELECT product_id, count(event_id) AS views FROM {sql.CLEAN_EVENTS}
WHERE event_type = 'page_view' GROUP BY product_id ORDER BY views DESC, product_id LIMIT 10
"""


def session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct sessions in the clickstream."""
    return clickstream.session_count(
        read_cleaned_with_duplicates(spark, data_dir, "events")
    )


SESSION_COUNT_SQL = f"SELECT count(*) AS total_sessions FROM {_SESSION_SIZES}"


def bounce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of sessions with exactly one event."""
    return clickstream.bounce_rate(
        clickstream.session_sizes(read_cleaned(spark, data_dir, "events"))
    )


BOUNCE_RATE_SQL = f"""
SELECT count(*) AS total_sessions, count(*) FILTER (n = 1) AS bounced_sessions,
    100 * count(*) FILTER (n = 1) / nullif(count(*), 0) AS bounce_rate
FROM {_SESSION_SIZES}
"""


def device_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's share of all events."""
    session_sizes = clickstream.session_sizes(read_cleaned(spark, data_dir, "events"))
    return clickstream.device_traffic(
        session_sizes, read_cleaned(spark, data_dir, "sessions")
    )


DEVICE_TRAFFIC_SQL = f"""
SELECT * FROM (
    SELECT device, CAST(sum(n) AS BIGINT) AS device_events,
        100 * sum(n) / nullif(sum(sum(n)) OVER (), 0) AS traffic_pct
    FROM {_SESSION_SIZES} LEFT JOIN {sql.CLEAN_SESSIONS} USING (session_id) GROUP BY device)
WHERE device IS NOT NULL
"""


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per device that reach view, cart, checkout and purchase in time order."""
    return journeys.conversion_funnel(
        read_raw(spark, data_dir, "events"), read_raw(spark, data_dir, "sessions")
    )


def _funnel_step_sql(previous_step: str, event_type: str) -> str:
    return f"""
    SELECT session_id, min(e.timestamp) AS reached FROM timed e JOIN {previous_step} p USING (session_id)
    WHERE event_type = '{event_type}' AND e.timestamp >= p.reached GROUP BY session_id"""


CONVERSION_FUNNEL_SQL = f"""
WITH timed AS (
    SELECT * FROM {sql.PARSED_EVENTS} WHERE session_id IS NOT NULL AND timestamp IS NOT NULL
),
one AS (
    SELECT session_id, min(timestamp) AS reached FROM timed
    WHERE event_type = 'page_view' GROUP BY session_id
),
two AS ({_funnel_step_sql("one", "add_to_cart")}),
three AS ({_funnel_step_sql("two", "checkout")}),
four AS ({_funnel_step_sql("three", "purchase")})
SELECT device, count(*) AS viewed, count(two.reached) AS carted,
    count(three.reached) AS checked_out, count(four.reached) AS purchased,
    100 * count(four.reached) / count(*) AS conversion_pct
FROM one LEFT JOIN two USING (session_id) LEFT JOIN three USING (session_id)
LEFT JOIN four USING (session_id) LEFT JOIN {sql.SESSION_DEVICES} USING (session_id)
GROUP BY device
"""


def product_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score product pages based on incoming transitions from other product pages."""
    return journeys.product_browse_rank(read_raw(spark, data_dir, "events"))


def approx_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate session counts per day, per month and overall from stored daily sketches."""
    sketches = clickstream.daily_session_sketches(read_raw(spark, data_dir, "events"))
    stored_sketches = write_parquet(
        sketches, new_scratch_path(spark, "session-sketches")
    )
    return clickstream.estimate_sessions(stored_sketches)


def approx_most_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate view counts for products with at least 0.5% of all page views."""
    return clickstream.approx_most_viewed(
        read_cleaned_with_duplicates(spark, data_dir, "events")
    )
