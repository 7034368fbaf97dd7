"""Reports that depend on the order of events within a session, from raw or cleaned events.

A crawler's session can hold a large share of all events, so no report sorts a whole session in one
task. Sessions are split into chunks that are processed in parallel, and the per-chunk summaries
are then combined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.analytics.clickstream import (
    ADD_TO_CART,
    CHECKOUT,
    PAGE_VIEW,
    PURCHASE,
    session_devices,
)
from tillworks.functions.columns import is_known_id, percentage
from tillworks.functions.times import SECONDS_PER_HOUR, epoch_seconds
from tillworks.operators.cleaning import filter_valid_times, drop_missing
from tillworks.operators.graph import page_rank
from tillworks.operators.ordering import with_next_row

# Funnel steps in order, mapping each output column to the event type that completes the step.
FUNNEL = {
    "viewed": PAGE_VIEW,
    "carted": ADD_TO_CART,
    "checked_out": CHECKOUT,
    "purchased": PURCHASE,
}


def conversion_funnel(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count the sessions that reach each funnel step, per device.

    A step counts only if it occurs at or after the previous step. Steps cannot be skipped.
    """
    step_counts = [
        F.count_if(F.col("depth") > index).alias(step)
        for index, step in enumerate(FUNNEL)
    ]
    return (
        funnel_depths(events)
        .filter(F.col("depth") > 0)
        .join(session_devices(sessions), "session_id", "left")
        .groupBy("device")
        .agg(*step_counts)
        .withColumn("conversion_pct", percentage("purchased", "viewed"))
    )


def funnel_depths(events: DataFrame) -> DataFrame:
    """Compute the number of funnel steps (``depth``) each session completes, in a single scan.

    Each hour of a session is reduced to its distinct (second, step) pairs, at most 14,400, encoded
    as integers in ``mark``. These are folded into a five-entry transition table that maps each
    starting depth to an ending depth. The tables are then applied in hour order. Their number is
    bounded by the session's time span, regardless of its event count.
    """
    num_steps = len(FUNNEL)
    step_index = F.array_position(F.lit(list(FUNNEL.values())), F.col("event_type")) - 1
    encoded_events = (
        drop_missing(filter_valid_times(events, "timestamp"), ["session_id"])
        .filter(F.col("event_type").isin(*FUNNEL.values()))
        .select(
            "session_id",
            (epoch_seconds("timestamp") * num_steps + step_index).alias("mark"),
        )
    )

    def advance_depth(depth: Column, encoded_event: Column) -> Column:
        return depth + (F.pmod(encoded_event, F.lit(num_steps)) == depth).cast("int")

    hour = F.floor(F.col("mark") / (SECONDS_PER_HOUR * num_steps))
    transitions = F.array(
        *(
            F.aggregate("marks", F.lit(start), advance_depth)
            for start in range(num_steps + 1)
        )
    )
    hourly_summaries = (
        encoded_events.groupBy("session_id", hour.alias("hour"))
        .agg(F.sort_array(F.collect_set("mark")).alias("marks"))
        .select(
            "session_id",
            F.struct("hour", transitions.alias("leads_to")).alias("summary"),
        )
    )
    depth = F.aggregate(
        F.sort_array(F.collect_list("summary")),
        F.lit(0),
        lambda acc, summary: F.get(summary["leads_to"], acc),
    )
    return hourly_summaries.groupBy("session_id").agg(depth.alias("depth"))


def product_transitions(events: DataFrame) -> DataFrame:
    """Count in-session transitions (``weight``) from product ``src`` to another product ``dst``.

    Views are split into equal-sized chunks, so even many identical timestamps cause no skew.
    """
    sort_columns = ["session_id", "timestamp", "event_id", "product_id"]
    views = (
        drop_missing(
            filter_valid_times(events, "timestamp"), ["session_id", "event_id"]
        )
        .filter((F.col("event_type") == PAGE_VIEW) & is_known_id("product_id"))
        .select(*sort_columns)
        .distinct()
    )
    return (
        with_next_row(views, sort_columns, "next")
        .filter("next.session_id = session_id AND next.product_id != product_id")
        .groupBy(
            F.col("product_id").alias("src"), F.col("next.product_id").alias("dst")
        )
        .agg(F.count("*").alias("weight"))
    )


def product_browse_rank(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Score products by weighted PageRank over page view transitions. Scores sum to 1."""
    return page_rank(product_transitions(events), iterations).toDF(
        "product_id", "score"
    )
