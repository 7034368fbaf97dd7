"""Attribution of orders to marketing sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.analytics.sales import total_cents
from tillworks.functions.columns import is_known_id
from tillworks.functions.money import to_dollars
from tillworks.functions.times import SECONDS_PER_HOUR, epoch_seconds
from tillworks.operators.as_of import as_of_join
from tillworks.operators.cleaning import filter_valid_times, drop_missing
from tillworks.operators.frames import make_struct, explode_structs


def source_attribution(
    orders: DataFrame, sessions: DataFrame, window_hours: int = 168
) -> DataFrame:
    """Aggregate orders and revenue by ``source`` under first-touch and last-touch attribution.

    A touch is a session that the customer started in the ``window_hours`` before the order, with
    both bounds inclusive. Ties on start time are broken by the minimum source. Orders without a
    touch are attributed to a null source, so both models have the same totals.

    Both sides are pre-aggregated to one row per customer and second, which bounds the number of
    rows a customer can have in a lookback window.
    """
    window_seconds = window_hours * SECONDS_PER_HOUR
    second = F.col("second")
    order_totals = orders.groupBy(
        "customer_id", epoch_seconds("order_time").alias("second")
    ).agg(F.count("*").alias("order_count"), total_cents().alias("cents"))
    touches = (
        drop_missing(filter_valid_times(sessions, "start_time"), ["source"])
        .filter(is_known_id("customer_id"))
        .groupBy("customer_id", epoch_seconds("start_time").alias("second"))
        .agg(F.min("source").alias("source"))
    )
    attributed_orders = as_of_join(
        order_totals.select(
            "customer_id",
            _attribute_first_and_last_touch(second, second - window_seconds),
            "order_count",
            "cents",
        ),
        touches.select(
            "customer_id", _attribute_first_and_last_touch(second, second), "source"
        ),
        keys=["model", "customer_id"],
        time="clock",
        tolerance=window_seconds,
    )
    return attributed_orders.groupBy("model", "source").agg(
        F.sum("order_count").alias("order_count"),
        to_dollars(F.sum("cents")).alias("revenue"),
    )


def _attribute_first_and_last_touch(
    look_back_from: Column, look_ahead_from: Column
) -> Column:
    """Explode each row into one row per attribution model, with its as-of join time in ``clock``.

    First-touch times are negated, so the same backward as-of join finds the earliest touch at or
    after the start of the window.
    """
    return explode_structs(
        [
            make_struct(model="last_touch", clock=look_back_from),
            make_struct(model="first_touch", clock=-look_ahead_from),
        ]
    )
