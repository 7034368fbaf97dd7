"""Tables that are updated incrementally with each load, without recomputing history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.analytics.sales import daily_revenue, rolling_average, total_cents
from tillworks.functions.money import to_dollars
from tillworks.operators.cleaning import (
    drop_missing,
    parse_timestamps,
    filter_time_range,
)
from tillworks.operators.upsert import get_latest_version_rows
from tillworks.schemas import get_ingested_schema
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.sharding import BATCH, IdBlockSharding, SingleShard


class RollingAverageMart:
    """Daily revenue with its seven-day rolling average, keyed by ``sales_date``.

    With ``number_runs``, ``written_by_run`` is the ``run_id`` of the refresh that last wrote a row.
    """

    def __init__(self, spark: SparkSession, path: str, number_runs: bool = True):
        schema = StructType.fromDDL(
            "sales_date date, daily_revenue double, rolling_7day_avg double"
        )
        if number_runs:
            schema.add("written_by_run", "integer")
        self.table = KeyedTable(spark, path, schema, "sales_date", SingleShard())

    def read(self) -> DataFrame:
        """Read the stored mart."""
        return self.table.read()

    def refresh(
        self,
        orders: DataFrame,
        lookback_days: int = 7,
        full: bool = False,
        run_id: int | None = None,
    ) -> None:
        """Recompute from raw orders, starting ``lookback_days`` before the latest stored date.

        Older rows are unchanged but still contribute to later rolling averages. Late-arriving
        orders outside the lookback window need a ``full`` refresh; the first run is always full.
        ``run_id`` defaults to the highest stored run ID plus one.
        """
        stored_df = self.table.read()
        run_id_col = (
            F.col("written_by_run")
            if "written_by_run" in stored_df.columns
            else F.lit(0)
        )
        lookback_start = F.date_sub(F.max("sales_date"), lookback_days)
        cutoff, last_run_id = stored_df.agg(lookback_start, F.max(run_id_col)).first()
        derived_cols = {
            "rolling_7day_avg": rolling_average("daily_revenue"),
            "written_by_run": F.lit(
                (last_run_id or 0) + 1 if run_id is None else run_id
            ),
        }
        if full or cutoff is None:
            daily_df = daily_revenue(parse_timestamps(orders, ["order_time"]))
            self.table.replace(daily_df.withColumns(derived_cols))
            return
        recent_df = daily_revenue(filter_time_range(orders, "order_time", cutoff))
        history_df = stored_df.filter(F.col("sales_date") < cutoff).select(
            *recent_df.columns
        )
        recomputed_df = history_df.unionByName(recent_df).withColumns(derived_cols)
        self.table.append(recomputed_df.filter(F.col("sales_date") >= cutoff))


class CustomerRevenueSummary:
    """Running order counts and revenue per customer, with each load applied exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sharding: IdBlockSharding = IdBlockSharding(),
    ):
        schema = StructType.fromDDL(
            "customer_id bigint, order_rows bigint, revenue_cents bigint, last_load int"
        )

        def aggregate_loads(stored_df: DataFrame) -> DataFrame:
            return stored_df.groupBy("customer_id").agg(
                F.sum("order_rows").alias("order_rows"),
                F.sum("revenue_cents").alias("revenue_cents"),
                F.max("last_load").alias("last_load"),
            )

        self.table = KeyedTable(
            spark, path, schema, "customer_id", sharding, aggregate_loads
        )

    def read(self) -> DataFrame:
        """Read the summary, with revenue converted to dollars."""
        return self.table.read().select(
            "customer_id",
            "order_rows",
            to_dollars("revenue_cents").alias("total_revenue"),
            "last_load",
        )

    def add_load(self, load_id: int, orders: DataFrame) -> None:
        """Add raw orders unless ``load_id`` was already applied. Load IDs may arrive out of order."""
        customer_totals = orders.groupBy("customer_id").agg(
            F.count("*").alias("order_rows"),
            total_cents().alias("revenue_cents"),
            F.lit(load_id).alias("last_load"),
        )
        self.table.append(customer_totals, load_id)


class OrderStore:
    """Raw orders keyed by ``order_id``, where a correction replaces all rows for that order.

    ``row_state`` is ``kept`` for rows unchanged since the initial load, or ``inserted`` or
    ``replaced`` according to the order's latest upsert. Rows without an order ID are dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sharding: IdBlockSharding = IdBlockSharding(),
    ):
        schema = get_ingested_schema("orders").add("row_state", "string")

        def resolve_upserts(stored_df: DataFrame) -> DataFrame:
            row_state = F.when(F.col("replaces"), "replaced").otherwise(
                F.col("row_state")
            )
            return get_latest_version_rows(stored_df, "order_id", BATCH).withColumn(
                "row_state", row_state
            )

        self.table = KeyedTable(
            spark, path, schema, "order_id", sharding, resolve_upserts
        )

    def read(self) -> DataFrame:
        """Read the latest version of each order."""
        return self.table.read()

    def load(self, orders: DataFrame) -> None:
        """Overwrite the table with ``orders``."""
        self.table.replace(self._keyed(orders).withColumn("row_state", F.lit("kept")))

    def apply(self, updates: DataFrame) -> None:
        """Upsert new and corrected orders. Reapplying them leaves the order data unchanged."""
        self.table.append(
            self._keyed(updates).withColumn("row_state", F.lit("inserted"))
        )

    @staticmethod
    def _keyed(orders: DataFrame) -> DataFrame:
        return drop_missing(orders, ["order_id"]).select(
            *get_ingested_schema("orders").names
        )
