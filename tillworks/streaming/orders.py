"""Streaming jobs for orders and order lines."""

import math
from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tillworks.analytics.sales import rolling_average, total_cents
from tillworks.functions.money import to_dollars
from tillworks.functions.times import day_of, time_bucket
from tillworks.operators.cleaning import (
    CLEANING_SPECS,
    drop_missing,
    nans_to_nulls,
    parse_timestamps,
)
from tillworks.operators.frames import collect_aggregates, make_struct
from tillworks.operators.skew import salted_join
from tillworks.operators.upsert import get_latest_row_per_key
from tillworks.quality.raw import has_invalid_amount, has_no_customer
from tillworks.schemas import LOADED_AT, get_ingested_schema
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.parquet import write_parquet
from tillworks.sources.sharding import DateSharding, IdBlockSharding, SingleShard
from tillworks.streaming.batch_log import BatchLog
from tillworks.streaming.job import StreamJob
from tillworks.workspace import cached

ACCEPTED = "accepted"

_PARSED_ORDER_SCHEMA = StructType(
    [
        (
            StructField(field.name, TimestampNTZType())
            if field.name == "order_time"
            else field
        )
        for field in get_ingested_schema("orders")
    ]
)


class OrderQuarantineJob(StreamJob):
    """Routes each order row unchanged to the accepted log, or to quarantine with its ``outcome``.

    The outcome is the first match among invalid_amount, no_customer and unknown_customer.
    ``customers`` is read once per run, on the first batch.
    """

    tables = ("orders",)

    def __init__(self, spark: SparkSession, folder: str, customers: DataFrame):
        super().__init__(spark, folder)
        self.customers = customers
        order_schema = get_ingested_schema("orders")
        quarantine_schema = get_ingested_schema("orders").add("outcome", "string")
        self.accepted = BatchLog(
            spark, f"{folder}/accepted", order_schema, LOADED_AT, SingleShard()
        )
        self.quarantine = BatchLog(
            spark, f"{folder}/quarantine", quarantine_schema, LOADED_AT, SingleShard()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        outcome = (
            F.when(has_invalid_amount(), "invalid_amount")
            .when(has_no_customer(), "no_customer")
            .when(F.col("known").isNull(), "unknown_customer")
            .otherwise(ACCEPTED)
        )
        known_customers = self._known_ids.withColumn("known", F.lit(True))
        joined_df = salted_join(batch_df, known_customers, "customer_id", "left")
        with cached(joined_df.withColumn("outcome", outcome)) as classified_df:
            self.accepted.append(
                classified_df.filter(F.col("outcome") == ACCEPTED), batch_id
            )
            self.quarantine.append(
                classified_df.filter(F.col("outcome") != ACCEPTED), batch_id
            )

    def read(self) -> DataFrame:
        """Return row counts per ``load_date`` and ``outcome``."""
        return (
            self.accepted.read()
            .withColumn("outcome", F.lit(ACCEPTED))
            .unionByName(self.quarantine.read())
            .groupBy(day_of(LOADED_AT).alias("load_date"), "outcome")
            .agg(F.count("*").alias("row_count"))
        )

    @cached_property
    def _known_ids(self) -> DataFrame:
        customer_ids = self.customers.select("customer_id").distinct()
        return write_parquet(customer_ids, f"{self.folder}/known_customers")


class DailySalesJob(StreamJob):
    """Maintains daily sales and their rolling average from cleaned orders.

    Duplicates share a load time, so deduplication scans only orders loaded around that time.
    """

    tables = ("orders",)

    def __init__(
        self, spark: SparkSession, folder: str, sharding: DateSharding = DateSharding()
    ):
        super().__init__(spark, folder)
        daily_schema = StructType.fromDDL(
            "sales_date date, order_count bigint, daily_sales double, rolling_7day_avg double,"
            " cents bigint"
        )
        self.orders = BatchLog(
            spark, f"{folder}/orders", _PARSED_ORDER_SCHEMA, LOADED_AT, sharding
        )
        self.days = KeyedTable(
            spark, f"{folder}/days", daily_schema, "sales_date", SingleShard()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        bounds = self.orders.append_unseen(
            CLEANING_SPECS["orders"].repair(batch_df), batch_id
        )
        batch_totals = (
            drop_missing(self.orders.added_by(batch_id, bounds), ["order_time"])
            .groupBy(day_of("order_time").alias("sales_date"))
            .agg(F.count("*").alias("order_count"), total_cents().alias("cents"))
        )
        with cached(self.days.read()) as stored_df:
            daily_totals = (
                stored_df.select(*batch_totals.columns)
                .unionByName(batch_totals)
                .groupBy("sales_date")
                .agg(
                    F.sum("order_count").alias("order_count"),
                    F.sum("cents").alias("cents"),
                )
                .withColumn("daily_sales", to_dollars("cents"))
                .withColumn("rolling_7day_avg", rolling_average("daily_sales"))
            )
            self.days.append(
                daily_totals.select(*stored_df.columns).subtract(stored_df), batch_id
            )

    def read(self) -> DataFrame:
        return self.days.read().drop("cents")


class CurrentOrdersJob(StreamJob):
    """Keeps the most recently loaded version of every order, even if an older one arrives later."""

    tables = ("orders",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sharding: IdBlockSharding = IdBlockSharding(),
    ):
        super().__init__(spark, folder)
        path = f"{folder}/orders"
        self.orders = KeyedTable(
            spark, path, _PARSED_ORDER_SCHEMA, "order_id", sharding, self._newest
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        keyed_df = drop_missing(batch_df, ["order_id"])
        versions = parse_timestamps(nans_to_nulls(keyed_df), ["order_time"])
        self.orders.append(self._newest(versions), batch_id)

    def read(self) -> DataFrame:
        return self.orders.read()

    @staticmethod
    def _newest(versions: DataFrame) -> DataFrame:
        return get_latest_row_per_key(
            versions.select(*_PARSED_ORDER_SCHEMA.names), "order_id", LOADED_AT
        )


class OrderLineEnrichmentJob(StreamJob):
    """Joins each order line to its order's header rows loaded within ``tolerance`` of it.

    A match is written by the batch in which its second side arrives. Unlike a watermarked join,
    this keeps matches from late files. Earlier rows are looked up by order id, and only rows in
    the same or adjacent time buckets are joined, so reused ids remain cheap to process.
    """

    tables = ("orders", "order_items")

    _HEADER = ("order_id", "customer_id", "order_time")
    _LINE = ("order_id", "product_id", "quantity", "unit_price_usd")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tolerance: timedelta = timedelta(hours=72),
        sharding: IdBlockSharding = IdBlockSharding(),
    ):
        super().__init__(spark, folder)
        self.tolerance = tolerance
        output_ddl = (
            "order_id bigint, customer_id bigint, order_time timestamp_ntz,"
            " product_id bigint, quantity bigint, unit_price_usd double"
        )
        state_schema = StructType.fromDDL(
            f"{output_ddl}, {LOADED_AT} timestamp_ntz, slot long, is_line boolean"
        )
        self.halves = BatchLog(
            spark, f"{folder}/halves", state_schema, "order_id", sharding
        )
        self.pairs = BatchLog(
            spark,
            f"{folder}/pairs",
            StructType.fromDDL(output_ddl),
            "order_id",
            SingleShard(),
        )

    def combine(self, *streams: DataFrame) -> DataFrame:
        orders, items = streams
        headers = parse_timestamps(orders, ["order_time"]).select(
            *self._HEADER, LOADED_AT, F.lit(False).alias("is_line")
        )
        lines = nans_to_nulls(items).select(
            *self._LINE, LOADED_AT, F.lit(True).alias("is_line")
        )
        return drop_missing(
            headers.unionByName(lines, allowMissingColumns=True), ["order_id"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        bucket = time_bucket(LOADED_AT, math.floor(self.tolerance.total_seconds()) + 1)
        bounds = self.halves.reach_of(batch_df)
        self.halves.append(batch_df.withColumn("slot", bucket), batch_id)
        new_df = self.halves.added_by(batch_id, bounds)
        bucket_range = collect_aggregates(
            new_df, first=F.min("slot") - 1, last=F.max("slot") + 1
        )
        state_df = self.halves.added_before(batch_id, bounds).filter(
            F.col("slot").between(*bucket_range)
        )
        new_line_matches = self._pair(
            lines_from=new_df, headers_from=new_df.unionByName(state_df)
        )
        old_line_matches = self._pair(lines_from=state_df, headers_from=new_df)
        self.pairs.append(new_line_matches.unionByName(old_line_matches), batch_id)

    def read(self) -> DataFrame:
        return self.pairs.read()

    def _pair(self, lines_from: DataFrame, headers_from: DataFrame) -> DataFrame:
        def make_join_key(bucket: Column) -> Column:
            return make_struct(order_id=F.col("order_id"), slot=bucket)

        join_keys = F.array(
            *(make_join_key(F.col("slot") + offset) for offset in (-1, 0, 1))
        )
        lines = lines_from.filter("is_line").select(
            make_join_key(F.col("slot")).alias("meeting"), *self._LINE, LOADED_AT
        )
        headers = headers_from.filter("NOT is_line").select(
            F.explode(join_keys).alias("meeting"),
            "customer_id",
            "order_time",
            F.col(LOADED_AT).alias("header_loaded_at"),
        )
        load_time_diff = F.abs(F.col(LOADED_AT) - F.col("header_loaded_at"))
        return salted_join(lines, headers, "meeting").filter(
            load_time_diff <= F.lit(self.tolerance)
        )
