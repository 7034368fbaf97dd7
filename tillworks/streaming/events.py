"""Streaming jobs for clickstream events."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.analytics.clickstream import PAGE_VIEW
from tillworks.functions.times import hour_start
from tillworks.operators.cleaning import CLEANING_SPECS, filter_valid_times
from tillworks.operators.ordering import top_n_per_group
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.sharding import DateSharding, IdBlockSharding
from tillworks.streaming.batch_log import BatchLog
from tillworks.streaming.job import StreamJob


class EventCleaningJob(StreamJob):
    """Cleans and deduplicates events, however late their duplicates and retries arrive.

    Events with a null timestamp are sharded by id; otherwise every batch would rescan them all.
    """

    tables = ("events",)

    def __init__(
        self, spark: SparkSession, folder: str, sharding: DateSharding = DateSharding()
    ):
        super().__init__(spark, folder)
        # Omit the load time, the only column that differs between retries.
        schema = StructType.fromDDL(
            "event_id bigint, session_id bigint, timestamp timestamp_ntz, event_type string,"
            " product_id bigint, referrer string"
        )
        event_sharding = replace(sharding, or_by_id="event_id")
        self.events = BatchLog(
            spark, f"{folder}/events", schema, "timestamp", event_sharding
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.events.append_unseen(CLEANING_SPECS["events"].repair(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self.events.read()


class HourlyTopProductsJob(StreamJob):
    """Maintains the top ``n`` products by distinct page views for each clock hour.

    Each batch adds its new views to the stored counts per hour and product, and re-ranks only the
    affected hours. Individual views are stored by event id for deduplication.
    """

    tables = ("events",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n: int = 10,
        sharding: DateSharding = DateSharding(),
        event_sharding: IdBlockSharding = IdBlockSharding(),
    ):
        super().__init__(spark, folder)
        self.n = n
        views_schema = StructType.fromDDL(
            "hour_start timestamp_ntz, product_id bigint, event_id bigint"
        )
        top_schema = StructType.fromDDL(
            "hour_start timestamp_ntz, view_rank int, product_id bigint, views bigint"
        )
        counts_schema = StructType.fromDDL(
            "hour_start timestamp_ntz, product_id bigint, views bigint"
        )
        self.views = BatchLog(
            spark, f"{folder}/views", views_schema, "event_id", event_sharding
        )
        self.counts = KeyedTable(
            spark,
            f"{folder}/counts",
            counts_schema,
            "hour_start",
            sharding,
            _sum_hourly_views,
        )
        self.top = KeyedTable(
            spark, f"{folder}/top", top_schema, "hour_start", sharding
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        views = (
            CLEANING_SPECS["events"]
            .repair(filter_valid_times(batch_df, "timestamp"))
            .filter(F.col("event_id").isNotNull() & (F.col("event_type") == PAGE_VIEW))
            .withColumn("hour_start", hour_start("timestamp"))
        )
        new_views = self.views.added_by(
            batch_id, self.views.append_unseen(views, batch_id)
        )
        self.counts.append(
            _sum_hourly_views(new_views.withColumn("views", F.lit(1))), batch_id
        )
        hours = new_views.select("hour_start").distinct()
        counts = self.counts.read(self.counts.reach_of(new_views)).join(
            hours, "hour_start", "semi"
        )
        order_by = [F.desc("views"), F.asc("product_id")]
        self.top.append(
            top_n_per_group(counts, ["hour_start"], order_by, self.n, "view_rank"),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.top.read()


def _sum_hourly_views(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start", "product_id").agg(F.sum("views").alias("views"))
