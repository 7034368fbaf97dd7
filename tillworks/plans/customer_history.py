"""Customer history as a Type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.functions.times import DateTimeLike, timestamp_literal
from tillworks.operators.cleaning import CLEANING_SPECS, drop_missing
from tillworks.operators.upsert import get_latest_row_per_key
from tillworks.schemas import TABLE_SCHEMAS, LOADED_AT
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.sharding import BATCH, IdBlockSharding
from tillworks.workspace import cached

_ATTRIBUTES_SCHEMA = StructType(
    [field for field in TABLE_SCHEMAS["customers"] if field.name != "customer_id"]
)


class CustomerHistory:
    """SCD2 table keyed by ``customer_id`` and ``version``; current rows have a null ``valid_to``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sharding: IdBlockSharding = IdBlockSharding(),
    ):
        schema = StructType.fromDDL(
            f"customer_id bigint, version int, {_ATTRIBUTES_SCHEMA.toDDL()},"
            " valid_from timestamp_ntz, valid_to timestamp_ntz"
        )

        def deduplicate_versions(stored_df: DataFrame) -> DataFrame:
            return get_latest_row_per_key(stored_df, ["customer_id", "version"], BATCH)

        self.table = KeyedTable(
            spark, path, schema, "customer_id", sharding, deduplicate_versions
        )

    def read(self) -> DataFrame:
        """Read the full customer history."""
        return self.table.read()

    def as_of(self, timestamp: DateTimeLike) -> DataFrame:
        """Return the version of each customer that was valid at ``timestamp``."""
        as_of_time = timestamp_literal(timestamp)
        is_expired = F.col("valid_to").isNotNull() & (F.col("valid_to") <= as_of_time)
        return self.read().filter((F.col("valid_from") <= as_of_time) & ~is_expired)

    def add_load(self, load_id: int, customers: DataFrame) -> None:
        """Clean and merge raw customer rows, unless ``load_id`` was already applied.

        A row opens a new version if its attributes differ from the previous row's. Rows are
        deduplicated by customer and load time, keeping the greatest, so even a hot key has one
        row per timestamp. Only opened or closed versions are written. Loads must arrive in ID and
        time order; a row that is no newer than its customer's current version fails the load.
        """
        if self.table.has_batch(load_id):
            return
        attributes = F.struct(*_ATTRIBUTES_SCHEMA.names)
        deduplicated_df = (
            drop_missing(CLEANING_SPECS["customers"].repair(customers), ["customer_id"])
            .groupBy("customer_id", F.col(LOADED_AT).alias("valid_from"))
            .agg(F.max(attributes).alias("state"))
        )
        with cached(deduplicated_df) as incoming_df:
            current_df = (
                self.table.read(self.table.reach_of(incoming_df))
                .filter(F.isnull("valid_to"))
                .join(incoming_df, "customer_id", "semi")
                .select(
                    "customer_id", "valid_from", attributes.alias("state"), "version"
                )
                .withColumnRenamed("version", "stored_as")
            )
            timeline_df = current_df.unionByName(incoming_df, allowMissingColumns=True)
            self.table.append(_build_scd2_versions(timeline_df), load_id)


def _build_scd2_versions(timeline_df: DataFrame) -> DataFrame:
    customer_window = Window.partitionBy("customer_id").orderBy(
        "valid_from", "stored_as"
    )
    is_stored = F.isnotnull("stored_as")
    previous_state = F.col("previous")
    out_of_order_message = F.format_string(
        "Customer %d has a newer version than this load.", "customer_id"
    )
    opens_version = F.when(
        is_stored & previous_state.isNotNull(), F.raise_error(out_of_order_message)
    ).otherwise(~previous_state.eqNullSafe(F.col("state")))
    first_version = F.coalesce(F.first("stored_as").over(customer_window), F.lit(1))
    return (
        timeline_df.withColumn("previous", F.lag("state").over(customer_window))
        .filter(opens_version)
        .withColumn("version", first_version + F.row_number().over(customer_window) - 1)
        .withColumn("valid_to", F.lead("valid_from").over(customer_window))
        .filter(~is_stored | F.isnotnull("valid_to"))
        .select("customer_id", "version", "state.*", "valid_from", "valid_to")
    )
