"""Partitioned and bucketed layouts that speed up time-range filters and joins."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.functions.times import DateTimeLike, day_of, period_column_name
from tillworks.operators.cleaning import filter_time_range
from tillworks.operators.heavy_hitters import heavy_hitters
from tillworks.operators.skew import MIN_HOT_KEY_SHARE, deterministic_salt
from tillworks.sources import files
from tillworks.sources.catalog import Catalog, read_table
from tillworks.sources.parquet import read_parquet, write_parquet


def write_time_partitioned(
    df: DataFrame, path: str, time_column: str, grain: str = "month"
) -> DataFrame:
    """Overwrite a dataset, partitioned by time period, and read it back.

    Rows with a null timestamp get their own partition. Rebalancing writes a small partition to
    one file and splits a large one across many tasks. Reports that take a time range, and the
    rolling-average refresh, benefit from partition pruning.
    """
    partition_column = period_column_name(time_column, grain)
    partitioned_df = (
        df.withColumn(partition_column, F.trunc(day_of(time_column), grain))
        .hint("rebalance", partition_column)
        .sortWithinPartitions(partition_column, time_column)
    )
    return write_parquet(partitioned_df, path, partition_column)


def read_time_range(
    spark: SparkSession,
    path: str,
    time_column: str,
    start: DateTimeLike | None = None,
    end: DateTimeLike | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read rows in ``[start, end)``, pruning partitions outside that range."""
    return filter_time_range(read_parquet(spark, path, schema), time_column, start, end)


def write_clustered(
    df: DataFrame,
    catalog: Catalog,
    table: str,
    key: str,
    sort_column: str,
    num_buckets: int,
) -> None:
    """Overwrite a table, bucketed by ``key`` and sorted by ``key`` and ``sort_column``.

    Rows are range-partitioned in that order instead of using one task per bucket. This keeps the
    file count per bucket low while splitting a hot key across tasks, one contiguous range per
    file. Keys large enough to fill a bucket are saved in a sidecar file for ``query_clustered``.
    """
    bucket_id = F.pmod(F.hash(key), F.lit(num_buckets))
    partitioned_df = (
        df.withColumn("_tie_break", deterministic_salt(df))
        .repartitionByRange(bucket_id, key, sort_column, "_tie_break")
        .drop("_tie_break")
    )
    catalog.save(
        partitioned_df.write.bucketBy(num_buckets, key).sortBy(key, sort_column), table
    )
    keyed_df = read_parquet(catalog.spark, catalog.path(table), df.schema).filter(
        F.isnotnull(key)
    )
    min_share = max(1 / num_buckets, MIN_HOT_KEY_SHARE)
    hot_keys = heavy_hitters(
        keyed_df, F.col(key).cast("string"), min_share, max_error=min_share / 2
    ).collect()
    files.write_json_metadata(
        catalog.spark,
        _hot_keys_path(catalog, table),
        {"keys": [row.item for row in hot_keys]},
    )


def query_clustered(
    catalog: Catalog, table: str, key: str, query: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a ``query`` that processes each ``key`` independently, such as a group-by or join on it.

    A bucketed scan avoids a shuffle by using one task per bucket. Hot and null keys would cause
    stragglers, so that scan skips their files; they are read in even splits and queried separately.
    """
    bucketed_df = read_table(catalog.spark, catalog.name(table))
    hot_keys = files.read_json_metadata(
        catalog.spark, _hot_keys_path(catalog, table)
    ).get("keys", ())
    hot_key_literals = [
        F.lit(value).cast(bucketed_df.schema[key].dataType) for value in hot_keys
    ]
    is_hot = F.isnull(key) | F.col(key).isin(hot_key_literals)
    unbucketed_df = read_parquet(catalog.spark, catalog.path(table), bucketed_df.schema)
    return query(bucketed_df.filter(~is_hot)).unionByName(
        query(unbucketed_df.filter(is_hot))
    )


def _hot_keys_path(catalog: Catalog, table: str) -> str:
    return f"{catalog.path(table)}/_hot_keys.json"
