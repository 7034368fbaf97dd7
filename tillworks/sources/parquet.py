"""Read and write Parquet datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.sources.files import ensure_safe_to_overwrite


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a dataset. With a ``schema``, no file is opened until the data is needed."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def get_extract_path(data_dir: str, table: str) -> str:
    """Return the path of a table's raw extract under ``data_dir``."""
    return f"{data_dir}/shop_{table}.parquet"


def read_extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw extract, inferring its schema."""
    return read_parquet(spark, get_extract_path(data_dir, table))


def write_parquet(
    df: DataFrame, path: str, *partition_by: str, compression: str | None = None
) -> DataFrame:
    """Overwrite the entire dataset at ``path`` and read it back.

    ``compression`` defaults to the session's codec.
    """
    ensure_safe_to_overwrite(df.sparkSession, path)
    _overwrite(df, path, partition_by, "static", compression)
    return read_parquet(df.sparkSession, path, df.schema)


def replace_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    _overwrite(df, path, partition_by, "dynamic")


def _overwrite(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...],
    overwrite_mode: str,
    compression: str | None = None,
) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", overwrite_mode)
    writer.parquet(
        path, partitionBy=list(partition_by) or None, compression=compression
    )
