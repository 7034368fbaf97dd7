"""The clean layer: one Parquet dataset per table, from which the daily reports are built."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.cleaning import CLEANING_SPECS, drop_exact_duplicates
from tillworks.operators.frames import union_with_label
from tillworks.session import run_concurrently
from tillworks.sources.csv import read_csv_text, write_csv
from tillworks.sources.files import list_data_files
from tillworks.sources.parquet import read_parquet, write_parquet

# Every batch rewrites the whole layer, so use a codec that compresses better than Spark's default.
_COMPRESSION = "zstd"


def clean_path(clean_dir: str, table: str, file_format: str = "parquet") -> str:
    """Return the path of a table in the clean layer."""
    return f"{clean_dir}/clean_{table}.{file_format}"


def store_clean_layer(
    spark: SparkSession, raw_tables: Mapping[str, DataFrame], clean_dir: str
) -> dict[str, DataFrame]:
    """Clean the raw tables, overwrite their Parquet datasets and return the stored tables."""

    def clean_and_write(table: str) -> DataFrame:
        clean_df = CLEANING_SPECS[table].clean(raw_tables[table])
        return write_parquet(
            clean_df, clean_path(clean_dir, table), compression=_COMPRESSION
        )

    return run_concurrently(spark, clean_and_write, raw_tables)


def read_clean_layer(
    spark: SparkSession, clean_dir: str, tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Read the given clean tables into a dict keyed by table name."""

    def read_clean_table(table: str) -> DataFrame:
        return read_parquet(spark, clean_path(clean_dir, table))

    return run_concurrently(spark, read_clean_table, tables)


def export_clean_layer(
    spark: SparkSession, raw_tables: Mapping[str, DataFrame], clean_dir: str
) -> DataFrame:
    """Write the clean layer as both Parquet and CSV, and return a row count reconciliation.

    For each ``dataset``, counts the raw rows, rows dropped for missing values, duplicates removed
    and rows read back from each export. Both export counts should equal the remaining rows.
    """

    def export_table(table: str) -> DataFrame:
        repaired_df = CLEANING_SPECS[table].repair(raw_tables[table])
        parquet_df = write_parquet(
            drop_exact_duplicates(repaired_df), clean_path(clean_dir, table)
        )
        csv_path = clean_path(clean_dir, table, "csv")
        write_csv(parquet_df, csv_path)
        raw_count = raw_tables[table].count()
        repaired_count = repaired_df.count()
        parquet_count = parquet_df.count()
        counts = {
            "raw_rows": F.lit(raw_count),
            "dropped_rows": F.lit(raw_count - repaired_count),
            "duplicate_rows": F.lit(repaired_count - parquet_count),
            "csv_rows": F.count("*"),
            "parquet_rows": F.lit(parquet_count),
        }
        return read_csv_text(spark, csv_path, multi_line=True).agg(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return union_with_label(
        "dataset", run_concurrently(spark, export_table, raw_tables)
    )


def compare_format_sizes(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as uncompressed CSV and as Parquet, and compare row counts and file sizes."""
    spark = df.sparkSession
    parquet_df = write_parquet(df, f"{folder}/parquet")
    write_csv(parquet_df, f"{folder}/csv")
    exports = {
        "csv": read_csv_text(spark, f"{folder}/csv", multi_line=True),
        "parquet": parquet_df,
    }
    stats_by_format = {
        file_format: list_data_files(spark, f"{folder}/{file_format}")
        .agg(F.sum("length").alias("size_bytes"))
        .select(export_df.agg(F.count("*")).scalar().alias("row_count"), "size_bytes")
        for file_format, export_df in exports.items()
    }
    return union_with_label("format", stats_by_format).withColumn(
        "size_kb", F.col("size_bytes") / 1024
    )
