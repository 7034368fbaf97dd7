"""Helpers for reading extracts and creating the catalogs that queries publish to."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.cleaning import CLEANING_SPECS
from tillworks.operators.staging import STAGING_TRANSFORMS
from tillworks.plans.warehouse import SOURCES, Warehouse
from tillworks.session import run_concurrently
from tillworks.sources.catalog import Catalog
from tillworks.sources.parquet import get_extract_path, read_extract
from tillworks.workspace import new_scratch_path

# Use a dedicated schema prefix so that queries do not overwrite an existing warehouse.
SCHEMA_PREFIX = "tillworks_queries_"


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw extract."""
    return read_extract(spark, data_dir, table)


def read_raw_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> dict[str, DataFrame]:
    """Read raw extracts concurrently and return them keyed by table name."""
    return run_concurrently(
        spark, lambda table: read_raw(spark, data_dir, table), tables
    )


def read_cleaned_with_duplicates(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read and clean an extract without deduplicating it.

    This avoids a shuffle when duplicates do not affect the result.
    """
    return CLEANING_SPECS[table].repair(read_raw(spark, data_dir, table))


def read_cleaned(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an extract and apply the clean layer's transformations."""
    return CLEANING_SPECS[table].clean(read_raw(spark, data_dir, table))


def read_staged(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read and stage an extract in non-strict mode, where failed casts produce nulls."""
    return STAGING_TRANSFORMS[table](read_raw(spark, data_dir, table), strict=False)


def create_scratch_catalog(spark: SparkSession) -> Catalog:
    """Create a catalog for the dedicated query database, backed by a new scratch directory."""
    return Catalog(
        spark, new_scratch_path(spark, "warehouse"), database="tillworks_queries"
    )


def register_sources(
    spark: SparkSession, data_dir: str, *tables: str, prefix: str = SCHEMA_PREFIX
) -> dict[str, str]:
    """Register extracts as external tables in the ``<prefix>main`` schema.

    Defaults to the four warehouse sources. Returns the catalog name of each table.
    """
    catalog = Catalog(spark, data_dir, f"{prefix}main")

    def register(table: str) -> str:
        catalog.register(table, get_extract_path(data_dir, table))
        return catalog.name(table)

    return run_concurrently(spark, register, tables or SOURCES)


def create_warehouse(spark: SparkSession, data_dir: str, *tables: str) -> Warehouse:
    """Create an empty, non-strict warehouse with the extracts as its sources."""
    location = new_scratch_path(spark, "warehouse")
    sources = register_sources(spark, data_dir, *tables)
    return Warehouse(spark, location, sources, SCHEMA_PREFIX, strict=False)
