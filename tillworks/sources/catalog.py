"""Read, publish and register views and tables in the Spark catalog."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.functions.columns import quoted_column
from tillworks.functions.sql_text import string_literal
from tillworks.operators.frames import make_struct, explode_structs
from tillworks.sources import files


class TableDescription(NamedTuple):
    """Catalog comments for a table or view and for its ``columns``, in column order."""

    summary: str
    columns: Mapping[str, str]


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a source table, a published view or a published table."""
    return spark.table(name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view. Use ``Catalog.publish_view`` for persistent views."""
    df.createOrReplaceTempView(name)
    return read_table(df.sparkSession, name)


def build_data_dictionary(spark: SparkSession, name: str) -> DataFrame:
    """Return one row per column of a table or view, with its catalog metadata and null count."""
    table_info = spark.catalog.getTable(name)
    df = read_table(spark, name)
    columns = (
        make_struct(
            model=table_info.name,
            object_type="view" if table_info.tableType == "VIEW" else "table",
            column_name=field.name,
            column_position=position,
            data_type=field.dataType.simpleString(),
            row_count=F.count("*"),
            null_count=F.count_if(quoted_column(field.name).isNull()),
            model_description=F.lit(table_info.description).cast("string"),
            column_description=F.lit(field.metadata.get("comment")).cast("string"),
        )
        for position, field in enumerate(df.schema, start=1)
    )
    return df.agg(explode_structs(columns))


@dataclass(frozen=True)
class Catalog:
    """A database whose tables are stored as Parquet in directories under ``location``.

    Published objects are visible to every session that shares the Spark catalog. They outlive the
    application if that catalog is persistent, for example when backed by a metastore.
    """

    spark: SparkSession
    location: str
    database: str = "tillworks"

    def path(self, table: str) -> str:
        """Return a table's qualified path; Spark resolves relative ones against its warehouse."""
        return files.qualify_path(self.spark, f"{self.location}/{table}")

    def name(self, table: str) -> str:
        """Return the database-qualified table name."""
        return f"{self.database}.{table}"

    def publish_view(
        self, query: str, view: str, description: TableDescription
    ) -> DataFrame:
        """Create or replace a persistent view of ``query``, which reflects changes to its sources."""
        self._create_database()
        column_comments = description.columns.items()
        columns = (
            f"`{name}` COMMENT {string_literal(comment)}"
            for name, comment in column_comments
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW IDENTIFIER({string_literal(self.name(view))}) ({', '.join(columns)})"
            f" COMMENT {string_literal(description.summary)} AS {query}"
        )
        return read_table(self.spark, self.name(view))

    def publish_table(
        self, df: DataFrame, table: str, description: TableDescription | None = None
    ) -> DataFrame:
        """Create or fully overwrite ``table`` with ``df`` and return the saved table."""
        table_df = self.save(
            df.to(_add_column_comments(df.schema, description)).write, table
        )
        self._comment(table, description)
        return table_df

    def save(self, writer: DataFrameWriter, table: str) -> DataFrame:
        """Like ``publish_table``, but take a writer whose storage layout is already configured."""
        self._create_database()
        files.ensure_safe_to_overwrite(self.spark, self.path(table))
        writer.saveAsTable(
            self.name(table), "parquet", "overwrite", path=self.path(table)
        )
        return read_table(self.spark, self.name(table))

    def register(self, table: str, path: str) -> DataFrame:
        """Register the Parquet data at ``path`` as an external table and recover any partitions."""
        name = self._vacate(table)
        spark_catalog = self.spark.catalog
        spark_catalog.createTable(name, files.qualify_path(self.spark, path), "parquet")
        if any("=" in entry for entry in files.list_directory(self.spark, path)):
            spark_catalog.recoverPartitions(name)
        return read_table(self.spark, name)

    def register_columns(
        self, table: str, path: str, schema: StructType, description: TableDescription
    ) -> DataFrame:
        """Like ``register``, but use ``schema`` and recursive lookup, without partition discovery."""
        path = files.qualify_path(self.spark, path)
        schema = _add_column_comments(schema, description)
        table_df = self.spark.catalog.createTable(
            self._vacate(table), path, "parquet", schema, recursiveFileLookup="true"
        )
        self._comment(table, description)
        return table_df

    def _vacate(self, table: str) -> str:
        """Drop ``table`` only if it is external; dropping a managed table would delete its files."""
        self._create_database()
        name = self.name(table)
        spark_catalog = self.spark.catalog
        if (
            spark_catalog.tableExists(name)
            and spark_catalog.getTable(name).tableType == "EXTERNAL"
        ):
            self.spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
        return name

    def _comment(self, table: str, description: TableDescription | None) -> None:
        if description:
            name = string_literal(self.name(table))
            summary = string_literal(description.summary)
            self.spark.sql(f"COMMENT ON TABLE IDENTIFIER({name}) IS {summary}")

    def _create_database(self) -> None:
        self.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [self.database])


def _add_column_comments(
    schema: StructType, description: TableDescription | None
) -> StructType:
    if description is None:
        return schema
    commented_schema = StructType()
    for field in schema:
        comment = description.columns[field.name]
        commented_schema.add(field.name, field.dataType, metadata={"comment": comment})
    return commented_schema
