"""Parse CSV drops from franchise stores: many small files, each with its own header.

Spark's CSV reader applies one header to every file, so these are read from a DataFrame with one
row per file (``file_id``, ``dataset``, ``content``) and parsed using their own headers. Files are
first split into chunks of records to parallelize the expensive field parsing of large files.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillworks.functions.fields import (
    convert_plain,
    infer_narrowest_type,
    null_if_missing,
    split_fields,
    split_records,
    unquote,
)
from tillworks.operators.frames import make_struct, explode_structs, union_all

_CHUNK_RECORDS = 1_000


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read each UTF-8 ``<dataset>.csv`` under ``folder`` as one row, keyed by path."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    return reader.load(folder).select(
        F.xxhash64("path").alias("file_id"),
        F.regexp_extract("path", r"([^/]*)\.csv\z", 1).alias("dataset"),
        F.col("path").alias("file_path"),
        F.col("content").cast("string").alias("content"),
    )


def parse_records(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse records into ``file_id``, ``record_number``, the ``schema`` columns and ``rejected``.

    Columns are matched by exact header name. Missing columns, missing trailing fields,
    missing-value tokens and values that cannot be cast are null. ``rejected`` holds the raw text
    of any record with more fields than its header, and is null for all other records.
    """
    typed_columns = [
        convert_plain(F.col(field.name), field.dataType).alias(field.name)
        for field in schema
    ]
    return (
        _map_records_to_schema(files, schema)
        .filter(F.col("record_number").isNotNull())
        .select("file_id", "record_number", *typed_columns, "rejected")
    )


def schema_violations(files: DataFrame, schemas: Mapping[str, StructType]) -> DataFrame:
    """Report ``missing_column``, or ``wrong_type`` with a count, per file and expected column."""
    return union_all(
        _find_schema_violations(files.filter(F.col("dataset") == dataset), schema)
        for dataset, schema in schemas.items()
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and column. Duplicate names use the first occurrence."""
    header = F.col("header")
    column_positions = F.transform(
        F.array_distinct(header),
        lambda name: make_struct(
            column_name=name, place=_header_position(header, name)
        ),
    )
    # With a plain ``inline``, the optimizer would add a filter that parses every file again.
    return (
        _split_records(files, column_positions)
        .select("file_id", "dataset", "fields", F.inline_outer("binding"))
        .filter(F.col("column_name").isNotNull())
        .withColumn("value", _field_value_at(F.col("place")))
        .groupBy("file_id", "dataset", "column_name")
        .agg(infer_narrowest_type(F.col("value")).alias("inferred_type"))
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Return the file count and lowest file id per dataset, column and inferred type."""
    return (
        infer_column_types(files)
        .groupBy("dataset", "column_name", "inferred_type")
        .agg(F.count("*").alias("file_count"), F.min("file_id").alias("first_file_id"))
    )


def _find_schema_violations(files: DataFrame, schema: StructType) -> DataFrame:
    column_checks = []
    for field in schema:
        raw_value = F.col(field.name)
        cast_failed = (
            raw_value.isNotNull() & convert_plain(raw_value, field.dataType).isNull()
        )
        if isinstance(field.dataType, StringType):
            cast_failed = F.lit(False)
        column_checks.append(
            make_struct(
                column_name=field.name,
                expected_type=field.dataType.simpleString(),
                absent=F.bool_or(F.col("binding")[field.name].isNull()),
                bad_values=F.count_if(cast_failed),
            )
        )
    is_missing = F.col("absent")
    return (
        _map_records_to_schema(files, schema)
        .groupBy("file_id")
        .agg(explode_structs(column_checks))
        .filter(is_missing | (F.col("bad_values") > 0))
        .select(
            "file_id",
            "column_name",
            F.when(is_missing, "missing_column")
            .otherwise("wrong_type")
            .alias("problem"),
            "expected_type",
            F.when(~is_missing, F.col("bad_values")).alias("bad_values"),
        )
    )


def _map_records_to_schema(files: DataFrame, schema: StructType) -> DataFrame:
    """Return the output of ``_split_records`` with one string column per field of ``schema``."""
    column_positions = make_struct(
        **{
            name: _header_position(F.col("header"), F.lit(name))
            for name in schema.names
        }
    )
    values = {name: _field_value_at(F.col("binding")[name]) for name in schema.names}
    return _split_records(files, column_positions).withColumns(values)


def _split_records(files: DataFrame, column_positions: Column) -> DataFrame:
    """Split files into one row per record; a file with none gets a null ``record_number`` row.

    ``column_positions`` is an expression on the file's ``header``, evaluated once per chunk. If a
    record has too many fields, ``fields`` is null and ``rejected`` holds its raw text.
    """
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.size("lines") - 1, F.lit(1)), F.lit(_CHUNK_RECORDS)
    )
    chunks = (
        files.withColumn("lines", split_records(F.col("content")))
        .withColumn("start", F.explode(chunk_starts))
        .select(
            "file_id",
            "dataset",
            "start",
            F.get("lines", 0).alias("header"),
            F.slice("lines", F.col("start") + 1, _CHUNK_RECORDS).alias("lines"),
        )
        .repartition("file_id", "start")
    )
    fits_header = F.size("fields") <= F.size("header")
    return (
        chunks.withColumn("header", F.transform(split_fields(F.col("header")), unquote))
        .withColumn("binding", column_positions)
        .select("*", F.posexplode_outer("lines").alias("offset", "line"))
        .withColumn("fields", split_fields(F.col("line")))
        .select(
            "file_id",
            "dataset",
            "binding",
            (F.col("start") + F.col("offset")).alias("record_number"),
            F.when(fits_header, F.col("fields")).alias("fields"),
            F.when(~fits_header, F.col("line")).alias("rejected"),
        )
    )


def _header_position(header: Column, name: Column) -> Column:
    """Return the 1-based position of the first ``name`` in the header, or null if it is missing."""
    return F.nullifzero(F.array_position(header, name).cast("int"))


def _field_value_at(position: Column) -> Column:
    return null_if_missing(unquote(F.try_element_at("fields", position)))
