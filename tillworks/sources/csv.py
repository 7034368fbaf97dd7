"""Read and write CSV data: a single file, or a directory of files that share a header.

For many small files whose headers differ, see ``csv_drops``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tillworks.functions.columns import quoted_column
from tillworks.functions.fields import (
    MISSING_TOKENS,
    convert_exported,
    infer_narrowest_type,
    null_if_missing,
    split_fields,
)
from tillworks.session import clone_session
from tillworks.sources.files import ensure_safe_to_overwrite

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default Spark reads both an empty field and "" as null. With Unicode non-characters as the
# null marker, only unquoted empty fields are null, so empty strings survive a round trip.
_UNUSED_NULL_MARKER = "\ufdd0null\ufdd0"

# Spark treats a NUL before a quote as an escape unless another character is configured.
_UNUSED_ESCAPE = "\ufdd1"

# The file open cost equals the maximum partition size, so each file gets its own task. Column
# pruning is disabled so the reader validates every header name, not just those a query uses.
_ONE_FILE_PER_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    "spark.sql.csv.parser.columnPruning.enabled": "false",
    "spark.sql.caseSensitive": "true",
}

# About 20 MB uncompressed, at a typical record size of 100 bytes.
ROWS_PER_PART_FILE = 200_000


def write_csv(
    df: DataFrame,
    path: str,
    compression: str = "none",
    max_records_per_file: int = ROWS_PER_PART_FILE,
) -> None:
    """Overwrite a CSV export, with headers. Nulls become empty fields; empty strings are quoted.

    ``compression`` is a Spark codec such as gzip, which readers detect from the file extension.
    ``max_records_per_file`` caps file size, as compressed and multi-line files are not splittable.
    """
    ensure_safe_to_overwrite(df.sparkSession, path)
    # The writer's default timestamp format would truncate values to milliseconds.
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    export_df = df.withColumns(
        {name: quoted_column(name).cast("string") for name in timestamp_columns}
    )
    writer = export_df.write.options(
        **_CSV_OPTIONS, compression=compression, maxRecordsPerFile=max_records_per_file
    )
    writer.mode("overwrite").csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV with a header into ``schema`` (see ``conform_to_schema``) or inferred types."""
    raw_df = read_csv_text(spark, path, missing_tokens, multi_line)
    return conform_to_schema(raw_df, infer_schema(raw_df) if schema is None else schema)


def read_csv_text(
    spark: SparkSession,
    path: str,
    missing_tokens: Sequence[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read every column as a string, with ``missing_tokens`` and unquoted empty fields as null.

    By default a record is one line, terminated by LF, CRLF or CR, and large files are split across
    tasks. Set ``multi_line`` if quoted fields can contain line breaks. Each file must then use
    consistent line endings and is read by one task, so deliver such a table as multiple files.
    File size never affects parsing.

    Missing trailing fields are null. A mismatched header, a record with too many fields or an
    unclosed quote raises an error when all columns are read, because values would be misaligned.
    """
    column_names = _build_reader(spark).csv(path, multiLine=multi_line).columns
    raw_df = _scan_csv(spark, path, column_names, multi_line)
    return raw_df.select(
        *(
            null_if_missing(quoted_column(name), missing_tokens).alias(name)
            for name in column_names
        )
    )


def validate_header(
    spark: SparkSession, path: str, column_names: Sequence[str], multi_line: bool
) -> None:
    """Raise an error naming the file if a header is not exactly ``column_names``. Empty files pass.

    The reader validates the header when it opens a file. Each file gets its own task, which stops
    after one record, so this is much cheaper than a full scan.
    """
    validation_session = clone_session(spark, _ONE_FILE_PER_TASK_SETTINGS)
    _build_reader(validation_session).csv(
        path, _build_string_schema(column_names), multiLine=multi_line
    ).limit(1).count()


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Match columns to ``schema`` by exact name and cast them; append extra columns unchanged.

    Missing columns and values that cannot be cast are null.
    """
    source_types = {field.name: field.dataType for field in df.schema}

    def cast_field(field: StructField) -> Column:
        if field.name not in source_types:
            return F.lit(None).cast(field.dataType)
        if source_types[field.name] == field.dataType:
            return quoted_column(field.name)
        return convert_exported(
            quoted_column(field.name).cast("string"), field.dataType
        )

    # Column names that differ only in case would collide in Spark.
    reserved_names = {name.lower() for name in schema.names}
    extra_columns = [
        quoted_column(name)
        for name in source_types
        if name.lower() not in reserved_names
    ]
    return df.select(
        *(cast_field(field).alias(field.name) for field in schema), *extra_columns
    )


def infer_schema(df: DataFrame) -> StructType:
    """Infer the narrowest type that fits each string column. Dates and timestamps stay strings."""
    type_names = df.agg(
        *(infer_narrowest_type(quoted_column(name)) for name in df.columns)
    ).first()
    types = (
        DataType.fromDDL("string" if type_name == "empty" else type_name)
        for type_name in type_names
    )
    return StructType(
        [StructField(name, data_type) for name, data_type in zip(df.columns, types)]
    )


def _build_reader(spark: SparkSession) -> DataFrameReader:
    sentinel_options = {
        "nullValue": _UNUSED_NULL_MARKER,
        "charToEscapeQuoteEscaping": _UNUSED_ESCAPE,
    }
    return spark.read.options(**_CSV_OPTIONS, **sentinel_options, enforceSchema=False)


def _build_string_schema(column_names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in column_names])


def _scan_csv(
    spark: SparkSession, path: str, column_names: list[str], multi_line: bool
) -> DataFrame:
    schema = _build_string_schema([*column_names, "_ragged"])
    raw_df = _build_reader(spark).csv(
        path, schema, multiLine=multi_line, columnNameOfCorruptRecord="_ragged"
    )
    corrupt_record = F.col("_ragged")
    has_extra_fields = F.size(split_fields(corrupt_record)) > len(column_names)
    has_unclosed_quote = F.regexp_count(corrupt_record, F.lit('"')) % 2 == 1
    # Spark rejects scans of only the corrupt record column (e.g. a count), so add a data column.
    record_text = F.coalesce(corrupt_record, quoted_column(column_names[0]))
    error = F.raise_error(
        F.format_string("Malformed CSV or undeclared line break: %s", record_text)
    )
    is_valid = F.when(
        corrupt_record.isNotNull() & (has_extra_fields | has_unclosed_quote), error
    ).otherwise(True)
    return raw_df.filter(is_valid).drop("_ragged")
