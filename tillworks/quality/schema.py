"""Validate a table against its expected schema, ignoring extra columns and column order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillworks.functions.columns import quoted_column
from tillworks.functions.fields import convert_exported, null_if_missing
from tillworks.operators.frames import literal_frame, make_struct


def schema_violations(df: DataFrame, expected: StructType) -> DataFrame:
    """Return schema violations as (``column_name``, ``problem``, ``expected``, ``actual``) rows.

    ``problem`` is ``missing_column`` or ``wrong_type``. Compares schemas only and reads no data.
    """
    actual_types = dict(df.dtypes)
    comparisons = (
        _type_comparison(field, F.lit(actual_types.get(field.name)))
        for field in expected
    )
    return _schema_mismatches(literal_frame(df.sparkSession, comparisons))


def text_schema_violations(text: DataFrame, expected: StructType) -> DataFrame:
    """Return violations in the ``schema_violations`` format for a CSV read as strings.

    A column has the wrong type if any non-missing value fails to cast.
    """

    def infer_type(field: StructField) -> Column:
        if field.name not in text.columns:
            return F.lit(None)
        expected_type = field.dataType.simpleString()
        return F.when(F.bool_or(_fails_cast(field)), "string").otherwise(expected_type)

    comparisons = F.array(
        *(_type_comparison(field, infer_type(field)) for field in expected)
    )
    return _schema_mismatches(
        text.agg(comparisons.alias("findings")).select(F.inline("findings"))
    )


def cast_failure_mask(text: DataFrame, expected: StructType) -> Column:
    """Return a per-row bitmask of the expected columns (up to 63) whose values fail to cast.

    This allows type violations to be counted in the same scan as other checks.
    """
    present_fields = [field for field in expected if field.name in text.columns]
    bits = (
        _fails_cast(field).cast("bigint") * 2**index
        for index, field in enumerate(present_fields)
    )
    return sum(bits, F.lit(0))


def _fails_cast(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return F.lit(False)
    value = null_if_missing(quoted_column(field.name))
    return value.isNotNull() & convert_exported(value, field.dataType).isNull()


def _type_comparison(field: StructField, actual_type: Column) -> Column:
    return make_struct(
        column_name=field.name,
        expected=field.dataType.simpleString(),
        actual=actual_type.cast("string"),
    )


def _schema_mismatches(comparisons: DataFrame) -> DataFrame:
    problem = F.when(F.col("actual").isNull(), "missing_column").otherwise("wrong_type")
    return comparisons.filter(~F.col("actual").eqNullSafe(F.col("expected"))).select(
        "column_name", problem.alias("problem"), "expected", "actual"
    )
