"""CSV parsing and field type conversion. Fields that fail conversion become null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, LongType

# Missing-value markers commonly written by spreadsheets and data tools.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# A field is an optional quoted part, which may contain commas, line breaks and doubled quotes,
# followed by anything up to a comma or line ending. Possessive quantifiers keep matching linear.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_BYTE_ORDER_MARK = r"\A\uFEFF"

_INTEGER = r"\A-?[0-9]+\z"
_WHOLE_DECIMAL = r"\A-?[0-9]+(\.0+)?\z"
_PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
_BOOLEAN = r"(?i)\A(true|false)\z"


def split_records(content: Column) -> Column:
    """Split CSV text into records, dropping a leading byte order mark and empty lines."""
    text = F.regexp_replace(content, _BYTE_ORDER_MARK, "")
    return F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD)), "")


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    inner_text = F.substring(field, 2, F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return F.when(is_quoted, F.replace(inner_text, F.lit('""'), F.lit('"'))).otherwise(
        field
    )


def null_if_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~text.isin(*tokens), text) if tokens else text


def convert_plain(text: Column, data_type: DataType) -> Column:
    """Cast a manually entered field. Numbers must be plain decimals; ``3.0`` is a valid bigint."""
    if isinstance(data_type, LongType):
        integer_part = F.substring_index(text, ".", 1)
        return F.when(text.rlike(_WHOLE_DECIMAL), integer_part.try_cast(data_type))
    if isinstance(data_type, DoubleType):
        return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(data_type))
    if isinstance(data_type, BooleanType):
        return F.when(text.rlike(_BOOLEAN), text.try_cast(data_type))
    return text.try_cast(data_type)


def convert_exported(text: Column, data_type: DataType) -> Column:
    """Cast a machine-generated field. Doubles may use scientific notation, such as ``1.0E7``."""
    if isinstance(data_type, LongType):
        return F.coalesce(text.try_cast(data_type), convert_plain(text, data_type))
    if isinstance(data_type, DoubleType):
        return text.try_cast(data_type)
    return convert_plain(text, data_type)


def infer_narrowest_type(text: Column) -> Column:
    """Aggregate to the first of empty, bigint, double, boolean and string that fits all values."""
    is_bigint = text.rlike(_INTEGER) & (
        text.isNull() | text.try_cast("bigint").isNotNull()
    )
    return (
        F.when(F.count(text) == 0, "empty")
        .when(F.bool_and(is_bigint), "bigint")
        .when(F.bool_and(text.rlike(_PLAIN_DECIMAL)), "double")
        .when(F.bool_and(text.rlike(_BOOLEAN)), "boolean")
        .otherwise("string")
    )
