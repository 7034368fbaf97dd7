"""Cleaning transformations and the specs that apply them to each raw table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import quoted_column, prevent_inlining, nan_to_null
from tillworks.functions.text import strip_white_space
from tillworks.functions.times import (
    GRAINS,
    DateTimeLike,
    day_of,
    parse_timestamp,
    period_column_name,
    timestamp_literal,
)
from tillworks.schemas import MISSING_ID


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns(
        {name: nan_to_null(quoted_column(name)) for name in float_cols}
    )


def normalize_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim whitespace and convert to upper case, preserving nulls."""
    return df.withColumns({name: F.upper(strip_white_space(name)) for name in columns})


def parse_timestamps(
    df: DataFrame, columns: Sequence[str], pattern: str | None = None
) -> DataFrame:
    """Parse string timestamps. Invalid values become null; non-string columns are unchanged."""
    string_cols = [name for name in columns if _is_string_column(df, name)]
    return df.withColumns(
        {name: parse_timestamp(name, pattern) for name in string_cols}
    )


def filter_valid_times(df: DataFrame, column: str) -> DataFrame:
    """Keep rows with a valid timestamp in ``column``, parsing it first if it is a string."""
    if _is_string_column(df, column):
        df = df.withColumn(column, prevent_inlining(parse_timestamp(column)))
    return drop_missing(df, [column])


def filter_time_range(
    df: DataFrame,
    column: str,
    start: DateTimeLike | None = None,
    end: DateTimeLike | None = None,
) -> DataFrame:
    """Keep rows with a valid timestamp from ``start`` (inclusive) to ``end`` (exclusive).

    Valid timestamp strings sort chronologically, so a string column is filtered before parsing.
    The predicate is pushed down to the Parquet scan, and rows outside the range are never parsed.

    If ``df`` is partitioned by the month or year of ``column``, the other partitions are pruned.
    Spark cannot infer the period from the timestamp, so the partition filter is added explicitly.
    """
    time = F.col(column)
    time_type = df.schema[column].dataType
    grains = [
        grain for grain in GRAINS if period_column_name(column, grain) in df.columns
    ]
    if start is not None:
        start_ts = timestamp_literal(start)
        df = df.filter(time >= start_ts.cast(time_type))
        for grain in grains:
            df = df.filter(
                F.col(period_column_name(column, grain))
                >= F.trunc(day_of(start_ts), grain)
            )
    if end is not None:
        end_ts = timestamp_literal(end)
        df = df.filter(time < end_ts.cast(time_type))
        for grain in grains:
            df = df.filter(
                F.col(period_column_name(column, grain)).cast("timestamp_ntz") < end_ts
            )
    return filter_valid_times(df, column)


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    for name in columns:
        df = df.filter(F.col(name).isNotNull())
    return df


def fill_missing(df: DataFrame, defaults: Mapping[str, str | int | float]) -> DataFrame:
    """Replace nulls with a constant per column, keeping the column's type."""
    return df.withColumns(
        {
            name: F.coalesce(name, F.lit(value).cast(df.schema[name].dataType))
            for name, value in defaults.items()
        }
    )


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns. Duplicates are combined map-side before the shuffle."""
    return df.distinct()


@dataclass(frozen=True)
class CleaningSpec:
    """Cleaning rules for one table. Unlisted columns pass through."""

    normalized: tuple[str, ...] = ()
    timestamps: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    defaults: Mapping[str, str | int] = field(default_factory=dict)

    def repair(self, df: DataFrame) -> DataFrame:
        """Apply the row-level steps, which need no shuffle and also work on a stream."""
        return (
            nans_to_nulls(df)
            .transform(normalize_text, self.normalized)
            .transform(parse_timestamps, self.timestamps)
            .transform(drop_missing, self.required)
            .transform(fill_missing, self.defaults)
        )

    def clean(self, df: DataFrame) -> DataFrame:
        """Repair the rows, then deduplicate them."""
        return drop_exact_duplicates(self.repair(df))


CLEANING_SPECS = {
    "customers": CleaningSpec(
        normalized=("country",), required=("name",), defaults={"email": "Unknown"}
    ),
    "orders": CleaningSpec(
        timestamps=("order_time",),
        required=("order_id", "total_usd"),
        defaults={"customer_id": MISSING_ID},
    ),
    "products": CleaningSpec(required=("name",), defaults={"category": "Unknown"}),
    "order_items": CleaningSpec(),
    "events": CleaningSpec(
        timestamps=("timestamp",),
        required=("event_type",),
        defaults={"product_id": MISSING_ID},
    ),
    "sessions": CleaningSpec(required=("session_id",)),
}


def clean_tables(raw_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean each raw table according to its spec. Cleaning is idempotent."""
    return {table: CLEANING_SPECS[table].clean(df) for table, df in raw_tables.items()}


def _is_string_column(df: DataFrame, column: str) -> bool:
    return dict(df.dtypes)[column] == "string"
