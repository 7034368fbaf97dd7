"""Reshaping helpers for summaries that combine several DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, adding a leading ``label_col`` that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def make_struct(**fields: Column | str | int | None) -> Column:
    """Build a struct from named fields. Plain Python values become literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Return a ``select`` expression that explodes each input row into one row per struct."""
    return F.inline(F.array(*structs))


def literal_frame(spark: SparkSession, structs: Iterable[Column]) -> DataFrame:
    """Build a DataFrame with one row per literal struct, without starting a Python worker."""
    return spark.range(1, numPartitions=1).select(explode_structs(structs))


def collect_aggregates(df: DataFrame, **aggregates: Column) -> Row:
    """Compute global aggregates and collect them as a single row."""
    return df.agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    ).first()


def grand_total(df: DataFrame, column: str) -> Column:
    """Sum ``column`` in a scalar subquery. ``sum() over ()`` would shuffle every row to one task."""
    return df.agg(F.sum(column)).scalar()


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so that joins with it are eliminated."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*null_cols).limit(0)
