"""Upsert and deduplication operators for merging existing rows with newer rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.skew import salted_join, prepare_for_skew_join


def upsert_by_key(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing all existing rows for each matching key.

    Duplicate rows are preserved and keys are matched null-safely, so the operation is
    idempotent.
    """
    updated_keys = updates.select(key).distinct()
    unchanged_df = salted_join(target, updated_keys, key, "left_anti", nulls_match=True)
    return unchanged_df.unionByName(updates)


def get_latest_version_rows(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Return all rows of each key's latest version, as if the versions were upserted in order.

    Adds a boolean ``replaces`` column indicating whether the key had an earlier version.
    """
    revised_keys = (
        df.groupBy(F.col(key).alias("_revised_key"))
        .agg(F.min(version_col).alias("_first"), F.max(version_col).alias("_last"))
        .filter(F.col("_first") < F.col("_last"))
    )
    return (
        df.join(
            prepare_for_skew_join(revised_keys),
            F.equal_null(key, "_revised_key"),
            "left",
        )
        .filter(F.col(version_col) == F.coalesce("_last", version_col))
        .select(*df.columns, F.isnotnull("_last").alias("replaces"))
    )


def get_latest_row_per_key(
    df: DataFrame, key: str | Sequence[str], version_col: str
) -> DataFrame:
    """Deduplicate by key, keeping the entire row with the highest ``version_col``.

    Ties resolve to the greatest row, comparing columns left to right with nulls lowest, so the
    result is deterministic. Using an aggregate lets each task reduce hot keys before the shuffle.
    """
    key_cols = [key] if isinstance(key, str) else key
    value_cols = [name for name in df.columns if name not in (*key_cols, version_col)]
    latest_df = df.groupBy(*key_cols).agg(
        F.max(F.struct(version_col, *value_cols)).alias("_row")
    )
    return latest_df.select(*key_cols, "_row.*").select(*df.columns)
