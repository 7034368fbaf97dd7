"""Helpers for keying corpus rows and filtering them by keep/drop decisions.

Rows are identified by a composite key of ``doc_id`` and a hash of the text, so rows with null or
duplicate ids still get separate decisions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName, as_column
from tillworks.operators.skew import salted_join
from tillworks.workspace import spill

ROW_KEY_COLUMNS = ("doc_id", "text_hash")

# Lookup tables hold only ids and digests, so this many rows take at most a few tens of megabytes.
MAX_BROADCAST_ROWS = 250_000


def text_or_empty(column: ColumnOrName = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(as_column(column).cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return the full ``text`` with invalid UTF-8 byte sequences replaced."""
    return F.make_valid_utf8(text_or_empty())


def select_keyed_text(docs: DataFrame, binary: bool = False) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text``, as raw bytes or as ``valid_utf8_text``."""
    text = text_or_empty().cast("binary") if binary else valid_utf8_text()
    return docs.select(*_row_key_columns(docs), text.alias("text"))


def select_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter ``docs`` to rows marked ``kept`` in ``decisions``, which has one row per input row.

    Rows with the same id and text are deduplicated, keeping the one whose JSON sorts first.
    """
    dropped_or_duplicate_keys = spill(
        decisions.groupBy(*ROW_KEY_COLUMNS)
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .filter("NOT kept OR rows > 1")
        .select(F.struct(*ROW_KEY_COLUMNS).alias("identity"), "kept")
    )
    # A struct join key is null-safe: structs with matching null fields compare equal.
    keyed_docs = docs.select(
        F.struct(*_row_key_columns(docs)).alias("identity"), F.struct("*").alias("row")
    )
    unique_docs = join_lookup(
        keyed_docs, dropped_or_duplicate_keys, "identity", "left_anti"
    ).select("row.*")
    duplicate_keys = dropped_or_duplicate_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    deduplicated_docs = (
        join_lookup(keyed_docs, duplicate_keys, "identity", "left_semi")
        .groupBy("identity")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return unique_docs.union(deduplicated_docs.select("row.*"))


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    """Join a narrow, materialized ``lookup``: broadcast if small enough, else use a salted join."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, how)


def _row_key_columns(docs: DataFrame) -> list[Column]:
    key_exprs = docs["doc_id"].cast("long"), F.xxhash64(text_or_empty(docs["text"]))
    return [expr.alias(name) for expr, name in zip(key_exprs, ROW_KEY_COLUMNS)]
