"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import data_dir, create_df
from tillworks.llm import queries
from tillworks.llm.tokens import resolve_tokenizer_path

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row text_hash id kind size range shard slot item length offset key kept owner file "
    "fingerprint rejected labels fold score _salt a.b"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 3_000) -> str:
    """Generate text from words of two to four syllables, skewed toward low vocabulary indices."""
    rng = random.Random(seed)
    return " ".join(
        generate_word(int(vocabulary ** rng.random())) for _ in range(num_words)
    )


def generate_word(seed: int) -> str:
    rng = random.Random(seed)
    syllables = range(rng.randint(2, 4))
    return "".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in syllables)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with null, empty, blank or long text, null, shared or extreme IDs, and duplicates."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, generate_text(4, 30_000)),
        (5, "x" * 20_000),
        (6, "Ünïcode İ ΟΔΟΣ 漢字 😀 é ́ \x00\x1c\x85 <|endoftext|> it's"),
        (7, generate_text(7, 60)),
        (7, generate_text(7, 60)),
        (7, generate_text(8, 60)),
        (None, generate_text(9, 60)),
        (None, generate_text(7, 60)),
        (None, None),
        (2**63 - 1, generate_text(10, 40)),
        (-(2**63), generate_text(10, 40).upper()),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a (``doc_id``, ``text``) DataFrame with an extra column per conflicting name."""
    docs = create_df(spark, "doc_id long, text string", rows).repartition(
        num_partitions
    )
    return docs.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def sample(
    spark: SparkSession, table: str = "documents", scale: str = "sf0.001"
) -> list:
    """Collect all rows of a sample table."""
    return queries.read_corpus_table(spark, data_dir(scale), table).collect()


def get_token_ids(
    text: str | None, vocabulary: str = queries.TOKENIZER_FILE
) -> list[int]:
    """Return reference token IDs by encoding the full text directly with the tokenizer."""
    return _tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids


def assert_jvm_only_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "InPandas", "InArrow", "Cartesian")
    )


@cache
def _tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
