"""Pipeline that filters raw documents and packs them into training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the corpus table directory. The four
filter stages return the retained rows with all their columns. See ``tillworks.llm`` and each
operator's documentation for how nulls and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm import queries
from tillworks.llm.decontamination import drop_contaminated
from tillworks.llm.exact_dedup import drop_exact_duplicates
from tillworks.llm.packing import pack
from tillworks.llm.simhash import drop_near_duplicates
from tillworks.llm.toxicity import drop_toxic
from tillworks.sources.parquet import write_parquet
from tillworks.workspace import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labelled data in ``sf_dir``."""
    return drop_toxic(docs, queries.train_toxicity_chain(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID."""
    return drop_exact_duplicates(docs, **queries.EXACT_DEDUP_OPTIONS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, **queries.NEAR_DEDUP_OPTIONS)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, queries.read_benchmark_items(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's sequence position and token IDs, ready for ``assemble_sequences``."""
    packed_df = pack(queries.token_pieces(docs), queries.SEQUENCE_LENGTH)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared scratch storage."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
