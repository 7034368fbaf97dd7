"""Queries that run each operator with its production settings, as functions of (spark, data_dir).

``data_dir`` contains the ``documents``, ``pages``, ``benchmark`` and ``labels`` Parquet tables.
Queries return checksums in place of large operator outputs.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import decontamination, packing, toxicity
from tillworks.llm.exact_dedup import find_exact_duplicates
from tillworks.llm.pseudonyms import pseudonymize
from tillworks.llm.rows import text_or_empty
from tillworks.llm.secret_scan import BASE_RULES, scan_secrets
from tillworks.llm.shards import assign_shards, stored_size
from tillworks.llm.simhash import find_near_duplicates
from tillworks.llm.token_files import read_token_files, write_token_files
from tillworks.llm.tokens import resolve_tokenizer_path
from tillworks.llm.warc import read_warc, write_warc
from tillworks.sources.parquet import read_parquet
from tillworks.workspace import new_scratch_path, spill

log = logging.getLogger(__name__)

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
NUM_SHARDS = 40
EXACT_DEDUP_OPTIONS = {"keep": "largest", "fold_ascii_case": True}
NEAR_DEDUP_OPTIONS = {"shingle_words": 4, "max_distance": 4}

# Spark redacts the value of any config key containing "secret".
PSEUDONYM_KEY_SETTING = "spark.tillworks.pseudonym.secret"
_DEMO_KEY = "a public key for trial runs"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark table, split into questions and answers."""
    return decontamination.split_off_answers(
        read_corpus_table(spark, data_dir, "benchmark")
    )


def train_toxicity_chain(
    spark: SparkSession, data_dir: str
) -> toxicity.ClassifierChain:
    """Train a classifier chain on the available labels: junk (low quality) first, then toxic."""
    labels = read_corpus_table(spark, data_dir, "labels").withColumn(
        "junk", 1 - F.col("quality")
    )
    return toxicity.train_chain(
        read_corpus_table(spark, data_dir), labels, ("junk", "toxic")
    )


def token_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` into pieces for packing, and add a checksum of each piece's token ids."""
    pieces = packing.tokenize_and_split(
        docs, resolve_tokenizer_path(TOKENIZER_FILE), SEQUENCE_LENGTH, end_id=0
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's placement."""
    return packing.pack(
        token_pieces(read_corpus_table(spark, data_dir)).drop("ids"), SEQUENCE_LENGTH
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced, along with the pseudonym spans."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, _DEMO_KEY)
    if key == _DEMO_KEY:
        log.warning(
            "%s is unset, so anyone can reverse these pseudonyms.",
            PSEUDONYM_KEY_SETTING,
        )
    return pseudonymize(read_corpus_table(spark, data_dir), key).select(
        "doc_id",
        "text",
        F.size("pseudonyms").cast("long").alias("n_pseudonyms"),
        _format_spans(F.col("pseudonyms")).alias("spans"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the secrets found in each document.

    ``source`` is treated as the repository, and the part before its first ``/`` as the owner.
    """
    owner = F.substring_index("source", "/", 1)
    findings = scan_secrets(
        read_corpus_table(spark, data_dir), repository="source", owner=owner
    )

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def count_secrets_by(field: str, *values: str) -> list[Column]:
        return [
            F.size(filter_secrets(field, value)).cast("long").alias(f"n_{value}")
            for value in values
        ]

    base_kinds = [rule.kind for rule in BASE_RULES]
    return findings.select(
        "doc_id",
        *count_secrets_by("kind", *base_kinds),
        F.sha2(_format_spans(filter_secrets("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("secrets")).alias("spans"),
        *count_secrets_by("verdict", "live", "example"),
        F.array_join("secrets.verdict", ",").alias("verdicts"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(
        read_corpus_table(spark, data_dir), **NEAR_DEDUP_OPTIONS
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item."""
    docs = read_corpus_table(spark, data_dir)
    items = read_benchmark_items(spark, data_dir)
    return decontamination.find_leaks(docs, items).drop("text_hash")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all documents through token files and return a checksum of each one's token ids."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(TOKENIZER_FILE),
        end_id=1,
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 shards balanced by byte size."""
    doc_sizes = read_corpus_table(spark, data_dir).select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    # Only key-based sharding can predict a row's assignment after adding a shard.
    grown_shard = F.lit(None).cast("int")
    return assign_shards(spill(doc_sizes), NUM_SHARDS, "size").withColumn(
        "grown_shard", grown_shard
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the latest one (largest id) with the same text, ignoring ASCII case."""
    return find_exact_duplicates(
        read_corpus_table(spark, data_dir), **EXACT_DEDUP_OPTIONS
    ).drop("text_hash")


EXACT_DUPLICATE_GROUPS_SQL = """
WITH folded AS (
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM folded WINDOW same AS (PARTITION BY text)
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives and return each record's metadata."""
    output_dir = new_scratch_path(spark, "archives")
    write_warc(
        read_corpus_table(spark, data_dir, "pages"), output_dir, revisit_from_bytes=0
    )
    return read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities, and whether it is rejected."""
    docs = read_corpus_table(spark, data_dir)
    chain = train_toxicity_chain(spark, data_dir)
    return toxicity.score_toxicity(docs, chain).drop("text_hash")


def _format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")
