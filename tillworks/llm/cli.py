"""Prepare a text corpus step by step. Each command reads --input and writes a new --output folder.

Documents are Parquet with doc_id and text. The commands that drop or rewrite documents keep all
their columns, so the output of one is an input for the next.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm.decontamination import (
    LeakCriteria,
    drop_contaminated,
    split_off_answers,
)
from tillworks.llm.exact_dedup import drop_exact_duplicates
from tillworks.llm.packing import assemble_sequences, tokenize_and_split, pack
from tillworks.llm.pseudonyms import pseudonymize
from tillworks.llm.secret_scan import scan_secrets
from tillworks.llm.shards import write_shards
from tillworks.llm.simhash import drop_near_duplicates
from tillworks.llm.token_files import write_token_files
from tillworks.llm.toxicity import drop_toxic, load_chain, save_chain, train_chain
from tillworks.llm.warc import read_warc, write_warc
from tillworks.session import build_session
from tillworks.sources import files
from tillworks.sources.parquet import read_parquet


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, failing fast if the output path already exists."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = build_session()
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    if (result_df := args.run(spark, args)) is not None:
        result_df.write.parquet(args.output)
    return 0


def _train_toxicity(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a classifier chain on the labelled documents, and store it."""
    docs = read_parquet(spark, args.input)
    labels = read_parquet(spark, args.labels)
    save_chain(
        spark,
        train_chain(docs, labels, args.categories, args.max_examples),
        args.output,
    )


def _drop_toxic(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Drop the documents that a stored classifier chain rejects."""
    chain = load_chain(spark, args.model)
    return drop_toxic(read_parquet(spark, args.input), chain, args.threshold)


def _drop_exact_duplicates(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep one document of each group with equal texts."""
    docs = read_parquet(spark, args.input)
    return drop_exact_duplicates(docs, keep=args.keep, fold_ascii_case=args.fold_case)


def _drop_near_duplicates(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep one document of each group with similar fingerprints."""
    simhash_options = {
        "shingle_words": args.shingle_words,
        "max_distance": args.max_distance,
    }
    return drop_near_duplicates(read_parquet(spark, args.input), **simhash_options)


def _drop_contaminated(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Drop the documents that contain an item of a benchmark."""
    items = read_parquet(spark, args.benchmark)
    if not {"question", "answer"} <= set(items.columns):
        items = split_off_answers(items)
    criteria = LeakCriteria(min_overlap=args.min_overlap)
    return drop_contaminated(read_parquet(spark, args.input), items, criteria)


def _pseudonymize(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    # Read the key through a scalar subquery to keep it out of the process list and query plans.
    key = spark.read.text(args.key_file).filter("value != ''").scalar()
    return pseudonymize(read_parquet(spark, args.input), key, restore=args.restore)


def _scan_secrets(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List every credential by its place and hash, with a verdict on whether it is live."""
    findings_df = scan_secrets(
        read_parquet(spark, args.input), args.repository, args.owner
    )
    return findings_df.selectExpr("doc_id", "inline(secrets)")


def _pack_sequences(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tokenize the documents and fill training sequences with them."""
    docs = read_parquet(spark, args.input)
    chunks_df = tokenize_and_split(docs, args.tokenizer, args.length, args.end_id)
    return assemble_sequences(pack(chunks_df, args.length))


def _write_tokens(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tokenize the documents into compressed binary files with an index."""
    write_token_files(
        read_parquet(spark, args.input), args.output, args.tokenizer, args.end_id
    )


def _shard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cut the documents into contiguous shards of nearly equal bytes."""
    write_shards(read_parquet(spark, args.input), args.output, args.shards)


def _write_warc(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write pages (page_id, url, html) as web archives."""
    write_warc(read_parquet(spark, args.input), args.output, args.revisit_from_bytes)


def _read_warc(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read a folder of web archives into a table of records."""
    return read_warc(spark, args.input, strict=not args.lenient)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m tillworks.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, needs_tokenizer: bool = False
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        add_option = subparser.add_argument
        add_option("--input", required=True)
        add_option("--output", required=True, help="a folder that does not exist yet")
        if needs_tokenizer:
            add_option(
                "--tokenizer",
                required=True,
                help="a JSON file of the tokenizers library",
            )
            add_option(
                "--end-id",
                type=int,
                required=True,
                help="the id that ends each document",
            )
        return add_option

    add_option = add_command("train-toxicity", _train_toxicity)
    add_option(
        "--labels",
        required=True,
        help="Parquet with doc_id and a 0/1 column per category",
    )
    add_option(
        "--categories", nargs="+", required=True, help="in order; the last one rejects"
    )
    add_option(
        "--max-examples",
        type=int,
        default=20_000,
        help="labelled documents to learn from",
    )

    add_option = add_command("drop-toxic", _drop_toxic)
    add_option("--model", required=True, help="the output of train-toxicity")
    add_option(
        "--threshold", type=float, default=0.5, help="reject above this probability"
    )

    add_option = add_command("drop-copies", _drop_exact_duplicates)
    add_option(
        "--keep",
        choices=("smallest", "largest"),
        default="smallest",
        help="the id that stays",
    )
    add_option("--fold-case", action="store_true", help="take A to Z for a to z")

    add_option = add_command("drop-near-copies", _drop_near_duplicates)
    add_option("--shingle-words", type=int, default=4)
    add_option("--max-distance", type=int, default=4, help="differing bits, of 64")

    add_option = add_command("drop-leaks", _drop_contaminated)
    add_option(
        "--benchmark",
        required=True,
        help="Parquet: item_id, and text or question and answer",
    )
    add_option(
        "--min-overlap",
        type=float,
        default=LeakCriteria.min_overlap,
        help="share of its words",
    )

    add_option = add_command("pseudonymize", _pseudonymize)
    add_option(
        "--key-file",
        required=True,
        help="one line, in a file that the executors can read",
    )
    add_option(
        "--restore", action="store_true", help="turn pseudonyms back into the originals"
    )

    add_option = add_command("scan-secrets", _scan_secrets)
    add_option(
        "--repository", default="source", help="the column that names the repository"
    )
    add_option("--owner", default="source", help="the column that names its owner")

    add_command("pack", _pack_sequences, needs_tokenizer=True)(
        "--length", type=int, default=2048, help="in tokens"
    )
    add_command("write-tokens", _write_tokens, needs_tokenizer=True)
    add_command("shard", _shard)("--shards", type=int, required=True)

    add_option = add_command("write-warc", _write_warc)
    add_option(
        "--revisit-from-bytes",
        type=int,
        default=0,
        help="smaller copies are stored in full",
    )

    add_option = add_command("read-warc", _read_warc)
    add_option(
        "--lenient", action="store_true", help="read a damaged archive up to the damage"
    )
    return parser
