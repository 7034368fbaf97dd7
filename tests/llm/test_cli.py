"""End-to-end tests for the corpus CLI. All texts, keys and credentials are synthetic."""

import numpy as np
import pytest

from tests.llm.corpus import generate_text, get_token_ids, generate_word
from tests.support import assert_rows_equal, create_df
from tillworks.llm import queries
from tillworks.llm.cli import main
from tillworks.llm.token_files import read_token_files
from tillworks.llm.tokens import resolve_tokenizer_path

DOCUMENTS_SCHEMA = "doc_id long, text string"
CLEAN_ROWS = [(n, generate_text(n, 80)) for n in range(150)]


@pytest.fixture
def stored(spark, tmp_path):
    def write_table(name: str, schema: str, rows: list[tuple]) -> str:
        create_df(spark, schema, rows).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def run(spark):
    def run_command(name: str, source: str, *options: str) -> str:
        assert (
            main([name, "--input", source, "--output", f"{source}-{name}", *options])
            == 0
        )
        return f"{source}-{name}"

    return run_command


def test_filter_commands_can_be_chained(spark, stored, run):
    question = generate_text(900, 30)
    toxic_rows = [
        (
            200 + n,
            f"{generate_text(200 + n, 80)} zorx{generate_word(n)} zorx{generate_word(n + 50)}",
        )
        for n in range(30)
    ]
    rows_to_drop = [
        (300, CLEAN_ROWS[0][1].upper()),
        (301, CLEAN_ROWS[1][1].replace(" ", "\n")),
        (302, question),
    ]
    docs_path = stored("docs", DOCUMENTS_SCHEMA, CLEAN_ROWS + toxic_rows + rows_to_drop)
    labels = [(n, int(n >= 200)) for n, _ in CLEAN_ROWS + toxic_rows]
    labels = stored("labels", "doc_id long, toxic int", labels)
    benchmark_path = stored(
        "items", "item_id long, question string, answer string", [(1, question, "B")]
    )

    model_path = run(
        "train-toxicity", docs_path, "--labels", labels, "--categories", "toxic"
    )
    steps = [
        ["drop-toxic", "--model", model_path],
        ["drop-copies", "--fold-case"],
        ["drop-near-copies"],
        ["drop-leaks", "--benchmark", benchmark_path],
    ]
    for step_index, (name, *options) in enumerate(steps):
        docs_path = run(name, docs_path, *options)
        assert_rows_equal(
            spark.read.parquet(docs_path), CLEAN_ROWS + rows_to_drop[step_index:]
        )


def test_pseudonymize_round_trips_with_key_file(spark, tmp_path, stored, run):
    rows = [(1, "Write to ann@mail.example by 2024-02-29."), (2, None)]
    (tmp_path / "key").write_text("made-up key\n")
    key_args = ["--key-file", str(tmp_path / "key")]
    pseudonymized_path = run(
        "pseudonymize", stored("docs", DOCUMENTS_SCHEMA, rows), *key_args
    )
    assert (
        spark.read.parquet(pseudonymized_path)
        .filter("text RLIKE 'ann@|2024-02-29'")
        .isEmpty()
    )
    restored_path = run("pseudonymize", pseudonymized_path, *key_args, "--restore")
    assert_rows_equal(spark.read.parquet(restored_path).select("doc_id", "text"), rows)


def test_scan_secrets_writes_one_row_per_secret(spark, stored, run):
    rows = [(1, "token = Zq8wLm3xTy7Rk", "ann"), (2, "nothing here", "bo")]
    output_path = run(
        "scan-secrets", stored("docs", f"{DOCUMENTS_SCHEMA}, source string", rows)
    )
    findings_df = spark.read.parquet(output_path).select(
        "doc_id", "kind", "start", "end", "verdict"
    )
    assert_rows_equal(findings_df, [(1, "assign", 0, 21, "live")])


def test_sequences_token_files_and_shards_contain_all_documents(spark, stored, run):
    docs_path = stored("docs", DOCUMENTS_SCHEMA, CLEAN_ROWS)
    tokenizer_args = [
        "--tokenizer",
        resolve_tokenizer_path(queries.TOKENIZER_FILE),
        "--end-id",
        "0",
    ]
    expected = sorted(i for _, text in CLEAN_ROWS for i in [*get_token_ids(text), 0])
    sequences_df = spark.read.parquet(
        run("pack", docs_path, *tokenizer_args, "--length", "512")
    )
    for df in (
        sequences_df,
        read_token_files(spark, run("write-tokens", docs_path, *tokenizer_args)),
    ):
        token_ids = np.frombuffer(b"".join(row.ids for row in df.collect()), "<u4")
        assert sorted(token_ids.tolist()) == expected
    shards_df = spark.read.parquet(run("shard", docs_path, "--shards", "3"))
    assert_rows_equal(shards_df.drop("shard", "slot"), CLEAN_ROWS)


def test_warc_round_trip(spark, stored, run):
    pages_path = stored(
        "pages", "page_id long, url string, html string", [(1, None, "<p>Hi</p>")]
    )
    records_df = spark.read.parquet(run("read-warc", run("write-warc", pages_path)))
    assert_rows_equal(records_df.select("page_id", "payload"), [(1, b"<p>Hi</p>")])


def test_rejects_existing_output_path(spark, stored, capsys):
    docs_path = stored("docs", DOCUMENTS_SCHEMA, CLEAN_ROWS)
    with pytest.raises(SystemExit):
        main(["drop-copies", "--input", docs_path, "--output", docs_path])
    assert "exists already" in capsys.readouterr().err
    assert_rows_equal(spark.read.parquet(docs_path), CLEAN_ROWS)
