"""Pipeline integration tests on a synthetic corpus with known bad records and on empty tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    make_edge_case_rows,
    create_documents_df,
    generate_text,
    get_token_ids,
    generate_word,
)
from tests.support import assert_rows_equal, data_dir, create_df
from tillworks.llm import queries
from tillworks.llm.packing import assemble_sequences

TABLES = ("documents", "pages", "labels", "benchmark")
QUERIES = [
    queries.packed_pieces,
    queries.pseudonymized_documents,
    queries.secret_findings,
    queries.near_duplicate_groups,
    queries.benchmark_leaks,
    queries.stored_token_ids,
    queries.shard_assignments,
    queries.exact_duplicate_groups,
    queries.archived_pages,
    queries.toxicity_scores,
    corpus_pipeline.run,
]


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    benchmark_text = f"{generate_text(50, 25)}? {generate_text(51, 6)}."
    clean = [(100 + n, generate_text(100 + n, 80)) for n in range(200)]
    toxic = [
        (
            400 + n,
            f"{generate_text(400 + n, 80)} zorx{generate_word(n)} zorx{generate_word(n + 50)}",
        )
        for n in range(40)
    ]
    exact_duplicates = [(50, clean[0][1]), (51, clean[1][1].upper())]
    near_duplicates = [(500, clean[2][1].replace(" ", "\n"))]
    contaminated = [
        (501, f"{generate_text(501, 90)} {benchmark_text} {generate_text(502, 90)}")
    ]
    rows = (
        make_edge_case_rows()
        + clean
        + toxic
        + exact_duplicates
        + near_duplicates
        + contaminated
    )
    labels = [(i, 1, 0) for i, _ in clean[:150]] + [(i, None, 1) for i, _ in toxic[:25]]
    tables = {
        "documents": create_documents_df(spark, rows).withColumn(
            "lang", F.lit(None).cast("string")
        ),
        "labels": create_df(spark, "doc_id long, quality int, toxic int", labels),
        "benchmark": create_df(
            spark, "item_id long, text string", [(1, benchmark_text)]
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    removed_ids = {
        "toxicity": [i for i, _ in toxic],
        "exact_dedup": [1, 7, None, None, -(2**63), 50, 51],
        "simhash_near_dedup": [3, 500],
        "decontamination": [501],
    }

    docs = queries.read_corpus_table(spark, str(tmp_path))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        input_df, docs = docs, spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.schema == input_df.schema
        assert docs.count() == input_df.count() - len(removed_ids[name])
        assert_rows_equal(
            input_df.exceptAll(docs).select("doc_id"), zip(removed_ids[name])
        )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert_rows_equal(
        packed_df.filter("piece = 0").select("doc_id"), docs.select("doc_id")
    )
    total_bytes = sum(len(row.ids) for row in assemble_sequences(packed_df).collect())
    assert total_bytes == 4 * sum(
        len(get_token_ids(row.text)) + 1 for row in docs.collect()
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_produce_empty_result(spark, tmp_path, query):
    for name in TABLES:
        schema = pq.read_schema(f"{data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    result_df = query(spark, str(tmp_path))
    assert result_df.collect() == [] and len(result_df.columns) >= 3
