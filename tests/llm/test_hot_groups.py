"""Data skew tests: a text shared by a third of all rows must not be shuffled to a single task.

The token in that text is synthetic.
"""

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, get_physical_plan, recorded_tasks
from tillworks.llm import rows
from tillworks.llm.decontamination import drop_contaminated
from tillworks.llm.exact_dedup import drop_exact_duplicates
from tillworks.llm.secret_scan import scan_secrets
from tillworks.llm.simhash import drop_near_duplicates
from tillworks.llm.warc import write_warc

NUM_ROWS = 6_000

JOBS = {
    "exact": (lambda docs, _: drop_exact_duplicates(docs).count(), 4_001),
    "near": (lambda docs, _: drop_near_duplicates(docs, max_distance=0).count(), 4_001),
    "secrets": (
        lambda docs, _: len(scan_secrets(docs, "url", "url").collect()),
        NUM_ROWS,
    ),
    "archives": (
        lambda docs, path: write_warc(docs.toDF("page_id", "html", "url"), path),
        NUM_ROWS,
    ),
}


@pytest.fixture(params=["own ids", "no ids"])
def docs(spark, request):
    """Create a skewed corpus. With null IDs, the duplicate texts are fully identical rows."""
    text_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    text = F.format_string("token = made_up_value_%d", text_id)
    doc_id = F.when((text_id > 0) | F.lit(request.param == "own ids"), F.col("id"))
    df = spark.range(NUM_ROWS, numPartitions=8).select(
        doc_id, text, F.lit("http://a.example/")
    )
    return df.toDF("doc_id", "text", "url")


@pytest.mark.parametrize("job", JOBS)
def test_hot_key_is_not_shuffled_to_single_task(
    spark, tmp_path, configure, monkeypatch, docs, job
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(rows, "MAX_BROADCAST_ROWS", 0)
    run_job, expected = JOBS[job]
    with recorded_tasks(spark, tmp_path / "log") as tasks:
        assert run_job(docs, str(tmp_path / "output")) == expected
    assert max(task.received for task in tasks) < NUM_ROWS / 3


def test_decontamination_does_not_shuffle_corpus(spark, docs):
    benchmark_df = create_df(
        spark, "item_id long, question string, answer string", [(1, "a b c", "d")]
    )
    assert "Exchange" not in get_physical_plan(drop_contaminated(docs, benchmark_df))
