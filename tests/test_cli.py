"""Tests for the command-line interface."""

import json
import shutil

import pytest

from tests.support import data_dir
from tillworks.cli import QUERIES, main
from tillworks.queries.inputs import register_sources


def read_json_output(capsys):
    return [json.loads(line) for line in capsys.readouterr().out.splitlines()]


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_query_writes_result_to_parquet(spark, tmp_path, odd_dir):
    assert (
        main(
            ["query", "top_customers", "--data-dir", odd_dir, "--output", str(tmp_path)]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path)).count() == 10


def test_reports_rebuild_from_exported_clean_layer(spark, tmp_path, odd_dir, capsys):
    clean_arg = f"--clean-dir={tmp_path}/clean"
    report_arg = f"--report-dir={tmp_path}/reports"
    assert main(["export-clean", "--data-dir", odd_dir, clean_arg]) == 0
    assert len(read_json_output(capsys)) == 6
    assert main(["reports", "--only", "sales", clean_arg, report_arg]) == 0
    assert list(read_json_output(capsys)[0]) == ["repeat_customer_rate"]
    assert len(list((tmp_path / "reports").iterdir())) == 3


@pytest.mark.parametrize(
    ("command", "table"),
    [
        (["upsert-orders"], "orders"),
        (["add-revenue", "--load-id=1"], "orders"),
        (["track-customers", "--load-id=1"], "customers"),
    ],
)
def test_initial_load_creates_table(spark, tmp_path, odd_dir, command, table):
    load_arg = f"--load-dir={odd_dir}/shop_{table}.parquet"
    assert main([*command, load_arg, f"--table-dir={tmp_path}", "--compact"]) == 0
    assert spark.read.parquet(f"{tmp_path}/1/rows").count() > 0


def test_sources_can_be_catalog_tables(spark, tmp_path, odd_dir, capsys):
    register_sources(spark, odd_dir, prefix="cli_")
    assert (
        main(["freshness", "--source-schema=cli_main", "--as-of", "2025-12-25 12:00"])
        == 0
    )
    assert len(read_json_output(capsys)) == 4
    options = ["--source-schema=cli_main", "--schema-prefix=cli_", "--lenient"]
    options += [f"--warehouse-dir={tmp_path}", "--select=stg_products"]
    assert main(["warehouse", *options]) == 0
    assert spark.newSession().table("cli_staging.stg_products").count() > 0


def test_freshness_fails_on_stale_source(spark, odd_dir, capsys):
    assert (
        main(["freshness", "--data-dir", odd_dir, "--as-of", "2025-12-25 12:00"]) == 0
    )
    assert {row["status"] for row in read_json_output(capsys)} == {"pass"}
    assert main(["freshness", "--data-dir", odd_dir, "--as-of", "2026-06-01"]) == 1


def test_warehouse_fail_on_checks_is_opt_in(spark, tmp_path, odd_dir, capsys):
    command = [
        "warehouse",
        "--data-dir",
        odd_dir,
        "--warehouse-dir",
        str(tmp_path),
        "--lenient",
    ]
    assert main([*command, "--select", "stg_products"]) == 0
    assert [row["model"] for row in read_json_output(capsys)] == ["stg_products"]
    assert main([*command, "--select", "stg_products", "--fail-on-checks"]) == 1


def test_ingest_drops_reports_accepted_and_rejected_counts(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "orders.csv").write_text("order_id\n1\n2,3\n")
    assert (
        main(
            [
                "ingest-drops",
                f"--drop-dir={tmp_path}/in",
                f"--output-dir={tmp_path}/out",
            ]
        )
        == 0
    )
    assert read_json_output(capsys) == [
        {"dataset": "customers", "accepted": 0, "rejected": 0},
        {"dataset": "orders", "accepted": 1, "rejected": 1},
    ]


def test_stream_processes_available_data_and_exits(spark, tmp_path):
    sample_dir = data_dir("sf0.001")
    (tmp_path / "orders").mkdir()
    shutil.copy(f"{sample_dir}/shop_orders.parquet", tmp_path / "orders")
    dir_args = [f"--landing-dir={tmp_path}", f"--job-dir={tmp_path}/job"]
    command = ["stream", "order-quarantine", *dir_args]
    with pytest.raises(SystemExit):
        main(command)
    assert main([*command, "--data-dir", sample_dir]) == 0
    assert spark.read.parquet(f"{tmp_path}/job/accepted/rows").count() > 0


def test_stream_shard_size_is_configurable(spark, tmp_path, odd_dir):
    shutil.copytree(f"{odd_dir}/shop_orders.parquet", tmp_path / "orders")
    dir_args = [f"--landing-dir={tmp_path}", f"--job-dir={tmp_path}/job"]
    assert (
        main(["stream", "current-orders", *dir_args, "--shard-size=100", "--compact"])
        == 0
    )
    second_shard_df = spark.read.parquet(f"{tmp_path}/job/orders/1/rows/shard=1")
    assert {row.order_id // 100 for row in second_shard_df.collect()} == {1}
