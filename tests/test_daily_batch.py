"""End-to-end tests for the daily batch, from CSV files to reports. Customer data is synthetic."""

import logging

import pyarrow.parquet as pq
import pytest

from tests.support import Stopped, assert_rows_equal, parse_datetime, get_physical_plan
from tillworks.cli import main
from tillworks.plans import daily_batch
from tillworks.plans.daily_batch import (
    REQUIRED_COLUMNS,
    STAGES,
    BatchFailedError,
    DailyBatch,
    run_daily_batch,
)
from tillworks.quality.raw import ValidationFailedError

RAW_CSV_INPUTS = {
    "customers": [
        "name,customer_id,email,country,age,signup_date,marketing_opt_in,tier",
        '"Ann ""A"",\nLee",1,ann@mail.example, na,30,2024-01-01,true,gold',
        "Bo,2.0,bo@mail.example,NA,,2024-01-02,False,",
    ],
    "orders": [
        "order_id,customer_id,order_time,payment_method,discount_pct,subtotal_usd,total_usd,"
        "country,device,source",
        "1,1,2025-01-01 10:00:00,card,0,10,10,US,mobile,paid",
        "2,1,2025-01-02 10:00:00,card,0,20,20,US,mobile,paid",
        "3,2,soon,card,0,5,5,US,mobile,paid",
    ],
    "order_items": [
        "order_id,product_id,quantity,unit_price_usd",
        "1,7,1,10",
        "1,7,1,10",
    ],
    "products": ["product_id,name,category,price_usd,cost_usd", "7,Mug,,10,4"],
    "events": [
        "event_id,session_id,timestamp,event_type,product_id",
        "1,1,2025-01-01 09:00:00,page_view,7",
        "2,1,2025-01-01 09:01:00,purchase,7",
        "3,2,2025-01-01 09:02:00,page_view,",
        "4,1,2025-01-01 09:03:00,page_view,7",
    ],
    "sessions": ["session_id,device", "1,mobile", "2,desktop"],
}

EXPECTED_METRICS = [
    ("daily_sales", "2025-01-01", 10.0),
    ("daily_sales", "2025-01-02", 20.0),
    ("customer_lifetime_value", "1", 30.0),
    ("customer_lifetime_value", "2", 5.0),
    ("category_order_revenue", "Unknown", 10.0),
    ("most_viewed_products", "7", 2.0),
    ("most_viewed_products", "0", 1.0),
    ("device_traffic", "mobile", 75.0),
    ("device_traffic", "desktop", 25.0),
    ("repeat_customer_rate", "all", 50.0),
    ("session_count", "all", 2.0),
    ("bounce_rate", "all", 50.0),
]


@pytest.fixture
def deliver(tmp_path):
    (tmp_path / "raw").mkdir()

    def write_inputs(**overrides):
        for name, lines in (RAW_CSV_INPUTS | overrides).items():
            if lines:
                (tmp_path / "raw" / f"{name}.csv").write_text("\n".join(lines) + "\n")

    return write_inputs


@pytest.fixture
def folders(tmp_path):
    return [str(tmp_path / layer) for layer in ("raw", "clean", "reports")]


def list_outputs(tmp_path):
    return {path.name for path in tmp_path.iterdir()} - {"raw"}


def stop(*_):
    raise Stopped


def test_valid_input_completes_all_stages_and_rerun_is_idempotent(
    spark, deliver, folders, caplog
):
    deliver()
    caplog.set_level(logging.INFO, "tillworks")
    for _ in range(2):
        status = run_daily_batch(spark, *folders)
        assert status.completed == list(STAGES)
        assert_rows_equal(status.reports.long_form(), EXPECTED_METRICS)
    assert "KPI bounce_rate: 50.0" in caplog.text
    customers_df = spark.read.parquet(f"{folders[1]}/clean_customers.parquet")
    assert_rows_equal(
        customers_df.select("customer_id", "name", "country", "tier"),
        [(1, 'Ann "A",\nLee', "NA", "gold"), (2, "Bo", "NA", None)],
    )


def test_clean_layer_uses_zstd_compression(spark, tmp_path, deliver, folders):
    deliver()
    DailyBatch(spark, *folders).run(["clean"])
    file_metadata = map(pq.read_metadata, (tmp_path / "clean").glob("*/part-*"))
    codecs = {
        meta.row_group(0).column(0).compression
        for meta in file_metadata
        if meta.num_rows
    }
    assert codecs == {"ZSTD"}


def test_timestamp_format_and_null_tokens_are_configurable(spark, deliver, folders):
    deliver(
        orders=[RAW_CSV_INPUTS["orders"][0], "1,1,31/01/2025 10:00,card,0,10,10,NA"]
    )
    options = {"missing_tokens": ["NA"], "time_pattern": "dd/MM/yyyy HH:mm"}
    DailyBatch(spark, *folders, **options).run(["clean"])
    orders_df = spark.read.parquet(f"{folders[1]}/clean_orders.parquet")
    assert_rows_equal(
        orders_df.select("order_time", "country"),
        [(parse_datetime("2025-01-31 10:00"), None)],
    )


def test_missing_input_fails_before_any_write(spark, tmp_path, deliver, folders):
    deliver(sessions=None)
    notifications = []
    with pytest.raises(BatchFailedError, match="stage inputs.*sessions.csv"):
        DailyBatch(spark, *folders).run(notify=notifications.append)
    assert [status.summary()["status"] for status in notifications] == ["failure"]
    assert not list_outputs(tmp_path)


def test_missing_or_wrong_case_column_leaves_existing_outputs_intact(
    spark, tmp_path, deliver, folders
):
    def snapshot_outputs():
        paths = (
            path
            for layer in ("clean", "reports")
            for path in (tmp_path / layer).rglob("*")
        )
        return {path: path.read_bytes() for path in paths if path.is_file()}

    deliver()
    run_daily_batch(spark, *folders)
    outputs_before = snapshot_outputs()
    for i, (name, (header, *records)) in enumerate(RAW_CSV_INPUTS.items()):
        first, *others = required_columns = sorted(REQUIRED_COLUMNS[name])
        renames = {first: "something_else"} | {
            column: column.title() for column in others
        }
        deliver(
            **{name: [",".join(renames.get(c, c) for c in header.split(",")), *records]}
        )
        missing = ", ".join(f"{name}.{column}" for column in required_columns)
        with pytest.raises(
            BatchFailedError, match=f"stage inputs: Missing columns: {missing}$"
        ):
            run_daily_batch(spark, *folders, strict=i % 2 == 0)
    assert snapshot_outputs() == outputs_before


@pytest.mark.parametrize(
    "table", ["events", "products"], ids=["single line", "multi line"]
)
def test_all_part_file_headers_are_validated_before_any_write(
    spark, tmp_path, deliver, folders, table
):
    deliver(**{table: None})
    header, *records = RAW_CSV_INPUTS[table]
    table_dir = tmp_path / "raw" / f"{table}.csv"
    table_dir.mkdir()
    (table_dir / "empty.csv").touch()
    for i in range(30):
        (table_dir / f"{i}.csv").write_text("\n".join([header, *records * 20]))
    columns = header.split(",")
    for invalid_header in (
        header.upper(),
        ",".join(columns[1:]),
        ",".join(reversed(columns)),
    ):
        (table_dir / "stray.csv").write_text(f"{invalid_header}\n{records[0]}")
        with pytest.raises(BatchFailedError, match="(?s)stage inputs.*stray.csv"):
            run_daily_batch(spark, *folders, strict=False)
        assert not list_outputs(tmp_path)

    (table_dir / "stray.csv").write_text(f"\ufeff{header}\n")
    assert_rows_equal(
        run_daily_batch(spark, *folders).reports.long_form(), EXPECTED_METRICS
    )
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_validation_and_cleaning_share_cached_inputs(
    spark, deliver, folders, monkeypatch
):
    deliver()
    plans = {}

    def capture_plans(_, raw_tables, __):
        plans.update({table: get_physical_plan(df) for table, df in raw_tables.items()})

    monkeypatch.setattr(daily_batch, "store_clean_layer", capture_plans)
    DailyBatch(spark, *folders).run(["validate", "clean"])
    cached_tables = [
        table for table, plan in plans.items() if "InMemoryTableScan" in plan
    ]
    assert cached_tables == ["customers", "orders"]


def test_validation_failure_aborts_run_only_in_strict_mode(
    spark, tmp_path, deliver, folders
):
    deliver(customers=[*RAW_CSV_INPUTS["customers"], RAW_CSV_INPUTS["customers"][-1]])
    with pytest.raises(
        BatchFailedError, match="stage validate.*duplicate_customer_id"
    ) as exc_info:
        run_daily_batch(spark, *folders)
    assert isinstance(exc_info.value.__cause__, ValidationFailedError)
    assert not list_outputs(tmp_path)

    status = run_daily_batch(spark, *folders, strict=False)
    assert status.gate_failures["duplicate_email"] == 2
    assert_rows_equal(status.reports.long_form(), EXPECTED_METRICS)


def test_restart_resumes_from_failed_report_stage(spark, deliver, folders, monkeypatch):
    deliver(
        orders=[
            *RAW_CSV_INPUTS["orders"],
            "9,9,2020-01-01 00:00:00,card,0,1,1,US,mobile,paid",
        ]
    )
    run_daily_batch(spark, *folders)
    deliver()
    with monkeypatch.context() as patch, pytest.raises(
        BatchFailedError, match="stage report"
    ):
        patch.setattr(daily_batch, "run_reports", stop)
        run_daily_batch(spark, *folders)
    status = run_daily_batch(spark, *folders)
    assert status.completed == ["report"]
    assert_rows_equal(status.reports.long_form(), EXPECTED_METRICS)


def test_restart_reruns_all_stages_when_inputs_change(spark, deliver, folders):
    deliver(orders=RAW_CSV_INPUTS["orders"][:2])
    DailyBatch(spark, *folders).run(["validate", "clean"])
    deliver()
    status = run_daily_batch(spark, *folders)
    assert status.completed == list(STAGES)
    assert_rows_equal(status.reports.long_form(), EXPECTED_METRICS)


def test_validation_is_not_skipped_after_clean_only_run(spark, deliver, folders):
    deliver(customers=[*RAW_CSV_INPUTS["customers"], RAW_CSV_INPUTS["customers"][-1]])
    DailyBatch(spark, *folders).run(["clean"])
    with pytest.raises(BatchFailedError, match="stage validate"):
        run_daily_batch(spark, *folders)


def test_report_stage_rejects_partially_written_clean_layer(
    spark, deliver, folders, monkeypatch
):
    deliver()
    monkeypatch.setattr(daily_batch, "store_clean_layer", stop)
    with pytest.raises(BatchFailedError, match="stage clean"):
        DailyBatch(spark, *folders).run(["clean"])
    with pytest.raises(BatchFailedError, match="half replaced"):
        DailyBatch(spark, *folders).run(["report"])


def test_cli_prints_status_and_returns_matching_exit_code(
    spark, deliver, folders, capsys
):
    options = [
        f"--{layer}-dir={path}"
        for layer, path in zip(("raw", "clean", "report"), folders)
    ]
    deliver(
        orders=[
            *RAW_CSV_INPUTS["orders"],
            "4,,2025-01-01 10:00:00,card,0,1,1,US,mobile,paid",
        ]
    )
    assert main(["daily-batch", *options]) == 1
    assert '"failed_stage": "validate"' in capsys.readouterr().out
    assert main(["daily-batch", *options, "--report-only", "--stages", "validate"]) == 0
    assert '"orders_without_customer": 1' in capsys.readouterr().out
