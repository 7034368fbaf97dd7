"""Tests for keyed tables and incremental jobs, including recovery from interrupted commits."""

from datetime import date

import pytest
from pyspark.sql.types import StructType

from tests.support import (
    Stopped,
    assert_rows_equal,
    parse_datetime,
    create_df,
    get_physical_plan,
    stop_while_publishing,
    table,
)
from tillworks.analytics.sales import rolling_sales_average
from tillworks.operators.staging import stage_orders
from tillworks.plans.customer_history import CustomerHistory
from tillworks.plans.incremental import (
    CustomerRevenueSummary,
    OrderStore,
    RollingAverageMart,
)
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.layouts import write_time_partitioned
from tillworks.sources.sharding import IdBlockSharding

KEY_VALUE_SCHEMA = StructType().add("k", "long").add("v", "string")
TEN_ID_BLOCKS = IdBlockSharding(block_size=10, shards=4)


def create_january_orders(spark, days, extra=()):
    """Create raw January 2025 orders whose totals equal the day of month, plus any `extra` rows."""
    rows = [(f"2025-01-{day:02} 10:00:00", float(day)) for day in days]
    return table(spark, "orders", "order_time total_usd", [*rows, *extra])


def recompute_rolling_average(orders_df):
    return rolling_sales_average(stage_orders(orders_df, strict=False))


def test_upsert_does_not_rewrite_existing_files(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "k", TEN_ID_BLOCKS)
    assert keyed_table.read().count() == 0
    keyed_table.replace(
        create_df(
            spark, KEY_VALUE_SCHEMA, [(1, "a"), (11, "b"), (12, "c"), (None, "d")]
        )
    )
    files_before = set(tmp_path.glob("*/rows/*/batch=-1/*"))
    keyed_table.append(
        create_df(spark, KEY_VALUE_SCHEMA, [(11, "x"), (-5, "y"), (None, "z")])
    )
    assert_rows_equal(
        keyed_table.read(), [(1, "a"), (11, "x"), (12, "c"), (-5, "y"), (None, "z")]
    )
    assert files_before and set(tmp_path.glob("*/rows/*/batch=-1/*")) == files_before
    keyed_table.replace(create_df(spark, KEY_VALUE_SCHEMA, [(11, "only")]))
    assert_rows_equal(keyed_table.read(), [(11, "only")])


def test_append_rejects_mismatched_sharding(spark, tmp_path):
    df = create_df(spark, KEY_VALUE_SCHEMA, [(11, "a")])
    KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "k", TEN_ID_BLOCKS).replace(df)
    with pytest.raises(ValueError, match="sharded by"):
        KeyedTable(
            spark, str(tmp_path), KEY_VALUE_SCHEMA, "k", IdBlockSharding()
        ).append(df)


def test_interrupted_commit_causes_no_data_loss(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "k", TEN_ID_BLOCKS)
    keyed_table.replace(create_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")]))
    with stop_while_publishing(), pytest.raises(Stopped):
        keyed_table.append(create_df(spark, KEY_VALUE_SCHEMA, [(1, "x")]))
    assert_rows_equal(keyed_table.read(), [(1, "a"), (2, "b")])
    keyed_table.append(create_df(spark, KEY_VALUE_SCHEMA, [(21, "y")]))
    keyed_table.append(create_df(spark, KEY_VALUE_SCHEMA, [(1, "x")]))
    assert_rows_equal(keyed_table.read(), [(1, "x"), (2, "b"), (21, "y")])


def test_compaction_preserves_rows_and_committed_batch_ids(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, "k", TEN_ID_BLOCKS)
    first_batch_df = create_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b"), (2, "b")])
    keyed_table.append(first_batch_df, 0)
    keyed_table.append(create_df(spark, KEY_VALUE_SCHEMA, [(1, "x")]), 1)
    expected = [(1, "x"), (2, "b"), (2, "b")]
    with stop_while_publishing(), pytest.raises(Stopped):
        keyed_table.compact()
    assert_rows_equal(keyed_table.read(), expected)
    compacted_dir = keyed_table.compact()
    assert_rows_equal(spark.read.parquet(compacted_dir).select("k", "v"), expected)
    keyed_table.append(first_batch_df, 0)
    assert_rows_equal(keyed_table.read(), expected)
    assert (
        keyed_table.compact() == compacted_dir
        and "Exchange" not in get_physical_plan(keyed_table.read())
    )


def test_lookup_returns_all_requested_keys_across_shards(spark, tmp_path):
    keys = [*range(-300, 300), None, 2**63 - 1, -(2**63)]
    keyed_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, "k", IdBlockSharding(100, shards=5)
    )
    keyed_table.replace(
        create_df(spark, KEY_VALUE_SCHEMA, [(key, "v") for key in keys])
    )
    for lookup_keys in ([], [7], keys[:490:7], keys[-3:]):
        scan_scope = keyed_table.reach_of(create_df(spark, "k long", zip(lookup_keys)))
        actual = {row.k for row in keyed_table.read(scan_scope).collect()}
        assert set(lookup_keys) <= actual and (
            len(lookup_keys) > 3 or actual - {0, None} <= set(lookup_keys)
        )


def test_refresh_uses_complete_window_frames_at_cutoff(spark, tmp_path):
    mart = RollingAverageMart(spark, str(tmp_path))
    mart.refresh(create_january_orders(spark, range(1, 15)))
    mart.refresh(create_january_orders(spark, range(1, 16)))
    rows_by_day = {row.sales_date.day: row[2:] for row in mart.read().collect()}
    assert (rows_by_day[6], rows_by_day[7], rows_by_day[15]) == (
        (3.5, 1),
        (4.0, 2),
        (12.0, 2),
    )


def test_refresh_prunes_old_month_partitions(spark, tmp_path):
    orders_df = stage_orders(
        create_january_orders(spark, [20], extra=[("2024-06-01 10:00:00", 10.0)])
    )
    partitioned_orders = write_time_partitioned(
        orders_df, str(tmp_path / "orders"), "order_time"
    )
    mart = RollingAverageMart(spark, str(tmp_path / "mart"))
    mart.refresh(partitioned_orders)
    # Corrupt the old partition so the refresh fails if it is scanned.
    (old_file,) = tmp_path.glob("orders/*=2024-06-01/*.parquet")
    old_file.write_bytes(b"damaged")
    mart.refresh(partitioned_orders)
    assert_rows_equal(
        mart.read().drop("sales_date"), [(10.0, 10.0, 1), (20.0, 15.0, 2)]
    )


def test_refresh_accepts_explicit_run_id(spark, tmp_path):
    mart = RollingAverageMart(spark, str(tmp_path))
    mart.refresh(create_january_orders(spark, []), run_id=1)
    mart.refresh(create_january_orders(spark, [1]), run_id=2)
    assert_rows_equal(mart.read(), [(date(2025, 1, 1), 1.0, 1.0, 2)])


def test_refresh_matches_full_rebuild_despite_gaps_reruns_and_failure(spark, tmp_path):
    mart = RollingAverageMart(spark, str(tmp_path))
    days = [1, 2, 3, 5, 8, 9, 10, 20, 21, 30]
    mart.refresh(create_january_orders(spark, []))
    mart.refresh(create_january_orders(spark, days[:8]))
    with stop_while_publishing(), pytest.raises(Stopped):
        mart.refresh(create_january_orders(spark, days))
    for _ in range(2):
        mart.refresh(create_january_orders(spark, days))
        assert_rows_equal(
            mart.read().drop("written_by_run"),
            recompute_rolling_average(create_january_orders(spark, days)),
        )


def test_late_arriving_orders_outside_lookback_require_full_refresh(spark, tmp_path):
    mart = RollingAverageMart(spark, str(tmp_path))
    mart.refresh(create_january_orders(spark, [1, 20], extra=[("undated", 5.0)]))
    with_late_orders_df = create_january_orders(
        spark, [1, 1, 20], extra=[("undated", 5.0), ("undated", 5.0)]
    )
    mart.refresh(with_late_orders_df)
    assert_rows_equal(
        mart.read().drop("rolling_7day_avg"),
        [(date(2025, 1, 1), 1.0, 1), (date(2025, 1, 20), 20.0, 2), (None, 5.0, 1)],
    )
    mart.refresh(with_late_orders_df, full=True)
    assert_rows_equal(
        mart.read().drop("written_by_run"),
        recompute_rolling_average(with_late_orders_df),
    )


def test_interrupted_replayed_and_out_of_order_loads_apply_exactly_once(
    spark, tmp_path
):
    def create_orders(*rows):
        return table(spark, "orders", "customer_id total_usd", rows)

    summary = CustomerRevenueSummary(spark, str(tmp_path), TEN_ID_BLOCKS)
    summary.add_load(1, create_orders((1, 0.1), (None, 7.0), (15, None)))
    with stop_while_publishing(), pytest.raises(Stopped):
        summary.add_load(3, create_orders((1, 0.2), (0, 1.0)))
    for _ in range(2):
        summary.add_load(3, create_orders((1, 0.2), (0, 1.0)))
    summary.add_load(2, create_orders((1, 1.0), (None, -2.0)))
    expected = [(0, 1, 1.0, 3), (1, 3, 1.3, 3), (15, 1, None, 1), (None, 2, 5.0, 2)]
    assert_rows_equal(summary.read(), expected)


def test_reapplying_updates_leaves_order_data_unchanged(spark, tmp_path):
    def create_orders(*rows):
        return table(spark, "orders", "order_id total_usd", rows)

    store = OrderStore(spark, str(tmp_path), TEN_ID_BLOCKS)
    store.load(create_orders((1, 1.0), (2, 2.0), (2, 2.5), (None, 9.0)))
    updates_df = create_orders((2, 3.0), (30, 4.0), (30, 4.0))
    store.apply(updates_df)
    expected = [(1, 1.0, "kept"), (2, 3.0, "replaced"), *[(30, 4.0, "inserted")] * 2]
    assert_rows_equal(
        store.read().select("order_id", "total_usd", "row_state"), expected
    )
    store.apply(updates_df)
    assert_rows_equal(
        store.read().select("order_id", "total_usd"), [row[:2] for row in expected]
    )


def test_scd2_history_adds_one_version_per_change_despite_failure_and_replay(
    spark, tmp_path
):
    def january(day):
        return parse_datetime(f"2025-01-{day:02}")

    def create_customers(*rows):
        dated_rows = [
            (customer_id, name, country, january(day))
            for customer_id, name, country, day in rows
        ]
        return table(
            spark,
            "customers",
            "customer_id name country ingestion_timestamp",
            dated_rows,
        )

    history = CustomerHistory(spark, str(tmp_path), TEN_ID_BLOCKS)
    history.add_load(
        1, create_customers((1, "A", None, 1), (25, "C", "us", 1), (25, "C", None, 1))
    )
    second_load_df = create_customers(
        (1, "A", None, 2), (1, "B", None, 3), (1, "A", None, 4), (25, "C", " US", 2)
    )
    with stop_while_publishing(), pytest.raises(Stopped):
        history.add_load(2, second_load_df)
    for _ in range(2):
        history.add_load(2, second_load_df)
    with pytest.raises(Exception, match="Customer 1 has a newer version"):
        history.add_load(3, create_customers((1, "D", None, 2)))
    assert_rows_equal(
        history.read().select(
            "customer_id", "version", "name", "valid_from", "valid_to"
        ),
        [
            (1, 1, "A", january(1), january(3)),
            (1, 2, "B", january(3), january(4)),
            (1, 3, "A", january(4), None),
            (25, 1, "C", january(1), None),
        ],
    )
    assert_rows_equal(
        history.as_of(january(3)).select("name", "country"), [("B", None), ("C", "US")]
    )
