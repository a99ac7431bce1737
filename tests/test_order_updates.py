"""Tests for appending and merging order updates and incrementally refreshing the monthly summary."""

import random
from datetime import date, datetime
from unittest.mock import Mock

import pytest

from ordermart.jobs.monthly_summary import MonthlySummary
from ordermart.jobs.order_updates import OrderStore
from ordermart.plans.catalog import load_all_sql
from ordermart.sources.parquet_files import read_raw_table
from ordermart.sources.tables import ORDER_ITEMS, ORDER_UPDATES, ORDERS
from tests.comparison import assert_same_result, assert_same_rows, connect_duckdb
from tests.marketplaces import generate_dirty_marketplace, make_raw_df


def update(update_id, day, order_id, **columns):
    return {
        "update_id": update_id,
        "exported_at": datetime(2018, 11, day),
        "order_id": order_id,
        **columns,
    }


@pytest.fixture
def open_store(spark, tmp_path):
    def create_store(data_dir):
        store = OrderStore(spark, str(tmp_path / "store"))
        store.initialize(read_raw_table(spark, data_dir, ORDERS))
        return store

    return create_store


def test_append_inserts_new_orders_once_and_quarantines_rejected_rows(
    spark, small_dir, open_store
):
    store = open_store(small_dir)
    initial_rows = store.orders.read().collect()
    updates_df = make_raw_df(
        spark,
        ORDER_UPDATES,
        [
            update(1, 1, "o1", order_status="canceled"),
            update(2, 9, "new", order_status="shipped"),
            update(3, 2, "new", order_status="delivered"),
            update(3, 2, "new", order_status="delivered"),
            update(4, 2, "new", order_status="billed"),
            update(5, 1, None),
        ],
    )
    rejects = [
        (1, "o1", "existing_key"),
        (2, "new", "repeated_key"),
        (4, "new", "repeated_key"),
        (5, None, "null_key"),
    ]
    assert_same_rows(
        store.append(updates_df).collect(), [*rejects, (3, "new", "appended")]
    )
    assert "appended" not in {row.outcome for row in store.append(updates_df).collect()}

    orders_df = store.orders.read()
    assert_same_rows(orders_df.filter("order_id != 'new'").collect(), initial_rows)
    new_order_df = orders_df.filter("order_id = 'new'").select(
        "order_status", "delivery_date_missing_flag"
    )
    assert new_order_df.collect() == [("delivered", True)]
    assert_same_rows(
        store.quarantine.read().select("update_id", "order_id", "outcome").collect(),
        rejects,
    )


def test_out_of_order_and_replayed_batches_match_full_rebuild(
    spark, messy_dir, open_store, tmp_path
):
    updates = generate_dirty_marketplace()[ORDER_UPDATES]
    random.Random(4).shuffle(updates)
    store = open_store(messy_dir)
    items_df = read_raw_table(spark, messy_dir, ORDER_ITEMS)
    summary = MonthlySummary(spark, str(tmp_path / "summary"))
    summary.rebuild(read_raw_table(spark, messy_dir, ORDERS), items_df)
    for batch in (updates[0::3], updates[1::3], updates[2::3]):
        store.merge(make_raw_df(spark, ORDER_UPDATES, batch))
        summary.apply_updates(make_raw_df(spark, ORDER_UPDATES, batch), items_df)
    assert (
        summary.apply_updates(make_raw_df(spark, ORDER_UPDATES, updates), items_df)
        == []
    )
    store.merge(make_raw_df(spark, ORDER_UPDATES, updates[0::3]))

    connection = connect_duckdb(messy_dir)
    sql = load_all_sql()
    merged_df = store.orders.read().drop("exported_at")
    assert_same_result(merged_df.toArrow(), connection.sql(sql["merge_order_updates"]))
    assert_same_result(
        summary.table.read().toArrow(),
        connection.sql(sql["incremental_monthly_refresh"]),
    )
    null_key_rejects = {
        (row["update_id"], "null_key") for row in updates if row["order_id"] is None
    }
    assert_same_rows(
        store.quarantine.read().select("update_id", "outcome").collect(),
        null_key_rejects,
    )


def test_interrupted_merge_preserves_orders_and_can_be_retried(
    spark, small_dir, open_store, monkeypatch
):
    store = open_store(small_dir)
    updates_df = make_raw_df(spark, ORDER_UPDATES, [update(1, 1, "o2")])
    initial_rows = store.orders.read().collect()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store.orders, "_commit", Mock(side_effect=KeyboardInterrupt))
        store.merge(updates_df)
    assert_same_rows(store.orders.read().collect(), initial_rows)
    store.merge(updates_df)
    assert_same_rows(
        store.orders.read().groupBy("change").count().collect(),
        [("kept", 5), ("updated", 1)],
    )


def test_recomputes_only_affected_months_after_interruption(
    spark, small_dir, tmp_path, monkeypatch
):
    summary = MonthlySummary(spark, str(tmp_path))
    items_df = read_raw_table(spark, small_dir, ORDER_ITEMS)
    summary.rebuild(read_raw_table(spark, small_dir, ORDERS), items_df)
    in_june = {"order_purchase_timestamp": "2018-06-01 00:00:00"}
    # The only March 2017 order moves to June 2018, and a new order matches a previously orphaned line item.
    updates_df = make_raw_df(
        spark,
        ORDER_UPDATES,
        [update(1, 1, "o2", **in_june), update(2, 1, "o9", **in_june)],
    )
    # Drop the other orders' line items so that recomputing any other month would lose its revenue.
    items_df = items_df.filter("order_id IN ('o2', 'o9')")

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(summary.ledger, "upsert", Mock(side_effect=KeyboardInterrupt))
        summary.apply_updates(updates_df, items_df)

    assert summary.apply_updates(updates_df, items_df) == [
        date(2017, 3, 1),
        date(2018, 6, 1),
    ]
    assert_same_rows(
        summary.table.read().collect(),
        [
            (2017, 1, 1, 1, 150),
            (2018, 1, 2, 2, 300),
            (2018, 2, 2, 1, 30),
            (2018, 6, 2, 0, 1_050),
        ],
    )
