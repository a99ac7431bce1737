"""Test that streaming output matches batch results regardless of batching, arrival order and restarts."""

import os
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ordermart.plans.catalog import load_all_sql
from ordermart.sources.folders import Folder
from ordermart.sources.tables import (
    ORDER_REVIEWS,
    ORDER_UPDATES,
    ORDERS,
    Table,
)
from ordermart.streaming import landing
from ordermart.streaming.revenue import read_unmatched_items
from ordermart.streaming.reviews import ROW_ID, start_shared_review_flags_stream
from tests.comparison import assert_same_result, assert_same_rows, connect_duckdb
from tests.marketplaces import records, write_raw_file

NUM_BATCHES = 3


def write_landing_file(landing_dir: Path, table: Table, rows: list[dict]) -> Path:
    """Write a new landing file with a name that sorts before the existing files."""
    table_dir = landing_dir / f"{table.raw_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / "_arriving"
    write_raw_file(table, rows, staging_path)
    return staging_path.rename(
        table_dir / f"part-{999 - len(list(table_dir.iterdir()))}.parquet"
    )


def assert_matches_batch_result(df, query_name: str, landing_dir: Path) -> None:
    assert_same_result(
        df.drop(ROW_ID).toArrow(),
        connect_duckdb(str(landing_dir)).sql(load_all_sql()[query_name]),
    )


def test_unmatched_items_are_retained_and_lookup_replay_is_idempotent(
    spark, small_dir, tmp_path, monkeypatch
):
    def write_then_fail(folder, name, write, original_create=Folder.create_subfolder):
        original_create(folder, name, write)
        raise OSError("lost before the batch was marked as done")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "create_subfolder", write_then_fail)
        landing.daily_revenue(spark, small_dir, str(tmp_path)).wait()
    result = landing.daily_revenue(spark, small_dir, str(tmp_path)).wait()
    assert result.groupBy().sum("line_count", "total_revenue").first() == (6, 530)
    assert read_unmatched_items(spark, str(tmp_path)).collect() == [
        ("o9", 1, "p1", "s1", None, 999, 1)
    ]


def test_existing_review_is_flagged_when_duplicate_id_arrives(spark, tmp_path):
    for batch in (
        [("r1", "a"), (None, "b"), ("r2", "c")],
        [("r1", "a")],
        [(None, "d"), ("r1", "e")],
    ):
        write_landing_file(
            tmp_path, ORDER_REVIEWS, records("review_id order_id", *batch)
        )
    reviews = landing.read_landing_stream(
        spark, str(tmp_path), ORDER_REVIEWS, files_per_batch=1
    )
    job = start_shared_review_flags_stream(reviews, str(tmp_path / "job"))
    flags = job.wait().select("order_id", "shared_review_id_flag").collect()
    assert len(job.queries[0].recentProgress) == 3
    assert_same_rows(
        flags,
        [("a", True), ("a", True), ("b", True), ("c", False), ("d", True), ("e", True)],
    )


def test_duplicate_updates_are_reduced_before_stateful_deduplication(spark, tmp_path):
    duplicates = [
        {"update_id": 1, "exported_at": datetime(2018, 11, 4), "order_id": "o"}
    ] * 50_000
    write_landing_file(tmp_path, ORDER_UPDATES, duplicates)
    job = landing.order_status(spark, str(tmp_path), str(tmp_path / "job"))
    assert job.wait().first().update_count == 1
    (dedupe_operator,) = (
        op
        for op in job.queries[0].lastProgress.stateOperators
        if op.operatorName == "dedupe"
    )
    assert dedupe_operator.customMetrics["numDroppedDuplicateRows"] < 50


def test_output_is_empty_without_input_files(spark, tmp_path):
    (tmp_path / f"{ORDERS.raw_name}.parquet").mkdir()
    result = landing.clean_orders(spark, str(tmp_path), str(tmp_path / "job")).wait()
    assert result.select("total_orders").isEmpty()


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    write_landing_file(tmp_path, ORDERS, [{"order_id": "recent"}])
    landing.clean_orders(spark, str(tmp_path), str(tmp_path / "job")).wait()
    os.utime(write_landing_file(tmp_path, ORDERS, [{"order_id": "old"}]), (1e9, 1e9))
    assert (
        landing.clean_orders(spark, str(tmp_path), str(tmp_path / "job"))
        .wait()
        .first()
        .total_orders
        == 2
    )


def test_job_with_trigger_interval_keeps_running_and_preserves_session_config(
    spark, tmp_path
):
    original_config = spark.conf.getAll
    write_landing_file(tmp_path, ORDERS, [])
    job = landing.clean_orders(
        spark, str(tmp_path), str(tmp_path / "job"), interval="100 milliseconds"
    )
    try:
        for count in (1, 2):
            write_landing_file(tmp_path, ORDERS, [{"order_id": str(count)}])
            for query in job.queries:
                query.processAllAvailable()
            assert job.table.read().collect() == [(None, count, 0, 0, 0)]
        assert (
            "rocksdbSstFileSize"
            in job.queries[-1].lastProgress.stateOperators[0].customMetrics
        )
    finally:
        job.stop()
    assert not spark.streams.active
    assert spark.conf.getAll == original_config
