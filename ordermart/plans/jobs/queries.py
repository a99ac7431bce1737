"""Run each write job in an isolated scratch directory and namespace, and report on its output."""

import hashlib
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.jobs import publish_dashboard as dashboard_job
from ordermart.jobs.audit import AUDITED_TABLES, audit_tables
from ordermart.jobs.buyer_sketches import monthly_buyers, store_daily_buyers
from ordermart.jobs.export import clean_to_csv
from ordermart.jobs.load import RepeatedLoadError, append_load
from ordermart.jobs.locations import store_zip_locations
from ordermart.jobs.monthly_summary import MonthlySummary
from ordermart.jobs.order_history import OrderHistory
from ordermart.jobs.order_updates import OrderStore
from ordermart.jobs.publish_star import (
    create_session_views,
    model_inventory,
    publish_star,
)
from ordermart.jobs.snapshot import check_relationships, write_snapshot
from ordermart.operators.reshape import union_all
from ordermart.plans.inputs import load_clean_inputs, load_star_schema
from ordermart.reports import deliveries
from ordermart.sources.parquet_files import read_raw_table, read_raw_tables
from ordermart.sources.scratch import new_scratch_path
from ordermart.sources.tables import GEOLOCATION, ORDER_ITEMS, ORDER_UPDATES, ORDERS
from ordermart.sources.warehouse import Warehouse


def load_clean_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean CSV exports into an empty warehouse and report row counts after a rejected duplicate load."""
    exports = clean_to_csv(
        spark, read_raw_tables(spark, data_dir), new_scratch_path(spark, "exports")
    )
    warehouse = _create_empty_warehouse(spark, "load", data_dir)
    rows_loaded = append_load(spark, exports, warehouse)
    with suppress(RepeatedLoadError):
        append_load(spark, exports, warehouse)
    loaded_tables = {table: warehouse.read(table) for table in exports}
    return union_all(
        df.agg(
            F.lit(table.clean_name).alias("table_name"),
            F.lit(table.primary_key).cast("string").alias("primary_key"),
            F.lit(len(df.columns)).alias("column_count"),
            F.lit(rows_loaded[table]).cast("long").alias("rows_loaded"),
            F.count("*").alias("rows_after_retry"),
        )
        for table, df in loaded_tables.items()
    )


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the clean tables, publish the star schema for SQL users, and list its six objects."""
    warehouse = _create_empty_warehouse(spark, "star", data_dir)
    append_load(spark, load_clean_inputs(spark, data_dir), warehouse)
    create_session_views(publish_star(warehouse))
    return model_inventory(warehouse)


def refresh_report_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the seven-table report model and validate its relationships."""
    return check_relationships(
        write_snapshot(
            load_star_schema(spark, data_dir), new_scratch_path(spark, "model")
        )
    )


def publish_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fifteen dashboard datasets from one snapshot and list them."""
    output_dir = new_scratch_path(spark, "dashboard")
    datasets = dashboard_job.publish_dashboard(
        load_star_schema(spark, data_dir), output_dir
    )
    return dashboard_job.dashboard_inventory(datasets)


def append_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt to append the order updates to the stored orders and return each update's outcome."""
    return _build_order_store(spark, data_dir).append(
        read_raw_table(spark, data_dir, ORDER_UPDATES)
    )


def merge_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order updates into the stored orders and return the merged table."""
    store = _build_order_store(spark, data_dir)
    store.merge(read_raw_table(spark, data_dir, ORDER_UPDATES))
    return store.orders.read().drop("exported_at")


def incremental_monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly summary, recompute only the months affected by order updates, and return it."""
    items = read_raw_table(spark, data_dir, ORDER_ITEMS)
    summary = MonthlySummary(spark, new_scratch_path(spark, "monthly-summary"))
    summary.rebuild(read_raw_table(spark, data_dir, ORDERS), items)
    summary.apply_updates(read_raw_table(spark, data_dir, ORDER_UPDATES), items)
    return summary.table.read()


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily buyer sketches and use them to estimate monthly and cumulative distinct buyer counts."""
    return monthly_buyers(
        store_daily_buyers(
            load_star_schema(spark, data_dir), new_scratch_path(spark, "buyers")
        )
    )


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders, apply their updates, and return every version with its validity period (SCD Type 2)."""
    history = OrderHistory(spark, new_scratch_path(spark, "order-history"))
    history.initialize(read_raw_table(spark, data_dir, ORDERS))
    history.apply(read_raw_table(spark, data_dir, ORDER_UPDATES))
    return history.versions().select(
        "order_id",
        "version",
        "order_status",
        "update_id",
        "valid_from",
        "valid_to",
        "is_current",
        "changed_columns",
    )


def audit_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every raw row that fails a data-quality check and count the failures by record and check."""
    raw_tables = read_raw_tables(spark, data_dir, AUDITED_TABLES)
    return audit_tables(spark, raw_tables, new_scratch_path(spark, "audit")).by_record()


def delivery_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one location per zip prefix and report freight and delivery time by distance."""
    locations = store_zip_locations(
        read_raw_table(spark, data_dir, GEOLOCATION),
        new_scratch_path(spark, "locations"),
    )
    return deliveries.delivery_by_distance(
        load_clean_inputs(spark, data_dir), locations
    )


def _create_empty_warehouse(
    spark: SparkSession, job_name: str, data_dir: str
) -> Warehouse:
    """Create an empty warehouse in a new scratch directory.

    Runs with the same job name and data directory share a namespace, so each replaces the previous run's objects.
    """
    namespace = (
        f"ordermart_{job_name}_{hashlib.sha256(str(data_dir).encode()).hexdigest()[:8]}"
    )
    return Warehouse(spark, namespace, new_scratch_path(spark, "warehouse"))


def _build_order_store(spark: SparkSession, data_dir: str) -> OrderStore:
    store = OrderStore(spark, new_scratch_path(spark, "order-store"))
    store.initialize(read_raw_table(spark, data_dir, ORDERS))
    return store
