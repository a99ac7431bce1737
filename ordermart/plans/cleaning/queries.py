"""Clean and write tables, validate row counts, and return the written data."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.jobs.export import clean_to_csv, clean_to_parquet, cleaning_report
from ordermart.sources.parquet_files import read_raw_tables
from ordermart.sources.scratch import new_scratch_path
from ordermart.sources.tables import ORDER_ITEMS, ORDER_REVIEWS, ORDERS, PRODUCTS, Table


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with parsed timestamps, delivery time and three anomaly flags."""
    return _materialize_clean_table(spark, data_dir, ORDERS)


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order items with the shipping deadline parsed as a timestamp."""
    return _materialize_clean_table(spark, data_dir, ORDER_ITEMS)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products with flags for zero weight and missing category."""
    return _materialize_clean_table(spark, data_dir, PRODUCTS)


def clean_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reviews with parsed timestamps and a duplicate ID flag, read back from the CSV export."""
    raw_tables = read_raw_tables(spark, data_dir, [ORDER_REVIEWS])
    return clean_to_csv(spark, raw_tables, new_scratch_path(spark, "exports"))[
        ORDER_REVIEWS
    ]


def clean_and_export_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all eight tables, export them as CSV, and return a report on the exported files."""
    exports = clean_to_csv(
        spark, read_raw_tables(spark, data_dir), new_scratch_path(spark, "exports")
    )
    return cleaning_report(exports)


def _materialize_clean_table(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    raw_tables = read_raw_tables(spark, data_dir, [table])
    return clean_to_parquet(spark, raw_tables, new_scratch_path(spark, "clean"))[table]
