"""Run each streaming job over all available raw files and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.sources.scratch import new_scratch_path
from ordermart.streaming import landing
from ordermart.streaming.reviews import ROW_ID


def stream_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and write incoming orders, and count anomalies by purchase date."""
    return landing.clean_orders(
        spark, data_dir, new_scratch_path(spark, "clean-orders")
    ).wait()


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's current status from a stream with late and duplicate updates."""
    return landing.order_status(
        spark, data_dir, new_scratch_path(spark, "order-status")
    ).wait()


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update line counts, order counts and revenue by day and category as order lines arrive."""
    return landing.daily_revenue(
        spark, data_dir, new_scratch_path(spark, "daily-revenue")
    ).wait()


def stream_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-order payment and review aggregates as orders, payments and reviews arrive independently."""
    return landing.fact_orders(
        spark, data_dir, new_scratch_path(spark, "fact-orders")
    ).wait()


def stream_shared_review_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every review row with its shared-ID flag, updated when a duplicate review ID arrives."""
    job = landing.shared_review_flags(
        spark, data_dir, new_scratch_path(spark, "review-flags")
    )
    return job.wait().drop(ROW_ID)
