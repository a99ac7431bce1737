"""Start the streaming jobs on a landing folder, where new files arrive in `raw_<table>.parquet/`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.model.star import dim_products
from ordermart.operators.cleaning import clean_all
from ordermart.sources.parquet_files import read_raw_tables
from ordermart.sources.tables import (
    CATEGORY_TRANSLATION,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDER_UPDATES,
    ORDERS,
    PRODUCTS,
    TEXT,
    Table,
    conform_schema,
)
from ordermart.streaming.job import StreamJob
from ordermart.streaming.orders import (
    start_clean_orders_stream,
    start_fact_orders_stream,
    start_order_status_stream,
)
from ordermart.streaming.revenue import start_daily_revenue_stream
from ordermart.streaming.reviews import ROW_ID, start_shared_review_flags_stream

FILES_PER_BATCH = 1_000

# By default Spark silently skips a file that is over a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"


def read_landing_stream(
    spark: SparkSession,
    landing_path: str,
    table: Table,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table's raw files as a stream, adding a `ROW_ID` that is stable across replays."""
    # The braces make this a glob, which the file source allows to match a single file, unlike a plain path.
    pattern = f"{landing_path}/{{{table.raw_name}}}.parquet"
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    raw_df = reader.schema(table.raw_schema).parquet(pattern)
    row_id = F.md5(F.concat_ws("#", "_metadata.file_path", "_metadata.row_index"))
    return conform_schema(
        raw_df.withColumn(ROW_ID, row_id), table.raw_schema.add(ROW_ID, TEXT)
    )


def clean_orders(
    spark: SparkSession, landing_path: str, folder: str, interval: str | None = None
) -> StreamJob:
    """Run `start_clean_orders_stream` on incoming orders."""
    return start_clean_orders_stream(
        read_landing_stream(spark, landing_path, ORDERS), folder, interval
    )


def order_status(
    spark: SparkSession, landing_path: str, folder: str, interval: str | None = None
) -> StreamJob:
    """Run `start_order_status_stream` on incoming order updates."""
    return start_order_status_stream(
        read_landing_stream(spark, landing_path, ORDER_UPDATES), folder, interval
    )


def fact_orders(
    spark: SparkSession, landing_path: str, folder: str, interval: str | None = None
) -> StreamJob:
    """Run `start_fact_orders_stream` on incoming orders, payments and reviews."""
    streams = (
        read_landing_stream(spark, landing_path, table)
        for table in (ORDERS, ORDER_PAYMENTS, ORDER_REVIEWS)
    )
    return start_fact_orders_stream(*streams, folder, interval)


def daily_revenue(
    spark: SparkSession, landing_path: str, folder: str, interval: str | None = None
) -> StreamJob:
    """Run `start_daily_revenue_stream` on incoming order items, using a snapshot of orders and products."""
    clean_dfs = clean_all(read_raw_tables(spark, landing_path))
    products = dim_products(clean_dfs[PRODUCTS], clean_dfs[CATEGORY_TRANSLATION])
    return start_daily_revenue_stream(
        read_landing_stream(spark, landing_path, ORDER_ITEMS),
        clean_dfs[ORDERS],
        products,
        folder,
        interval,
    )


def shared_review_flags(
    spark: SparkSession, landing_path: str, folder: str, interval: str | None = None
) -> StreamJob:
    """Run `start_shared_review_flags_stream` on incoming reviews."""
    return start_shared_review_flags_stream(
        read_landing_stream(spark, landing_path, ORDER_REVIEWS), folder, interval
    )


STREAM_JOBS = {
    start_job.__name__: start_job
    for start_job in (
        clean_orders,
        order_status,
        fact_orders,
        daily_revenue,
        shared_review_flags,
    )
}
