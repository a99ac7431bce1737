"""Streaming revenue aggregation by purchase date and product category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.model.star import item_total, select_order_keys
from ordermart.operators.joins import (
    lookup,
    lookup_with_match_flag,
    filter_by_batch_keys,
)
from ordermart.operators.reshape import union_all
from ordermart.sources.parquet_files import write_parquet
from ordermart.sources.tables import ORDER_ITEMS
from ordermart.sources.versioned_folder import VersionedFolder
from ordermart.streaming.distinct import deduplicate_stream
from ordermart.streaming.job import StreamJob

_CATEGORY_COLUMN = "product_category_english"
_GROUP_KEYS = ("order_date_key", _CATEGORY_COLUMN)


def start_daily_revenue_stream(
    items: DataFrame,
    clean_orders: DataFrame,
    dim_products: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamJob:
    """Maintain item counts, distinct order counts and revenue by day and category. Only `items` is a stream.

    The order date and product category lookups are materialized once at startup. The first query joins
    each micro-batch to them; it is stateless, so Spark can split skewed join keys. The second aggregates
    the enriched items, counting each order once per category. Items with no matching order are retained
    for `read_unmatched_items`.
    """
    job = StreamJob(items.sparkSession, folder, _GROUP_KEYS, interval)
    with VersionedFolder(
        items.sparkSession, f"{folder}/lookups"
    ).draft() as lookup_path:
        dates = write_parquet(
            select_order_keys(clean_orders).drop("customer_id"), f"{lookup_path}/dates"
        )
        categories = write_parquet(
            dim_products.select("product_id", _CATEGORY_COLUMN),
            f"{lookup_path}/categories",
        )

    def enrich_batch(batch: DataFrame) -> DataFrame:
        return _enrich_items(
            batch,
            filter_by_batch_keys(dates, batch, "order_id"),
            filter_by_batch_keys(categories, batch, "product_id"),
        )

    enriched_items = job.store_prepared(
        items, "lines", enrich_batch, _enrich_items(items, dates, categories).schema
    )
    enriched_items = enriched_items.filter(F.isnull("unmatched"))
    events = union_all(
        [
            enriched_items.select(
                *_GROUP_KEYS, "item_total", F.lit(True).alias("line")
            ),
            deduplicate_stream(enriched_items.select(*_GROUP_KEYS, "order_id")),
        ]
    )
    return job.maintain(
        events.groupBy(*_GROUP_KEYS).agg(
            F.count("line").alias("line_count"),
            F.count("order_id").alias("order_count"),
            money.total("item_total").alias("total_revenue"),
        )
    )


def read_unmatched_items(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw items that had no matching order. Re-ingest them once the job's lookup has their orders."""
    return (
        spark.read.parquet(f"{folder}/lines/batch-*")
        .filter(F.isnotnull("unmatched"))
        .select("unmatched.*")
    )


def _enrich_items(
    items: DataFrame, dates: DataFrame, categories: DataFrame
) -> DataFrame:
    joined_df = lookup(
        lookup_with_match_flag(items, dates, "order_id", "has_order"),
        categories,
        "product_id",
    )
    unmatched = F.when(~F.col("has_order"), F.struct(*ORDER_ITEMS.raw_schema.names))
    return joined_df.select(
        *_GROUP_KEYS,
        "order_id",
        item_total().alias("item_total"),
        unmatched.alias("unmatched"),
    )
