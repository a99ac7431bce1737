"""Streaming order jobs: daily anomaly counts, latest statuses, and payment and review aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.model.star import order_date_key
from ordermart.operators.cleaning import clean_table
from ordermart.operators.reshape import union_all
from ordermart.sources.tables import ORDERS
from ordermart.streaming.distinct import deduplicate_stream
from ordermart.streaming.job import StreamJob


def start_clean_orders_stream(
    orders: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Append cleaned orders to `<folder>/orders_clean` and count anomaly flags per purchase date."""
    job = StreamJob(orders.sparkSession, folder, ["order_date_key"], interval)
    clean_orders = job.store(clean_table(orders, ORDERS), ORDERS.clean_name)
    return job.maintain(
        clean_orders.groupBy(order_date_key().alias("order_date_key")).agg(
            F.count("*").alias("total_orders"),
            F.count_if("delivery_date_missing_flag").alias("missing_delivery_orders"),
            F.count_if("approval_date_suspicious_flag").alias(
                "suspicious_approval_orders"
            ),
            F.count_if("extreme_delivery_delay_flag").alias("extreme_delay_orders"),
        )
    )


def start_order_status_stream(
    updates: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Maintain the latest status of each order, tolerating late and duplicate updates."""
    latest_update = F.max(F.struct("exported_at", "update_id", "order_status"))
    valid_df = updates.filter(F.isnotnull("order_id")).select(
        "order_id", "order_status", "update_id", "exported_at"
    )
    statuses = (
        deduplicate_stream(valid_df)
        .groupBy("order_id")
        .agg(
            latest_update["order_status"].alias("order_status"),
            latest_update["update_id"].alias("update_id"),
            F.min("exported_at").alias("first_exported_at"),
            latest_update["exported_at"].alias("last_exported_at"),
            F.count("*").alias("update_count"),
        )
    )
    return StreamJob(updates.sparkSession, folder, ["order_id"], interval).maintain(
        statuses
    )


def start_fact_orders_stream(
    orders: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamJob:
    """Maintain payment and review aggregates for each order.

    The three streams are unioned and aggregated rather than joined. This avoids fan-out and limits state
    to one small row per order id. Early payments and reviews are held in state until their order arrives.
    """
    indicator = F.lit(1)
    events = union_all(
        [
            orders.select("order_id", "order_status", indicator.alias("order")),
            payments.select("order_id", "payment_value", indicator.alias("payment")),
            reviews.select("order_id", "review_score", indicator.alias("review")),
        ]
    )
    facts = (
        events.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            F.count("order").alias("orders"),
            F.max("order_status").alias("order_status"),
            money.total("payment_value").alias("total_payment_value"),
            F.sum("payment").alias("payment_count"),
            F.avg("review_score").alias("avg_review_score"),
            F.sum("review").alias("review_count"),
        )
        .filter(F.col("orders") > 0)
        .drop("orders")
    )
    return StreamJob(orders.sparkSession, folder, ["order_id"], interval).maintain(
        facts
    )
