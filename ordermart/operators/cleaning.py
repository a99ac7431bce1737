"""Cast raw tables to their clean types and flag anomalies.

Anomalous rows are flagged, never dropped: every function preserves the row count and string values,
and all flags are non-null booleans.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.timestamps import (
    SECONDS_PER_DAY,
    elapsed_days,
    parse_timestamp,
    seconds_between,
)
from ordermart.sources.table_sets import LazyTables, Tables
from ordermart.sources.tables import (
    ORDER_REVIEWS,
    ORDER_UPDATES,
    ORDERS,
    PRODUCTS,
    Table,
    conform_schema,
)

# The status of a completed order, and the thresholds above which an order is flagged.
DELIVERED = "delivered"
SUSPICIOUS_APPROVAL_DAYS = 7
EXTREME_DELAY_DAYS = 60


def is_delivered() -> Column:
    """Return true if the order status is exactly 'delivered' (case- and whitespace-sensitive)."""
    return F.col("order_status").eqNullSafe(DELIVERED)


def approval_gap_seconds() -> Column:
    """Return the seconds from carrier handover to order approval. Normally negative."""
    return seconds_between("order_delivered_carrier_date", "order_approved_at")


def parse_timestamps(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse string columns as timestamps. Malformed values become null."""
    return df.withColumns({column: parse_timestamp(column) for column in columns})


def flag_missing_delivery(orders: DataFrame) -> DataFrame:
    """Flag orders that are marked delivered but have no delivery timestamp."""
    is_date_missing = F.col("order_delivered_customer_date").isNull()
    return orders.withColumn(
        "delivery_date_missing_flag", is_delivered() & is_date_missing
    )


def flag_suspicious_approval(
    orders: DataFrame, days: int = SUSPICIOUS_APPROVAL_DAYS
) -> DataFrame:
    """Flag orders approved more than `days` after they were handed to the carrier."""
    is_approved_late = approval_gap_seconds() > days * SECONDS_PER_DAY
    return orders.withColumn(
        "approval_date_suspicious_flag", is_approved_late.eqNullSafe(True)
    )


def delivery_time_days(orders: DataFrame) -> DataFrame:
    """Add the elapsed days from purchase to delivery, floored; null if either timestamp is missing."""
    days = elapsed_days("order_purchase_timestamp", "order_delivered_customer_date")
    return orders.withColumn("delivery_time_days", days.cast("double"))


def flag_extreme_delay(orders: DataFrame, days: int = EXTREME_DELAY_DAYS) -> DataFrame:
    """Flag orders that took more than `days` to arrive, regardless of status or estimated delivery date."""
    exceeds_threshold = F.col("delivery_time_days") > days
    return orders.withColumn(
        "extreme_delivery_delay_flag", exceeds_threshold.eqNullSafe(True)
    )


def flag_shared_review_id(reviews: DataFrame) -> DataFrame:
    """Flag every row with a duplicate review ID. Null IDs are treated as equal.

    The IDs are counted and joined back, because a window would send all rows of one ID to one task.
    A plain equi-join lets Spark eliminate the join from queries that do not read the flag. The
    rebalance hint gives the join its own shuffle, in which Spark can split a hot key.
    """
    join_keys = {
        "_id": F.coalesce("review_id", F.lit("")),
        "_no_id": F.isnull("review_id"),
    }
    keyed_df = reviews.withColumns(join_keys)
    duplicate_ids_df = (
        keyed_df.groupBy(*join_keys)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > 1)
        .hint("rebalance")
    )
    flag = F.isnotnull("_rows").alias("shared_review_id_flag")
    return keyed_df.join(duplicate_ids_df, list(join_keys), "left").select(
        *reviews.columns, flag
    )


def flag_zero_weight(products: DataFrame) -> DataFrame:
    """Flag products with zero weight. A null weight is not flagged."""
    return products.withColumn(
        "zero_weight_flag", F.col("product_weight_g").eqNullSafe(0)
    )


def flag_missing_category(products: DataFrame) -> DataFrame:
    """Flag products without a category. An untranslated category is not flagged."""
    return products.withColumn(
        "missing_category_flag", F.col("product_category_name").isNull()
    )


_ORDER_CLEANING_STEPS = (
    flag_missing_delivery,
    flag_suspicious_approval,
    delivery_time_days,
    flag_extreme_delay,
)
_CLEANING_STEPS_BY_TABLE = {
    ORDERS: _ORDER_CLEANING_STEPS,
    ORDER_UPDATES: _ORDER_CLEANING_STEPS,
    ORDER_REVIEWS: (flag_shared_review_id,),
    PRODUCTS: (flag_zero_weight, flag_missing_category),
}


def apply_cleaning_steps(raw_df: DataFrame, table: Table) -> DataFrame:
    """Apply every cleaning step for `table`. Undeclared columns pass through unchanged."""
    df = parse_timestamps(raw_df, table.timestamp_columns)
    for step in _CLEANING_STEPS_BY_TABLE.get(table, ()):
        df = step(df)
    return df


def clean_table(raw_df: DataFrame, table: Table) -> DataFrame:
    """Clean the raw rows and conform them to the clean schema of `table`. Only reviews need a shuffle."""
    return conform_schema(apply_cleaning_steps(raw_df, table), table.clean_schema)


def clean_all(raw_tables: Tables) -> Tables:
    """Lazily clean every table in `raw_tables`."""
    return LazyTables(raw_tables, lambda table: clean_table(raw_tables[table], table))
