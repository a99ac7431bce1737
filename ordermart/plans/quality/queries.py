"""Queries that detect and quantify data-quality issues."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import order_checks, quality
from ordermart.operators.reshape import union_all, union_with_label
from ordermart.plans.inputs import load_clean_inputs, load_clean_orders
from ordermart.sources.parquet_files import read_raw_table, read_raw_tables
from ordermart.sources.tables import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDER_UPDATES,
    ORDERS,
    PRODUCTS,
)

# Keys expected to be unique, whether or not they are declared as primary keys.
_EXPECTED_KEYS = (
    (ORDERS, ("order_id",)),
    (ORDER_REVIEWS, ("review_id",)),
    (ORDER_REVIEWS, ("order_id",)),
    (ORDER_ITEMS, ("order_id", "order_item_id")),
)

# String columns expected to be lowercase and trimmed.
_TEXT_HYGIENE_COLUMNS = {ORDERS: ("order_status",), CUSTOMERS: ("customer_city",)}


def full_row_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in each table after timestamp parsing."""
    duplicate_counts = {
        table.raw_name: quality.full_row_duplicates(df.select(*table.raw_schema.names))
        for table, df in load_clean_inputs(spark, data_dir).items()
    }
    return union_with_label("table_name", duplicate_counts)


def key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys in orders, reviews and order lines."""
    raw_tables = read_raw_tables(spark, data_dir)
    return union_all(
        quality.key_duplicates(raw_tables[table], keys).select(
            F.lit(table.raw_name).alias("table_name"),
            F.lit(",".join(keys)).alias("key_name"),
            "*",
        )
        for table, keys in _EXPECTED_KEYS
    )


def duplicate_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten review rows with a duplicate review ID, for inspection."""
    reviews = read_raw_table(spark, data_dir, ORDER_REVIEWS).select(
        "review_id", "order_id", "review_score"
    )
    return quality.duplicate_key_rows(reviews, ["review_id"])


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the five primary keys, plus the orders key after a simulated unvalidated append of the updates."""
    raw_tables = read_raw_tables(spark, data_dir)
    checks = {
        table.raw_name: quality.primary_key_violations(
            raw_tables[table], table.primary_key
        )
        for table in raw_tables
        if table.primary_key
    }
    orders_with_updates = union_all(
        [raw_tables[ORDERS], read_raw_table(spark, data_dir, ORDER_UPDATES)]
    )
    checks["orders_after_append"] = quality.primary_key_violations(
        orders_with_updates, ORDERS.primary_key
    )
    return union_with_label("table_name", checks)


def missing_delivery_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with no delivery timestamp, by status."""
    return order_checks.missing_delivery_by_status(load_clean_orders(spark, data_dir))


def delivered_without_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders marked as delivered whose delivery timestamp is missing or unparseable."""
    return order_checks.delivered_without_date(load_clean_orders(spark, data_dir))


def text_hygiene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order statuses and customer cities that are missing, untrimmed or not lowercase."""
    raw_tables = read_raw_tables(spark, data_dir)
    counts = {
        table.raw_name: quality.text_hygiene(raw_tables[table], columns)
        for table, columns in _TEXT_HYGIENE_COLUMNS.items()
    }
    return union_with_label("table_name", counts)


def date_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders delivered before purchase or shipped before approval."""
    return quality.date_order_violations(
        load_clean_orders(spark, data_dir), order_checks.ORDER_SEQUENCES
    )


def approval_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders shipped before approval, with the gap in seconds."""
    return order_checks.approval_gaps(load_clean_orders(spark, data_dir))


def approval_gap_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count suspicious and minor late approvals in a single scan."""
    return order_checks.approval_gap_split(approval_gaps(spark, data_dir))


def approval_gap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and gap distributions for suspicious and minor late approvals."""
    return order_checks.approval_gap_stats(approval_gaps(spark, data_dir))


def top_approval_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen largest suspicious approval gaps."""
    return order_checks.top_approval_gaps(approval_gaps(spark, data_dir))


def suspicious_approval_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates with suspicious approvals and each date's share of the total."""
    return order_checks.suspicious_approval_batches(load_clean_orders(spark, data_dir))


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the purchase months in the export and flag those too sparse to chart or compare."""
    return order_checks.monthly_coverage(load_clean_orders(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upper IQR outlier threshold for delivery time and the number of orders above it."""
    return quality.iqr_outliers(
        load_clean_orders(spark, data_dir), "delivery_time_days"
    )


def slowest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifteen orders with the longest delivery times."""
    return order_checks.slowest_deliveries(load_clean_orders(spark, data_dir))


def impossible_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative amounts, payments with zero value or installments, and products with zero weight or size."""
    raw_tables = read_raw_tables(spark, data_dir)
    amount_checks = {"negative_price": "price", "negative_freight": "freight_value"}
    payment_checks = {
        "zero_installments": ["payment_installments"],
        "zero_payment_value": ["payment_value"],
    }
    zero_weight_counts = quality.zero_value_counts(
        raw_tables[PRODUCTS], {"zero_weight": ["product_weight_g"]}
    )
    counts = {
        ORDER_ITEMS.raw_name: quality.negative_value_counts(
            raw_tables[ORDER_ITEMS], amount_checks
        ),
        ORDER_PAYMENTS.raw_name: quality.zero_value_counts(
            raw_tables[ORDER_PAYMENTS], payment_checks
        ),
        PRODUCTS.raw_name: union_all(
            [zero_weight_counts, quality.zero_dimension_count(raw_tables[PRODUCTS])]
        ),
    }
    return union_with_label("table_name", counts).select(
        "check_name", "table_name", "row_count"
    )


def flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged rows for each of the six cleaning flags."""
    return quality.flag_summary(load_clean_inputs(spark, data_dir))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cleaned and raw orders on row counts, duplicates, nulls and added columns."""
    raw_orders = read_raw_table(spark, data_dir, ORDERS)
    return order_checks.validation_report(
        raw_orders, load_clean_orders(spark, data_dir)
    )
