"""Data quality checks on the order lifecycle, from purchase to delivery. Expects cleaned orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.timestamps import SECONDS_PER_DAY
from ordermart.operators.cleaning import SUSPICIOUS_APPROVAL_DAYS, approval_gap_seconds
from ordermart.operators.distributions import (
    QUARTILES,
    compute_column_frequencies,
    summarize,
)
from ordermart.operators.joins import with_totals
from ordermart.operators.profiling import null_cells, value_counts
from ordermart.sources.tables import ORDERS

# Maps each timestamp ordering violation to its expected (earlier, later) column pair.
ORDER_SEQUENCES = {
    "delivered_before_purchase": (
        "order_purchase_timestamp",
        "order_delivered_customer_date",
    ),
    "shipped_before_approval": ("order_approved_at", "order_delivered_carrier_date"),
}

SPARSE_MONTH_RATIO = 0.1


def missing_delivery_by_status(orders: DataFrame) -> DataFrame:
    """Count orders with a null delivery timestamp by status, to check whether status explains the nulls."""
    undelivered = orders.filter(F.isnull("order_delivered_customer_date"))
    return value_counts(undelivered, "order_status").toDF("order_status", "order_count")


def delivered_without_date(orders: DataFrame) -> DataFrame:
    """Return orders marked delivered that have no delivery timestamp, with their lifecycle timestamps."""
    return orders.filter("delivery_date_missing_flag").select(
        "order_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
    )


def approval_gaps(orders: DataFrame) -> DataFrame:
    """Return orders shipped before approval, with the time difference in `gap_seconds`."""
    gap = approval_gap_seconds().alias("gap_seconds")
    gaps = orders.select(
        "order_id", "order_approved_at", "order_delivered_carrier_date", gap
    )
    return gaps.filter(F.col("gap_seconds") > 0)


def approval_gap_split(
    gaps: DataFrame, threshold_days: int = SUSPICIOUS_APPROVAL_DAYS
) -> DataFrame:
    """Return one row counting all, suspicious (over `threshold_days`) and minor `approval_gaps`."""
    return _count_gaps(
        gaps.select(F.col("gap_seconds").alias("value"), F.lit(1).alias("frequency")),
        threshold_days,
    )


def approval_gap_stats(
    gaps: DataFrame, threshold_days: int = SUSPICIOUS_APPROVAL_DAYS
) -> DataFrame:
    """Return one row with the `approval_gap_split` counts and gap summary statistics in seconds."""
    frequencies = compute_column_frequencies(gaps, "gap_seconds")
    statistics = (
        F.col(name).alias(f"{name}_seconds")
        for name in ("mean", "std", "min", *QUARTILES, "max")
    )
    return with_totals(
        _count_gaps(frequencies, threshold_days),
        summarize(frequencies).select(*statistics),
    )


def top_approval_gaps(
    gaps: DataFrame, count: int = 15, threshold_days: int = SUSPICIOUS_APPROVAL_DAYS
) -> DataFrame:
    """Return the `count` largest `approval_gaps` that exceed `threshold_days`."""
    suspicious_gaps = gaps.filter(
        F.col("gap_seconds") > threshold_days * SECONDS_PER_DAY
    )
    return suspicious_gaps.orderBy(F.desc("gap_seconds"), "order_id").limit(count)


def slowest_deliveries(orders: DataFrame, count: int = 15) -> DataFrame:
    """Return the `count` orders with the longest delivery times."""
    delivery_times = orders.select("order_id", "delivery_time_days")
    # Sort nulls last and drop them after the limit; filtering first would parse each timestamp twice.
    return (
        delivery_times.orderBy(F.desc_nulls_last("delivery_time_days"), "order_id")
        .limit(count)
        .dropna()
    )


def suspicious_approval_batches(orders: DataFrame) -> DataFrame:
    """Aggregate suspicious approvals by date. A one-day spike suggests a batch job rather than real delays."""
    suspicious_approved_at = F.when(
        F.col("approval_date_suspicious_flag"), F.col("order_approved_at")
    )
    daily_stats = orders.groupBy(
        F.col("order_approved_at").cast("date").alias("approval_date")
    ).agg(
        F.count(suspicious_approved_at).alias("suspicious_orders"),
        F.count("*").alias("approved_orders"),
        F.min(suspicious_approved_at).alias("first_approved_at"),
        F.max(suspicious_approved_at).alias("last_approved_at"),
    )
    # The unpartitioned window is safe because its input has only one row per day.
    total_suspicious = F.sum("suspicious_orders").over(Window.partitionBy())
    return daily_stats.filter(F.col("suspicious_orders") > 0).select(
        "approval_date",
        "suspicious_orders",
        "approved_orders",
        (F.col("suspicious_orders") / total_suspicious).alias("share_of_suspicious"),
        "first_approved_at",
        "last_approved_at",
    )


def monthly_coverage(
    orders: DataFrame, sparse_ratio: float = SPARSE_MONTH_RATIO
) -> DataFrame:
    """Count orders and active days per purchase month, to identify months with enough data to chart.

    `is_thin` flags months whose order count is below `sparse_ratio` times the monthly median. Exports are
    sparse at both ends of their date range, and growth relative to a sparse month is meaningless.
    """
    purchase_date = F.col("order_purchase_timestamp").cast("date")
    monthly_counts = orders.groupBy(
        F.trunc(purchase_date, "month").alias("purchase_month")
    ).agg(
        F.count(purchase_date).alias("total_orders"),
        F.count_distinct(purchase_date).alias("days_with_orders"),
    )
    active_months = monthly_counts.filter(F.col("total_orders") > 0)
    # There is only one row per month, so the median is safe to compute in a single task.
    median = F.median("total_orders").over(Window.partitionBy())
    return active_months.withColumn(
        "is_thin", F.col("total_orders") < sparse_ratio * median
    ).orderBy("purchase_month")


def validation_report(raw_orders: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Return one row comparing cleaned and raw orders; `passed` indicates they are ready to export."""
    added_column_count = sum(
        field.name in clean_orders.columns for field in ORDERS.added_fields
    )
    raw_stats = raw_orders.agg(
        F.count("*").alias("raw_rows"),
        null_cells(raw_orders.columns).alias("raw_null_cells"),
    )

    def count_nulls(columns: list[str]) -> Column:
        """Count nulls across `columns`. A column missing from the cleaned orders counts as null on every row."""
        row_nulls = sum(
            F.isnull(column).cast("int") if column in clean_orders.columns else 1
            for column in columns
        )
        return F.zeroifnull(F.sum(F.col("count") * row_nulls))

    row_counts = clean_orders.groupBy(*clean_orders.columns).count()
    clean_stats = row_counts.agg(
        F.zeroifnull(F.sum("count")).alias("clean_rows"),
        F.zeroifnull(F.sum(F.col("count") - 1)).alias("duplicate_rows"),
        count_nulls(raw_orders.columns).alias("clean_null_cells"),
        count_nulls(["delivery_time_days"]).alias("null_delivery_days"),
    )
    row_checks_passed = (F.col("raw_rows") == F.col("clean_rows")) & (
        F.col("duplicate_rows") == 0
    )
    return with_totals(clean_stats, raw_stats).select(
        "raw_rows",
        "clean_rows",
        "duplicate_rows",
        "raw_null_cells",
        "clean_null_cells",
        "null_delivery_days",
        F.lit(added_column_count).alias("new_columns"),
        (
            row_checks_passed & F.lit(added_column_count == len(ORDERS.added_fields))
        ).alias("passed"),
    )


def _count_gaps(frequencies: DataFrame, threshold_days: int) -> DataFrame:
    suspicious = F.when(
        F.col("value") > threshold_days * SECONDS_PER_DAY, F.col("frequency")
    )
    counts = frequencies.agg(
        F.zeroifnull(F.sum("frequency")).alias("gap_count"),
        F.zeroifnull(F.sum(suspicious)).alias("suspicious_count"),
    )
    return counts.withColumn(
        "minor_count", F.col("gap_count") - F.col("suspicious_count")
    )
