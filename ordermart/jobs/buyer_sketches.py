"""Approximate distinct buyer counts over any date range, using stored daily HyperLogLog sketches.

Distinct counts are not additive, so each exact count requires another scan of the orders. Sketches can
be merged instead, with an error of about one percent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.model.calendar import DEFAULT_CALENDAR, Calendar
from ordermart.model.facts import get_fact_rows
from ordermart.model.star import FACT_ORDERS, StarSchema
from ordermart.operators.sketches import distinct_sketch
from ordermart.sources.upsert_table import UpsertTable


def store_daily_buyers(star: StarSchema, table_path: str) -> DataFrame:
    """Upsert daily sketches for `star`, which must contain only new orders, and return all stored days.

    Each day has one partial sketch per batch, keyed by a hash of its order ids. Late-arriving orders are
    therefore added to their purchase date, and replaying a batch is idempotent.
    """
    orders_df = get_fact_rows(
        star, FACT_ORDERS, ["date_key", "customer_unique_id"], {"date_key": F.isnotnull}
    )
    sketches_df = orders_df.groupBy("date_key").agg(
        F.bit_xor(F.xxhash64("order_id")).alias("part"),
        F.count("*").alias("total_orders"),
        distinct_sketch("customer_unique_id").alias("buyers"),
    )
    table = UpsertTable(star.spark, table_path, ["date_key", "part"])
    table.upsert(sketches_df)
    return table.read().groupBy("date_key").agg(*_sketch_merge_aggregates())


def monthly_buyers(
    daily_buyers_df: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Estimate monthly, year-to-date and cumulative distinct buyers for each month with orders."""
    monthly_df = (
        daily_buyers_df.filter(calendar.contains("date_key"))
        .groupBy(F.trunc("date_key", "month").alias("bought_in"))
        .agg(*_sketch_merge_aggregates())
    )
    reporting_months = F.sequence(
        "bought_in", F.lit(calendar.end), F.expr("INTERVAL 1 MONTH")
    )
    same_month = F.col("bought_in") == F.col("shown_in")
    same_year = F.year("bought_in") == F.year("shown_in")

    def estimate_buyers(condition: Column) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(F.when(condition, F.col("buyers")))
        )

    return (
        monthly_df.withColumn("shown_in", F.explode(reporting_months))
        .groupBy(F.year("shown_in").alias("year"), F.month("shown_in").alias("month"))
        .agg(
            F.sum(F.when(same_month, F.col("total_orders"))).alias("total_orders"),
            estimate_buyers(same_month).alias("approx_customers"),
            estimate_buyers(same_year).alias("approx_customers_ytd"),
            estimate_buyers(F.lit(True)).alias("approx_customers_to_date"),
        )
        .dropna(subset="total_orders")
    )


def _sketch_merge_aggregates() -> list[Column]:
    return [
        F.sum("total_orders").alias("total_orders"),
        F.hll_union_agg("buyers").alias("buyers"),
    ]
