"""Standard summaries of the measures. All accept the same filters as `slice_measures`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.functions.blanks import ratio
from ordermart.model.facts import get_fact_rows
from ordermart.model.measures import count_distinct_with_null
from ordermart.model.slicers import Filters, exclude_orphan_payments
from ordermart.model.slicing import slice_measures
from ordermart.model.star import FACT_ORDER_ITEMS, FACT_ORDERS, StarSchema
from ordermart.operators.joins import merge_aggregates

# Aggregation levels of the slicer cube, indexed by Spark's grouping id for (year, customer_state).
CUBE_LEVELS = ("year_state", "year", "state", "all")


def core_measures(star: StarSchema, filters: Filters | None = None) -> DataFrame:
    """Return a single row with the revenue, delivery and satisfaction measures."""
    measures = (
        "total_revenue",
        "total_orders",
        "average_order_value",
        "total_freight_value",
        "delivered_orders",
        "extreme_delay_orders",
        "delivery_delay_rate",
        "avg_delivery_days",
        "avg_estimated_delivery_days",
        "avg_review_score",
        "total_sellers",
        "total_orders_by_category",
    )
    return slice_measures(star, measures, filters=filters)


def measures_by_category(star: StarSchema, filters: Filters | None = None) -> DataFrame:
    """Return sales by year and category. Category only filters line items, so `total_orders` is the yearly total."""
    measures = (
        "total_revenue",
        "total_orders_by_category",
        "total_orders",
        "average_order_value",
    )
    return slice_measures(star, measures, ["year", "product_category_english"], filters)


def measures_by_status(star: StarSchema, filters: Filters | None = None) -> DataFrame:
    """Return measures by order status.

    The status filter applies to orders and payments. It does not propagate to line items and is
    overridden by `delivered_orders`, so `total_revenue` and `delivered_orders` are the same on every row.
    """
    measures = (
        "total_orders",
        "total_payment_value",
        "extreme_delay_orders",
        "delivered_orders",
        "total_revenue",
        "delivery_delay_rate",
    )
    return slice_measures(
        star, measures, ["order_status"], exclude_orphan_payments(filters)
    )


def slicer_cube(star: StarSchema, filters: Filters | None = None) -> DataFrame:
    """Return key measures for every combination of year and state, including subtotals.

    Sellers and customers are recounted at each level because distinct counts are not additive.
    """
    dimensions = ("year", "customer_state")
    order_cube = (
        get_fact_rows(star, FACT_ORDERS, [*dimensions, "customer_unique_id"], filters)
        .cube(*dimensions)
        .agg(
            F.grouping_id().alias("level"),
            F.count("*").alias("total_orders"),
            count_distinct_with_null("customer_unique_id").alias(
                "total_unique_customers"
            ),
        )
    )
    item_cube = (
        get_fact_rows(star, FACT_ORDER_ITEMS, [*dimensions, "line_seller_id"], filters)
        .groupBy(*dimensions, "line_seller_id")
        .agg(money.total("item_total").alias("revenue"))
        .cube(*dimensions)
        .agg(
            F.grouping_id().alias("level"),
            money.total("revenue").alias("total_revenue"),
            count_distinct_with_null("line_seller_id").alias("total_sellers"),
        )
    )
    return merge_aggregates([order_cube, item_cube], ["level", *dimensions]).select(
        F.lit(list(CUBE_LEVELS))[F.col("level")].alias("level"),
        *dimensions,
        "total_orders",
        "total_revenue",
        ratio("total_revenue", "total_orders").alias("average_order_value"),
        "total_sellers",
        "total_unique_customers",
    )
