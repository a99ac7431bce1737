"""The seven standard analytical queries run against the star schema after each refresh.

They use inner joins, so fact rows with no matching dimension row are excluded. The measures, in
contrast, keep such rows under a blank member.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.model.facts import get_fact_rows
from ordermart.model.star import (
    DIM_SELLERS,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    PAYMENTS,
    StarSchema,
)
from ordermart.operators.cleaning import DELIVERED

_NON_NULL_PRODUCT_FILTER = {"product_id": F.isnotnull}
_NON_NULL_CUSTOMER_FILTER = {"customer_id": F.isnotnull}


def revenue_by_category(star: StarSchema) -> DataFrame:
    """Return order count and revenue by English product category, highest revenue first."""
    return (
        get_fact_rows(
            star,
            FACT_ORDER_ITEMS,
            ["product_category_english"],
            _NON_NULL_PRODUCT_FILTER,
        )
        .groupBy("product_category_english")
        .agg(_order_count(), _total_revenue())
        .orderBy(F.desc_nulls_last("total_revenue"), "product_category_english")
    )


def top_sellers(star: StarSchema, count: int = 10, offset: int = 0) -> DataFrame:
    """Return the top `count` sellers by revenue, after skipping the first `offset`."""
    order_lines = get_fact_rows(star, FACT_ORDER_ITEMS, ["line_seller_id"])
    seller_sales = order_lines.groupBy(F.col("line_seller_id").alias("seller_id")).agg(
        _order_count(), _total_revenue()
    )
    return (
        seller_sales.join(star[DIM_SELLERS], "seller_id")
        .select("seller_id", "seller_state", "order_count", "total_revenue")
        .orderBy(F.desc_nulls_last(money.round_to_cents("total_revenue")), "seller_id")
        .offset(offset)
        .limit(count)
    )


def delivery_by_state(star: StarSchema) -> DataFrame:
    """Return mean delivery time and extreme delays for delivered orders by customer state, slowest first."""
    return (
        get_fact_rows(
            star,
            FACT_ORDERS,
            ["customer_state"],
            {"order_status": DELIVERED, **_NON_NULL_CUSTOMER_FILTER},
        )
        .groupBy("customer_state")
        .agg(
            F.count("*").alias("total_orders"),
            F.avg("delivery_time_days").alias("avg_delivery_days"),
            F.count_if("extreme_delivery_delay_flag").alias("extreme_delay_orders"),
        )
        .withColumn(
            "extreme_delay_rate", F.col("extreme_delay_orders") / F.col("total_orders")
        )
        .orderBy(F.desc_nulls_last("avg_delivery_days"), "customer_state")
    )


def monthly_revenue(star: StarSchema) -> DataFrame:
    """Return revenue and order count for each calendar month with sales, in chronological order."""
    month_columns = ("year", "month", "month_name")
    order_lines = get_fact_rows(
        star, FACT_ORDER_ITEMS, month_columns, {"date_key": F.isnotnull}
    )
    return (
        order_lines.groupBy(*month_columns)
        .agg(_total_revenue(), _order_count())
        .orderBy("year", "month")
    )


def payment_type_breakdown(star: StarSchema) -> DataFrame:
    """Return volume, value and installments by payment method, highest value first.

    `avg_installments` is the mean truncated to an integer; `avg_installments_exact` is the untruncated mean.
    """
    avg_installments = F.avg("payment_installments")
    return (
        star[PAYMENTS]
        .groupBy("payment_type")
        .agg(
            F.count("*").alias("payment_rows"),
            F.count_distinct("order_id").alias("distinct_orders"),
            money.total("payment_value").alias("total_value"),
            avg_installments.cast("int").alias("avg_installments"),
            avg_installments.alias("avg_installments_exact"),
        )
        .orderBy(F.desc_nulls_last("total_value"), "payment_type")
    )


def review_by_delivery_bucket(star: StarSchema) -> DataFrame:
    """Return order count and mean review score by delivery bucket: unknown first, then fastest to slowest."""
    return (
        get_fact_rows(star, FACT_ORDERS, ["delivery_bucket", "avg_review_score"])
        .groupBy("delivery_bucket")
        .agg(
            F.count("*").alias("order_count"),
            F.avg("avg_review_score").alias("avg_review_score"),
            F.min("delivery_time_days").alias("fewest_days"),
        )
        .orderBy(F.asc_nulls_first("fewest_days"))
        .drop("fewest_days")
    )


def repeat_customer_summary(star: StarSchema) -> DataFrame:
    """Return one row with the unique customer count, repeat customer count and repeat rate.

    Orders with a null `customer_unique_id` form one group, which can count as a repeat customer
    but not as a unique customer.
    """
    orders = get_fact_rows(
        star, FACT_ORDERS, ["customer_unique_id"], _NON_NULL_CUSTOMER_FILTER
    )
    orders_per_customer = orders.groupBy("customer_unique_id").count()
    return orders_per_customer.agg(
        F.count("customer_unique_id").alias("total_unique_customers"),
        F.sum((F.col("count") > 1).cast("long")).alias("repeat_customers"),
    ).withColumn(
        "repeat_customer_rate",
        F.try_divide("repeat_customers", "total_unique_customers"),
    )


ANALYTICAL_QUERIES = (
    revenue_by_category,
    top_sellers,
    delivery_by_state,
    monthly_revenue,
    payment_type_breakdown,
    review_by_delivery_bucket,
    repeat_customer_summary,
)


def _order_count() -> Column:
    return F.count_distinct("line_order_id").alias("order_count")


def _total_revenue() -> Column:
    return money.total("item_total").alias("total_revenue")
