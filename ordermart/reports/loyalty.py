"""Repeat-purchase analysis: seller loyalty and time between orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.timestamps import elapsed_days
from ordermart.operators.joins import lookup
from ordermart.operators.reshape import with_optimizer_barrier
from ordermart.operators.sequences import Sequences, last_preceding, sum_preceding
from ordermart.sources.scratch import materialize
from ordermart.sources.table_sets import Tables
from ordermart.sources.tables import CUSTOMERS, ORDER_ITEMS, ORDERS

_UNIQUE_CUSTOMER_KEY = "customer_unique_id"


def repeat_purchase_loyalty(clean_tables: Tables) -> DataFrame:
    """Return each repeat order with its prior order count, days since the previous order and repeat seller count.

    Orders with the same timestamp do not count as prior to one another. Orders are never joined pairwise to
    earlier ones, so a reseller with millions of orders costs no more than millions of ordinary customers.
    """
    # Repeat customers are rare, so materialize this small subset to avoid rescanning all orders and customers.
    purchases = materialize(
        _get_repeat_customer_purchases(clean_tables), "repeat-purchases"
    )
    sequences = Sequences.of(
        purchases.groupBy(_UNIQUE_CUSTOMER_KEY, "purchased").count(),
        _UNIQUE_CUSTOMER_KEY,
        "purchased",
    )
    history = sequences.with_figures(
        earlier_orders=sum_preceding("count"), previous=last_preceding("purchased")
    )
    repeat_orders = lookup(
        purchases,
        history.filter(F.col("earlier_orders") > 0),
        [_UNIQUE_CUSTOMER_KEY, "purchased"],
        "inner",
    )
    return repeat_orders.join(
        _count_sellers(clean_tables[ORDER_ITEMS], purchases), "order_id", "left"
    ).select(
        "order_id",
        _UNIQUE_CUSTOMER_KEY,
        "earlier_orders",
        elapsed_days("previous", "purchased").cast("int").alias("days_since_previous"),
        *(
            F.zeroifnull(column).alias(column)
            for column in ("seller_count", "known_sellers")
        ),
    )


def _get_repeat_customer_purchases(clean_tables: Tables) -> DataFrame:
    purchased_at = with_optimizer_barrier(
        {"purchased": F.col("order_purchase_timestamp")}
    )
    orders = (
        clean_tables[ORDERS].select("order_id", "customer_id", purchased_at).dropna()
    )
    purchases = lookup(
        orders,
        clean_tables[CUSTOMERS].select("customer_id", _UNIQUE_CUSTOMER_KEY).dropna(),
        "customer_id",
        "inner",
    )
    customers = purchases.groupBy(_UNIQUE_CUSTOMER_KEY).agg(
        (F.min("purchased") < F.max("purchased")).alias("returns")
    )
    return lookup(
        purchases.drop("customer_id"),
        customers.filter("returns"),
        _UNIQUE_CUSTOMER_KEY,
        "left_semi",
    )


def _count_sellers(order_items: DataFrame, purchases: DataFrame) -> DataFrame:
    """Count each order's distinct sellers, and those the customer has bought from before (`known_sellers`)."""
    line_items = lookup(
        order_items.select("order_id", "seller_id").dropna(),
        purchases,
        "order_id",
        "inner",
    )
    sales = materialize(line_items.distinct(), "repeat-sales")
    first_sales = sales.groupBy(_UNIQUE_CUSTOMER_KEY, "seller_id").agg(
        F.min("purchased").alias("first_purchased")
    )
    is_repeat_seller = F.col("first_purchased") < F.col("purchased")
    return (
        lookup(sales, first_sales, [_UNIQUE_CUSTOMER_KEY, "seller_id"], "inner")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("seller_count"),
            F.count_if(is_repeat_seller).alias("known_sellers"),
        )
    )
