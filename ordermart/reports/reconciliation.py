"""Reports that reconcile the model against its clean source tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.model.calendar import DEFAULT_CALENDAR, Calendar
from ordermart.model.star import item_total, line_totals, order_date_key, review_totals
from ordermart.operators.joins import lookup_with_match_flag
from ordermart.operators.reshape import aggregate_to_rows, explode_to_rows
from ordermart.sources.table_sets import Tables
from ordermart.sources.tables import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
)


def revenue_reconciliation(
    clean_tables: Tables, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Report the line items and revenue retained and dropped by each inner join in the analytical queries.

    The 'fact' stage is compared with 'raw' (all line items), and each later stage is compared with 'fact'.
    """
    orders = lookup_with_match_flag(
        clean_tables[ORDERS],
        clean_tables[CUSTOMERS].select("customer_id"),
        "customer_id",
        "with_customer",
    )
    orders = orders.select(
        "order_id",
        "with_customer",
        calendar.contains(order_date_key()).alias("in_calendar"),
    )
    # Pre-aggregate line items after the first join so the other two joins process far fewer rows.
    sales = (
        lookup_with_match_flag(clean_tables[ORDER_ITEMS], orders, "order_id", "fact")
        .groupBy("product_id", "seller_id", "fact", "with_customer", "in_calendar")
        .agg(F.count("*").alias("lines"), money.total(item_total()).alias("revenue"))
    )
    sales = lookup_with_match_flag(
        sales, clean_tables[PRODUCTS].select("product_id"), "product_id", "with_product"
    )
    sales = lookup_with_match_flag(
        sales, clean_tables[SELLERS].select("seller_id"), "seller_id", "with_seller"
    )

    def build_stage_metrics(
        name: str, in_scope: Column, is_matched: Column
    ) -> dict[str, Column]:
        is_matched, is_unmatched = (
            in_scope & is_matched,
            in_scope & ~is_matched.eqNullSafe(True),
        )
        return {
            "stage": F.lit(name),
            "line_count": F.zeroifnull(F.sum(F.when(is_matched, F.col("lines")))),
            "total_revenue": F.zeroifnull(
                money.total(F.when(is_matched, F.col("revenue")))
            ),
            "lost_lines": F.zeroifnull(F.sum(F.when(is_unmatched, F.col("lines")))),
            "lost_revenue": F.zeroifnull(
                money.total(F.when(is_unmatched, F.col("revenue")))
            ),
        }

    all_rows, in_fact = F.lit(True), F.col("fact")
    match_flags = ("with_product", "with_seller", "with_customer", "in_calendar")
    stages = [
        build_stage_metrics("raw", all_rows, all_rows),
        build_stage_metrics("fact", all_rows, in_fact),
    ]
    return aggregate_to_rows(
        sales,
        stages
        + [build_stage_metrics(name, in_fact, F.col(name)) for name in match_flags],
    )


def payment_reconciliation(clean_tables: Tables) -> DataFrame:
    """Return orders whose payment and line item totals do not match to the cent, classified by `issue`."""
    line_amount = money.round_to_cents("price") + money.round_to_cents("freight_value")
    item_totals = (
        clean_tables[ORDER_ITEMS]
        .groupBy("order_id")
        .agg(money.round_to_cents(money.total(line_amount)).alias("line_total"))
    )
    amount_paid = money.total(money.round_to_cents("payment_value")).alias(
        "payment_total"
    )
    payment_totals = clean_tables[ORDER_PAYMENTS].groupBy("order_id").agg(amount_paid)
    issue = (
        F.when(F.isnull("line_total"), "no_line_total")
        .when(F.isnull("payment_total"), "no_payment_total")
        .when(F.col("difference") > 0, "overpaid")
        .when(F.col("difference") < 0, "underpaid")
    )
    return (
        clean_tables[ORDERS]
        .join(item_totals, "order_id", "left")
        .join(payment_totals, "order_id", "left")
        .withColumn(
            "difference",
            money.round_to_cents(F.col("payment_total") - F.col("line_total")),
        )
        .select(
            "order_id",
            "order_status",
            issue.alias("issue"),
            "line_total",
            "payment_total",
            "difference",
        )
        .dropna(subset="issue")
    )


def flag_impact(clean_tables: Tables) -> DataFrame:
    """Compare key metrics for flagged and unflagged orders to show the impact of dropping the flagged ones."""
    orders = (
        clean_tables[ORDERS]
        .join(line_totals(clean_tables[ORDER_ITEMS]), "order_id", "left")
        .join(review_totals(clean_tables[ORDER_REVIEWS]), "order_id", "left")
    )
    flags = explode_to_rows(
        {"flag_name": F.lit(flag), "flag_value": F.col(flag)}
        for flag in ORDERS.flag_columns
    )
    return (
        orders.select("item_total", "delivery_time_days", "avg_review_score", flags)
        .groupBy("flag_name", "flag_value")
        .agg(
            F.count("*").alias("total_orders"),
            money.total("item_total").alias("total_revenue"),
            F.avg("delivery_time_days").alias("avg_delivery_days"),
            F.avg("avg_review_score").alias("avg_review_score"),
        )
    )
