"""Drill-down reports on seller performance, regional delays, reviews and repeat purchases."""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.functions.statistics import Z_95_PERCENT, wilson_interval
from ordermart.model.facts import get_fact_rows
from ordermart.model.star import FACT_ORDERS, StarSchema, item_total, review_totals
from ordermart.operators.components import connected_components
from ordermart.operators.joins import lookup
from ordermart.operators.reshape import explode_to_rows, union_all
from ordermart.reports.analytics import delivery_by_state
from ordermart.sources.scratch import materialize
from ordermart.sources.table_sets import Tables
from ordermart.sources.tables import ORDER_ITEMS, ORDER_REVIEWS, ORDERS, SELLERS


def seller_scorecard(clean_tables: Tables) -> DataFrame:
    """Return each seller's revenue, with the delivery times and review scores of its orders.

    An order is counted once per seller, regardless of how many line items it has.
    """
    revenue = money.total(item_total()).alias("revenue")
    seller_orders = (
        clean_tables[ORDER_ITEMS].groupBy("seller_id", "order_id").agg(revenue)
    )
    orders = clean_tables[ORDERS].join(
        review_totals(clean_tables[ORDER_REVIEWS]), "order_id", "left"
    )
    seller_metrics = (
        lookup(seller_orders, orders, "order_id", "inner")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("order_count"),
            money.total("revenue").alias("total_revenue"),
            F.avg("delivery_time_days").alias("avg_delivery_days"),
            F.count_if("extreme_delivery_delay_flag").alias("extreme_delay_orders"),
            F.avg("avg_review_score").alias("avg_review_score"),
        )
    )
    return (
        clean_tables[SELLERS]
        .select("seller_id", "seller_state")
        .join(seller_metrics, "seller_id")
    )


def regional_delay_confidence(star: StarSchema, z: float = Z_95_PERCENT) -> DataFrame:
    """Return each state's extreme-delay rate with its Wilson confidence interval.

    States with few orders can rank highest by chance, so `above_overall` is true only if the
    interval's lower bound exceeds the overall rate.
    """
    # An unpartitioned window is safe here: the input has only one row per state.
    global_window = Window.partitionBy()
    overall_rate = F.sum("extreme_delay_orders").over(global_window) / F.sum(
        "total_orders"
    ).over(global_window)
    lower, upper = wilson_interval("extreme_delay_orders", "total_orders", z)
    interval_columns = {
        "rate_low": lower,
        "rate_high": upper,
        "above_overall": lower > overall_rate,
    }
    return (
        delivery_by_state(star).drop("avg_delivery_days").withColumns(interval_columns)
    )


def group_overall_and_by_state(orders: DataFrame) -> GroupedData:
    """Group orders at two levels: overall (`level` 'all') and by `customer_state` (`level` 'state').

    A placeholder row of nulls preserves the overall group for empty input, so count a column rather than `*`.
    """
    overall = {"level": F.lit("all"), "customer_state": F.lit(None).cast("string")}
    per_state = {"level": F.lit("state"), "customer_state": F.col("customer_state")}
    exploded = orders.select(
        *orders.drop("customer_state").columns, explode_to_rows([overall, per_state])
    )
    placeholder = orders.sparkSession.range(1, numPartitions=1).select(
        explode_to_rows([overall])
    )
    return union_all([exploded, placeholder]).groupBy("level", "customer_state")


def delivery_review_correlation(star: StarSchema) -> DataFrame:
    """Compute the correlation and linear regression of review score on delivery days, overall and per state."""
    days = F.col("delivery_time_days")
    score = F.col("avg_review_score")
    orders = get_fact_rows(
        star, FACT_ORDERS, ["customer_state", "avg_review_score"]
    ).filter((days + score).isNotNull())

    def has_variance(column: Column) -> Column:
        return F.min(column) < F.max(column)

    covariance = F.covar_pop(days, score)
    correlation = F.try_divide(covariance, F.stddev_pop(days) * F.stddev_pop(score))
    slope = F.when(has_variance(days), F.try_divide(covariance, F.var_pop(days)))
    return group_overall_and_by_state(orders).agg(
        F.count(days).alias("order_count"),
        F.when(has_variance(days) & has_variance(score), correlation).alias(
            "correlation"
        ),
        slope.alias("slope"),
        (F.avg(score) - slope * F.avg(days)).alias("intercept"),
    )


def cohort_retention(star: StarSchema) -> DataFrame:
    """Compute monthly customer retention for each first-purchase month cohort. No date filter is applied."""
    orders = get_fact_rows(
        star, FACT_ORDERS, ["customer_unique_id"], {"customer_unique_id": F.isnotnull}
    )
    # The collected set is bounded: one entry per month, regardless of the customer's order count.
    active_months = orders.groupBy("customer_unique_id").agg(
        F.collect_set(F.trunc("order_date_key", "month")).alias("months")
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        active_months.withColumn("cohort_month", F.array_min("months"))
        .select("cohort_month", F.explode("months").alias("month"))
        .groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention_rate", F.col("active_customers") / F.col("cohort_size"))
    )


def review_bundles(reviews: DataFrame) -> DataFrame:
    """Assign each reviewed order to a bundle: a connected component of orders that share review ids.

    `bundle_id` is the smallest order id in the bundle. Each order is linked to the smallest order id of each
    of its reviews rather than pairwise, so a review of n orders produces n edges instead of n squared.
    """
    pairs = reviews.select("review_id", "order_id").dropna()
    is_shared = (F.min("order_id") < F.max("order_id")).alias("is_shared")
    per_review = pairs.groupBy("review_id").agg(
        F.min("order_id").alias("first_order"), is_shared
    )
    per_review = materialize(per_review, "reviews")
    # Most reviews and bundles have a single order, so filter those out of both lookup tables.
    edges = lookup(pairs, per_review.filter("is_shared"), "review_id", "inner").select(
        "order_id", "first_order"
    )
    # Every order is a review's `first_order` or has an edge to a smaller id. Count each review at its `first_order`.
    members = (
        union_all(
            [
                connected_components(edges),
                per_review.select(F.col("first_order").alias("node"), "is_shared"),
            ]
        )
        .groupBy(F.col("node").alias("order_id"))
        .agg(F.max("root").alias("root"), F.count("is_shared").alias("own_reviews"))
        .select(
            "order_id", F.coalesce("root", "order_id").alias("bundle_id"), "own_reviews"
        )
    )
    members = materialize(members, "bundle-members")
    bundle_sizes = members.groupBy("bundle_id").agg(
        F.count("*").alias("orders"), F.sum("own_reviews").alias("reviews")
    )
    return lookup(
        members, bundle_sizes.filter(F.col("orders") > 1), "bundle_id"
    ).select(
        "order_id",
        "bundle_id",
        F.coalesce("orders", F.lit(1)).alias("bundle_orders"),
        F.coalesce("reviews", "own_reviews").alias("bundle_reviews"),
    )
