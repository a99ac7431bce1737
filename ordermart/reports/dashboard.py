"""Datasets for the four dashboard pages. All accept the same filters as `slice_measures`."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.functions.blanks import ratio
from ordermart.model.calendar import Calendar
from ordermart.model.facts import get_fact_rows
from ordermart.model.slicers import Filters, add_filter, exclude_orphan_payments
from ordermart.model.slicing import slice_measures
from ordermart.model.star import FACT_ORDER_ITEMS, StarSchema
from ordermart.operators.reshape import explode_to_rows
from ordermart.reports.trends import trend

CATEGORY_COLUMN = "product_category_english"

# Columns from the large dimensions that the datasets use for grouping or counting.
REQUIRED_ATTRIBUTES = (
    CATEGORY_COLUMN,
    "seller_state",
    "customer_state",
    "state_location",
    "customer_unique_id",
)

# Measures for each KPI card: (value, prior-year value, delta, status color).
KPI_CARDS = {
    "revenue": ("total_revenue", "revenue_py", "revenue_yoy_pct", "revenue_yoy_color"),
    "orders": ("total_orders", "orders_py", "orders_yoy_pct", "orders_yoy_color"),
    "order_value": (
        "average_order_value",
        "average_order_value_py",
        "average_order_value_yoy_pct",
        "aov_yoy_color",
    ),
    "review_score": (
        "avg_review_score",
        "avg_review_score_py",
        "review_score_point_diff",
        "review_score_diff_color",
    ),
    "delay_rate": (
        "delivery_delay_rate",
        "delivery_delay_rate_py",
        "delivery_delay_rate_point_diff",
        "delivery_delay_rate_color",
    ),
}

# Maps each user-selectable metric to the measure it is ranked by. Average order value has the same
# denominator for every category, so it is ranked by revenue.
SELECTABLE_METRICS = {
    "total_revenue": "total_revenue",
    "total_orders_by_category": "total_orders_by_category",
    "average_order_value": "total_revenue",
    "total_freight_value": "total_freight_value",
}

REVENUE_BREAKDOWNS = {"category": CATEGORY_COLUMN, "customer_state": "customer_state"}
DRILL_DOWN_LEVELS = (CATEGORY_COLUMN, "seller_state", "customer_state")

# The months for which the exports are complete enough to chart.
COVERAGE_CALENDAR = Calendar(date(2016, 9, 1), date(2018, 8, 31))


def kpi_scorecard(star: StarSchema, filters: Filters | None = None) -> DataFrame:
    """Return the five KPI cards for each year, with `value`, `last_year`, `delta` and status `color`."""
    yearly_measures = trend(
        star,
        [measure for card in KPI_CARDS.values() for measure in card],
        "year",
        filters=filters,
    )
    cards = (
        {
            "kpi": F.lit(kpi),
            "value": F.col(value).cast("double"),
            "last_year": F.col(last_year).cast("double"),
            "delta": F.col(delta),
            "color": F.col(color),
        }
        for kpi, (value, last_year, delta, color) in KPI_CARDS.items()
    )
    return yearly_measures.select("year", explode_to_rows(cards))


def revenue_breakdown(
    star: StarSchema,
    filters: Filters | None = None,
    by: Mapping[str, str] = REVENUE_BREAKDOWNS,
) -> DataFrame:
    """Compute yearly revenue and order count for every breakdown in a single pass.

    `by` maps each breakdown name to the string column to group by.
    """
    order_lines = get_fact_rows(star, FACT_ORDER_ITEMS, ["year", *by.values()], filters)
    members = (
        {"breakdown": F.lit(name), "member": F.col(column)}
        for name, column in by.items()
    )
    return (
        order_lines.select(
            "year",
            "line_order_id",
            F.col("item_total").alias("revenue"),
            explode_to_rows(members),
        )
        .groupBy("year", "breakdown", "member")
        .agg(
            money.total("revenue").alias("total_revenue"),
            F.count_distinct("line_order_id").alias("order_count"),
        )
    )


def delivery_speed_distribution(
    star: StarSchema, filters: Filters | None = None
) -> DataFrame:
    """Return order count and mean review score by year and delivery-speed bucket."""
    group_columns = ("year", "delivery_bucket", "delivery_bucket_sort")
    return slice_measures(
        star, ["total_orders", "avg_review_score"], group_columns, filters
    )


def coverage_window_trend(
    star: StarSchema,
    filters: Filters | None = None,
    window: Calendar = COVERAGE_CALENDAR,
) -> DataFrame:
    """Return monthly revenue within `window`. Earlier months still count toward year-to-date and prior-year values."""
    measures = ("total_revenue", "revenue_ytd", "revenue_py", "revenue_yoy_pct")
    return trend(
        star, measures, filters=add_filter(filters, "date_key", window.contains)
    )


def metric_selector(
    star: StarSchema,
    filters: Filters | None = None,
    metrics: Sequence[str] = tuple(SELECTABLE_METRICS),
) -> DataFrame:
    """Return each category's `value` and `rank` for the requested `SELECTABLE_METRICS`.

    A category does not filter orders, so its `average_order_value` is its revenue divided by the total order count.
    `average_order_value_by_category` divides by the category's order count instead.
    """
    category_measures = slice_measures(
        star, list(SELECTABLE_METRICS), [CATEGORY_COLUMN], filters
    )
    metric_rows = explode_to_rows(
        {
            "metric": F.lit(metric),
            "value": F.col(metric).cast("double"),
            "ranked_by": money.round_to_cents(SELECTABLE_METRICS[metric]),
        }
        for metric in metrics
    )
    # Each window partition has one row per English category name, so it does not grow with order volume.
    rank = F.rank().over(
        Window.partitionBy("metric").orderBy(F.desc_nulls_last("ranked_by"))
    )
    category_aov = ratio("total_revenue", "total_orders_by_category")
    return category_measures.select("*", metric_rows).select(
        "metric",
        CATEGORY_COLUMN,
        "value",
        rank.alias("rank"),
        category_aov.alias("average_order_value_by_category"),
    )


def time_granularity(star: StarSchema, filters: Filters | None = None) -> DataFrame:
    """Return the sales trend by month and by quarter. Quarters are rolled up from the monthly totals."""
    label_columns = ("month_abbr", "quarter", "quarter_label")
    monthly_sales = trend(
        star, ["total_revenue", "total_orders"], "month", label_columns, filters
    )
    grains = explode_to_rows(
        {"grain": F.lit(grain), "period": F.col(grain), "period_label": F.col(label)}
        for grain, label in (("month", "month_abbr"), ("quarter", "quarter_label"))
    )
    return (
        monthly_sales.select("year", "total_revenue", "total_orders", grains)
        .groupBy("grain", "year", "period", "period_label")
        .agg(
            money.total("total_revenue").alias("total_revenue"),
            F.sum("total_orders").alias("total_orders"),
        )
        .withColumn("average_order_value", ratio("total_revenue", "total_orders"))
    )


def seller_performance(star: StarSchema, filters: Filters | None = None) -> DataFrame:
    """Return active seller count, order count, revenue and freight by seller state."""
    measures = (
        "total_sellers",
        "total_orders_by_category",
        "total_revenue",
        "total_freight_value",
    )
    state_measures = slice_measures(star, measures, ["seller_state"], filters)
    return state_measures.withColumnRenamed("total_orders_by_category", "total_orders")


def revenue_decomposition(
    star: StarSchema,
    filters: Filters | None = None,
    levels: Sequence[str] = DRILL_DOWN_LEVELS,
) -> DataFrame:
    """Roll up revenue into a drill-down tree. `level` is a node's depth; columns for deeper levels are null."""
    leaves = slice_measures(star, ["total_revenue"], levels, filters)
    depth = (len(levels) - F.bit_count(F.grouping_id())).alias("level")
    nodes = leaves.rollup(*levels).agg(
        depth, money.total("total_revenue").alias("total_revenue")
    )
    return nodes.select("level", *levels, "total_revenue")


def payment_mix(star: StarSchema, filters: Filters | None = None) -> DataFrame:
    """Return each payment method's value and share of the total, by year and customer state."""
    group_columns = ("year", "customer_state")
    method_totals = slice_measures(
        star,
        ["payment_rows", "total_payment_value"],
        [*group_columns, "payment_type"],
        exclude_orphan_payments(filters),
    ).withColumnRenamed("total_payment_value", "total_value")
    group_total = money.total("total_value", over=Window.partitionBy(*group_columns))
    return method_totals.withColumn("value_share", ratio("total_value", group_total))


def regional_delivery(star: StarSchema, filters: Filters | None = None) -> DataFrame:
    """Return delay rate and delivery time by state for the map, with order counts to indicate sample size."""
    measures = (
        "delivered_orders",
        "extreme_delay_orders",
        "delivery_delay_rate",
        "avg_delivery_days",
    )
    return slice_measures(star, measures, ["state_location"], filters)


def delivery_by_weekday(star: StarSchema, filters: Filters | None = None) -> DataFrame:
    """Orders and delivery time by weekday of purchase: Monday first, undated orders last."""
    group_columns = ("weekday_number", "weekday_name")
    weekday_measures = slice_measures(
        star, ["total_orders", "avg_delivery_days"], group_columns, filters
    )
    return weekday_measures.orderBy(F.asc_nulls_last("weekday_number"))


def estimated_vs_actual(
    star: StarSchema, filters: Filters | None = None, grain: str = "month"
) -> DataFrame:
    """Compare mean estimated and actual delivery days for each period with orders."""
    return trend(
        star,
        ["avg_estimated_delivery_days", "avg_delivery_days"],
        grain,
        filters=filters,
    )


def review_score_trend(
    star: StarSchema, filters: Filters | None = None, grain: str = "month"
) -> DataFrame:
    """Return the mean review score per period and its year-over-year change in points."""
    measures = (
        "avg_review_score",
        "avg_review_score_py",
        "review_score_point_diff",
        "review_score_diff_color",
    )
    return trend(star, measures, grain, filters=filters)


def review_score_distribution(
    star: StarSchema, filters: Filters | None = None
) -> DataFrame:
    """Count orders by integer review score. Orders without a score are grouped under null."""
    return slice_measures(star, ["total_orders"], ["review_score_whole"], filters)


def repeat_customer_split(
    star: StarSchema,
    filters: Filters | None = None,
    by: Sequence[str] = ("year", "customer_state"),
) -> DataFrame:
    """Return repeat and one-time customer counts and repeat rates for each group.

    A customer who orders once a year counts as one-time in each year, so the all-time repeat rate, which
    ignores dates, is included alongside the group's rate.
    """
    measures = (
        "total_unique_customers",
        "repeat_customers",
        "one_time_customers",
        "repeat_customer_rate",
        "repeat_customer_rate_all_time",
    )
    return slice_measures(star, measures, by, filters)


PAGES = {
    "executive_summary": (
        kpi_scorecard,
        revenue_breakdown,
        delivery_speed_distribution,
        coverage_window_trend,
    ),
    "sales_performance": (
        metric_selector,
        time_granularity,
        seller_performance,
        revenue_decomposition,
        payment_mix,
    ),
    "delivery_logistics": (regional_delivery, delivery_by_weekday, estimated_vs_actual),
    "customer_satisfaction": (
        review_score_trend,
        review_score_distribution,
        repeat_customer_split,
    ),
}
