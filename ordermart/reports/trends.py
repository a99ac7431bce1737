"""Time series reports with year-to-date and prior-year comparisons.

All accept the same filters as `slice_measures`. Orders outside the calendar are excluded.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.functions.blanks import growth
from ordermart.model.slicers import Filters, between, add_filter
from ordermart.model.slicing import slice_measures
from ordermart.model.star import StarSchema

GRAINS = {
    "day": ("date_key",),
    "month": ("year", "month"),
    "quarter": ("year", "quarter"),
    "year": ("year",),
}


def trend(
    star: StarSchema,
    measures: Sequence[str],
    grain: str = "month",
    group_by: Sequence[str] = (),
    filters: Filters | None = None,
) -> DataFrame:
    """Compute `measures` at a time grain from `GRAINS`, additionally grouped by the `group_by` columns."""
    if grain not in GRAINS:
        raise ValueError(f"Unknown grain {grain!r}. Choose from: {', '.join(GRAINS)}.")
    return slice_measures(
        star,
        measures,
        [*group_by, *GRAINS[grain]],
        add_filter(filters, "date_key", F.isnotnull),
    )


def revenue_time_intelligence(
    star: StarSchema, filters: Filters | None = None
) -> DataFrame:
    """Return monthly revenue with year-to-date totals, prior-year values and year-over-year growth."""
    measures = (
        "total_revenue",
        "revenue_ytd",
        "revenue_py",
        "revenue_ytd_py",
        "revenue_yoy_pct",
        "revenue_ytd_yoy_pct",
        "revenue_yoy_color",
    )
    return trend(star, measures, filters=filters)


def orders_time_intelligence(
    star: StarSchema, filters: Filters | None = None
) -> DataFrame:
    """Return monthly order counts with year-to-date totals, prior-year values and year-over-year growth."""
    measures = (
        "total_orders",
        "orders_ytd",
        "orders_py",
        "orders_yoy_pct",
        "orders_yoy_color",
    )
    return trend(star, measures, filters=filters)


def order_value_yoy(star: StarSchema, filters: Filters | None = None) -> DataFrame:
    """Compare each quarter's average order value with the same quarter of the prior year."""
    measures = (
        "average_order_value",
        "average_order_value_py",
        "average_order_value_yoy_pct",
        "aov_yoy_color",
    )
    return trend(star, measures, "quarter", filters=filters)


def delay_rate_yoy(star: StarSchema, filters: Filters | None = None) -> DataFrame:
    """Compare each customer state's extreme-delay rate with the prior year. An increase is unfavorable."""
    measures = (
        "delivery_delay_rate",
        "delivery_delay_rate_py",
        "delivery_delay_rate_point_diff",
        "delivery_delay_rate_color",
    )
    return trend(star, measures, "year", ["customer_state"], filters)


def daily_category_revenue_ytd(
    star: StarSchema, filters: Filters | None = None
) -> DataFrame:
    """Return daily and year-to-date revenue per category, with the prior-year values."""
    measures = ("total_revenue", "revenue_ytd", "revenue_py", "revenue_ytd_py")
    return trend(star, measures, "day", ["product_category_english"], filters)


def seller_revenue_yoy(star: StarSchema, filters: Filters | None = None) -> DataFrame:
    """Return revenue and year-over-year growth per seller for months with monthly, YTD or prior-year revenue.

    Sellers missing from the dimension are grouped under a null id.
    """
    measures = ("total_revenue", "revenue_ytd", "revenue_py")
    current = money.round_to_cents("total_revenue")
    prior = money.round_to_cents("revenue_py")
    monthly_revenue = trend(star, measures, "month", ["seller_id"], filters).dropna(
        "all", subset=measures
    )
    return monthly_revenue.withColumn("revenue_yoy_pct", growth(current, prior))


def date_range_comparison(
    star: StarSchema,
    start: date,
    end: date,
    group_by: Sequence[str] = ("customer_state",),
    filters: Filters | None = None,
) -> DataFrame:
    """Compare orders and revenue from `start` to `end` with the same date range in the prior year."""
    measures = (
        "total_orders",
        "orders_py",
        "orders_yoy_pct",
        "total_revenue",
        "revenue_py",
        "revenue_yoy_pct",
    )
    return slice_measures(
        star, measures, group_by, add_filter(filters, "date_key", between(start, end))
    )
