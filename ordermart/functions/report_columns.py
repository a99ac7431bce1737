"""Calculated columns for grouping, labelling and sorting in charts."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.columns import ColumnOrName, as_column

# Country used in map labels.
COUNTRY = "Brazil"

# Delivery-speed buckets from fastest to slowest, with inclusive upper bounds in days.
DELIVERY_BUCKETS = {
    "0-7 days": 7,
    "8-14 days": 14,
    "15-30 days": 30,
    "30+ days": math.inf,
}
UNKNOWN_DELIVERY_BUCKET = "Unknown / Not Delivered"


def state_location(state: ColumnOrName, country: str = COUNTRY) -> Column:
    """Append the country to a two-letter state code so that maps can geocode it."""
    return F.concat(F.coalesce(state, F.lit("")), F.lit(f", {country}"))


def estimated_delivery_days(purchased: ColumnOrName, estimated: ColumnOrName) -> Column:
    """Return the calendar days from purchase to estimated delivery, ignoring the time of day."""
    return F.datediff(
        as_column(estimated).cast("date"), as_column(purchased).cast("date")
    )


def review_score_whole(score: ColumnOrName) -> Column:
    """Round the score to the nearest integer, with ties rounded away from zero."""
    return F.round(score).cast("int")


def delivery_bucket(
    days: ColumnOrName, buckets: Mapping[str, float] = DELIVERY_BUCKETS
) -> Column:
    """Return the bucket label for a delivery time."""
    return _bucket_by_upper_bound(days, buckets).otherwise(UNKNOWN_DELIVERY_BUCKET)


def delivery_bucket_sort(
    days: ColumnOrName, buckets: Mapping[str, float] = DELIVERY_BUCKETS
) -> Column:
    """Return the bucket's sort key, starting at 1 for the fastest, with the unknown bucket last."""
    return _bucket_by_upper_bound(
        days, dict(enumerate(buckets.values(), start=1))
    ).otherwise(len(buckets) + 1)


def weekday_number(date: ColumnOrName) -> Column:
    """Return the ISO weekday number (Monday is 1, Sunday is 7)."""
    return F.weekday(date) + 1


def month_abbr(month_name: ColumnOrName) -> Column:
    """Return the three-letter month abbreviation ('Jan' to 'Dec')."""
    return F.substring(month_name, 1, 3)


def quarter_label(quarter: ColumnOrName) -> Column:
    """Format a quarter number as 'Q1' to 'Q4'."""
    return F.concat(F.lit("Q"), as_column(quarter).cast("string"))


def _bucket_by_upper_bound(
    days: ColumnOrName, upper_bounds: Mapping[str | int, float]
) -> Column:
    """Build a `when` chain, without `otherwise`, that returns the key of the first upper bound >= `days`."""
    days = as_column(days)
    (first_key, first_bound), *remaining_bounds = upper_bounds.items()
    case_expr = F.when(days <= first_bound, first_key)
    for key, bound in remaining_bounds:
        case_expr = case_expr.when(days <= bound, key)
    return case_expr
