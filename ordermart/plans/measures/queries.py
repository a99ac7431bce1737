"""Queries that aggregate the report measures by dimension and over time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermart.model import slicing
from ordermart.model.measures import MEASURES
from ordermart.model.slicers import Filters
from ordermart.plans.inputs import load_star_schema
from ordermart.reports import summaries, trends

# One slicer per filter scope: all fact tables, orders and payments only, and order lines only.
EXAMPLE_SLICERS = {
    "year": [2017, 2018],
    "order_status": ["delivered"],
    "missing_category_flag": [False],
}

# The part of the final year with complete data, which can be compared with the prior year.
_COMPARISON_DATE_RANGE = (date(2018, 1, 1), date(2018, 8, 31))


def slice_measures(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = tuple(MEASURES),
    by: Sequence[str] = ("year", "customer_state"),
    filters: Filters = EXAMPLE_SLICERS,
) -> DataFrame:
    """Compute measures for the given grouping columns and filters; defaults to all measures by year and state."""
    return slicing.slice_measures(
        load_star_schema(spark, data_dir), measures, by, filters
    )


def core_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall revenue, delivery and satisfaction measures."""
    return summaries.core_measures(load_star_schema(spark, data_dir))


def slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline measures for every combination of the year and state slicers, with subtotals."""
    return summaries.slicer_cube(load_star_schema(spark, data_dir))


def measures_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by year and category. Category filters order lines but not orders."""
    return summaries.measures_by_category(load_star_schema(spark, data_dir))


def measures_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measures by order status. Status filters orders and payments but not order lines."""
    return summaries.measures_by_status(load_star_schema(spark, data_dir))


def revenue_time_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with year-to-date, prior-year and year-over-year figures."""
    return trends.revenue_time_intelligence(load_star_schema(spark, data_dir))


def orders_time_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly order counts with year-to-date, prior-year and year-over-year figures."""
    return trends.orders_time_intelligence(load_star_schema(spark, data_dir))


def order_value_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quarterly average order value year over year."""
    return trends.order_value_yoy(load_star_schema(spark, data_dir))


def delay_rate_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's annual extreme-delay rate year over year."""
    return trends.delay_rate_yoy(load_star_schema(spark, data_dir))


def daily_category_revenue_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and year-to-date revenue by category, compared with the same day of the prior year."""
    return trends.daily_category_revenue_ytd(load_star_schema(spark, data_dir))


def seller_revenue_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly, year-to-date and year-over-year revenue by seller."""
    return trends.seller_revenue_yoy(load_star_schema(spark, data_dir))


def date_range_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's orders and revenue for January to August 2018 with the same period in 2017."""
    return trends.date_range_comparison(
        load_star_schema(spark, data_dir), *_COMPARISON_DATE_RANGE
    )
