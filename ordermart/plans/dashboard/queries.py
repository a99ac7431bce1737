"""Standalone queries for each dashboard dataset, with no slicer filters applied."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.plans.inputs import load_star_schema
from ordermart.reports import dashboard


def kpi_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five KPI cards per year: value, prior-year value, change and status colour."""
    return dashboard.kpi_scorecard(load_star_schema(spark, data_dir))


def revenue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue and order count by category and by customer state."""
    return dashboard.revenue_breakdown(load_star_schema(spark, data_dir))


def delivery_speed_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly order count and mean review score per delivery speed bucket."""
    return dashboard.delivery_speed_distribution(load_star_schema(spark, data_dir))


def coverage_window_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue trend within the coverage window; year-to-date and prior-year values use all months."""
    return dashboard.coverage_window_trend(load_star_schema(spark, data_dir))


def metric_selector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by each of the four selectable metrics."""
    return dashboard.metric_selector(load_star_schema(spark, data_dir))


def time_granularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales trend by month and by quarter."""
    return dashboard.time_granularity(load_star_schema(spark, data_dir))


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize active sellers, orders, revenue and freight per seller state."""
    return dashboard.seller_performance(load_star_schema(spark, data_dir))


def revenue_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a revenue drill-down by category, then seller state, then customer state."""
    return dashboard.revenue_decomposition(load_star_schema(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment method's value and share per year and customer state."""
    return dashboard.payment_mix(load_star_schema(spark, data_dir))


def regional_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay rate, delivery time and delivered volume per state, with map labels."""
    return dashboard.regional_delivery(load_star_schema(spark, data_dir))


def delivery_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean delivery time by purchase weekday."""
    return dashboard.delivery_by_weekday(load_star_schema(spark, data_dir))


def estimated_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare estimated and actual delivery days by month."""
    return dashboard.estimated_vs_actual(load_star_schema(spark, data_dir))


def review_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean review score and its year-over-year change."""
    return dashboard.review_score_trend(load_star_schema(spark, data_dir))


def review_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per integer review score."""
    return dashboard.review_score_distribution(load_star_schema(spark, data_dir))


def repeat_customer_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeat and one-time customers per year and state, with the all-time repeat rate."""
    return dashboard.repeat_customer_split(load_star_schema(spark, data_dir))
