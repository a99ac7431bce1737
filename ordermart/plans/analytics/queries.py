"""The seven standard analytics queries on revenue, delivery, payments, reviews and loyalty."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.plans.inputs import load_star_schema
from ordermart.reports import analytics


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue per product category, highest revenue first."""
    return analytics.revenue_by_category(load_star_schema(spark, data_dir))


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sellers by revenue."""
    return analytics.top_sellers(load_star_schema(spark, data_dir))


def delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery time and extreme-delay rate for delivered orders per customer state, slowest first."""
    return analytics.delivery_by_state(load_star_schema(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order count for each month with sales."""
    return analytics.monthly_revenue(load_star_schema(spark, data_dir))


def payment_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, value and installments per payment method."""
    return analytics.payment_type_breakdown(load_star_schema(spark, data_dir))


def review_by_delivery_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean review score per delivery speed bucket."""
    return analytics.review_by_delivery_bucket(load_star_schema(spark, data_dir))


def repeat_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of customers with more than one order."""
    return analytics.repeat_customer_summary(load_star_schema(spark, data_dir))
