"""Queries that return the star schema tables."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.model.facts import get_fact_rows
from ordermart.model.relationships import REPORT_COLUMNS, with_report_columns
from ordermart.model.star import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    DIM_SELLERS,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
)
from ordermart.plans.inputs import load_star_schema


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension, with the state label used in maps."""
    return with_report_columns(
        load_star_schema(spark, data_dir)[DIM_CUSTOMERS], DIM_CUSTOMERS
    )


def dim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller dimension."""
    return load_star_schema(spark, data_dir)[DIM_SELLERS]


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension, with English category names and quality flags."""
    return load_star_schema(spark, data_dir)[DIM_PRODUCTS]


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines that have a matching order, with the customer, purchase date and line total."""
    return load_star_schema(spark, data_dir)[FACT_ORDER_ITEMS]


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its flags and aggregated payments and reviews."""
    return load_star_schema(spark, data_dir)[FACT_ORDERS]


def order_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's estimated delivery days, integer review score and delivery-speed bucket."""
    columns = ["order_id", *REPORT_COLUMNS[FACT_ORDERS]]
    return get_fact_rows(
        load_star_schema(spark, data_dir), FACT_ORDERS, columns
    ).select(*columns)
