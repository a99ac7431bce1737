"""The star schema over the clean tables: four dimensions, and fact tables at line and order grain."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.model.calendar import DEFAULT_CALENDAR, Calendar, dim_date
from ordermart.operators.joins import lookup
from ordermart.sources.table_sets import LazyTables, NamedTables, Tables
from ordermart.sources.tables import (
    CATEGORY_TRANSLATION,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
)

DIM_CUSTOMERS = "dim_customers"
DIM_SELLERS = "dim_sellers"
DIM_PRODUCTS = "dim_products"
DIM_DATE = "dim_date"
FACT_ORDER_ITEMS = "fact_order_items"
FACT_ORDERS = "fact_orders"
PAYMENTS = ORDER_PAYMENTS.clean_name

UNKNOWN_CATEGORY = "unknown"

# The published tables and their columns, in order.
STAR_COLUMNS = {
    DIM_CUSTOMERS: tuple(CUSTOMERS.clean_schema.names),
    DIM_SELLERS: tuple(SELLERS.clean_schema.names),
    DIM_PRODUCTS: (
        "product_id",
        "product_category_name",
        "product_category_english",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        *PRODUCTS.flag_columns,
    ),
    DIM_DATE: (
        "date_key",
        "year",
        "month",
        "month_name",
        "day",
        "quarter",
        "weekday_name",
        "is_weekend",
    ),
    FACT_ORDER_ITEMS: (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "customer_id",
        "order_date_key",
        "price",
        "freight_value",
        "item_total",
        "shipping_limit_date",
    ),
    FACT_ORDERS: (
        "order_id",
        "customer_id",
        "order_date_key",
        "order_status",
        *ORDERS.timestamp_columns,
        "delivery_time_days",
        *ORDERS.flag_columns,
        "total_payment_value",
        "payment_count",
        "avg_review_score",
        "review_count",
    ),
}


@dataclass(frozen=True)
class StarSchema:
    """The dimension, fact and payment tables, keyed by name, and their calendar.

    When the facts are not materialized, the schema also holds the `clean` tables, so that a report can
    build just the part of a fact table that it needs.
    """

    spark: SparkSession
    tables: NamedTables
    calendar: Calendar
    clean: Tables | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def build_star(
    spark: SparkSession, clean_tables: Tables, calendar: Calendar = DEFAULT_CALENDAR
) -> StarSchema:
    """Build the star schema as lazy DataFrames over the clean tables."""
    builders = {
        DIM_CUSTOMERS: lambda: dim_customers(clean_tables[CUSTOMERS]),
        DIM_SELLERS: lambda: dim_sellers(clean_tables[SELLERS]),
        DIM_PRODUCTS: lambda: dim_products(
            clean_tables[PRODUCTS], clean_tables[CATEGORY_TRANSLATION]
        ),
        DIM_DATE: lambda: dim_date(spark, calendar),
        FACT_ORDER_ITEMS: lambda: fact_order_items(
            clean_tables[ORDER_ITEMS], clean_tables[ORDERS]
        ),
        FACT_ORDERS: lambda: fact_orders(
            clean_tables[ORDERS],
            clean_tables[ORDER_PAYMENTS],
            clean_tables[ORDER_REVIEWS],
        ),
        PAYMENTS: lambda: clean_tables[ORDER_PAYMENTS],
    }
    return StarSchema(
        spark,
        LazyTables(builders, lambda name: builders[name]()),
        calendar,
        clean_tables,
    )


def dim_customers(customers: DataFrame) -> DataFrame:
    """One row per customer id. Ids are issued per order; the person is `customer_unique_id`."""
    return customers.select(*STAR_COLUMNS[DIM_CUSTOMERS])


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Return one row per seller."""
    return sellers.select(*STAR_COLUMNS[DIM_SELLERS])


def dim_products(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Return one row per product. The English category defaults to 'unknown' if missing or untranslated."""
    english_category = F.coalesce(
        "product_category_name_english", F.lit(UNKNOWN_CATEGORY)
    )
    translated_df = lookup(products, translations, "product_category_name")
    return translated_df.withColumn(
        "product_category_english", english_category
    ).select(*STAR_COLUMNS[DIM_PRODUCTS])


def fact_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per line item that has a matching order, regardless of order status."""
    joined_df = lookup(
        select_line_columns(items), select_order_keys(orders), "order_id", "inner"
    )
    return joined_df.select(*STAR_COLUMNS[FACT_ORDER_ITEMS])


def fact_orders(
    orders: DataFrame, payments: DataFrame | None, reviews: DataFrame | None
) -> DataFrame:
    """Return one row per order. The payment and review columns are null for an order without any.

    Payments and reviews are aggregated before the join to avoid fan-out, so all three inputs have
    one row per order and are co-partitioned. Pass None for either to omit its columns.
    """
    fact_df = orders.withColumn("order_date_key", order_date_key())
    if payments is not None:
        fact_df = fact_df.join(payment_totals(payments), "order_id", "left")
    if reviews is not None:
        fact_df = fact_df.join(review_totals(reviews), "order_id", "left")
    return fact_df.select(
        *(column for column in STAR_COLUMNS[FACT_ORDERS] if column in fact_df.columns)
    )


def select_line_columns(items: DataFrame) -> DataFrame:
    """Prepare line items for `fact_order_items`: drop rows with a null order ID and add `item_total`."""
    return items.filter(F.isnotnull("order_id")).withColumn("item_total", item_total())


def select_order_keys(orders: DataFrame) -> DataFrame:
    """Select the order, customer and date keys that `fact_order_items` takes from orders."""
    return orders.select(
        "order_id", "customer_id", order_date_key().alias("order_date_key")
    )


def order_date_key() -> Column:
    """Return the purchase date, used as the date key for an order and its lines, payments and reviews."""
    return F.col("order_purchase_timestamp").cast("date")


def item_total() -> Column:
    """Return a line item's price plus freight, or null if either is missing."""
    return F.col("price") + F.col("freight_value")


def line_totals(items: DataFrame) -> DataFrame:
    """Sum `item_total` and `freight_value` per order ID."""
    return items.groupBy("order_id").agg(
        money.total(item_total()).alias("item_total"),
        money.total("freight_value").alias("freight_value"),
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Return the total payment value and payment count per order ID."""
    return payments.groupBy("order_id").agg(
        money.total("payment_value").alias("total_payment_value"),
        F.count("*").alias("payment_count"),
    )


def review_totals(reviews: DataFrame) -> DataFrame:
    """Return the average review score and review count per order ID."""
    return reviews.groupBy("order_id").agg(
        F.avg("review_score").alias("avg_review_score"),
        F.count("*").alias("review_count"),
    )
