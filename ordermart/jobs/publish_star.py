"""Publish the star schema to the catalog for SQL users and tools.

Persistent views must be defined in SQL, so the views below duplicate the logic of `ordermart.model.star`.
A test checks that both return the same rows. Many-to-one joins use `<=>`; see `operators.joins.lookup` for why.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.model.calendar import DEFAULT_CALENDAR, Calendar, dim_date
from ordermart.model.relationships import MODEL_TABLES
from ordermart.model.star import (
    DIM_CUSTOMERS,
    DIM_DATE,
    DIM_PRODUCTS,
    DIM_SELLERS,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    STAR_COLUMNS,
    UNKNOWN_CATEGORY,
    StarSchema,
)
from ordermart.operators.profiling import shape
from ordermart.operators.reshape import union_with_label
from ordermart.sources.table_sets import LazyTables
from ordermart.sources.tables import CORE_TABLES
from ordermart.sources.warehouse import Warehouse

# Each view's source query, in SQL pipe syntax. The view selects its `STAR_COLUMNS` from the result.
_VIEW_FROM_CLAUSES = {
    DIM_CUSTOMERS: "FROM {customers}",
    DIM_SELLERS: "FROM {sellers}",
    DIM_PRODUCTS: """
        FROM {products}
        |> LEFT JOIN {category_translation} AS names (original, english) ON product_category_name <=> original
        |> EXTEND ifnull(english, '{unknown_category}') AS product_category_english
    """,
    FACT_ORDER_ITEMS: """
        FROM {orders}
        |> SELECT order_id AS known_order, customer_id, date(order_purchase_timestamp) AS order_date_key
        |> JOIN {order_items} ON order_id <=> known_order AND order_id IS NOT NULL
        |> EXTEND price + freight_value AS item_total
    """,
    FACT_ORDERS: """
        WITH paid AS (
            FROM {order_payments}
            |> AGGREGATE {paid} AS total_payment_value, count(1) AS payment_count GROUP BY order_id
        ), reviewed AS (
            FROM {order_reviews}
            |> AGGREGATE mean(review_score) AS avg_review_score, count(1) AS review_count GROUP BY order_id
        )
        FROM {orders}
        |> EXTEND date(order_purchase_timestamp) AS order_date_key
        |> LEFT JOIN paid USING (order_id)
        |> LEFT JOIN reviewed USING (order_id)
    """,
}


def publish_star(
    warehouse: Warehouse, calendar: Calendar = DEFAULT_CALENDAR
) -> StarSchema:
    """Replace the date dimension table and the five views over the warehouse's clean tables."""
    warehouse.replace_table(
        DIM_DATE,
        dim_date(warehouse.spark, calendar),
        f"{calendar.start}_{calendar.end}",
    )
    publish_views(warehouse)
    return read_published_star(warehouse, calendar)


def publish_views(warehouse: Warehouse) -> None:
    """Create or replace the three dimension views and the two fact views."""
    qualified_names = {
        table.name: warehouse.qualified(table.clean_name) for table in CORE_TABLES
    }
    for name, template in _VIEW_FROM_CLAUSES.items():
        query = template.format(
            **qualified_names,
            unknown_category=UNKNOWN_CATEGORY,
            paid=money.total_sql("payment_value"),
        )
        warehouse.replace_view(
            name, f"{query} |> SELECT {', '.join(STAR_COLUMNS[name])}"
        )


def create_session_views(star: StarSchema) -> None:
    """Register the star schema's tables as session-scoped temporary views, without writing any data."""
    for name in MODEL_TABLES:
        star[name].createOrReplaceTempView(name)


def read_published_star(
    warehouse: Warehouse, calendar: Calendar = DEFAULT_CALENDAR
) -> StarSchema:
    """Read the published star schema from the catalog by table name."""
    tables = LazyTables(
        MODEL_TABLES, lambda name: warehouse.spark.table(warehouse.qualified(name))
    )
    return StarSchema(warehouse.spark, tables, calendar)


def model_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the type ('table' or 'view') and shape of each of the six published objects."""

    def describe_object(name: str) -> DataFrame:
        object_type = (
            "view"
            if warehouse.spark.catalog.getTable(name).tableType == "VIEW"
            else "table"
        )
        df = warehouse.spark.table(name)
        return df.agg(F.lit(object_type).alias("object_type"), *shape(df))

    return union_with_label(
        "object_name",
        {name: describe_object(warehouse.qualified(name)) for name in STAR_COLUMNS},
    )
