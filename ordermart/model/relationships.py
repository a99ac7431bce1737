"""The report model: relationships between its seven tables, and the columns that can filter or group each fact.

Filters propagate only from the one side of a relationship to the many side. Date and customer filters
therefore apply to every fact, product and seller filters only to order lines, and order filters to
orders and their payments but not to order lines.
"""

from collections.abc import Callable, Container, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from ordermart.functions import report_columns
from ordermart.model.calendar import with_date_attributes
from ordermart.model.star import (
    DIM_CUSTOMERS,
    DIM_DATE,
    DIM_PRODUCTS,
    DIM_SELLERS,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    PAYMENTS,
    STAR_COLUMNS,
)
from ordermart.sources.tables import ORDER_PAYMENTS

MODEL_TABLES = (*STAR_COLUMNS, PAYMENTS)
FACTS = (FACT_ORDERS, FACT_ORDER_ITEMS, PAYMENTS)


@dataclass(frozen=True)
class Relationship:
    """A many-to-one relationship. `alias` is the name that slicers use for the foreign key column."""

    from_table: str
    from_column: str
    to_table: str
    to_column: str
    alias: str


# Payments come first because they must be joined to orders to get the date and customer keys.
RELATIONSHIPS = (
    Relationship(PAYMENTS, "order_id", FACT_ORDERS, "order_id", "payment_order_id"),
    Relationship(FACT_ORDERS, "order_date_key", DIM_DATE, "date_key", "order_date_key"),
    Relationship(
        FACT_ORDERS, "customer_id", DIM_CUSTOMERS, "customer_id", "order_customer_id"
    ),
    Relationship(
        FACT_ORDER_ITEMS, "order_date_key", DIM_DATE, "date_key", "line_date_key"
    ),
    Relationship(
        FACT_ORDER_ITEMS, "seller_id", DIM_SELLERS, "seller_id", "line_seller_id"
    ),
    Relationship(
        FACT_ORDER_ITEMS, "product_id", DIM_PRODUCTS, "product_id", "line_product_id"
    ),
    Relationship(
        FACT_ORDER_ITEMS,
        "customer_id",
        DIM_CUSTOMERS,
        "customer_id",
        "line_customer_id",
    ),
)

# Calculated columns that the report adds to the star schema tables.
REPORT_COLUMNS: Mapping[str, Mapping[str, Callable[[], Column]]] = {
    DIM_CUSTOMERS: {
        "state_location": lambda: report_columns.state_location("customer_state")
    },
    DIM_DATE: {
        "weekday_number": lambda: report_columns.weekday_number("date_key"),
        "month_abbr": lambda: report_columns.month_abbr("month_name"),
        "quarter_label": lambda: report_columns.quarter_label("quarter"),
    },
    FACT_ORDERS: {
        "estimated_delivery_days": lambda: report_columns.estimated_delivery_days(
            "order_purchase_timestamp", "order_estimated_delivery_date"
        ),
        "review_score_whole": lambda: report_columns.review_score_whole(
            "avg_review_score"
        ),
        "delivery_bucket": lambda: report_columns.delivery_bucket("delivery_time_days"),
        "delivery_bucket_sort": lambda: report_columns.delivery_bucket_sort(
            "delivery_time_days"
        ),
    },
}

# The line fact's `order_id` is also aliased, although it has no relationship to the order fact.
ALIASES = {
    (relationship.from_table, relationship.from_column): relationship.alias
    for relationship in RELATIONSHIPS
} | {(FACT_ORDER_ITEMS, "order_id"): "line_order_id"}

# Maps the unique model name of each column available for filtering or grouping to its table.
MODEL_COLUMNS = {
    ALIASES.get((table, column), column): table
    for table, columns in {
        **STAR_COLUMNS,
        PAYMENTS: ORDER_PAYMENTS.clean_schema.names,
    }.items()
    for column in (*columns, *REPORT_COLUMNS.get(table, ()))
}
DATE_COLUMNS = tuple(
    column for column, table in MODEL_COLUMNS.items() if table == DIM_DATE
)


def get_column_table(column: str) -> str:
    """Return the table that a model column belongs to."""
    if column not in MODEL_COLUMNS:
        raise ValueError(
            f"Unknown model column {column!r}. Choose from: {', '.join(MODEL_COLUMNS)}."
        )
    return MODEL_COLUMNS[column]


def filter_applies_to(column: str, fact: str) -> bool:
    """Return whether filtering or grouping by `column` affects the rows of `fact`."""
    return get_column_table(column) in _get_filtering_tables(fact)


def with_report_columns(
    df: DataFrame, table: str, columns: Container[str] = MODEL_COLUMNS
) -> DataFrame:
    """Add the calculated columns of `table` listed in `columns`. `df` must contain their source columns."""
    return df.withColumns(
        {
            name: build()
            for name, build in REPORT_COLUMNS.get(table, {}).items()
            if name in columns
        }
    )


def with_date_columns(
    df: DataFrame, columns: Container[str] = MODEL_COLUMNS
) -> DataFrame:
    """Derive the date dimension columns from `date_key`, limiting calculated columns to those in `columns`."""
    return with_report_columns(with_date_attributes(df), DIM_DATE, columns)


def _get_filtering_tables(table: str) -> set[str]:
    """Return `table` and all tables whose filters propagate to it."""
    parents = (
        relationship.to_table
        for relationship in RELATIONSHIPS
        if relationship.from_table == table
    )
    return {table}.union(*map(_get_filtering_tables, parents))
