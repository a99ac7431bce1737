"""Query fact tables for the model columns a report requires, skipping unnecessary joins."""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.model.relationships import (
    ALIASES,
    MODEL_COLUMNS,
    RELATIONSHIPS,
    REPORT_COLUMNS,
    Relationship,
    filter_applies_to,
    get_column_table,
    with_date_columns,
    with_report_columns,
)
from ordermart.model.slicers import Filters, apply_filters
from ordermart.model.star import (
    DIM_CUSTOMERS,
    DIM_DATE,
    DIM_PRODUCTS,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    PAYMENTS,
    STAR_COLUMNS,
    StarSchema,
    fact_orders,
    line_totals,
    select_order_keys,
    select_line_columns,
)
from ordermart.operators.joins import inner_lookup_join, lookup
from ordermart.operators.reshape import with_optimizer_barrier
from ordermart.sources.tables import ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS, ORDERS

# Number of payments a row represents: 1, or the order's payment count when aggregated by order.
PAYMENTS_IN_ROW = "payments_in_row"

# Order columns derived from payments and from reviews, respectively.
_PAYMENT_COLUMNS = {"total_payment_value", "payment_count"}
_REVIEW_COLUMNS = {"avg_review_score", "review_count", "review_score_whole"}


def get_fact_rows(
    star: StarSchema, fact: str, columns: Iterable[str], filters: Filters | None = None
) -> DataFrame:
    """Return the rows of `fact` that match all applicable filters.

    The result has the fact's keys, amounts and flags, plus at least the requested model `columns`. Rows
    with no match in a dimension are kept, with nulls in that dimension's columns. Order lines may be
    pre-aggregated by order when no line-level columns are required.
    """
    filters = {
        column: slicer
        for column, slicer in (filters or {}).items()
        if filter_applies_to(column, fact)
    }
    required_columns = {*columns, *filters}
    if unrelated_columns := sorted(
        column for column in required_columns if not filter_applies_to(column, fact)
    ):
        raise ValueError(f"The columns {unrelated_columns} do not reach {fact}.")
    return apply_filters(
        _join_related_tables(
            star, _read_fact(star, fact, required_columns), required_columns
        ),
        filters,
    )


def can_aggregate_by_order(star: StarSchema, columns: Iterable[str]) -> bool:
    """Return whether `orders_with_totals` can replace the line or payment fact in a query on `columns`."""
    return star.clean is not None and all(
        filter_applies_to(column, FACT_ORDERS) for column in columns
    )


def orders_with_totals(
    star: StarSchema, facts: Collection[str], columns: Iterable[str], filters: Filters
) -> DataFrame:
    """Return orders as `get_fact_rows` does, with per-order line and payment totals if those are in `facts`.

    Orphan payments get a separate row per order ID. Use `has_fact_rows` to check which facts a row includes.
    """
    required_columns = {*columns, *filters}
    df = _read_fact(star, FACT_ORDERS, required_columns)
    if FACT_ORDER_ITEMS in facts:
        line_totals_df = _with_aliases(
            line_totals(star.clean[ORDER_ITEMS]), FACT_ORDER_ITEMS
        )
        df = df.join(
            line_totals_df, F.col("order_id") == F.col("line_order_id"), "left"
        )
    if PAYMENTS in facts:
        payments = star.clean[ORDER_PAYMENTS].groupBy(F.col("order_id").alias("_paid"))
        payment_totals_df = payments.agg(
            money.total("payment_value").alias("payment_value"),
            F.count("*").alias(PAYMENTS_IN_ROW),
        )
        df = df.join(payment_totals_df, F.col("order_id") == F.col("_paid"), "full")
    return apply_filters(_join_related_tables(star, df, required_columns), filters)


def has_fact_rows(fact: str) -> Column:
    """Return whether an `orders_with_totals` row represents at least one row of `fact`."""
    return F.isnotnull(
        {
            FACT_ORDERS: "order_id",
            FACT_ORDER_ITEMS: "line_order_id",
            PAYMENTS: PAYMENTS_IN_ROW,
        }[fact]
    )


def denormalize_fact(
    star: StarSchema, fact: str, attributes: Iterable[str] = ()
) -> DataFrame:
    """Return the full fact table with its calculated columns and the applicable dimension `attributes`.

    Once the result is stored, `get_fact_rows` reads the attributes from it and skips their joins.
    """
    fact_columns = [*STAR_COLUMNS[fact], *REPORT_COLUMNS.get(fact, ())]
    dim_columns = [
        attribute
        for attribute in attributes
        if filter_applies_to(attribute, fact) and attribute not in fact_columns
    ]
    columns = [
        *(ALIASES.get((fact, column), column) for column in fact_columns),
        *dim_columns,
    ]
    return (
        get_fact_rows(star, fact, columns)
        .select(*columns)
        .toDF(*fact_columns, *dim_columns)
    )


def _read_fact(star: StarSchema, fact: str, required_columns: set[str]) -> DataFrame:
    if star.clean is not None and fact == FACT_ORDER_ITEMS:
        return _assemble_lines(star, required_columns)
    df = (
        _assemble_orders(star, required_columns)
        if star.clean is not None and fact == FACT_ORDERS
        else star[fact]
    )
    if fact == PAYMENTS:
        df = df.withColumn(PAYMENTS_IN_ROW, F.lit(1))
    return _with_aliases(with_report_columns(df, fact, required_columns), fact)


def _assemble_orders(star: StarSchema, required_columns: set[str]) -> DataFrame:
    payments_df = (
        star.clean[ORDER_PAYMENTS] if required_columns & _PAYMENT_COLUMNS else None
    )
    reviews_df = (
        star.clean[ORDER_REVIEWS] if required_columns & _REVIEW_COLUMNS else None
    )
    return _with_date_pushdown_barrier(
        fact_orders(star.clean[ORDERS], payments_df, reviews_df), required_columns
    )


def _with_date_pushdown_barrier(
    orders_df: DataFrame, required_columns: set[str]
) -> DataFrame:
    """Prevent the optimizer from inlining purchase timestamp parsing into every date predicate."""
    if all(get_column_table(column) != DIM_DATE for column in required_columns):
        return orders_df
    key = "order_date_key"
    return orders_df.select(
        *orders_df.drop(key).columns, with_optimizer_barrier({key: F.col(key)})
    )


def _assemble_lines(star: StarSchema, required_columns: set[str]) -> DataFrame:
    """Build the order line fact, minimizing both sides before joining lines to orders.

    Customers are joined once per order rather than once per line. Lines are pre-aggregated by order unless
    a finer grain is required, in which case the required product columns replace the long product IDs.
    """
    lines_df = select_line_columns(star.clean[ORDER_ITEMS])
    orders_df = _with_aliases(
        _with_date_pushdown_barrier(
            select_order_keys(star.clean[ORDERS]), required_columns
        ),
        FACT_ORDER_ITEMS,
    )
    orders_df = _join_related_tables(star, orders_df, required_columns)
    if all(
        get_column_table(column) in (DIM_CUSTOMERS, DIM_DATE)
        for column in required_columns
    ):
        return _with_aliases(line_totals(lines_df), FACT_ORDER_ITEMS).join(
            orders_df, "line_order_id"
        )
    product_columns = {
        column
        for column in required_columns
        if get_column_table(column) == DIM_PRODUCTS
    }
    lines_df = _join_related_tables(
        star, _with_aliases(lines_df, FACT_ORDER_ITEMS), product_columns
    )
    return inner_lookup_join(lines_df, orders_df, "line_order_id")


def _join_related_tables(
    star: StarSchema, df: DataFrame, required_columns: set[str]
) -> DataFrame:
    """Join along each relationship whose foreign key is in `df` and that leads to a missing required column."""
    for relationship in RELATIONSHIPS:
        missing_columns = required_columns.difference(df.columns)
        if relationship.alias in df.columns and any(
            filter_applies_to(column, relationship.to_table)
            for column in missing_columns
        ):
            df = _join_relationship(star, df, relationship, required_columns)
    return df


def _join_relationship(
    star: StarSchema,
    df: DataFrame,
    relationship: Relationship,
    required_columns: set[str],
) -> DataFrame:
    table = relationship.to_table
    join_keys = {relationship.alias: relationship.to_column}
    df = df.drop(
        *(column for column in df.columns if MODEL_COLUMNS.get(column) == table)
    )
    if table == DIM_DATE:
        return with_date_columns(
            df.withColumn(
                relationship.to_column, star.calendar.date_key(relationship.alias)
            ),
            required_columns,
        )
    if table == FACT_ORDERS:
        return lookup(df, _read_fact(star, table, required_columns), join_keys)
    # Compute the map label before the join so that it stays null for unmatched customers.
    return lookup(
        df, with_report_columns(star[table], table, required_columns), join_keys
    )


def _with_aliases(df: DataFrame, table: str) -> DataFrame:
    return df.withColumnsRenamed(
        {
            column: alias
            for (source_table, column), alias in ALIASES.items()
            if source_table == table
        }
    )
