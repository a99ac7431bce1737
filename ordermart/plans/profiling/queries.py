"""Data profiling queries: table shapes, types, nulls, distributions and frequent values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators import profiling, sketches
from ordermart.operators.reshape import union_with_label
from ordermart.plans.inputs import load_clean_inputs, load_clean_orders
from ordermart.sources.parquet_files import read_raw_tables
from ordermart.sources.table_sets import key_by_raw_name
from ordermart.sources.tables import (
    CUSTOMERS,
    EXPORTED_TABLES,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
)

# Low-cardinality columns expected to contain only known values.
_CATEGORICAL_COLUMNS = {
    ORDERS: "order_status",
    ORDER_PAYMENTS: "payment_type",
    CUSTOMERS: "customer_state",
    SELLERS: "seller_state",
}

# Columns checked for outliers.
_AMOUNT_COLUMNS = {
    ORDER_ITEMS: ("price", "freight_value"),
    ORDER_PAYMENTS: ("payment_value",),
    ORDERS: ("delivery_time_days",),
}


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for each of the nine exported tables."""
    return profiling.table_shapes(
        key_by_raw_name(read_raw_tables(spark, data_dir, EXPORTED_TABLES))
    )


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each table, ordered by its first column, as JSON."""

    def build_preview(df: DataFrame) -> DataFrame:
        row_json = F.to_json(
            F.struct(*df.columns), {"ignoreNullFields": "false"}
        ).alias("row_json")
        first_value = F.col(df.columns[0]).alias("first_value")
        return profiling.table_preview(df).select("position", first_value, row_json)

    raw_tables = read_raw_tables(spark, data_dir)
    return union_with_label(
        "table_name",
        {table.raw_name: build_preview(df) for table, df in raw_tables.items()},
    )


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type, null count and number of unparseable timestamps."""
    raw_tables = read_raw_tables(spark, data_dir)
    profiles = {
        table.raw_name: profiling.column_info(df, table.timestamp_columns)
        for table, df in raw_tables.items()
    }
    return union_with_label("table_name", profiles)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column after cleaning, including timestamps that failed to parse."""
    counts = {
        table.clean_name: profiling.null_counts(df)
        for table, df in load_clean_inputs(spark, data_dir).items()
    }
    return union_with_label("table_name", counts)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics, including exact quartiles, for each numeric column and delivery time."""
    raw_tables = read_raw_tables(
        spark,
        data_dir,
        (ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS, CUSTOMERS, SELLERS, PRODUCTS),
    )
    delivery_times = load_clean_orders(spark, data_dir).select("delivery_time_days")
    return profiling.describe_numeric(
        key_by_raw_name({ORDERS: delivery_times, **raw_tables})
    )


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct count and most frequent value of each string column."""
    return profiling.describe_categorical(
        key_by_raw_name(read_raw_tables(spark, data_dir))
    )


def describe_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range, mean and exact quartiles of the five order timestamps."""
    return profiling.describe_timestamps(
        {ORDERS.name: load_clean_orders(spark, data_dir)}
    ).drop("table_name")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each order status, payment type and state, including nulls."""
    raw_tables = read_raw_tables(spark, data_dir)
    counts = {
        table.raw_name: profiling.value_counts(
            raw_tables[table], column, keep_null=True
        ).select(F.lit(column).alias("column_name"), "*")
        for table, column in _CATEGORICAL_COLUMNS.items()
    }
    return union_with_label("table_name", counts).orderBy(
        "table_name", F.desc("row_count"), "value"
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct order statuses, payment types and states, as listed in a slicer."""
    raw_tables = read_raw_tables(spark, data_dir)
    domains = {
        name: profiling.distinct_values(raw_tables[table], name).toDF("value")
        for table, name in _CATEGORICAL_COLUMNS.items()
    }
    return union_with_label("column_name", domains).orderBy(
        "column_name", F.asc_nulls_last("value")
    )


def schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each string column against its declared maximum length."""
    raw_tables = read_raw_tables(spark, data_dir)
    audits = {
        table.raw_name: profiling.schema_audit(df, table)
        for table, df in raw_tables.items()
    }
    return union_with_label("table_name", audits)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles and outlier thresholds for the amount columns and delivery time."""
    clean_tables = load_clean_inputs(spark, data_dir)
    amounts = {
        table.name: clean_tables[table].select(*columns)
        for table, columns in _AMOUNT_COLUMNS.items()
    }
    return sketches.approx_quartiles(amounts).drop("table_name")


def approx_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count and most frequent key of each ID column in the large tables."""
    raw_tables = read_raw_tables(
        spark, data_dir, (ORDERS, ORDER_ITEMS, ORDER_PAYMENTS, ORDER_REVIEWS, CUSTOMERS)
    )
    ids_by_table = {
        table.raw_name: df.select(df.colRegex("`.*_id`"))
        for table, df in raw_tables.items()
    }
    return sketches.approx_text_profile(ids_by_table)
