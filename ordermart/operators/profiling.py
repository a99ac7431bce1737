"""Data profiling for any table: shapes, types, null counts, distributions and frequent values.

Functions that take multiple tables return a single DataFrame with `table_name` as the first column.
To profile a subset of columns, select them first.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampNTZType

from ordermart.functions.columns import ColumnOrName
from ordermart.functions.statistics import as_number
from ordermart.functions.timestamps import (
    from_epoch_seconds,
    parse_timestamp,
    to_epoch_seconds,
)
from ordermart.operators.distributions import (
    QUARTILES,
    compute_partitioned_frequencies,
    summarize,
)
from ordermart.operators.reshape import (
    StackedColumns,
    aggregate_to_rows,
    get_columns_by_type,
    get_top_n_rows,
    union_with_label,
)
from ordermart.sources.table_sets import NamedTables
from ordermart.sources.tables import TEXT, Table


def null_cells(columns: Iterable[str]) -> Column:
    """Return an aggregate expression for the total null count across `columns`."""
    return sum(
        (F.count_if(F.isnull(column)) for column in columns), F.lit(0).cast("long")
    )


def table_shapes(tables: NamedTables) -> DataFrame:
    """Return the `row_count` and `column_count` of each table."""
    return union_with_label(
        "table_name", {name: df.agg(*shape(df)) for name, df in tables.items()}
    )


def shape(df: DataFrame) -> list[Column]:
    """Return aggregate expressions for a table's `row_count` and `column_count`."""
    return [
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
    ]


def content_totals(tables: NamedTables) -> DataFrame:
    """Compute control totals for validating a copy of each table: shape, `null_cells` and `text_chars`."""

    def compute_totals(df: DataFrame) -> DataFrame:
        char_counts = (
            F.zeroifnull(F.sum(F.length(column)))
            for column in get_columns_by_type(df, StringType)
        )
        return df.agg(
            *shape(df),
            null_cells(df.columns).alias("null_cells"),
            sum(char_counts, F.lit(0).cast("long")).alias("text_chars"),
        )

    return union_with_label(
        "table_name", {name: compute_totals(df) for name, df in tables.items()}
    )


def table_preview(
    df: DataFrame, count: int = 5, order_by: Iterable[ColumnOrName] = ()
) -> DataFrame:
    """Return the first `count` rows with their `position`, by default sorted by all columns, nulls last."""
    return get_top_n_rows(
        df, list(order_by) or map(F.asc_nulls_last, df.columns), count
    )


def column_info(df: DataFrame, timestamp_cols: Collection[str] = ()) -> DataFrame:
    """Return the position, data type and null count of each column.

    For the string columns in `timestamp_cols`, `unparsed_count` counts non-null values that fail to parse.
    """
    row_count = F.count("*")
    null_long = F.lit(None).cast("long")

    def profile_column(position: int, name: str, data_type: str) -> dict[str, Column]:
        non_null_count = F.count(name)
        return {
            "column_name": F.lit(name),
            "position": F.lit(position),
            "data_type": F.lit(data_type),
            "non_null_count": non_null_count,
            "null_count": row_count - non_null_count,
            "unparsed_count": (
                non_null_count - F.count(parse_timestamp(name))
                if name in timestamp_cols
                else null_long
            ),
        }

    return aggregate_to_rows(
        df,
        (profile_column(pos, *dtype) for pos, dtype in enumerate(df.dtypes, start=1)),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return the `null_count` of each column."""
    return column_info(df).select("column_name", "null_count")


def describe_numeric(tables: NamedTables) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per numeric column."""
    stacked = StackedColumns.of(tables, NumericType, as_number)
    summary = summarize(compute_partitioned_frequencies(stacked.values))
    return stacked.label(summary.drop("value_sum"), counts=["value_count"])


def describe_timestamps(tables: NamedTables) -> DataFrame:
    """Compute count, mean, min, max and exact quartiles per timestamp column, floored to seconds."""
    # Cast epoch seconds to decimal to avoid overflow or precision loss in the sum.
    stacked = StackedColumns.of(
        tables,
        TimestampNTZType,
        lambda column: to_epoch_seconds(column).cast("decimal(14,0)"),
    )
    floored_mean = (F.col("value_sum") - F.pmod("value_sum", "value_count")) / F.col(
        "value_count"
    )
    summary = summarize(compute_partitioned_frequencies(stacked.values)).select(
        "series",
        "value_count",
        from_epoch_seconds(floored_mean).alias("mean"),
        *(
            from_epoch_seconds(statistic).alias(statistic)
            for statistic in ("min", *QUARTILES, "max")
        ),
    )
    return stacked.label(summary, counts=["value_count"])


def describe_categorical(tables: NamedTables) -> DataFrame:
    """Compute count, distinct count and mode per string column, breaking ties by the smallest value."""
    stacked = StackedColumns.of(tables, StringType)
    summary = (
        stacked.values.groupBy("series", "value")
        .count()
        .groupBy("series")
        .agg(
            F.sum("count").alias("value_count"),
            F.count("*").alias("unique_count"),
            F.min_by("value", F.struct(-F.col("count"), "value")).alias("top_value"),
            F.max("count").alias("top_frequency"),
        )
    )
    return stacked.label(summary, counts=["value_count", "unique_count"])


def value_counts(df: DataFrame, column: str, keep_null: bool = False) -> DataFrame:
    """Return each distinct `value` of a column with its `row_count`, most frequent first."""
    values_df = df.select(F.col(column).alias("value"))
    filtered_df = values_df if keep_null else values_df.dropna()
    return (
        filtered_df.groupBy("value")
        .agg(F.count("*").alias("row_count"))
        .orderBy(F.desc("row_count"), "value")
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column in ascending order, nulls last."""
    return df.select(column).distinct().orderBy(F.asc_nulls_last(column))


def schema_audit(df: DataFrame, table: Table) -> DataFrame:
    """Report each string column's declared length, maximum observed length and count of rows over the limit."""
    length_checks = []
    for field in table.fields:
        if field.type == TEXT:
            declared_length = F.lit(field.max_length).cast("int")
            length_checks.append(
                {
                    "column_name": F.lit(field.name),
                    "declared_length": declared_length,
                    "longest_value": F.max(F.length(field.name)),
                    "rows_over_limit": F.count_if(
                        F.length(field.name) > declared_length
                    ),
                }
            )
    return aggregate_to_rows(df, length_checks)
