"""Data quality checks on keys, strings and values. Checks report issues without modifying the data."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.statistics import FENCE_WIDTH, upper_fence
from ordermart.functions.text import is_untidy
from ordermart.operators.distributions import compute_column_frequencies, summarize
from ordermart.operators.joins import lookup, with_totals
from ordermart.operators.reshape import aggregate_to_rows, get_top_n_rows, union_all
from ordermart.sources.table_sets import Tables
from ordermart.sources.tables import ORDER_REVIEWS, Table

PRODUCT_DIMENSION_COLUMNS = (
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def full_row_duplicates(df: DataFrame) -> DataFrame:
    """Return one row with `row_count` and `duplicate_rows` (exact duplicates, excluding first occurrences)."""
    return _copies(df, df.columns).agg(
        F.zeroifnull(F.sum("_copies")).alias("row_count"),
        _duplicate_count().alias("duplicate_rows"),
    )


def key_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row counting duplicate keys and rows beyond the first per key. Nulls compare equal."""
    return _copies(df, keys).agg(
        F.count_if(F.col("_copies") > 1).alias("repeated_keys"),
        _duplicate_count().alias("surplus_rows"),
    )


def find_duplicate_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return all rows duplicated on `columns`, including first occurrences. Nulls compare equal."""
    return lookup(
        df, _copies(df, columns).filter(F.col("_copies") > 1), columns, "left_semi"
    )


def duplicate_key_rows(
    df: DataFrame, keys: Sequence[str], count: int = 10
) -> DataFrame:
    """Return the first `count` rows with duplicate keys, sorted by key and then the other columns, nulls last."""
    order_by = [
        F.asc_nulls_last(column) for column in dict.fromkeys([*keys, *df.columns])
    ]
    duplicate_keys = _copies(df, keys).filter(F.col("_copies") > 1)
    # The first `count` rows span at most `count` keys.
    first_keys = duplicate_keys.orderBy(*order_by[: len(keys)]).limit(count)
    return get_top_n_rows(
        lookup(df, F.broadcast(first_keys), keys, "left_semi"), order_by, count
    )


def primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return one row counting the nulls and duplicates that violate a primary key constraint on `key`."""
    is_null = F.isnull(key)
    return (
        _copies(df, [key])
        .agg(
            F.lit(key).alias("key_column"),
            F.zeroifnull(F.sum(F.when(is_null, F.col("_copies")))).alias(
                "null_key_rows"
            ),
            F.count_if(~is_null & (F.col("_copies") > 1)).alias("repeated_keys"),
            F.zeroifnull(F.sum(F.when(~is_null, F.col("_copies") - 1))).alias(
                "surplus_rows"
            ),
        )
        .withColumn(
            "passed", (F.col("null_key_rows") == 0) & (F.col("repeated_keys") == 0)
        )
    )


def text_hygiene(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the missing, untrimmed or non-lowercase values in each column."""
    counts = (
        {
            "column_name": F.lit(name),
            "row_count": F.count("*"),
            "untidy_count": F.count_if(is_untidy(name)),
        }
        for name in columns
    )
    return aggregate_to_rows(df, counts)


def date_order_violations(
    df: DataFrame, checks: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return one row with the out-of-order row count for each named `(earlier, later)` column pair."""
    return df.agg(
        *(
            F.count_if(F.col(later) < F.col(earlier)).alias(name)
            for name, (earlier, later) in checks.items()
        )
    )


def count_matches(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return the matching `row_count` for each named condition, computed in a single pass."""
    counts = (
        {"check_name": F.lit(name), "row_count": F.count_if(condition)}
        for name, condition in checks.items()
    )
    return aggregate_to_rows(df, counts)


def negative_value_counts(df: DataFrame, checks: Mapping[str, str]) -> DataFrame:
    """Count the negative values in each check's column."""
    return count_matches(
        df, {name: F.col(column) < 0 for name, column in checks.items()}
    )


def zero_value_counts(df: DataFrame, checks: Mapping[str, Sequence[str]]) -> DataFrame:
    """For each named group of columns, count the rows where any column is zero."""
    conditions = {
        name: reduce(or_, (F.col(column) == 0 for column in columns))
        for name, columns in checks.items()
    }
    return count_matches(df, conditions)


def zero_dimension_count(products: DataFrame) -> DataFrame:
    """Count products with zero length, height or width, reported as a single 'zero_dimension' check."""
    return zero_value_counts(products, {"zero_dimension": PRODUCT_DIMENSION_COLUMNS})


def iqr_outliers(df: DataFrame, column: str, width: float = FENCE_WIDTH) -> DataFrame:
    """Return one row with exact quartiles, the upper IQR fence and the count of values strictly above it.

    No lower fence is applied, since only the right tail matters for durations and amounts.
    """
    frequencies = compute_column_frequencies(df, column)
    bounds = summarize(frequencies).select(
        "q1", "q3", upper_fence("q1", "q3", width).alias("upper_bound")
    )
    outlier_frequency = F.when(
        F.col("value") > F.col("upper_bound"), F.col("frequency")
    )
    return with_totals(frequencies, bounds).agg(
        *(F.max(name).alias(name) for name in bounds.columns),
        F.zeroifnull(F.sum(outlier_frequency)).alias("outlier_count"),
    )


def flag_summary(clean_tables: Tables) -> DataFrame:
    """Count true and false values for every cleaning flag in the given tables."""

    def count_flag_values(flag: str) -> dict[str, Column]:
        return {
            "flag_name": F.lit(flag),
            "true_count": F.count_if(flag),
            "false_count": F.count_if(~F.col(flag)),
        }

    def summarize_table(table: Table) -> DataFrame:
        if table != ORDER_REVIEWS:
            return aggregate_to_rows(
                clean_tables[table], map(count_flag_values, table.flag_columns)
            )
        # Derive both counts from the row count per review ID to avoid the join that adds the flag.
        return _copies(clean_tables[table], ["review_id"]).agg(
            F.lit(*table.flag_columns).alias("flag_name"),
            F.zeroifnull(F.sum(F.nullif("_copies", F.lit(1)))).alias("true_count"),
            F.count_if(F.col("_copies") == 1).alias("false_count"),
        )

    return union_all(
        summarize_table(table) for table in clean_tables if table.flag_columns
    )


def _copies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("_copies"))


def _duplicate_count() -> Column:
    return F.zeroifnull(F.sum(F.col("_copies") - 1))
