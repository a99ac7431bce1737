"""Approximate data profiling. Only compact sketches are shuffled, never the raw values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from ordermart.functions.columns import ColumnOrName
from ordermart.functions.statistics import as_number, upper_fence
from ordermart.operators.distributions import QUARTILES
from ordermart.operators.reshape import StackedColumns
from ordermart.sources.table_sets import NamedTables

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Log2 of the HyperLogLog register count; gives a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14

# Maximum items tracked by the top-k sketch; keeps frequency error below 0.2% of the value count.
FREQUENT_VALUES_TRACKED = 2_000


def distinct_sketch(column: ColumnOrName) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch that can be stored and merged later."""
    # Hash the values first because the sketch would ignore empty strings.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), DISTINCT_SKETCH_BITS
    )


def approx_quartiles(tables: NamedTables) -> DataFrame:
    """Compute approximate quartiles, the upper IQR fence and the exact count above it per numeric column."""
    stacked = StackedColumns.of(tables, NumericType, as_number)
    estimates = F.percentile_approx(
        "value", list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    bounds = (
        stacked.values.groupBy("series")
        .agg(estimates.alias("estimates"))
        .select(
            "series",
            *(
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(QUARTILES)
            ),
        )
        .withColumn("upper_bound", upper_fence("q1", "q3"))
    )
    # The broadcast has one row per column. Report the bounds from the same join that counts the
    # outliers, because recomputing the sketch could produce different estimates.
    summary = (
        stacked.values.join(F.broadcast(bounds), "series")
        .groupBy("series")
        .agg(
            F.count("*").alias("value_count"),
            *(F.max(name).alias(name) for name in (*QUARTILES, "upper_bound")),
            F.count_if(F.col("value") > F.col("upper_bound")).alias("outlier_count"),
        )
    )
    return stacked.label(summary, counts=["value_count", "outlier_count"])


def approx_text_profile(tables: NamedTables) -> DataFrame:
    """Estimate the distinct count and mode of each string column."""
    stacked = StackedColumns.of(tables, StringType)
    most_frequent = F.call_function(
        "approx_top_k", F.col("value"), F.lit(1), F.lit(FREQUENT_VALUES_TRACKED)
    )
    summary = stacked.values.groupBy("series").agg(
        F.count("*").alias("value_count"),
        F.hll_sketch_estimate(distinct_sketch("value")).alias("approx_unique_count"),
        # The sketch returns no item when there is no heavy hitter. Any value will do then, so use the minimum.
        F.coalesce(F.get(most_frequent, 0)["item"], F.min("value")).alias("top_value"),
    )
    return stacked.label(summary, counts=["value_count", "approx_unique_count"])
