"""Exact summary statistics of columns that are too large for one task.

Spark's `percentile` collects all distinct values of a column in one task. Here they are counted and
range-partitioned into slices instead. A value's rank is then the size of all preceding slices plus a running
count within its own slice, and no task processes more than one partition of values.

All functions work on many series at once, given as `(series, value)` rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.statistics import as_number
from ordermart.operators.sequences import (
    Sequences,
    repartition_by_slice,
    assign_range_partitions,
    sum_following,
    sum_preceding,
)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def compute_partitioned_frequencies(values_df: DataFrame) -> DataFrame:
    """Return each distinct non-null value with its `frequency` and `slice`; higher slices hold higher values."""
    return assign_range_partitions(_count_frequencies(values_df), "series", "value")


def compute_column_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Apply `compute_partitioned_frequencies` to a single numeric column."""
    return compute_partitioned_frequencies(
        df.select(F.lit(0).alias("series"), as_number(column).alias("value"))
    )


def summarize(frequencies_df: DataFrame) -> DataFrame:
    """Compute count, sum, mean, sample stddev, min, max and quartiles per series from partitioned frequencies."""
    deviation = F.col("value").cast("double") - F.col("mean")
    variance = F.try_divide(
        F.sum(deviation * deviation * F.col("frequency")), F.col("value_count") - 1
    )
    return (
        _with_ranks(frequencies_df)
        .groupBy("series", "value_count", "value_sum", "mean")
        .agg(
            F.sqrt(variance).alias("std"),
            F.min("value").alias("min"),
            *(
                _quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max("value").alias("max"),
        )
    )


def compute_medians(values_df: DataFrame) -> DataFrame:
    """Compute the exact `median` per series. Unlike `summarize`, this scales to more series than can be broadcast."""
    sequences = Sequences.of(_count_frequencies(values_df), "series", "value")
    ranked_df = sequences.with_figures(
        smaller=sum_preceding("frequency"), larger=sum_following("frequency")
    )
    # Matches the middle value, or the two values on either side of the midpoint.
    is_middle_value = F.abs(F.col("smaller") - F.col("larger")) <= F.col("frequency")
    return (
        ranked_df.filter(is_middle_value)
        .groupBy("series")
        .agg(F.avg("value").alias("median"))
    )


def _count_frequencies(values_df: DataFrame) -> DataFrame:
    frequencies_df = values_df.groupBy("series", "value").agg(
        F.count("value").alias("frequency")
    )
    return frequencies_df.filter(F.col("frequency") > 0)


def _with_ranks(frequencies_df: DataFrame) -> DataFrame:
    """Add per-series totals and `first_rank`, the number of smaller values in the series."""
    series_window = Window.partitionBy("series")
    slice_stats_df = (
        frequencies_df.groupBy("series", "slice")
        .agg(
            F.sum("frequency").alias("size"),
            F.sum(F.col("value") * F.col("frequency")).alias("sum"),
        )
        .select(
            "series",
            "slice",
            (F.sum("size").over(series_window.orderBy("slice")) - F.col("size")).alias(
                "slice_start"
            ),
            F.sum("size").over(series_window).alias("value_count"),
            F.sum("sum").over(series_window).alias("value_sum"),
        )
        .withColumn("mean", F.col("value_sum").cast("double") / F.col("value_count"))
    )
    cumulative_frequency = F.sum("frequency").over(
        Window.partitionBy("series", "slice").orderBy("value")
    )
    # The broadcast table has at most one row per series plus one per partition.
    joined_df = repartition_by_slice(
        frequencies_df.join(F.broadcast(slice_stats_df), ["series", "slice"])
    )
    return joined_df.withColumn(
        "first_rank", F.col("slice_start") + cumulative_frequency - F.col("frequency")
    )


def _quantile(probability: float) -> Column:
    """Linearly interpolate the sorted values at the zero-based position `probability * (n - 1)`."""
    position = (F.col("value_count") - 1) * probability
    lower, upper = (
        F.max(F.when(F.col("first_rank") <= rank, F.col("value"))).cast("double")
        for rank in (F.floor(position), F.ceil(position))
    )
    return F.when(lower == upper, lower).otherwise(
        lower + (position - F.floor(position)) * (upper - lower)
    )
