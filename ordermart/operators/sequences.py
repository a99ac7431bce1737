"""Skew-resistant running aggregates over the ordered rows of each key.

A plain window would send all rows of a key to one task. Instead, the table is range-partitioned into evenly sized
slices, and windows run within each slice. Carry-over from other slices is computed only for keys at slice boundaries.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.columns import ColumnOrName, as_column
from ordermart.sources.scratch import materialize


def assign_range_partitions(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition the rows and add the partition ID as `slice`; higher IDs hold later rows.

    The result is materialized because Spark resamples the range boundaries each time it executes the plan.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id()),
        "slices",
    )


def repartition_by_slice(df: DataFrame) -> DataFrame:
    """Put each slice from `assign_range_partitions` in its own partition, avoiding hash collisions."""
    # Each slice was materialized as one file.
    return df.repartitionById(max(len(df.inputFiles()), 1), "slice")


@dataclass(frozen=True)
class Running:
    """A running aggregate: the sum or nearest non-null value over the preceding or following rows."""

    value: Column
    adds_up: bool
    looks_ahead: bool

    def over(self, partition_by: list[str], order_by: str) -> Column:
        """Return the aggregate as a window expression that excludes the current row."""
        # Reverse the sort to look ahead, since an unbounded following frame is recomputed for every row.
        window = Window.partitionBy(*partition_by).orderBy(
            F.desc(order_by) if self.looks_ahead else F.asc(order_by)
        )
        agg_expr = (
            F.sum(self.value) if self.adds_up else F.last(self.value, ignorenulls=True)
        )
        return agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -1))

    def handed_on(self, order_by: str) -> Column:
        """Return the partial aggregate that a slice carries over to other slices."""
        if self.adds_up:
            return F.sum(self.value)
        agg_func = F.min_by if self.looks_ahead else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), F.struct(order_by)))

    def combined(self, local_result: Column, carry_over: Column) -> Column:
        """Merge the result within a slice with the carry-over from other slices."""
        return (
            F.zeroifnull(local_result) + F.zeroifnull(carry_over)
            if self.adds_up
            else F.coalesce(local_result, carry_over)
        )


def sum_preceding(value: ColumnOrName) -> Running:
    """Define a running sum over the preceding rows; 0 if there are none."""
    return Running(as_column(value), adds_up=True, looks_ahead=False)


def sum_following(value: ColumnOrName) -> Running:
    """Define a running sum over the following rows; 0 if there are none."""
    return Running(as_column(value), adds_up=True, looks_ahead=True)


def last_preceding(value: ColumnOrName) -> Running:
    """Define a running aggregate for the last non-null value in the preceding rows."""
    return Running(as_column(value), adds_up=False, looks_ahead=False)


def first_following(value: ColumnOrName) -> Running:
    """Define a running aggregate for the first non-null value in the following rows."""
    return Running(as_column(value), adds_up=False, looks_ahead=True)


@dataclass(frozen=True)
class Sequences:
    """Materialized `rows` per non-null `key`, ordered by `order` (nulls first), which must be unique per key."""

    rows: DataFrame
    key: str
    order: str

    @classmethod
    def of(cls, df: DataFrame, key: str, order_by: str) -> "Sequences":
        """Range-partition the rows by `key` and `order_by`, and materialize them."""
        return cls(assign_range_partitions(df, key, order_by), key, order_by)

    def storing(self, **aggs: Running) -> "Sequences":
        """Materialize running aggregates with the rows so that later aggregates can reference them."""
        return replace(self, rows=materialize(self.with_figures(**aggs), "slices"))

    def with_figures(self, **aggs: Running) -> DataFrame:
        """Return the rows with one column added per running aggregate."""
        slice_keys = [self.key, "slice"]
        boundary_keys = (
            self.rows.groupBy("slice")
            .agg(F.min(self.key).alias(self.key))
            .drop("slice")
        )
        # Both broadcasts hold at most two rows per slice: its first key and a key that continues into the next slice.
        boundary_df = self.rows.join(F.broadcast(boundary_keys), self.key, "left_semi")
        partials = boundary_df.groupBy(*slice_keys).agg(
            *(agg.handed_on(self.order).alias(name) for name, agg in aggs.items())
        )
        carry_over_exprs = (
            replace(agg, value=F.col(name)).over([self.key], "slice").alias(name)
            for name, agg in aggs.items()
        )
        carry_over_df = partials.select(
            *slice_keys, F.struct(*carry_over_exprs).alias("_carried")
        )
        columns = {
            name: agg.combined(
                agg.over(slice_keys, self.order), F.col("_carried")[name]
            )
            for name, agg in aggs.items()
        }
        joined_df = repartition_by_slice(self.rows).join(
            F.broadcast(carry_over_df), slice_keys, "left"
        )
        return joined_df.withColumns(columns).drop("_carried")
