"""Slicers: a report user's filter selections, keyed by model column.

A slicer is a single value, a list of values (None matches nulls), or a function that maps the column to
a predicate, such as `between(...)` or `F.isnotnull`.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Filters = Mapping[str, Any]


def between(lower_bound: Any, upper_bound: Any) -> Callable[[Column], Column]:
    """Return a slicer that selects an inclusive range."""
    return lambda column: column.between(lower_bound, upper_bound)


def add_filter(filters: Filters | None, column: str, slicer: Any) -> Filters:
    """Return a copy of `filters` with `slicer` added. If `column` already has a slicer, both apply."""
    filters = filters or {}
    if column not in filters:
        return {**filters, column: slicer}
    return {
        **filters,
        column: lambda value: _slicer_condition(filters[column], value)
        & _slicer_condition(slicer, value),
    }


def exclude_orphan_payments(filters: Filters | None) -> Filters:
    """Return a copy of `filters` that also excludes payments with no matching order."""
    return add_filter(filters, "order_id", F.isnotnull)


def apply_filters(df: DataFrame, filters: Filters) -> DataFrame:
    """Return the rows that match all slicers."""
    return df.filter(build_filter_condition(filters)) if filters else df


def build_filter_condition(filters: Filters) -> Column:
    """Combine all slicers into a single predicate with AND."""
    return reduce(
        and_,
        (
            _slicer_condition(slicer, F.col(column))
            for column, slicer in filters.items()
        ),
        F.lit(True),
    )


def _slicer_condition(slicer: Any, column: Column) -> Column:
    if callable(slicer):
        return slicer(column)
    selected_values = (
        list(slicer)
        if isinstance(slicer, list | tuple | set | frozenset | range)
        else [slicer]
    )
    is_selected = column.isin([value for value in selected_values if value is not None])
    return is_selected | column.isNull() if None in selected_values else is_selected
