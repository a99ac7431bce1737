"""Null-aware arithmetic for report measures, where missing data is blank (null) rather than zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.columns import ColumnOrName

# Status colours of the KPI cards.
GOOD_COLOR = "#00D9A3"
BAD_COLOR = "#FF5C5C"


def blank_if_zero(count: Column) -> Column:
    """Replace a zero count with null so that it displays as blank."""
    return F.when(count != 0, count)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient, or null if either operand is null or the denominator is zero."""
    return F.try_divide(numerator, denominator)


def difference(current: ColumnOrName, prior: ColumnOrName) -> Column:
    """Return `current - prior`, treating a single null as zero. The result is null if both are null."""
    return F.when(
        F.isnotnull(current) | F.isnotnull(prior),
        F.zeroifnull(current) - F.zeroifnull(prior),
    )


def growth(current: ColumnOrName, prior: ColumnOrName) -> Column:
    """Return the growth rate, or null if `prior` is null or zero. Otherwise a null or zero `current` gives -1."""
    return ratio(difference(current, prior), prior)


def rise_is_good(change: ColumnOrName) -> Column:
    """Return the status colour for a higher-is-better metric. A null change is treated as zero."""
    return F.when(F.zeroifnull(change) >= 0, GOOD_COLOR).otherwise(BAD_COLOR)


def rise_is_bad(change: ColumnOrName) -> Column:
    """Return the status colour for a lower-is-better metric, such as a delay rate."""
    return rise_is_good(F.negate(change))
