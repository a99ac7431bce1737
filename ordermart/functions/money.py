"""Aggregation and rounding of monetary amounts.

Amounts are stored as doubles, whose sum depends on row order. They are summed as decimals instead,
so totals are deterministic regardless of partitioning, batching or task retries, and offsetting
amounts sum to exactly zero. Amounts too large for decimal summation, including infinities, are summed
separately as doubles and added back, so that bad values remain visible in the total.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from ordermart.functions.columns import ColumnOrName, as_column

# Enough scale for fractional cents, and enough precision to sum amounts below the limit without overflow.
_DECIMAL_TYPE = "decimal(28,8)"
_DECIMAL_LIMIT = 1e15


def total(amount: ColumnOrName, over: WindowSpec | None = None) -> Column:
    """Sum amounts or subtotals within a group or `over` a window. Return null for empty input."""
    amount = as_column(amount)
    fits_decimal = F.abs(amount) < _DECIMAL_LIMIT
    sums = F.sum(F.when(fits_decimal, amount.cast(_DECIMAL_TYPE))), F.sum(
        F.when(~fits_decimal, amount)
    )
    decimal_sum, overflow_sum = (
        (expr if over is None else expr.over(over)).cast("double") for expr in sums
    )
    return F.coalesce(decimal_sum + overflow_sum, decimal_sum, overflow_sum)


def total_sql(amount: str) -> str:
    """Return the SQL expression equivalent to `total`, for use in views."""
    decimal_sum = f"double(sum(if(abs({amount}) < {_DECIMAL_LIMIT:e}, {amount}::{_DECIMAL_TYPE}, NULL)))"
    overflow_sum = f"sum(if(abs({amount}) < {_DECIMAL_LIMIT:e}, NULL, {amount}))"
    return f"coalesce({decimal_sum} + {overflow_sum}, {decimal_sum}, {overflow_sum})"


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round the amount to two decimal places, with ties rounded away from zero."""
    return F.round(as_column(amount).cast("double"), 2)
