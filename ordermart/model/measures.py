"""Report measures. Each is an aggregate over one fact table, or a formula over other measures.

To add a measure, define it below; it is registered in `MEASURES` under its variable name.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.functions.blanks import (
    blank_if_zero,
    difference,
    growth,
    ratio,
    rise_is_bad,
    rise_is_good,
)
from ordermart.model.facts import PAYMENTS_IN_ROW
from ordermart.model.relationships import DATE_COLUMNS
from ordermart.model.star import FACT_ORDER_ITEMS, FACT_ORDERS, PAYMENTS
from ordermart.model.timeline import DateScope
from ordermart.operators.cleaning import is_delivered


@dataclass(frozen=True)
class Aggregate:
    """A measure that applies `function` to the non-null results of `value` over the rows of `fact`.

    `needs` lists the model columns that `value` reads and that the fact may not include by default.
    Slicers and groupings on the columns in `ignores` do not apply. With `per_person`, the values are first
    counted per person, and `function` aggregates those counts. An aggregate over orders must be a sum or
    a count so that its partial results can be summed; define a mean as a `Formula` of the two.
    """

    fact: str
    function: Callable[[Column], Column]
    value: Callable[[], Column]
    needs: tuple[str, ...] = ()
    ignores: tuple[str, ...] = ()
    per_person: bool = False
    dates: DateScope = DateScope.SELECTED

    @property
    def aggregates(self) -> list["Aggregate"]:
        """The aggregates that must be computed for this measure."""
        return [self]

    @property
    def is_additive(self) -> bool:
        """Whether partial results over disjoint sets of rows sum to the overall result."""
        return self.function in (money.total, F.sum, _count)

    def column(self, results: Mapping["Aggregate", Column]) -> Column:
        """Return the measure's column expression, given the result of each aggregate."""
        return results[self]

    def added_up(self, partial_column: str, over: WindowSpec | None = None) -> Column:
        """Sum this aggregate's partial results within a group or `over` a window."""
        if self.function is money.total:
            return money.total(partial_column, over)
        return (
            F.sum(partial_column) if over is None else F.sum(partial_column).over(over)
        )

    def over(self, dates: DateScope) -> "Aggregate":
        """Return a copy with the given date scope. Only sums and row counts support year-to-date scopes."""
        if dates.accumulates and not self.is_additive:
            raise ValueError("Only additive measures can be accumulated over the year.")
        return replace(self, dates=dates)

    def ignoring(self, *columns: str) -> "Aggregate":
        """Return a copy that ignores slicers and groupings on the given columns."""
        return replace(self, ignores=(*self.ignores, *columns))


@dataclass(frozen=True)
class Formula:
    """A measure that applies `function` to other measures per result row, so it is correct at any grain."""

    function: Callable[..., Column]
    inputs: tuple["Measure", ...]

    @property
    def aggregates(self) -> list[Aggregate]:
        """The aggregates that must be computed for this measure."""
        return [
            aggregate for measure in self.inputs for aggregate in measure.aggregates
        ]

    def column(self, results: Mapping[Aggregate, Column]) -> Column:
        """Return the measure's column expression, given the result of each aggregate."""
        return self.function(*(measure.column(results) for measure in self.inputs))

    def over(self, dates: DateScope) -> "Formula":
        """Return a copy with the given date scope."""
        return Formula(
            self.function, tuple(measure.over(dates) for measure in self.inputs)
        )

    def ignoring(self, *columns: str) -> "Formula":
        """Return a copy that ignores slicers and groupings on the given columns."""
        return Formula(
            self.function, tuple(measure.ignoring(*columns) for measure in self.inputs)
        )


Measure = Aggregate | Formula


def row_count(fact: str) -> Aggregate:
    """Return a measure that counts the rows of a fact table."""
    return Aggregate(fact, _count, _every_row)


def count_distinct_with_null(value: Column | str) -> Column:
    """Count distinct values, treating null as a value."""
    return F.count_distinct(F.struct(value))


def _count(values: Column) -> Column:
    return blank_if_zero(F.count(values))


def _count_distinct(values: Column) -> Column:
    return blank_if_zero(F.count_distinct(values))


def _every_row() -> Column:
    return F.lit(True)


def _amount(fact: str, column: str) -> Aggregate:
    return Aggregate(fact, money.total, lambda: F.col(column))


def _order_mean(column: str) -> Formula:
    sum_and_count = (
        Aggregate(FACT_ORDERS, agg_func, lambda: F.col(column), needs=(column,))
        for agg_func in (F.sum, _count)
    )
    return Formula(ratio, tuple(sum_and_count))


def _count_orders_where(column: str, condition: Callable[[], Column]) -> Aggregate:
    """Count orders matching `condition`, which overrides any slicer or grouping on `column`."""
    return Aggregate(
        FACT_ORDERS, _count, lambda: F.when(condition(), True), ignores=(column,)
    )


def _count_customers_with_min_orders(min_orders: int) -> Aggregate:
    def count_customers(order_count: Column) -> Column:
        return blank_if_zero(F.count_if(order_count >= min_orders))

    return Aggregate(FACT_ORDERS, count_customers, _every_row, per_person=True)


# Sales. Revenue includes freight and orders of every status.
total_revenue = _amount(FACT_ORDER_ITEMS, "item_total")
total_orders = row_count(FACT_ORDERS)
average_order_value = Formula(ratio, (total_revenue, total_orders))
total_freight_value = _amount(FACT_ORDER_ITEMS, "freight_value")
# Wrap the ID in a struct so that null counts as one distinct seller.
total_sellers = Aggregate(
    FACT_ORDER_ITEMS,
    _count_distinct,
    lambda: F.struct("line_seller_id"),
    needs=("line_seller_id",),
)
# Counted from order lines so that product and seller filters apply, unlike for `total_orders`.
total_orders_by_category = Aggregate(
    FACT_ORDER_ITEMS, _count_distinct, lambda: F.col("line_order_id")
)

# Payments.
total_payment_value = _amount(PAYMENTS, "payment_value")
payment_rows = Aggregate(PAYMENTS, F.sum, lambda: F.col(PAYMENTS_IN_ROW))

# Delivery. The delay rate divides extreme delays of any status by delivered orders, so it can exceed 1.
delivered_orders = _count_orders_where("order_status", is_delivered)
extreme_delay_orders = _count_orders_where(
    "extreme_delivery_delay_flag", lambda: F.col("extreme_delivery_delay_flag")
)
delivery_delay_rate = Formula(ratio, (extreme_delay_orders, delivered_orders))
avg_delivery_days = _order_mean("delivery_time_days")
avg_estimated_delivery_days = _order_mean("estimated_delivery_days")

# Satisfaction and loyalty. A repeat customer has at least two orders in the current filter context.
avg_review_score = _order_mean("avg_review_score")
total_unique_customers = _count_customers_with_min_orders(min_orders=1)
repeat_customers = _count_customers_with_min_orders(min_orders=2)
repeat_customer_rate = Formula(ratio, (repeat_customers, total_unique_customers))
one_time_customers = Formula(difference, (total_unique_customers, repeat_customers))
repeat_customer_rate_all_time = repeat_customer_rate.ignoring(*DATE_COLUMNS)

# Year to date, prior year (py) and year over year (yoy).
revenue_ytd = total_revenue.over(DateScope.YEAR_TO_DATE)
revenue_py = total_revenue.over(DateScope.PRIOR_YEAR)
revenue_ytd_py = total_revenue.over(DateScope.PRIOR_YEAR_TO_DATE)
revenue_yoy_pct = Formula(growth, (total_revenue, revenue_py))
revenue_ytd_yoy_pct = Formula(growth, (revenue_ytd, revenue_ytd_py))
orders_ytd = total_orders.over(DateScope.YEAR_TO_DATE)
orders_py = total_orders.over(DateScope.PRIOR_YEAR)
orders_yoy_pct = Formula(growth, (total_orders, orders_py))
average_order_value_py = average_order_value.over(DateScope.PRIOR_YEAR)
average_order_value_yoy_pct = Formula(
    growth, (average_order_value, average_order_value_py)
)

# Scores and rates are compared as point differences because a percentage change would be misleading.
avg_review_score_py = avg_review_score.over(DateScope.PRIOR_YEAR)
review_score_point_diff = Formula(difference, (avg_review_score, avg_review_score_py))
delivery_delay_rate_py = delivery_delay_rate.over(DateScope.PRIOR_YEAR)
delivery_delay_rate_point_diff = Formula(
    difference, (delivery_delay_rate, delivery_delay_rate_py)
)

# Status colors for the KPI cards.
revenue_yoy_color = Formula(rise_is_good, (revenue_yoy_pct,))
orders_yoy_color = Formula(rise_is_good, (orders_yoy_pct,))
aov_yoy_color = Formula(rise_is_good, (average_order_value_yoy_pct,))
review_score_diff_color = Formula(rise_is_good, (review_score_point_diff,))
delivery_delay_rate_color = Formula(rise_is_bad, (delivery_delay_rate_point_diff,))

MEASURES: Mapping[str, Measure] = {
    name: measure
    for name, measure in dict(globals()).items()
    if isinstance(measure, Measure)
}
