"""Pure-Python reference implementation that computes the measures of a report cell row by row."""

from collections import Counter
from dataclasses import dataclass, replace
from datetime import date, timedelta
from math import fsum

from ordermart.functions.blanks import BAD_COLOR, GOOD_COLOR
from ordermart.model.relationships import with_report_columns
from ordermart.model.star import StarSchema

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Model:
    """Denormalized fact rows, each with only the columns that can filter that fact table."""

    days: list[dict]
    lines: list[dict]
    orders: list[dict]
    payments: list[dict]

    @classmethod
    def of(cls, star: StarSchema) -> "Model":
        def collect_rows(name: str) -> list[dict]:
            return [
                row.asDict() for row in with_report_columns(star[name], name).collect()
            ]

        def left_join(
            facts: list[dict], foreign_key: str, dim_rows: list[dict], primary_key: str
        ) -> list[dict]:
            rows_by_key = {row[primary_key]: row for row in dim_rows}
            null_row = dict.fromkeys(dim_rows[0])
            return [
                fact | rows_by_key.get(fact[foreign_key], null_row) for fact in facts
            ]

        def join_customer_and_date(facts: list[dict]) -> list[dict]:
            facts = left_join(
                facts, "customer_id", collect_rows("dim_customers"), "customer_id"
            )
            return left_join(facts, "order_date_key", days, "date_key")

        days = collect_rows("dim_date")
        orders = join_customer_and_date(collect_rows("fact_orders"))
        lines = join_customer_and_date(collect_rows("fact_order_items"))
        for line in lines:
            line.update(
                line_order_id=line.pop("order_id"), line_seller_id=line["seller_id"]
            )
        lines = left_join(
            lines, "product_id", collect_rows("dim_products"), "product_id"
        )
        lines = left_join(lines, "seller_id", collect_rows("dim_sellers"), "seller_id")
        payments = left_join(
            collect_rows("order_payments_clean"), "order_id", orders, "order_id"
        )
        return cls(days, lines, orders, payments)

    def cell(self, conditions: list[tuple[str, list]]) -> "Cell":
        """Return the report cell defined by the given (column, allowed values) filters."""
        date_conditions = [
            condition for condition in conditions if condition[0] in self.days[0]
        ]
        null_date_row = dict.fromkeys(self.days[0])
        dates = {
            day["date_key"]
            for day in _filter_rows([*self.days, null_date_row], date_conditions)
        }
        return Cell(
            self,
            [condition for condition in conditions if condition not in date_conditions],
            dates,
        )


@dataclass(frozen=True)
class Cell:
    model: Model
    conditions: list[tuple[str, list]]
    dates: set[date | None]

    def rows(self, facts: list[dict], ignoring: str | None = None) -> list[dict]:
        conditions = [
            condition for condition in self.conditions if condition[0] != ignoring
        ]
        return _filter_rows(
            [row for row in facts if row["date_key"] in self.dates], conditions
        )

    def year_to_date(self) -> "Cell":
        max_date = max(self.dates - {None}, default=None)
        days = (day["date_key"] for day in self.model.days)
        return replace(
            self,
            dates={
                day
                for day in days
                if max_date and day.year == max_date.year and day <= max_date
            },
        )

    def prior_year(self) -> "Cell":
        def is_in_prior_period(day: date) -> bool:
            if (day.month, day.day) != (2, 29):
                return day.replace(year=day.year + 1) in self.dates
            month_end = date(day.year + 1, 2, 28)
            return month_end in self.dates and bool(
                {month_end - ONE_DAY, month_end + ONE_DAY} & self.dates
            )

        return replace(
            self,
            dates=set(
                filter(is_in_prior_period, (day["date_key"] for day in self.model.days))
            ),
        )

    def all_time(self) -> "Cell":
        return replace(self, dates=self.model.cell([]).dates)

    def basic_measures(self) -> dict:
        lines, orders, payments = map(
            self.rows, (self.model.lines, self.model.orders, self.model.payments)
        )
        orders_any_status = self.rows(self.model.orders, ignoring="order_status")
        orders_any_delay = self.rows(
            self.model.orders, ignoring="extreme_delivery_delay_flag"
        )
        order_counts = Counter(order["customer_unique_id"] for order in orders)
        measures = {
            "total_revenue": _sum(lines, "item_total"),
            "total_freight_value": _sum(lines, "freight_value"),
            "total_sellers": len({line["line_seller_id"] for line in lines}) or None,
            "total_orders_by_category": len({line["line_order_id"] for line in lines})
            or None,
            "total_orders": len(orders) or None,
            "delivered_orders": sum(
                order["order_status"] == "delivered" for order in orders_any_status
            )
            or None,
            "extreme_delay_orders": sum(
                order["extreme_delivery_delay_flag"] for order in orders_any_delay
            )
            or None,
            "avg_delivery_days": _mean(orders, "delivery_time_days"),
            "avg_estimated_delivery_days": _mean(orders, "estimated_delivery_days"),
            "avg_review_score": _mean(orders, "avg_review_score"),
            "total_unique_customers": len(order_counts) or None,
            "repeat_customers": sum(count > 1 for count in order_counts.values())
            or None,
            "one_time_customers": (
                sum(count == 1 for count in order_counts.values())
                if order_counts
                else None
            ),
            "total_payment_value": _sum(payments, "payment_value"),
            "payment_rows": len(payments) or None,
        }
        return measures | {
            "average_order_value": _ratio(
                measures["total_revenue"], measures["total_orders"]
            ),
            "delivery_delay_rate": _ratio(
                measures["extreme_delay_orders"], measures["delivered_orders"]
            ),
            "repeat_customer_rate": _ratio(
                measures["repeat_customers"], measures["total_unique_customers"]
            ),
        }

    def measures(self) -> dict:
        current, ytd, prior = (
            cell.basic_measures()
            for cell in (self, self.year_to_date(), self.prior_year())
        )
        prior_ytd = self.prior_year().year_to_date().basic_measures()
        measures = current | {
            "repeat_customer_rate_all_time": self.all_time().basic_measures()[
                "repeat_customer_rate"
            ],
            "revenue_ytd": ytd["total_revenue"],
            "revenue_py": prior["total_revenue"],
            "revenue_ytd_py": prior_ytd["total_revenue"],
            "revenue_yoy_pct": _growth(current, prior, "total_revenue"),
            "revenue_ytd_yoy_pct": _growth(ytd, prior_ytd, "total_revenue"),
            "orders_ytd": ytd["total_orders"],
            "orders_py": prior["total_orders"],
            "orders_yoy_pct": _growth(current, prior, "total_orders"),
            "average_order_value_py": prior["average_order_value"],
            "average_order_value_yoy_pct": _growth(
                current, prior, "average_order_value"
            ),
            "avg_review_score_py": prior["avg_review_score"],
            "review_score_point_diff": _change(current, prior, "avg_review_score"),
            "delivery_delay_rate_py": prior["delivery_delay_rate"],
            "delivery_delay_rate_point_diff": _change(
                current, prior, "delivery_delay_rate"
            ),
        }
        return measures | {
            "revenue_yoy_color": _color(measures["revenue_yoy_pct"]),
            "orders_yoy_color": _color(measures["orders_yoy_pct"]),
            "aov_yoy_color": _color(measures["average_order_value_yoy_pct"]),
            "review_score_diff_color": _color(measures["review_score_point_diff"]),
            "delivery_delay_rate_color": _color(
                -(measures["delivery_delay_rate_point_diff"] or 0)
            ),
        }


def _filter_rows(rows: list[dict], conditions: list[tuple[str, list]]) -> list[dict]:
    return [
        row
        for row in rows
        if all(row[column] in values for column, values in conditions if column in row)
    ]


def _sum(rows: list[dict], column: str) -> float | None:
    values = [row[column] for row in rows if row[column] is not None]
    return fsum(values) if values else None


def _mean(rows: list[dict], column: str) -> float | None:
    return _ratio(_sum(rows, column), sum(row[column] is not None for row in rows))


def _ratio(numerator: float | None, denominator: float | None) -> float | None:
    return numerator / denominator if numerator is not None and denominator else None


def _change(current: dict, prior: dict, name: str) -> float | None:
    return (
        None
        if current[name] is None and prior[name] is None
        else (current[name] or 0) - (prior[name] or 0)
    )


def _growth(current: dict, prior: dict, name: str) -> float | None:
    return _ratio(_change(current, prior, name), prior[name])


def _color(change: float | None) -> str:
    return BAD_COLOR if change and change < 0 else GOOD_COLOR
