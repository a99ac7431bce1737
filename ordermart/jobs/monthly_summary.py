"""Incrementally maintain a stored summary per purchase month from order updates.

A narrow ledger table, partitioned by month, holds each order's month, status and revenue alongside the
summary. An update therefore only needs the changed orders' line items and their months' ledger partitions.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions import money
from ordermart.jobs.order_updates import build_initial_versions, get_newer_versions
from ordermart.model.calendar import DEFAULT_CALENDAR, Calendar
from ordermart.model.star import line_totals, order_date_key
from ordermart.operators.cleaning import is_delivered
from ordermart.operators.joins import broadcast_if_small, filter_by_batch_keys
from ordermart.sources.scratch import materialize
from ordermart.sources.upsert_table import UpsertTable


class MonthlySummary:
    """The summary and its ledger under `folder`. Orders outside the calendar are in the ledger only."""

    def __init__(
        self, spark: SparkSession, folder: str, calendar: Calendar = DEFAULT_CALENDAR
    ) -> None:
        self.table = UpsertTable(spark, f"{folder}/summary", ["year", "month"])
        self.ledger = UpsertTable(
            spark, f"{folder}/ledger", ["order_id"], partition_by="purchase_month"
        )
        self._calendar = calendar

    def rebuild(self, raw_orders: DataFrame, items: DataFrame) -> None:
        """Rebuild the ledger and summary from a full export of the orders and their line items."""
        self.ledger.replace(
            _with_revenue(
                build_initial_versions(raw_orders).select(*self._entry()), items
            )
        )
        self.table.replace(_summarize(self.ledger.read()))

    def apply_updates(self, updates: DataFrame, items: DataFrame) -> list[date]:
        """Recompute the old and new purchase months of the updated orders, and return those months.

        The summary is written before the ledger. If the job fails between the two writes, a rerun
        detects the same changes, including the orders' old months.
        """
        ledger = self.ledger.read()
        old_month = F.col("stored.purchase_month").alias("old_month")
        changed_orders = materialize(
            get_newer_versions(updates, ledger).select(*self._entry(), old_month),
            "moves",
        )
        changed_items = filter_by_batch_keys(items, changed_orders, "order_id")
        ledger_changes = materialize(
            _with_revenue(changed_orders.drop("old_month"), changed_items),
            "ledger-changes",
        )

        affected_months = changed_orders.select(
            F.explode(F.array("old_month", "purchase_month")).alias("purchase_month")
        )
        affected_months = affected_months.dropna().distinct()
        months = sorted(row.purchase_month for row in affected_months.collect())
        if months:
            unchanged = ledger.join(
                broadcast_if_small(ledger_changes.select("order_id")),
                "order_id",
                "left_anti",
            )
            merged = unchanged.unionByName(ledger_changes)
            recomputed = materialize(
                _summarize(merged.filter(F.col("purchase_month").isin(months))),
                "months",
            )
            empty_months = affected_months.select(*_month_key()).join(
                recomputed, ["year", "month"], "left_anti"
            )
            self.table.upsert(recomputed, removed_keys=empty_months)
        self.ledger.upsert(ledger_changes)
        return months

    def _entry(self) -> list[Column | str]:
        month = F.trunc(self._calendar.date_key(order_date_key()), "month").alias(
            "purchase_month"
        )
        return [
            "order_id",
            "exported_at",
            "update_id",
            month,
            is_delivered().alias("delivered"),
        ]


def _with_revenue(entries: DataFrame, items: DataFrame) -> DataFrame:
    return entries.join(
        line_totals(items).select("order_id", F.col("item_total").alias("revenue")),
        "order_id",
        "left",
    )


def _summarize(ledger: DataFrame) -> DataFrame:
    return (
        ledger.filter(F.isnotnull("purchase_month"))
        .groupBy(*_month_key())
        .agg(
            F.count("*").alias("total_orders"),
            F.count_if("delivered").alias("delivered_orders"),
            money.total("revenue").alias("total_revenue"),
        )
    )


def _month_key() -> list[Column]:
    return [
        F.year("purchase_month").alias("year"),
        F.month("purchase_month").alias("month"),
    ]
