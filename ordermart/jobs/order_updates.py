"""Apply incremental exports of full order rows to a stored table of clean orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.cleaning import clean_table
from ordermart.operators.joins import (
    lookup,
    lookup_with_match_flag,
    filter_by_batch_keys,
)
from ordermart.sources.scratch import materialize
from ordermart.sources.tables import BIGINT, ORDER_UPDATES, ORDERS, TIMESTAMP
from ordermart.sources.upsert_table import UpsertTable

# Change types of a stored order, relative to the initial export.
KEPT = "kept"
INSERTED = "inserted"
UPDATED = "updated"

# Possible outcomes for each incoming row of an append.
APPENDED = "appended"
NULL_KEY = "null_key"
EXISTING_KEY = "existing_key"
REPEATED_KEY = "repeated_key"


class OrderStore:
    """The orders table and the quarantine table for rejected updates, both under `folder`.

    Each order stores the `exported_at` and `update_id` of its source update, which makes it
    safe to replay updates or apply them out of order.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.orders = UpsertTable(spark, f"{folder}/orders", ["order_id"])
        self.quarantine = UpsertTable(spark, f"{folder}/quarantine", ["update_id"])

    def initialize(self, raw_orders: DataFrame) -> None:
        """Initialize the orders table from a full export."""
        self.orders.replace(
            _select_stored_columns(
                build_initial_versions(raw_orders).withColumn("change", F.lit(KEPT))
            )
        )

    def append(self, updates: DataFrame) -> DataFrame:
        """Insert the earliest export of each new order, leaving existing orders unchanged.

        Returns each update's `outcome`. Rejected rows are quarantined as received.
        """
        # Materialize the outcomes before modifying the table they are computed from.
        classified = materialize(self._judge(updates), "append-outcomes")
        is_accepted = F.col("outcome") == APPENDED
        self._set_aside(classified.filter(~is_accepted & ~F.col("already_stored")))
        new_orders = clean_table(
            classified.filter(is_accepted), ORDER_UPDATES
        ).withColumn("change", F.lit(INSERTED))
        self.orders.upsert(_select_stored_columns(new_orders))
        return classified.select("update_id", "order_id", "outcome")

    def merge(self, updates: DataFrame) -> None:
        """Upsert each order's latest update as a full row and recompute its flags."""
        self._set_aside(
            updates.filter(F.isnull("order_id"))
            .distinct()
            .withColumn("outcome", F.lit(NULL_KEY))
        )
        change = F.when(F.col("stored.change").isin(KEPT, UPDATED), UPDATED).otherwise(
            INSERTED
        )
        self.orders.upsert(
            _select_stored_columns(
                get_newer_versions(updates, self.orders.read()).withColumn(
                    "change", change
                )
            )
        )

    def _judge(self, updates: DataFrame) -> DataFrame:
        stored = filter_by_batch_keys(self.orders.read(), updates, "order_id")
        stored = stored.select("order_id", F.col("update_id").alias("stored_update"))
        first_updates = updates.groupBy("order_id").agg(
            F.min_by("update_id", _update_sort_key()).alias("first_update")
        )
        order_lookup = lookup_with_match_flag(
            first_updates, stored, "order_id", "is_stored"
        )
        outcome = (
            F.when(F.isnull("order_id"), NULL_KEY)
            .when(F.col("is_stored"), EXISTING_KEY)
            .when(F.col("update_id") != F.col("first_update"), REPEATED_KEY)
            .otherwise(APPENDED)
        )
        already_stored = F.col("update_id").eqNullSafe(F.col("stored_update"))
        return lookup(updates.distinct(), order_lookup, "order_id").select(
            *updates.columns,
            outcome.alias("outcome"),
            already_stored.alias("already_stored"),
        )

    def _set_aside(self, rejected: DataFrame) -> None:
        """Quarantine rejected updates. An update that is already quarantined keeps its original outcome."""
        rejected = rejected.select(*ORDER_UPDATES.raw_schema.names, "outcome")
        if self.quarantine.exists():
            quarantined = filter_by_batch_keys(
                self.quarantine.read(), rejected, "update_id"
            )
            rejected = rejected.join(quarantined, "update_id", "left_anti")
        self.quarantine.upsert(rejected)


def build_initial_versions(raw_orders: DataFrame) -> DataFrame:
    """Return the cleaned orders of a full export. Their null `update_id` marks them as older than any update."""
    update_metadata = {
        "update_id": F.lit(None).cast(BIGINT),
        "exported_at": F.lit(None).cast(TIMESTAMP),
    }
    return clean_table(raw_orders, ORDERS).withColumns(update_metadata)


def get_newer_versions(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each order's latest update, cleaned, unless `stored` already has that update or a later one.

    The struct column `stored` holds the superseded row, if any.
    """
    row = F.struct(*ORDER_UPDATES.raw_schema.names)
    latest = (
        updates.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(F.max_by(row, _update_sort_key()).alias("row"))
    )
    current = filter_by_batch_keys(stored, updates, "order_id").select(
        "order_id", F.struct(*stored.columns).alias("stored")
    )
    is_newer = F.isnull("stored.update_id") | (
        _update_sort_key() > F.struct("stored.exported_at", "stored.update_id")
    )
    return (
        clean_table(latest.select("row.*"), ORDER_UPDATES)
        .join(current, "order_id", "left")
        .filter(is_newer)
    )


def _update_sort_key() -> Column:
    """Return the key that sorts an order's updates from earliest to latest."""
    return F.struct("exported_at", "update_id")


def _select_stored_columns(orders: DataFrame) -> DataFrame:
    key_column, *value_columns = (
        *ORDERS.raw_schema.names,
        "delivery_time_days",
        *ORDERS.flag_columns,
    )
    return orders.select(
        key_column, "change", "update_id", *value_columns, "exported_at"
    )
