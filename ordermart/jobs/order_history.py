"""Track each order version with its validity period (SCD Type 2), so overwritten values stay traceable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.joins import filter_by_batch_keys
from ordermart.operators.sequences import (
    Sequences,
    first_following,
    last_preceding,
    sum_preceding,
)
from ordermart.sources.tables import BIGINT, ORDERS, TEXT, TIMESTAMP
from ordermart.sources.upsert_table import UpsertTable

_VERSION_KEYS = ["order_id", "valid_from"]
_TRACKED_COLUMNS = ORDERS.raw_schema.names[1:]


class OrderHistory:
    """The order version history under `folder`. Values are stored and compared as exported, without parsing.

    No-op updates are also stored, without a version number, because they become versions if a late-arriving
    update with different values directly precedes them. Applying updates is thus idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._states = UpsertTable(spark, folder, _VERSION_KEYS)

    def exists(self) -> bool:
        """Return whether the history has been initialized."""
        return self._states.exists()

    def initialize(self, raw_orders: DataFrame) -> None:
        """Initialize the history from a full export, whose rows are treated as older than any update."""
        metadata_types = {
            "update_id": BIGINT,
            "valid_from": TIMESTAMP,
            "valid_to": TIMESTAMP,
            "changed_columns": TEXT,
        }
        null_columns = (
            F.lit(None).cast(data_type).alias(name)
            for name, data_type in metadata_types.items()
        )
        self._states.replace(
            raw_orders.select(
                "order_id", F.lit(1).alias("version"), *_TRACKED_COLUMNS, *null_columns
            )
        )

    def apply(self, updates: DataFrame) -> None:
        """Recompute the versions of the updated orders and upsert them in one commit.

        Updates with a null `order_id` are ignored. For the same order and timestamp, the highest `update_id` is kept.
        """
        state_columns = ["update_id", *_TRACKED_COLUMNS]
        incoming = updates.dropna(subset="order_id").select(
            "order_id", F.col("exported_at").alias("valid_from"), *state_columns
        )
        stored = filter_by_batch_keys(self._states.read(), incoming, "order_id").select(
            *incoming.columns
        )
        deduplicated = (
            stored.union(incoming)
            .groupBy(*_VERSION_KEYS)
            .agg(F.max(F.struct(*state_columns)).alias("state"))
        )
        self._states.upsert(
            _with_versions(deduplicated.select(*_VERSION_KEYS, "state.*"))
        )

    def versions(self) -> DataFrame:
        """Return one row per order and `version`, with all order columns and that version's `changed_columns`."""
        return (
            self._states.read()
            .dropna(subset="version")
            .withColumn("is_current", F.isnull("valid_to"))
        )


def _with_versions(states: DataFrame) -> DataFrame:
    previous = F.col("previous")
    changed_names = (
        F.when(~F.col(name).eqNullSafe(previous[name]), name)
        for name in _TRACKED_COLUMNS
    )
    changed_columns = F.when(previous.isNotNull(), F.concat_ws(",", *changed_names))
    is_new_version = ~changed_columns.eqNullSafe("")
    sequenced = (
        Sequences.of(states, *_VERSION_KEYS)
        .storing(previous=last_preceding(F.struct(*_TRACKED_COLUMNS)))
        .with_figures(
            earlier=sum_preceding(is_new_version.cast("int")),
            valid_to=first_following(F.when(is_new_version, F.col("valid_from"))),
        )
    )
    version = F.when(is_new_version, F.col("earlier") + 1).cast("int")
    return sequenced.withColumns(
        {"version": version, "changed_columns": changed_columns}
    )
