"""A merge-on-read Parquet table that supports upserts by key.

Parquet files are immutable, and rewriting a large table for every batch is too expensive. Each
upsert therefore writes only its own rows as a change set, and reads merge the change sets with the
base data. Every write is a single atomic `VersionedFolder` commit.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from ordermart.operators.joins import broadcast_if_small, lookup
from ordermart.operators.reshape import union_all
from ordermart.sources.parquet_files import read_parquet, write_parquet
from ordermart.sources.versioned_folder import VersionedFolder

MAX_CHANGE_SETS = 16

# Rewrite the base only when the changes reach this fraction of its row count, so that the cost of
# compaction stays proportional to the number of rows upserted.
COMPACTION_THRESHOLD = 0.25

_TOMBSTONE_COLUMN = "_removed"


class UpsertTable:
    """A table stored under `folder` that is unique on `keys`, using null-safe key comparison."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        partition_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._keys = list(keys)
        self._partition_by = partition_by
        self._folder = VersionedFolder(spark, folder)

    def exists(self) -> bool:
        """Return whether the table has a committed version, even an empty one."""
        return self._folder.current() is not None

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        schema, base_path, change_paths = self._current()
        base_df = read_parquet(self._spark, base_path, schema)
        if not change_paths:
            return base_df
        changes = self._latest_changes(change_paths, schema)
        unchanged = lookup(
            base_df,
            broadcast_if_small(changes.select(*self._keys)),
            self._keys,
            "left_anti",
        )
        return unchanged.unionByName(
            changes.filter(~F.col(_TOMBSTONE_COLUMN)).drop(_TOMBSTONE_COLUMN)
        )

    def replace(self, rows: DataFrame) -> None:
        """Replace the contents of the table with `rows`."""
        base_path = self._folder.new_path()
        write_parquet(rows, base_path, self._partition_by)
        self._commit(rows.schema, base_path, [])

    def upsert(self, rows: DataFrame, removed_keys: DataFrame | None = None) -> None:
        """Upsert `rows` and delete `removed_keys`. Keys must be unique across both inputs."""
        if not self.exists():
            self.replace(rows)
            return
        schema, base_path, change_paths = self._current()
        change_dfs = [
            rows.select(*schema.names).withColumn(_TOMBSTONE_COLUMN, F.lit(False))
        ]
        if removed_keys is not None:
            change_dfs.append(
                removed_keys.select(*self._keys, F.lit(True).alias(_TOMBSTONE_COLUMN))
            )
        change_paths.append(self._write_changes(union_all(change_dfs), schema))
        self._commit(schema, base_path, change_paths)
        if len(change_paths) >= MAX_CHANGE_SETS:
            self._compact()

    def _compact(self) -> None:
        schema, base_path, change_paths = self._current()
        changes = self._latest_changes(change_paths, schema)
        if (
            changes.count()
            >= COMPACTION_THRESHOLD
            * read_parquet(self._spark, base_path, schema).count()
        ):
            self.replace(self.read())
        else:
            self._commit(schema, base_path, [self._write_changes(changes, schema)])

    def _latest_changes(
        self, change_paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        change_dfs = [
            read_parquet(self._spark, path, _change_schema(schema))
            for path in change_paths
        ]
        if len(change_dfs) == 1:
            return change_dfs[0]
        # A key has at most one row per change set, so the window partitions are small.
        latest_index = F.max("_set").over(Window.partitionBy(*self._keys))
        changes = union_all(
            df.withColumn("_set", F.lit(index)) for index, df in enumerate(change_dfs)
        )
        return (
            changes.withColumn("_wins", F.col("_set") == latest_index)
            .filter("_wins")
            .drop("_set", "_wins")
        )

    def _write_changes(self, changes: DataFrame, schema: StructType) -> str:
        change_path = self._folder.new_path()
        changes.to(_change_schema(schema)).write.parquet(change_path)
        return change_path

    def _commit(
        self, schema: StructType, base_path: str, change_paths: Sequence[str]
    ) -> None:
        self._folder.commit(
            [base_path, *change_paths], schema=schema.toNullable().toDDL()
        )

    def _current(self) -> tuple[StructType, str, list[str]]:
        version = self._folder.require_current()
        base_path, *change_paths = version.paths
        return StructType.fromDDL(version.notes["schema"]), base_path, change_paths


def _change_schema(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(_TOMBSTONE_COLUMN, BooleanType())])
