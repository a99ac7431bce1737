"""Load targets that expose the clean tables to SQL users: the Spark catalog or a JDBC database."""

import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermart.sources.folders import Folder
from ordermart.sources.tables import CORE_TABLES, Table, conform_schema


class LoadTarget(Protocol):
    """A destination that supports appending to the clean tables."""

    def declare(self, tables: Iterable[Table]) -> None:
        """Create any missing tables with their declared schemas."""

    def read(self, table: Table) -> DataFrame:
        """Read a table from the target."""

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table."""


class Warehouse:
    """A catalog namespace containing external Parquet tables under `location` and views over them.

    The tables are external, so dropping one preserves its files, and a session with a new catalog
    can register the existing data again by calling `declare`.
    """

    def __init__(self, spark: SparkSession, namespace: str, location: str) -> None:
        if not re.fullmatch(r"\w+(\.\w+)*", namespace, re.ASCII):
            raise ValueError(f"{namespace!r} is not a plain namespace name.")
        self.spark, self.namespace = spark, namespace
        self._folder = Folder(spark, location)
        # The catalog would resolve a relative path against its own warehouse directory.
        self.location = self._folder.absolute_path

    def qualified(self, name: str) -> str:
        """Return the namespace-qualified name of a table or view."""
        return f"{self.namespace}.{name}"

    def declare(self, tables: Iterable[Table] = CORE_TABLES) -> None:
        """Create missing tables and point existing ones at this warehouse's location."""
        self._create_namespace()
        for table in tables:
            self._folder.make_subfolder(table.clean_name)
            name = self.qualified(table.clean_name)
            path = f"{self.location}/{table.clean_name}"
            if self.spark.catalog.tableExists(name):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION {{path}}", path=path)
            else:
                self._create_table(name, path, table.clean_schema)

    def read(self, table: Table) -> DataFrame:
        """Read a table from the catalog."""
        return self.spark.table(self.qualified(table.clean_name))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table."""
        conform_schema(df, table.clean_schema).write.insertInto(
            self.qualified(table.clean_name)
        )

    def replace_table(
        self, name: str, df: DataFrame, version_id: str | None = None
    ) -> None:
        """Create or replace a table. An existing table stays readable until the new data is written.

        `version_id` identifies the content, so files already written for that version are reused.
        """
        catalog = self.spark.catalog
        qualified_name = self.qualified(name)
        self._create_namespace()
        if (
            catalog.tableExists(qualified_name)
            and catalog.getTable(qualified_name).tableType != "EXTERNAL"
        ):
            raise ValueError(
                f"{qualified_name} is not an external table; dropping it could destroy data."
            )
        subfolder = f"{name}-{version_id or uuid.uuid4().hex[:12]}"
        self._folder.create_subfolder(subfolder, df.write.parquet)
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        self._create_table(qualified_name, f"{self.location}/{subfolder}", df.schema)

    def replace_view(self, name: str, query: str) -> None:
        """Create or replace a view."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def _create_namespace(self) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION {{path}}",
            path=self.location,
        )

    def _create_table(self, name: str, path: str, schema: StructType) -> None:
        self.spark.catalog.createTable(name, path=path, source="parquet", schema=schema)


class JdbcWarehouse:
    """A load target backed by a relational database. `options` are passed to Spark's JDBC source.

    Reads run in parallel, range-partitioned on the table's first column at the `partition_bounds`.
    The default suits hexadecimal ids; any sorted bounds return the same rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        partition_bounds: Sequence[str] = tuple("123456789abcdef"),
    ) -> None:
        self.spark = spark
        self.url = url
        self.options = dict(options or {})
        self._key_splits = partition_bounds

    def declare(self, tables: Iterable[Table] = CORE_TABLES) -> None:
        """Append an empty DataFrame to each table, which makes Spark create any that are missing."""
        for table in tables:
            self.append(table, self.spark.createDataFrame([], table.clean_schema))

    def read(self, table: Table) -> DataFrame:
        """Read a table over JDBC, with one partition per key range."""
        predicates = build_partition_predicates(table.fields[0].name, self._key_splits)
        return self.spark.read.jdbc(
            self.url, table.clean_name, predicates=predicates, properties=self.options
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table, using one connection per partition."""
        conform_schema(df, table.clean_schema).write.jdbc(
            self.url, table.clean_name, "append", self.options
        )


def open_target(
    spark: SparkSession,
    location: str,
    namespace: str,
    options: Mapping[str, str] | None = None,
) -> LoadTarget:
    """Return a `JdbcWarehouse` using `options` for a JDBC URL, or a `Warehouse` in `namespace` for a path."""
    if location.startswith("jdbc:"):
        return JdbcWarehouse(spark, location, options)
    return Warehouse(spark, namespace, location)


def build_partition_predicates(column: str, bounds: Sequence[str]) -> list[str]:
    """Build SQL range predicates on a string column such that every row matches exactly one."""
    literals = ["'{}'".format(bound.replace("'", "''")) for bound in bounds]
    return [
        f"{column} < {literals[0]} OR {column} IS NULL",
        *(
            f"{column} >= {lower} AND {column} < {upper}"
            for lower, upper in pairwise(literals)
        ),
        f"{column} >= {literals[-1]}",
    ]
