"""Read and write tables as Parquet."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermart.concurrency import run_concurrently
from ordermart.sources.table_sets import LazyTables, NamedTables, Tables
from ordermart.sources.tables import CORE_TABLES, Table, conform_schema


def read_raw_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read `<folder>/raw_<table>.parquet` (a file or a folder of files) with its declared schema."""
    df = spark.read.schema(table.raw_schema).parquet(
        f"{folder}/{table.raw_name}.parquet"
    )
    return conform_schema(df, table.raw_schema)


def read_raw_tables(
    spark: SparkSession, folder: str, tables: Iterable[Table] = CORE_TABLES
) -> Tables:
    """Lazily read the raw tables in `folder`."""
    return LazyTables(tables, lambda table: read_raw_table(spark, folder, table))


def read_clean_tables(
    spark: SparkSession, folder: str, tables: Iterable[Table] = CORE_TABLES
) -> Tables:
    """Lazily read the `<table>_clean` tables in `folder`."""

    def read_table(table: Table) -> DataFrame:
        return spark.read.schema(table.clean_schema).parquet(
            f"{folder}/{table.clean_name}"
        )

    return LazyTables(tables, read_table)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write `df` to `path`, which must not exist yet, and return a DataFrame backed by the written files."""
    # Rebalance to avoid many small files per partition while still splitting oversized partitions.
    writer = (
        df.hint("rebalance", partition_by).write.partitionBy(partition_by)
        if partition_by
        else df.write
    )
    (writer.option("compression", compression) if compression else writer).parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet folder in the column order of `schema`. By default, Spark puts partition columns last."""
    return spark.read.schema(schema).parquet(path).to(schema.toNullable())


def write_parquet_tables(
    spark: SparkSession,
    tables: NamedTables,
    folder: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> NamedTables:
    """Write the tables concurrently to `<folder>/<name>` and return DataFrames backed by the written files.

    Tables that contain the `partition_by` column are partitioned by it. `compression` defaults to the session's codec.
    """

    def write_table(name: str) -> DataFrame:
        df = tables[name]
        return write_parquet(
            df,
            f"{folder}/{name}",
            partition_by if partition_by in df.columns else None,
            compression,
        )

    return dict(zip(tables, run_concurrently(spark, write_table, tables), strict=True))
