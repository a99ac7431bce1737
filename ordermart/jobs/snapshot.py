"""Write and read a materialized snapshot of the report model.

The joins that build the fact tables run only once, and all reports built from the snapshot read the
same rows even if the clean tables change.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.model.calendar import Calendar
from ordermart.model.facts import denormalize_fact
from ordermart.model.relationships import (
    MODEL_TABLES,
    RELATIONSHIPS,
    Relationship,
    with_report_columns,
)
from ordermart.model.star import FACT_ORDER_ITEMS, FACT_ORDERS, StarSchema
from ordermart.operators.reshape import union_all
from ordermart.sources.parquet_files import read_parquet, write_parquet_tables
from ordermart.sources.table_sets import LazyTables
from ordermart.sources.versioned_folder import VersionedFolder


def write_snapshot(
    star: StarSchema,
    folder: str,
    attributes: Sequence[str] = (),
    partition_by_day: bool = False,
) -> StarSchema:
    """Replace the snapshot in `folder` with the seven model tables and their calculated columns.

    Dimension columns in `attributes` are denormalized onto the fact tables so reports can skip those joins.
    `partition_by_day` enables partition pruning for date slicers; use it once a day's data fills a file.
    """
    tables = {
        name: (
            denormalize_fact(star, name, attributes)
            if name in (FACT_ORDER_ITEMS, FACT_ORDERS)
            else with_report_columns(star[name], name)
        )
        for name in MODEL_TABLES
    }
    schemas = {name: df.schema.toDDL() for name, df in tables.items()}
    with VersionedFolder(star.spark, folder).draft(
        calendar=str(star.calendar), **schemas
    ) as draft_path:
        stored_tables = write_parquet_tables(
            star.spark,
            tables,
            draft_path,
            "order_date_key" if partition_by_day else None,
        )
    return StarSchema(star.spark, stored_tables, star.calendar)


def read_snapshot(spark: SparkSession, folder: str) -> StarSchema:
    """Read the current snapshot from `folder`."""
    version = VersionedFolder(spark, folder).require_current()

    def read_table(name: str) -> DataFrame:
        return read_parquet(
            spark, f"{version.path}/{name}", StructType.fromDDL(version.notes[name])
        )

    return StarSchema(
        spark,
        LazyTables(MODEL_TABLES, read_table),
        Calendar.parse(version.notes["calendar"]),
    )


def check_relationships(star: StarSchema) -> DataFrame:
    """Return each relationship's matched, null-key and orphan row counts, and whether it is many-to-one."""
    return union_all(
        _check_relationship(star, relationship) for relationship in RELATIONSHIPS
    )


def _check_relationship(star: StarSchema, relationship: Relationship) -> DataFrame:
    """Count both sides per key in a single aggregation, which avoids join fan-out and hot-key skew."""
    keys = union_all(
        star[table].select(F.col(column).alias("key"), F.lit(True).alias(side))
        for side, table, column in (
            ("many", relationship.from_table, relationship.from_column),
            ("one", relationship.to_table, relationship.to_column),
        )
    )
    key_counts = keys.groupBy("key").agg(
        F.count("many").alias("many"), F.count("one").alias("one")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("many"))))

    return key_counts.agg(
        F.lit(relationship.from_table).alias("from_table"),
        F.lit(relationship.from_column).alias("from_column"),
        F.lit(relationship.to_table).alias("to_table"),
        count_rows_where(F.isnotnull("key") & (F.col("one") > 0)).alias("matched_rows"),
        count_rows_where(F.isnull("key")).alias("null_key_rows"),
        count_rows_where(F.isnotnull("key") & (F.col("one") == 0)).alias("orphan_rows"),
        (F.count_if(F.col("one") > 1) == 0).alias("many_to_one"),
    )
