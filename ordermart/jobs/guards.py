"""Checks that fail a job before bad data is published. Each collects at most one row per table to the driver."""

import logging
from collections.abc import Mapping

from pyspark.sql import functions as F

from ordermart.operators.profiling import table_shapes
from ordermart.operators.quality import primary_key_violations
from ordermart.operators.reshape import union_with_label
from ordermart.sources.table_sets import Tables
from ordermart.sources.tables import Table

logger = logging.getLogger(__name__)


class DataCheckError(Exception):
    """The data failed a validation check required by the next step."""


class RowCountError(DataCheckError):
    """The row count changed in a step that must preserve it."""


class PrimaryKeyError(DataCheckError):
    """A table contains, or would contain, a null or duplicate primary key."""


def row_counts(tables: Tables) -> dict[Table, int]:
    """Count the rows of each table in a single job."""
    shapes_df = table_shapes({table.name: df for table, df in tables.items()})
    counts = {row.table_name: row.row_count for row in shapes_df.collect()}
    return {table: counts[table.name] for table in tables}


def check_row_counts(expected: Mapping[Table, int], tables: Tables) -> None:
    """Raise `RowCountError` unless every table has the `expected` number of rows."""
    actual = row_counts(tables)
    mismatches = [
        f"{table.name} went from {count} to {actual[table]} rows"
        for table, count in expected.items()
        if actual[table] != count
    ]
    if mismatches:
        raise RowCountError("; ".join(mismatches))
    logger.info(
        "All rows kept: %s",
        ", ".join(f"{count} {table.name}" for table, count in actual.items()),
    )


def check_primary_keys(tables: Tables) -> None:
    """Raise `PrimaryKeyError` if any declared primary key has null or duplicate values."""
    checks = {
        table.name: primary_key_violations(tables[table], table.primary_key)
        for table in tables
        if table.primary_key
    }
    failures = (
        union_with_label("table", checks).filter(~F.col("passed")).collect()
        if checks
        else []
    )
    if failures:
        raise PrimaryKeyError(
            "; ".join(
                f"{row.table}.{row.key_column} has {row.null_key_rows} null and {row.repeated_keys} repeated keys"
                for row in failures
            )
        )
