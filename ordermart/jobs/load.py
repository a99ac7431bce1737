"""Append cleaned tables to a warehouse exactly once, validating the primary keys that Parquet cannot enforce.

Each load is identified by a hash of its rows. A journal table in the warehouse records the start and
completion of each load, along with the expected final row counts.
"""

import hashlib
import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.concurrency import run_concurrently
from ordermart.jobs.guards import (
    DataCheckError,
    RowCountError,
    check_primary_keys,
    row_counts,
)
from ordermart.operators.reshape import union_with_label
from ordermart.sources.table_sets import LazyTables, Tables
from ordermart.sources.tables import BOOLEAN, TEXT, Field, Table
from ordermart.sources.warehouse import LoadTarget

JOURNAL = Table(
    "load_journal",
    (Field("load_id", TEXT), Field("finished", BOOLEAN), Field("final_counts", TEXT)),
)


class RepeatedLoadError(DataCheckError):
    """The same rows have been loaded before."""


class UnfinishedLoadError(DataCheckError):
    """A previous load is incomplete and must be retried first."""


def append_load(
    spark: SparkSession, clean_tables: Tables, target: LoadTarget
) -> dict[Table, int]:
    """Append every table to `target` and return the load's row count per table.

    Nothing is written if this load has already completed, another load is incomplete, or any table would
    end up with a null or duplicate primary key. To resume an interrupted load, rerun it with the same data.
    """
    target.declare([*clean_tables, JOURNAL])
    load_id, incoming_counts = _fingerprint_load(clean_tables)
    existing_counts = row_counts({table: target.read(table) for table in clean_tables})
    final_counts = _get_resume_counts(target, load_id)
    if final_counts is None:
        check_primary_keys(
            LazyTables(
                clean_tables,
                lambda table: _keys_after_load(clean_tables, target, table),
            )
        )
        final_counts = {
            table.name: existing_counts[table] + incoming_counts[table]
            for table in clean_tables
        }
        _write_journal_entry(spark, target, load_id, final_counts, finished=False)

    def append_missing_rows(table: Table) -> None:
        missing_count = final_counts[table.name] - existing_counts[table]
        if missing_count == incoming_counts[table]:
            target.append(table, clean_tables[table])
        elif missing_count:
            target.append(
                table,
                _find_missing_rows(clean_tables[table], target, table, missing_count),
            )

    run_concurrently(spark, append_missing_rows, clean_tables)
    _write_journal_entry(spark, target, load_id, final_counts, finished=True)
    return incoming_counts


def _fingerprint_load(clean_tables: Tables) -> tuple[str, dict[Table, int]]:
    """Return a content hash, independent of row order and file layout, and the row count per table."""

    def compute_checksum(table: Table) -> DataFrame:
        # Spark's hash skips nulls, so include a null indicator for each column.
        row_hash = F.xxhash64(
            *table.clean_schema.names, *map(F.isnull, table.clean_schema.names)
        )
        return clean_tables[table].agg(
            F.count("*").alias("rows"),
            F.sum(row_hash.cast("decimal(28,0)")).cast("string"),
        )

    checksums = sorted(
        union_with_label(
            "name", {table.name: compute_checksum(table) for table in clean_tables}
        ).collect()
    )
    counts = {row.name: row.rows for row in checksums}
    return hashlib.sha256(json.dumps(checksums).encode()).hexdigest(), {
        table: counts[table.name] for table in clean_tables
    }


def _get_resume_counts(target: LoadTarget, load_id: str) -> dict[str, int] | None:
    """Return the expected final row counts when resuming this load, or None if it can start as a new load."""
    loads_df = (
        target.read(JOURNAL)
        .groupBy("load_id", "final_counts")
        .agg(F.bool_or("finished").alias("finished"))
    )
    relevant_loads = loads_df.filter(
        (F.col("load_id") == load_id) | ~F.col("finished")
    ).collect()
    if any(load.finished for load in relevant_loads):
        raise RepeatedLoadError(f"These rows were loaded before, as load {load_id}.")
    if unfinished_ids := [
        load.load_id for load in relevant_loads if load.load_id != load_id
    ]:
        raise UnfinishedLoadError(
            f"Load {unfinished_ids[0]} stopped halfway. Offer its tables again first."
        )
    return json.loads(relevant_loads[0].final_counts) if relevant_loads else None


def _find_missing_rows(
    source_df: DataFrame, target: LoadTarget, table: Table, missing_count: int
) -> DataFrame:
    """Return the rows missing after a partial write, which can occur because JDBC writes commit per partition."""
    columns = table.clean_schema.names
    missing_df = source_df.select(*columns).exceptAll(
        target.read(table).select(*columns)
    )
    if missing_df.count() != missing_count:
        raise RowCountError(
            f"{table.clean_name} is {missing_count} rows short, but its content does not tell which."
        )
    return missing_df


def _write_journal_entry(
    spark: SparkSession,
    target: LoadTarget,
    load_id: str,
    counts: Mapping[str, int],
    finished: bool,
) -> None:
    entry_df = spark.range(1, numPartitions=1).select(
        *map(F.lit, (load_id, finished, json.dumps(counts)))
    )
    target.append(JOURNAL, entry_df.toDF(*JOURNAL.clean_schema.names))


def _keys_after_load(
    clean_tables: Tables, target: LoadTarget, table: Table
) -> DataFrame:
    return (
        target.read(table)
        .select(table.primary_key)
        .union(clean_tables[table].select(table.primary_key))
    )
