"""Clean raw tables and publish them as files.

Files are staged, read back and validated by row count before they replace the previous output. The raw
input is never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.jobs.guards import check_row_counts, row_counts
from ordermart.operators.cleaning import clean_all
from ordermart.operators.profiling import null_cells, shape
from ordermart.operators.reshape import union_with_label
from ordermart.sources.csv_files import write_csv_tables, read_clean_csv
from ordermart.sources.parquet_files import read_clean_tables, write_parquet_tables
from ordermart.sources.table_sets import (
    Tables,
    key_by_clean_name,
    load_tables_in_parallel,
)
from ordermart.sources.tables import Table
from ordermart.sources.versioned_folder import VersionedFolder


def clean_to_csv(
    spark: SparkSession,
    raw: Tables,
    folder: str,
    compression: str | None = None,
    **notes: str
) -> Tables:
    """Publish cleaned tables as CSV in `folder`, with row counts as commit metadata, and return them as read back."""
    output = VersionedFolder(spark, folder)
    raw = load_tables_in_parallel(spark, raw)
    staging_path = output.new_path()
    expected_counts = row_counts(raw)
    write_csv_tables(
        spark, key_by_clean_name(clean_all(raw)), staging_path, compression
    )
    exported_tables = load_tables_in_parallel(
        spark, read_clean_csv(spark, staging_path, raw)
    )
    check_row_counts(expected_counts, exported_tables)
    output.commit(
        [staging_path],
        **notes,
        **{table.clean_name: str(count) for table, count in expected_counts.items()},
    )
    return exported_tables


def clean_to_parquet(spark: SparkSession, raw: Tables, folder: str) -> Tables:
    """Publish cleaned tables as Parquet in `folder` and return them as read back."""
    with VersionedFolder(spark, folder).draft() as staging_path:
        write_parquet_tables(spark, key_by_clean_name(clean_all(raw)), staging_path)
        exported_tables = read_clean_tables(spark, staging_path, raw)
        check_row_counts(row_counts(raw), exported_tables)
    return exported_tables


def cleaning_report(clean: Tables) -> DataFrame:
    """Report each cleaned table's shape, `null_timestamps` and `flagged_rows` (rows with any flag set)."""

    def summarize_table(table: Table, df: DataFrame) -> DataFrame:
        is_flagged = F.array_contains(F.array(F.lit(False), *table.flag_columns), True)
        return df.agg(
            *shape(df),
            null_cells(table.timestamp_columns).alias("null_timestamps"),
            F.count_if(is_flagged).alias("flagged_rows"),
        )

    return union_with_label(
        "table_name",
        {table.clean_name: summarize_table(table, df) for table, df in clean.items()},
    )
