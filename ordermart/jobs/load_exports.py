"""Load arbitrarily named CSV exports into clean tables in a warehouse folder or a database."""

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.jobs.load import append_load
from ordermart.operators.cleaning import clean_table
from ordermart.operators.profiling import content_totals
from ordermart.operators.reshape import union_all
from ordermart.sources.csv_files import read_csv, escape_glob_path
from ordermart.sources.scratch import working_tables
from ordermart.sources.table_sets import LazyTables, load_tables_in_parallel
from ordermart.sources.tables import Table
from ordermart.sources.warehouse import LoadTarget


def load_exports(
    spark: SparkSession, paths: Mapping[Table, str], target: LoadTarget
) -> dict[Table, int]:
    """Clean each table's CSV export, append it to `target` and return the row count per table.

    As in `append_load`, keys are validated first, an interrupted load is resumed, and a completed load is
    rejected, even if it is resubmitted under different file names.
    """
    # The load scans each table several times, so parse the CSV once and materialize it as a working table.
    with working_tables(spark, "load") as materialize_table:

        def read_and_clean(table: Table) -> DataFrame:
            return materialize_table(
                clean_table(
                    read_csv(spark, escape_glob_path(paths[table]), table.raw_schema),
                    table,
                )
            )

        return append_load(
            spark,
            load_tables_in_parallel(spark, LazyTables(paths, read_and_clean)),
            target,
        )


def load_report(paths: Mapping[Table, str], target: LoadTarget) -> DataFrame:
    """Return each table's `source_file` with its current `row_count` and `text_chars` in `target`."""

    def summarize_table(table: Table) -> DataFrame:
        source_file = F.lit(posixpath.basename(paths[table].rstrip("/"))).alias(
            "source_file"
        )
        totals = content_totals({table.clean_name: target.read(table)})
        return totals.select("table_name", source_file, "row_count", "text_chars")

    return union_all(map(summarize_table, paths))
