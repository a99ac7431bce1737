"""Run the full refresh, from raw CSV exports to the published star schema and the analytical query results.

Under the output folder, `exports/` holds the gzipped clean CSV files, `warehouse/` the loaded tables and
`analytics/` the query results. Each stage commits its output atomically and records which input it was
built from. Stages with unchanged input are skipped, so an interrupted run resumes at the unfinished
stage, reruns are idempotent, and new raw files trigger a full rebuild.
"""

import logging
from dataclasses import replace
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart import __version__
from ordermart.jobs.export import clean_to_csv
from ordermart.jobs.guards import check_primary_keys, check_row_counts
from ordermart.jobs.publish_star import publish_star
from ordermart.model.calendar import DEFAULT_CALENDAR, Calendar
from ordermart.model.slicers import exclude_orphan_payments
from ordermart.model.slicing import slice_measures
from ordermart.model.star import StarSchema, build_star, order_date_key
from ordermart.reports.analytics import ANALYTICAL_QUERIES
from ordermart.session import always_splitting_hot_keys
from ordermart.sources.csv_files import (
    FileNames,
    raw_csv_path,
    read_clean_csv,
    read_raw_csv,
)
from ordermart.sources.parquet_files import read_clean_tables, write_parquet_tables
from ordermart.sources.table_sets import key_by_clean_name, load_tables_in_parallel
from ordermart.sources.tables import CORE_TABLES, ORDERS
from ordermart.sources.versioned_folder import Version, VersionedFolder
from ordermart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Each refresh stores all rows twice and retains earlier versions, so both copies use high-ratio compression.
EXPORT_COMPRESSION = "gzip"
TABLE_COMPRESSION = "zstd"


def refresh(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    namespace: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    files: FileNames | None = None,
) -> StarSchema:
    """Refresh `output_folder` from the exports in `input_folder`, named by `files` (default: `raw_<table>.csv`).

    Returns the star schema published in the catalog `namespace`. Logs a warning if orders fall outside the calendar.
    """
    exports = _export(spark, input_folder, files, f"{output_folder}/exports")
    tables_path = _load(spark, exports, f"{output_folder}/warehouse")
    # Always publish: it copies no fact rows, and a new session's catalog may be empty.
    warehouse = Warehouse(spark, namespace, tables_path)
    warehouse.declare()
    star = publish_star(warehouse, calendar)
    # Pass the base tables of the fact views so that each query joins only the ones it needs.
    clean_tables = {table: warehouse.read(table) for table in CORE_TABLES}
    _analyse(
        replace(star, clean=clean_tables), tables_path, f"{output_folder}/analytics"
    )
    if out_of_range_count := count_orders_outside_calendar(
        warehouse.read(ORDERS), calendar
    ):
        logger.warning(
            "%d orders lie outside the calendar %s, and reports count them as undated.",
            out_of_range_count,
            calendar,
        )
    return star


def count_orders_outside_calendar(clean_orders: DataFrame, calendar: Calendar) -> int:
    """Count the orders with a non-null purchase date outside the calendar."""
    return clean_orders.filter(~calendar.contains(order_date_key())).count()


def read_refreshed_star(spark: SparkSession, output_folder: str) -> StarSchema:
    """Build the star schema from the loaded tables and the last refresh's calendar, without using the catalog."""
    tables_path = (
        VersionedFolder(spark, f"{output_folder}/warehouse").require_current().path
    )
    calendar = (
        VersionedFolder(spark, f"{output_folder}/analytics")
        .require_current()
        .notes["calendar"]
    )
    return build_star(
        spark, read_clean_tables(spark, tables_path), Calendar.parse(calendar)
    )


def yearly_headlines(star: StarSchema) -> DataFrame:
    """Summarize a refresh with yearly KPIs: orders, revenue, payments, delivery time and review score."""
    measures = (
        "total_orders",
        "total_revenue",
        "total_payment_value",
        "avg_delivery_days",
        "avg_review_score",
    )
    return slice_measures(star, measures, ["year"], exclude_orphan_payments(None))


def _export(
    spark: SparkSession, input_folder: str, files: FileNames | None, folder: str
) -> Version:
    output = VersionedFolder(spark, folder)
    source = _fingerprint(
        spark, [raw_csv_path(input_folder, table, files) for table in CORE_TABLES]
    )
    if _is_stale("export", output, source):
        clean_to_csv(
            spark,
            read_raw_csv(spark, input_folder, files=files),
            folder,
            EXPORT_COMPRESSION,
            source=source,
        )
    return output.require_current()


def _load(spark: SparkSession, exports: Version, folder: str) -> str:
    """Load the exports into Parquet, parsing them once. Validation reads the Parquet draft, which is cheaper."""
    output = VersionedFolder(spark, folder)
    source = basename(exports.path)
    if _is_stale("load", output, source):
        with output.draft(source=source) as draft_path:
            clean_tables = key_by_clean_name(
                load_tables_in_parallel(spark, read_clean_csv(spark, exports.path))
            )
            write_parquet_tables(
                spark, clean_tables, draft_path, compression=TABLE_COMPRESSION
            )
            loaded_tables = read_clean_tables(spark, draft_path)
            check_primary_keys(loaded_tables)
            check_row_counts(
                {
                    table: int(exports.notes[table.clean_name])
                    for table in loaded_tables
                },
                loaded_tables,
            )
    return output.require_current().path


def _analyse(star: StarSchema, tables: str, folder: str) -> None:
    output = VersionedFolder(star.spark, folder)
    source = f"{basename(tables)} in {star.calendar}"
    if _is_stale("analyse", output, source):
        with always_splitting_hot_keys(star.spark), output.draft(
            source=source, calendar=str(star.calendar)
        ) as draft_path:
            write_parquet_tables(
                star.spark,
                {query.__name__: query(star) for query in ANALYTICAL_QUERIES},
                draft_path,
            )


def _is_stale(stage: str, output: VersionedFolder, source: str) -> bool:
    version = output.current()
    is_stale = version is None or version.notes.get("source") != source
    logger.info(
        "%s stage %s for %s",
        "Running" if is_stale else "Skipping finished",
        stage,
        source,
    )
    return is_stale


def _fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Fingerprint the raw files' paths, sizes and modification times, plus the release of the cleaning rules."""
    files = spark.read.format("binaryFile").load(paths)
    count, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count} files, digest {digest}, release {__version__}"
