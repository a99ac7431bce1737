"""Convert raw CSV exports to Parquet so that profiling and quality checks do not have to reparse the CSV."""

from pyspark.sql import SparkSession

from ordermart.sources.csv_files import FileNames, csv_path, read_raw_csv
from ordermart.sources.folders import Folder
from ordermart.sources.parquet_files import read_raw_tables, write_parquet_tables
from ordermart.sources.table_sets import Tables, load_tables_in_parallel
from ordermart.sources.tables import RAW_TABLES


def ingest_csv(
    spark: SparkSession, input_dir: str, output_dir: str, files: FileNames | None = None
) -> Tables:
    """Convert `files` and any other `raw_<table>.csv` in `input_dir` to new `<output_dir>/raw_<table>.parquet` tables."""
    existing_paths = {
        f"{input_dir}/{name}" for name in Folder(spark, input_dir).names("raw_*")
    }
    tables = [
        table
        for table in RAW_TABLES
        if table in (files or {})
        or csv_path(input_dir, table.raw_name) in existing_paths
    ]
    if not tables:
        raise FileNotFoundError(f"There is no raw_<table>.csv in {input_dir}.")
    raw_tables = load_tables_in_parallel(
        spark, read_raw_csv(spark, input_dir, tables, files)
    )
    write_parquet_tables(
        spark,
        {f"{table.raw_name}.parquet": df for table, df in raw_tables.items()},
        output_dir,
    )
    return read_raw_tables(spark, output_dir, tables)
