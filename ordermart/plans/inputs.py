"""Load raw Parquet tables as query inputs, either as cleaned tables or as a star schema."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ordermart.model.star import StarSchema, build_star
from ordermart.operators.cleaning import clean_all
from ordermart.sources.parquet_files import read_raw_tables
from ordermart.sources.table_sets import Tables
from ordermart.sources.tables import CORE_TABLES, ORDERS, Table


def load_clean_inputs(
    spark: SparkSession, data_dir: str, tables: Iterable[Table] = CORE_TABLES
) -> Tables:
    """Read the raw tables and clean them on the fly."""
    return clean_all(read_raw_tables(spark, data_dir, tables))


def load_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw orders and clean them on the fly."""
    return load_clean_inputs(spark, data_dir)[ORDERS]


def load_star_schema(spark: SparkSession, data_dir: str) -> StarSchema:
    """Build the star schema on the fly, using the default calendar."""
    return build_star(spark, load_clean_inputs(spark, data_dir))
