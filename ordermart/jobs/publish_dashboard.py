"""Write the datasets of all dashboard pages from one snapshot of the model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.jobs.snapshot import write_snapshot
from ordermart.model.calendar import Calendar
from ordermart.model.star import StarSchema
from ordermart.operators.reshape import union_with_label
from ordermart.reports.dashboard import (
    REQUIRED_ATTRIBUTES,
    COVERAGE_CALENDAR,
    PAGES,
    coverage_window_trend,
)
from ordermart.sources.parquet_files import write_parquet_tables
from ordermart.sources.table_sets import LazyTables, NamedTables
from ordermart.sources.versioned_folder import VersionedFolder

_DATASETS = {
    dataset.__name__: dataset for datasets in PAGES.values() for dataset in datasets
}


def publish_dashboard(
    star: StarSchema,
    folder: str,
    coverage: Calendar = COVERAGE_CALENDAR,
    partition_by_day: bool = False,
) -> NamedTables:
    """Replace the snapshot in `<folder>/model` and the datasets in `<folder>/datasets`.

    The datasets are committed atomically, so all pages show the same refresh. `coverage` is
    the date range of the revenue trend; see `write_snapshot` for `partition_by_day`.
    """
    snapshot = write_snapshot(
        star, f"{folder}/model", REQUIRED_ATTRIBUTES, partition_by_day
    )
    builders = _DATASETS | {
        coverage_window_trend.__name__: partial(coverage_window_trend, window=coverage)
    }
    datasets = LazyTables(builders, lambda name: builders[name](snapshot))
    with VersionedFolder(star.spark, f"{folder}/datasets").draft() as draft_path:
        stored_datasets = write_parquet_tables(star.spark, datasets, draft_path)
    return stored_datasets


def read_dashboard(spark: SparkSession, folder: str) -> NamedTables:
    """Return the current dashboard datasets, keyed by name."""
    path = VersionedFolder(spark, f"{folder}/datasets").require_current().path
    return LazyTables(_DATASETS, lambda name: spark.read.parquet(f"{path}/{name}"))


def dashboard_inventory(datasets: NamedTables) -> DataFrame:
    """Return one row per `dataset` with its `page` and `row_count`."""
    page_by_dataset = {
        builder.__name__: page
        for page, builders in PAGES.items()
        for builder in builders
    }
    row_counts = {
        name: df.agg(
            F.lit(page_by_dataset[name]).alias("page"), F.count("*").alias("row_count")
        )
        for name, df in datasets.items()
    }
    return union_with_label("dataset", row_counts)
