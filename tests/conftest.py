"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter, SparkSession

from ordermart.model.star import StarSchema
from ordermart.plans.inputs import load_clean_inputs, load_star_schema
from ordermart.session import build_session
from ordermart.sources.table_sets import Tables
from tests.marketplaces import (
    Marketplace,
    generate_dirty_marketplace,
    make_six_order_marketplace,
    write_marketplace,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session in a daylight saving time zone; results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # The same plans run on several datasets, so keep their generated code cached.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to a sample dataset of a few thousand generated orders."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def store(tmp_path_factory: pytest.TempPathFactory) -> Callable[[Marketplace], str]:
    """Return a function that writes a marketplace to a new directory as raw Parquet tables."""
    return lambda marketplace: write_marketplace(
        marketplace, tmp_path_factory.mktemp("marketplace")
    )


@pytest.fixture(scope="session")
def small_dir(store) -> str:
    return store(make_six_order_marketplace())


@pytest.fixture(scope="session")
def messy_dir(store) -> str:
    return store(generate_dirty_marketplace())


@pytest.fixture(scope="session")
def empty_dir(store) -> str:
    return store({})


@pytest.fixture(scope="session")
def small_clean(spark, small_dir) -> Tables:
    return load_clean_inputs(spark, small_dir)


@pytest.fixture(scope="session")
def small_star(spark, small_dir) -> StarSchema:
    return load_star_schema(spark, small_dir)


@pytest.fixture(scope="session")
def messy_star(spark, messy_dir) -> StarSchema:
    return load_star_schema(spark, messy_dir)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def database(spark, monkeypatch) -> SimpleNamespace:
    """Replace Spark's JDBC reader and writer with in-memory fakes so that no database is needed."""
    tables, writes = {}, []

    def fake_jdbc_write(writer, url, name, mode, options):
        df = spark.createDataFrame(writer._df.toArrow(), writer._df.schema)
        tables[name] = tables[name].union(df) if name in tables else df
        writes.append((url, mode, options))

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_jdbc_write)
    monkeypatch.setattr(
        DataFrameReader, "jdbc", lambda reader, url, name, **options: tables[name]
    )
    return SimpleNamespace(tables=tables, writes=writes)
