"""Working space on storage that every executor shares, under `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from ordermart.session import is_local
from ordermart.sources.folders import Folder
from ordermart.sources.parquet_files import write_parquet

Materializer = Callable[[DataFrame], DataFrame]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch folder path."""
    return f"{_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch table to avoid recomputation, truncate lineage and survive executor loss."""
    return write_parquet(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def working_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch path and delete it recursively on exit."""
    root = _scratch_root(spark)
    with Folder(spark, root).temporary_subfolder(label) as name:
        yield f"{root}/{name}/work"


@contextmanager
def working_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes intermediate results to scratch tables, which are deleted on exit."""
    with working_folder(spark, label) as folder:
        yield lambda rows: write_parquet(rows, f"{folder}/{uuid.uuid4().hex}")


def _scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"{(checkpoint_dir or _local_root()).rstrip('/')}/ordermart"


@cache
def _local_root() -> str:
    return f"file://{tempfile.mkdtemp(prefix='ordermart-')}"
