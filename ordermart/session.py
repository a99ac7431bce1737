"""Spark session setup for the CLI and the tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# Cluster settings and those passed to `spark-submit` take precedence over these defaults.
_DEFAULT_CONFIG = {
    # Rows with the same key compress so well that Spark's 256 MB default would detect skew too late.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # Lets an aggregation reuse a join's partitioning, adding an extra shuffle only when the join is skewed.
    FORCE_SKEW_JOIN_KEY: "true",
    # Use a shuffled hash join, avoiding the sort, when every partition of the smaller side is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`.

    The library also works with an externally created session: results do not depend on these
    settings, the session time zone or the number of partitions.
    """
    builder = SparkSession.builder.appName("ordermart").config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in filter_unset_settings(
        spark, _DEFAULT_CONFIG | get_local_settings(spark)
    ).items():
        spark.conf.set(key, value)
    return spark


def get_local_settings(spark: SparkSession) -> dict[str, str]:
    """Return local-mode settings: one shuffle partition per core, as Spark's default of 200 is mostly overhead."""
    return (
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the `settings` that are not explicitly set in the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def always_splitting_hot_keys(spark: SparkSession) -> Iterator[None]:
    """Temporarily force skew join optimization, unless `FORCE_SKEW_JOIN_KEY` is already explicitly set."""
    temp_settings = filter_unset_settings(spark, {FORCE_SKEW_JOIN_KEY: "true"})
    for key, value in temp_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in temp_settings:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"
