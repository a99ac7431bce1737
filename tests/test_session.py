"""Test Spark session defaults and concurrent job execution."""

import pytest

from ordermart.concurrency import run_concurrently
from ordermart.session import build_session


def test_explicit_config_overrides_defaults(spark, configure):
    skew_factor_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    configure({skew_factor_key: "9"})
    assert build_session().conf.get(skew_factor_key) == "9"


def test_run_concurrently_preserves_result_order_and_job_description(spark):
    def format_job_description(number):
        return (
            f"{spark.sparkContext.getLocalProperty('spark.job.description')} {number}"
        )

    spark.sparkContext.setJobDescription("nightly")
    try:
        assert run_concurrently(spark, format_job_description, range(20)) == [
            f"nightly {number}" for number in range(20)
        ]
    finally:
        spark.sparkContext.setJobDescription(None)


def test_run_concurrently_raises_only_after_all_calls_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda number: results.append(1 / number), range(20))
    assert len(results) == 19
