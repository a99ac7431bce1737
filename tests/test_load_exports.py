"""Tests for loading CSV exports with user-supplied file names."""

import pytest

from ordermart.jobs.guards import PrimaryKeyError
from ordermart.jobs.load import RepeatedLoadError
from ordermart.jobs.load_exports import load_exports, load_report
from ordermart.sources.tables import SELLERS
from ordermart.sources.warehouse import open_target


@pytest.fixture
def export(tmp_path):
    def write_export(name, *lines):
        (tmp_path / name).write_bytes(
            "\r\n".join([",".join(SELLERS.raw_schema.names), *lines, ""]).encode()
        )
        return {SELLERS: str(tmp_path / name)}

    return write_export


@pytest.fixture
def target(spark, tmp_path):
    return open_target(spark, str(tmp_path / "warehouse"), "named_exports")


def test_treats_file_name_literally_and_rejects_renamed_duplicate(
    spark, export, target
):
    line = 's1,1,"two\r\nlines",NO'
    paths = export("shops [1] {100%} é.csv", line)
    assert load_exports(spark, paths, target) == {SELLERS: 1}
    with pytest.raises(RepeatedLoadError):
        load_exports(spark, export("again.csv", line), target)
    assert load_report(paths, target).collect() == [
        ("sellers_clean", "shops [1] {100%} é.csv", 1, 14)
    ]


def test_duplicate_primary_key_aborts_load(spark, export, target):
    with pytest.raises(PrimaryKeyError):
        load_exports(spark, export("shops.csv", "s1,1,a,NO", "s1,2,b,SO"), target)
    assert target.read(SELLERS).isEmpty()


def test_rejects_file_name_ignored_by_spark(spark, export, target):
    with pytest.raises(ValueError, match="underscore"):
        load_exports(spark, export("_shops.csv", "s1,1,a,NO"), target)
