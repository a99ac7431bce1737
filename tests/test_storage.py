"""Test CSV I/O, scratch storage, versioned folders and upsert tables."""

import csv
import io
import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from ordermart.sources import upsert_table
from ordermart.sources.csv_files import write_csv_tables, csv_path, read_csv
from ordermart.sources.scratch import materialize, new_scratch_path, working_tables
from ordermart.sources.tables import SELLERS
from ordermart.sources.upsert_table import UpsertTable
from ordermart.sources.versioned_folder import VersionedFolder
from tests.comparison import assert_same_rows
from tests.marketplaces import EDGE_CASE_STRINGS, make_df
from tests.test_scaling import iter_descendants, get_executed_plan

SELLERS_HEADER = ",".join(SELLERS.raw_schema.names)
KEY_VALUE_SCHEMA = "key string, value int"


def write_csv_file(output_dir: Path, text: str) -> str:
    path = output_dir / "sellers.csv"
    path.write_bytes(text.encode())
    return str(path)


def test_csv_round_trip_preserves_strings_numbers_and_timestamps(spark, tmp_path):
    rows = [
        (text, 0.1 + 0.2, datetime(2017, 10, 15, 0, 30), True, text)
        for text in EDGE_CASE_STRINGS
    ]
    rows += [("first", 1e-7, datetime(1, 1, 1), False, "last"), (None,) * 5]
    df = make_df(
        spark,
        "first string, x double, at timestamp_ntz, flag boolean, last string",
        rows,
    )
    write_csv_tables(spark, {"t": df}, str(tmp_path))
    assert_same_rows(
        read_csv(spark, csv_path(str(tmp_path), "t"), df.schema).collect(), rows
    )


@pytest.mark.parametrize(
    "line_breaks", ["\r\n", ""], ids=["with line breaks", "without"]
)
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, line_breaks):
    rng, characters = (
        random.Random(8),
        "a,\"'\\\t #\0\x1a\x85\ufeff\uffff\U0001f44d" + line_breaks,
    )

    def make_random_string():
        return "".join(rng.choices(characters, k=rng.randrange(7))) or None

    rows = [
        (make_random_string(), make_random_string(), make_random_string())
        for _ in range(20_000)
    ]
    df = make_df(spark, "a string, b string, c string", rows)
    write_csv_tables(spark, {"t": df}, str(tmp_path))
    assert_same_rows(
        read_csv(spark, csv_path(str(tmp_path), "t"), df.schema).collect(), rows
    )


def test_read_csv_parses_files_from_other_tools(spark, tmp_path):
    path = write_csv_file(
        tmp_path, f'\ufeff{SELLERS_HEADER}\r\ns1,01234,"a, ""b""\nc",NA\r\ns2,,"",\r\n'
    )
    assert sorted(read_csv(spark, path, SELLERS.raw_schema).collect()) == [
        ("s1", 1234, 'a, "b"\nc', "NA"),
        ("s2", None, None, None),
    ]
    assert read_csv(spark, f"{tmp_path}/*.csv").dtypes[1] == (
        "seller_zip_code_prefix",
        "int",
    )


@pytest.mark.parametrize("split_bytes", [700, 1_000_000])
@pytest.mark.parametrize(
    "cities",
    [(*EDGE_CASE_STRINGS, "\n\n", "a\r\n" * 900), ('a, "b"', "a\rb")],
    ids=["LF", "no LF"],
)
@pytest.mark.parametrize(
    "ends", [["\n"], ["\r\n"], ["\n", "\r\n", "\r\n"]], ids=["LF", "CRLF", "mixed"]
)
def test_read_csv_returns_same_rows_for_any_split_size(
    spark, tmp_path, configure, split_bytes, cities, ends
):
    configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (f"s{n}", n, city, "NO") for n, city in enumerate([" city\\"] * 200 + [*cities])
    ]
    buffer = io.StringIO()
    for index, row in enumerate([SELLERS.raw_schema.names, *rows]):
        csv.writer(
            buffer, lineterminator=ends[index % len(ends)], quoting=csv.QUOTE_MINIMAL
        ).writerow(row)
    sellers = read_csv(
        spark, write_csv_file(tmp_path, buffer.getvalue()), SELLERS.raw_schema
    )
    actual_rows = sellers.select("*", F.spark_partition_id()).collect()
    assert_same_rows([row[:-1] for row in actual_rows], rows)
    assert len({row[-1] for row in actual_rows}) > 2 or split_bytes > len(
        buffer.getvalue()
    )


def write_multiline_sellers_csv(
    output_dir: Path, every: int
) -> tuple[str, list[tuple]]:
    rows = [
        (f"s{n}", n, "one line" if n % every else "on\nthree\nlines", "NO")
        for n in range(1_000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([SELLERS.raw_schema.names, *rows])
    return write_csv_file(output_dir, buffer.getvalue()), rows


def test_read_csv_shuffles_only_multiline_records_without_materializing_lines(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "4000"})
    path, rows = write_multiline_sellers_csv(tmp_path, every=500)
    sellers = read_csv(spark, path, SELLERS.raw_schema)
    stages = [
        node
        for node in iter_descendants(get_executed_plan(sellers))
        if node.nodeName() == "ShuffleQueryStage"
    ]
    assert (
        sum(
            stage.shuffle().metrics().apply("shuffleRecordsWritten").value()
            for stage in stages
        )
        <= 6
    )
    assert spark.read.parquet(*sellers.inputFiles()).count() < 10
    assert_same_rows(sellers.collect(), rows)


def test_read_csv_preserves_records_across_files_batches_and_split_size_changes(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "7001",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    configure(
        {
            "spark.sql.files.maxPartitionNum": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    path, rows = write_multiline_sellers_csv(tmp_path, every=1)
    (tmp_path / "again.csv").write_bytes(Path(path).read_bytes())
    sellers = read_csv(spark, str(tmp_path), SELLERS.raw_schema)
    configure({"spark.sql.files.maxPartitionBytes": "1234"})
    assert_same_rows(sellers.collect(), rows * 2)


def test_read_csv_keeps_data_row_matching_header(spark, tmp_path):
    path = write_csv_file(tmp_path, '"a",b\na,b\n\nc,d')
    assert_same_rows(read_csv(spark, path).collect(), [("a", "b"), ("c", "d")])


@pytest.mark.parametrize(
    "text, message",
    # Synthetic test files, intentionally malformed.
    [
        (f"{SELLERS_HEADER}\ns1,not a number,city,NO\n", "MALFORMED"),
        (f"{SELLERS_HEADER}\ns1,1,city\n", "MALFORMED"),
        (f"{SELLERS_HEADER}\n   \n", "MALFORMED"),
        (
            "seller_id,seller_zip_code_prefix,seller_state,seller_city\ns1,1,NO,city\n",
            "expected header",
        ),
        (f'{SELLERS_HEADER}\ns1,1,"city,NO\ns2,2,city,NO\n', "unclosed quote"),
        (
            f'{SELLERS_HEADER}\ns1,1,5" city,NO\ns2,2,7" city,NO\n',
            "inside an unquoted value",
        ),
    ],
    ids=[
        "wrong type",
        "short row",
        "line of spaces",
        "swapped columns",
        "unclosed quote",
        "stray quotes",
    ],
)
def test_read_csv_raises_on_malformed_file(spark, tmp_path, text, message):
    with pytest.raises(Exception, match=message):
        read_csv(spark, write_csv_file(tmp_path, text), SELLERS.raw_schema).collect()


def fake_session(master, checkpoint_dir=None):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_paths_are_unique_and_under_shared_checkpoint_dir():
    session = fake_session("yarn", "hdfs://shared/checkpoints/")
    first_path = new_scratch_path(session, "job")
    second_path = new_scratch_path(session, "job")
    assert first_path.startswith("hdfs://shared/checkpoints/ordermart/job-")
    assert first_path != second_path


def test_scratch_path_falls_back_to_local_dir_only_in_local_mode():
    local_session = fake_session("local[2]")
    assert (
        Path(new_scratch_path(local_session, "job").removeprefix("file://"))
        .parents[1]
        .is_dir()
    )
    local_session.sparkContext.setCheckpointDir.assert_not_called()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_session("yarn"), "job")


def test_working_tables_are_cleaned_up_on_error(spark):
    with pytest.raises(ZeroDivisionError), working_tables(spark, "test") as store:
        files = [
            Path(file.removeprefix("file://"))
            for file in store(spark.range(3)).inputFiles()
        ]
        assert all(file.exists() for file in files)
        raise ZeroDivisionError
    assert not any(file.exists() for file in files)


def test_materialized_rows_are_read_from_files(spark):
    df = materialize(spark.range(3), "numbers")
    assert df.inputFiles()
    assert_same_rows(df.collect(), [(0,), (1,), (2,)])


def test_latest_version_is_current(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    assert folder.current() is None
    with pytest.raises(FileNotFoundError):
        folder.require_current()
    for version in range(19):
        with folder.draft(number=str(version)) as path:
            Path(path).mkdir()
        current = VersionedFolder(spark, str(tmp_path)).require_current()
        assert (current.path, current.notes) == (path, {"number": str(version)})
    assert len(folder.unused_paths()) == 18


def test_failed_draft_is_not_committed(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with folder.draft() as committed_path:
        Path(committed_path).mkdir()
    with pytest.raises(KeyboardInterrupt), folder.draft() as failed_path:
        Path(failed_path).mkdir()
        raise KeyboardInterrupt
    assert folder.require_current().path == committed_path
    assert folder.unused_paths() == [failed_path]


def test_upsert_inserts_updates_and_deletes_rows(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    assert not table.exists()
    table.upsert(
        make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 1), ("c", 1), (None, 1)])
    )
    initial_df = table.read()
    table.upsert(
        make_df(spark, KEY_VALUE_SCHEMA, [("a", None), (None, 2), ("d", 2)]),
        make_df(spark, "key string", [("b",), ("c",)]),
    )
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("c", 3), (None, 3)]))
    assert_same_rows(
        table.read().collect(), [("a", None), ("c", 3), ("d", 2), (None, 3)]
    )
    assert {row.value for row in initial_df.collect()} == {1}


def test_compaction_rewrites_base_only_when_changes_are_large(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upsert_table, "MAX_CHANGE_SETS", 3)
    table = UpsertTable(spark, str(tmp_path), ["key"], "value")
    folder = VersionedFolder(spark, str(tmp_path))
    expected = {str(n): 0 for n in range(100)}
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, expected.items()))
    base_path = folder.require_current().path

    def upsert_and_verify(keys, value):
        expected.update(dict.fromkeys(map(str, keys), value))
        deleted_key = str(100 - value)
        del expected[deleted_key]
        table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, [(str(key), value) for key in keys]),
            make_df(spark, "key string", [(deleted_key,)]),
        )
        assert_same_rows(table.read().collect(), expected.items())
        assert len(folder.require_current().paths) <= 3

    for value in range(1, 5):
        upsert_and_verify([0, value], value)
    assert folder.require_current().paths[0] == base_path
    upsert_and_verify(range(40), 5)
    assert folder.require_current().path != base_path


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("0", 1)]))
    failing_df = spark.range(8).selectExpr(
        "string(id) AS key", "int(1 / (id - 7)) AS value"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(failing_df)
    assert table.read().collect() == [("0", 1)]
