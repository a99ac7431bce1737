"""End-to-end CLI tests, from raw CSV files to query results."""

import shutil

import pytest

from ordermart.cli import PASSWORD_VARIABLE, main
from ordermart.sources.csv_files import write_csv_tables
from ordermart.sources.parquet_files import read_raw_tables
from ordermart.sources.table_sets import key_by_raw_name


@pytest.fixture(scope="module")
def exports(spark, small_dir, tmp_path_factory):
    export_dir = str(tmp_path_factory.mktemp("exports"))
    write_csv_tables(
        spark, key_by_raw_name(read_raw_tables(spark, small_dir)), export_dir
    )
    return export_dir


@pytest.fixture(scope="module")
def mart(exports, tmp_path_factory):
    """Build a mart whose calendar starts the day after the first order. Later commands must reuse that range."""
    mart_dir = str(tmp_path_factory.mktemp("mart"))
    assert (
        main(
            [
                "refresh",
                exports,
                mart_dir,
                "--namespace",
                "cli_test",
                "--calendar",
                "2017-01-11/2018-12-31",
            ]
        )
        == 0
    )
    return mart_dir


@pytest.fixture
def shown(spark, capsys):
    """Return a helper that runs a command and parses the printed table into rows, excluding the header."""

    def run_command(*args):
        capsys.readouterr()
        assert main(args) == 0
        lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            [cell.strip() for cell in line.strip("|").split("|")] for line in lines[1:]
        ]

    return run_command


def test_slice(mart, shown):
    where = (
        "--where",
        "year=2018",
        "customer_state=NO",
        "customer_state=SO",
        "customer_state=",
    )
    assert shown(
        "slice", mart, "total_revenue", "revenue_py", "--by", "year", *where
    ) == [["2018", "330.0", "50.0"]]


def test_sql(mart, shown):
    statement = (
        "SELECT count(*) FROM fact_orders JOIN dim_date ON date_key = order_date_key"
    )
    assert shown("sql", mart, statement) == [["5"]]


def test_dashboard_and_paths(spark, mart, shown, capsys):
    datasets = shown(
        "dashboard", mart, "--by-day", "--coverage", "2018-01-01/2018-03-31"
    )
    assert ["coverage_window_trend", "executive_summary", "3"] in datasets
    assert shown(
        "slice",
        mart,
        "total_revenue",
        "--snapshot",
        "--where",
        "customer_city=southport",
    ) == [["50.0"]]
    assert main(["paths", f"{mart}/dashboard/datasets"]) == 0
    assert (
        spark.read.parquet(f"{capsys.readouterr().out.strip()}/kpi_scorecard").count()
        == 10
    )


def test_queries_run_on_ingested_exports(exports, shown, tmp_path):
    assert ["raw_sellers", "2", "4", "4", "8"] in shown(
        "ingest", f"{exports}/", str(tmp_path)
    )
    assert shown("query", "date_order_violations", str(tmp_path)) == [["1", "2"]]


def test_accepts_custom_file_names_and_warns_on_orders_outside_calendar(
    exports, shown, tmp_path, caplog
):
    export_dir = shutil.copytree(
        exports, tmp_path / "exports", ignore=shutil.ignore_patterns("raw_sellers.csv")
    )
    (export_dir / "shops.txt").write_text(
        "seller_id,seller_zip_code_prefix,seller_city,seller_state\r\ns1,1,x,NO\r\n"
    )
    source = (str(export_dir), "--file", "sellers=shops.txt")
    assert ["raw_sellers", "1", "4", "0", "5"] in shown(
        "ingest", *source, str(tmp_path / "tables")
    )
    shown(
        "refresh",
        *source,
        str(tmp_path / "mart"),
        "--namespace",
        "own_names",
        "--calendar",
        "2018-01-01/2018-12-31",
    )
    assert shown(
        "sql", str(tmp_path / "mart"), "SELECT seller_city FROM dim_sellers"
    ) == [["x"]]
    assert "2 orders lie outside the calendar" in caplog.text


def test_load_into_database(exports, database, monkeypatch, capsys):
    url = "jdbc:example://made-up-host/db"
    options = {"user": "loader", "password": "made up for the test"}
    monkeypatch.setenv(PASSWORD_VARIABLE, options["password"])
    assert main(["load", exports, url, "--option", "user=loader"]) == 0
    assert ["order_items_clean", "7"] in map(
        str.split, capsys.readouterr().out.splitlines()
    )
    assert (
        database.tables["orders_clean"].filter("extreme_delivery_delay_flag").count()
        == 2
    )
    assert database.writes[-1] == (url, "append", options)


def test_load_into_directory_rejects_duplicate_load(spark, exports, tmp_path, capsys):
    assert [main(["load", exports, str(tmp_path)]) for _ in range(2)] == [0, 1]
    assert "loaded before" in capsys.readouterr().err
    assert spark.table("ordermart_loads.order_items_clean").count() == 7


def test_query_saves_result_as_parquet(spark, small_dir, tmp_path):
    assert (
        main(["query", "top_sellers", small_dir, "--save", str(tmp_path / "result")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


def test_update(messy_dir, shown, tmp_path):
    outcome_counts = dict(shown("update", messy_dir, str(tmp_path), "--append-only"))
    assert (
        dict(shown("update", messy_dir, str(tmp_path)))["inserted"]
        == outcome_counts["appended"]
    )


def test_history(small_dir, shown, tmp_path):
    assert ["o1", "1", "c1", "delivered"] in [
        row[:4] for row in shown("history", small_dir, str(tmp_path))
    ]


def test_audit(small_dir, shown, tmp_path):
    assert ["raw_orders", "extreme_delay", "6", "2"] in shown(
        "audit", small_dir, str(tmp_path)
    )


def test_stream(small_dir, shown, tmp_path):
    assert ["o1", "delivered", "150.0", "2", "4.5", "2"] in shown(
        "stream", "fact_orders", small_dir, str(tmp_path)
    )


@pytest.mark.parametrize(
    "what, entry",
    [("queries", "top_sellers"), ("measures", "orders_py"), ("columns", "year")],
)
def test_list(capsys, what, entry):
    assert main(["list", what]) == 0
    assert entry in capsys.readouterr().out.split()


def test_invalid_input_prints_error_and_exits_nonzero(spark, mart, tmp_path, capsys):
    error_cases = {
        "Unknown query": ["query", "profit", mart],
        "Unknown measures": ["slice", mart, "profit"],
        "There is no raw_": ["ingest", str(tmp_path / "missing"), str(tmp_path)],
        "Nothing has been published": ["dashboard", str(tmp_path)],
        "Path does not exist": ["refresh", str(tmp_path), str(tmp_path / "mart")],
    }
    for message, args in error_cases.items():
        assert main(args) == 1
        assert message in capsys.readouterr().err
