"""Exporting, loading, publishing and refreshing: run twice, stopped halfway, and given bad data."""

import os
import uuid
from pathlib import Path
from unittest.mock import Mock

import pytest

from ordermart.jobs import export, refresh
from ordermart.jobs.guards import PrimaryKeyError, RowCountError, row_counts
from ordermart.jobs.load import RepeatedLoadError, UnfinishedLoadError, append_load
from ordermart.jobs.publish_dashboard import (
    dashboard_inventory,
    publish_dashboard,
    read_dashboard,
)
from ordermart.jobs.publish_star import model_inventory, publish_star
from ordermart.jobs.snapshot import check_relationships, read_snapshot, write_snapshot
from ordermart.model.calendar import Calendar
from ordermart.model.relationships import REPORT_COLUMNS
from ordermart.model.star import STAR_COLUMNS, build_star
from ordermart.plans.catalog import load_all_sql
from ordermart.plans.inputs import load_clean_inputs
from ordermart.plans.jobs import queries
from ordermart.reports.analytics import ANALYTICAL_QUERIES
from ordermart.session import FORCE_SKEW_JOIN_KEY
from ordermart.sources.csv_files import write_csv_tables, read_clean_csv
from ordermart.sources.parquet_files import read_raw_tables
from ordermart.sources.table_sets import key_by_raw_name
from ordermart.sources.tables import (
    CORE_TABLES,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDERS,
    SELLERS,
)
from ordermart.sources.versioned_folder import VersionedFolder
from ordermart.sources.warehouse import (
    JdbcWarehouse,
    Warehouse,
    build_partition_predicates,
)
from tests.comparison import assert_same_result, assert_same_rows, connect_duckdb
from tests.marketplaces import make_df, make_raw_df, make_six_order_marketplace

EXPECTED_SIX_ORDER_KPIS = [
    (2017, 2, 200, 200, 33.5, 3.25),
    (2018, 4, 330, 300, 130 / 3, 1.5),
]


class Stop(Exception):
    """Stands for the job being killed."""


@pytest.fixture
def namespace():
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def warehouse(spark, namespace, tmp_path):
    return Warehouse(spark, namespace, str(tmp_path / "the team's warehouse"))


@pytest.fixture(scope="module")
def as_csv(spark, tmp_path_factory):
    """Turns a folder of raw Parquet tables into a folder of raw CSV exports."""

    def convert(data_dir):
        folder = str(tmp_path_factory.mktemp("exports"))
        write_csv_tables(
            spark, key_by_raw_name(read_raw_tables(spark, data_dir)), folder
        )
        return folder

    return convert


@pytest.fixture(scope="module")
def small_csv(as_csv, small_dir):
    return as_csv(small_dir)


def get_current_version_path(spark, folder):
    return VersionedFolder(spark, str(folder)).require_current().path


def get_stored_row_counts(warehouse, tables=CORE_TABLES):
    return row_counts({table: warehouse.read(table) for table in tables})


def test_a_second_export_replaces_the_first(spark, messy_dir, small_dir, tmp_path):
    for data_dir in (messy_dir, small_dir):
        export.clean_to_csv(
            spark, read_raw_tables(spark, data_dir, [ORDERS]), str(tmp_path)
        )
    assert (
        read_clean_csv(spark, get_current_version_path(spark, tmp_path))[ORDERS].count()
        == 6
    )
    (file,) = Path(get_current_version_path(spark, tmp_path)).glob(
        "orders_clean.csv/*.csv"
    )
    assert file.read_text().startswith(
        ",".join(ORDERS.clean_schema.names) + "\no1,c1,delivered,2017-01-10 10:00:00,"
    )


@pytest.mark.parametrize("job", [export.clean_to_csv, export.clean_to_parquet])
def test_an_export_that_loses_rows_is_not_published(
    spark, small_dir, small_clean, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(
        export, "clean_all", lambda raw: {ORDERS: small_clean[ORDERS].limit(5)}
    )
    with pytest.raises(RowCountError, match="orders went from 6 to 5 rows"):
        job(spark, read_raw_tables(spark, small_dir, [ORDERS]), str(tmp_path))
    assert VersionedFolder(spark, str(tmp_path)).current() is None


def test_a_load_with_new_keys_is_added_and_any_other_is_refused_whole(
    spark, small_clean, warehouse
):
    def load(*seller_ids):
        sellers = make_raw_df(
            spark, SELLERS, [{"seller_id": seller_id} for seller_id in seller_ids]
        )
        return append_load(
            spark, {ORDER_ITEMS: small_clean[ORDER_ITEMS], SELLERS: sellers}, warehouse
        )

    assert load("a", "b") == {ORDER_ITEMS: 7, SELLERS: 2}
    for bad_keys in (["c", "a"], ["c", "c"], ["c", None]):
        with pytest.raises(PrimaryKeyError, match="sellers.seller_id"):
            load(*bad_keys)
    assert load("A") == {ORDER_ITEMS: 7, SELLERS: 1}
    assert get_stored_row_counts(warehouse, [ORDER_ITEMS, SELLERS]) == {
        ORDER_ITEMS: 14,
        SELLERS: 3,
    }


def test_a_fresh_catalog_finds_the_stored_rows_also_by_a_relative_path(
    spark, small_clean, warehouse
):
    append_load(spark, {ORDERS: small_clean[ORDERS]}, warehouse)
    relative_path = os.path.relpath(warehouse.location.removeprefix("file:"))
    reopened = Warehouse(spark, f"{warehouse.namespace}_again", relative_path)
    reopened.declare([ORDERS])
    assert_same_rows(reopened.read(ORDERS).collect(), small_clean[ORDERS].collect())


def test_a_repeated_load_is_refused_even_without_keys_and_in_another_order(
    spark, small_clean, warehouse
):
    items = small_clean[ORDER_ITEMS]
    append_load(spark, {ORDER_ITEMS: items}, warehouse)
    with pytest.raises(RepeatedLoadError):
        append_load(spark, {ORDER_ITEMS: items.repartition(3)}, warehouse)
    assert warehouse.read(ORDER_ITEMS).count() == 7


@pytest.mark.parametrize(
    "stop_at, rows_written", [(ORDERS, 0), (ORDER_ITEMS, 9), (ORDER_PAYMENTS, 6)]
)
def test_a_stopped_load_is_finished_with_each_row_once(
    spark, small_clean, warehouse, stop_at, rows_written
):
    load = {table: small_clean[table] for table in (ORDERS, ORDER_PAYMENTS)}
    load[ORDER_ITEMS] = small_clean[ORDER_ITEMS].union(small_clean[ORDER_ITEMS])

    def append_then_stop(table, rows):
        warehouse.append(table, rows.limit(rows_written) if table == stop_at else rows)
        if table == stop_at:
            raise Stop

    with pytest.raises(Stop):
        append_load(spark, load, Mock(wraps=warehouse, append=append_then_stop))
    with pytest.raises(UnfinishedLoadError):
        append_load(spark, {SELLERS: small_clean[SELLERS]}, warehouse)
    assert append_load(spark, load, warehouse) == {
        ORDERS: 6,
        ORDER_PAYMENTS: 6,
        ORDER_ITEMS: 14,
    }
    for table, rows in load.items():
        assert_same_rows(warehouse.read(table).collect(), rows.collect())


def test_a_database_load_appends_through_sparks_jdbc_writer(
    spark, small_clean, database
):
    url = "jdbc:example://made-up-host/db"
    sellers = small_clean[SELLERS]
    target = JdbcWarehouse(spark, url, {"batchsize": "500"})
    assert append_load(spark, {SELLERS: sellers}, target) == {SELLERS: 2}
    with pytest.raises(RepeatedLoadError):
        append_load(spark, {SELLERS: sellers}, target)
    with pytest.raises(PrimaryKeyError):
        append_load(spark, {SELLERS: sellers.limit(1)}, target)
    assert_same_rows(database.tables["sellers_clean"].collect(), sellers.collect())
    assert all(
        call == (url, "append", {"batchsize": "500"}) for call in database.writes
    )


def test_key_ranges_cover_every_row_once(spark):
    keys = make_df(
        spark, "id string", [(key,) for key in (None, "", "a", "b", "ba", "it's", "z")]
    )
    parts = [
        keys.filter(condition).collect()
        for condition in build_partition_predicates("id", ["b", "it's"])
    ]
    assert [[row.id for row in part] for part in parts] == [
        [None, "", "a"],
        ["b", "ba"],
        ["it's", "z"],
    ]


def test_only_external_tables_are_replaced(spark, warehouse):
    warehouse.replace_table("numbers", spark.range(5))
    warehouse.replace_table("numbers", spark.range(2).toDF("renamed"))
    assert_same_rows(
        spark.table(warehouse.qualified("numbers")).select("renamed").collect(),
        [(0,), (1,)],
    )
    spark.range(3).write.saveAsTable(warehouse.qualified("managed"))
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.replace_table("managed", spark.range(1))


def test_a_namespace_must_be_a_plain_name(spark):
    with pytest.raises(ValueError, match="plain namespace"):
        Warehouse(spark, "two words", "anywhere")


def test_the_published_views_hold_the_same_rows_as_the_star(
    spark, messy_dir, messy_star, warehouse
):
    append_load(spark, load_clean_inputs(spark, messy_dir), warehouse)
    publish_star(warehouse, Calendar.of_years(2000, 2000))
    for _ in range(2):
        publish_star(warehouse)
    assert (
        len(list(Path(warehouse.location.removeprefix("file:")).glob("dim_date-*")))
        == 2
    )
    other_session = spark.newSession()
    for name in STAR_COLUMNS:
        published = other_session.sql(f"SELECT * FROM {warehouse.namespace}.{name}")
        assert published.dtypes == messy_star[name].dtypes
        assert_same_rows(published.collect(), messy_star[name].collect())
    assert ("dim_date", "table", 1_096, 8) in model_inventory(warehouse).collect()


def test_building_the_star_again_replaces_its_objects(spark, small_dir):
    first = queries.build_star_schema(spark, small_dir).collect()
    namespaces = spark.catalog.listDatabases()
    assert_same_rows(queries.build_star_schema(spark, small_dir).collect(), first)
    assert spark.catalog.listDatabases() == namespaces
    assert all(
        spark.sql(f"FROM {row.object_name}").count() == row.row_count for row in first
    )


def test_a_snapshot_replaces_the_last_and_has_the_calculated_columns(
    spark, messy_star, small_clean, tmp_path
):
    calendar = Calendar.of_years(2017, 2018)
    write_snapshot(messy_star, str(tmp_path))
    write_snapshot(build_star(spark, small_clean, calendar), str(tmp_path))
    snapshot = read_snapshot(spark, str(tmp_path))
    assert (snapshot.calendar, snapshot["fact_orders"].count()) == (calendar, 6)
    assert sum(map(len, REPORT_COLUMNS.values())) == 8
    assert all(
        snapshot[name].columns == [*STAR_COLUMNS[name], *added]
        for name, added in REPORT_COLUMNS.items()
    )


def test_a_repeated_dimension_key_breaks_its_relationship(spark, small_clean):
    sellers = small_clean[SELLERS]
    links = check_relationships(
        build_star(spark, {**small_clean, SELLERS: sellers.union(sellers)})
    ).collect()
    assert [link for link in links if not link.many_to_one] == [
        ("fact_order_items", "seller_id", "dim_sellers", 6, 0, 0, False)
    ]


def test_published_datasets_replace_the_last_and_match_their_sql(
    spark, small_star, messy_star, messy_dir, tmp_path
):
    for star in (small_star, messy_star):
        publish_dashboard(star, str(tmp_path))
    datasets = read_dashboard(spark, str(tmp_path))
    database = connect_duckdb(messy_dir)
    sql = load_all_sql()
    inventory = dashboard_inventory(datasets).collect()
    assert len(inventory) == 15
    for name, _, row_count in inventory:
        stored = datasets[name].toArrow()
        assert_same_result(stored, database.sql(sql[name]))
        assert row_count == len(stored)


def test_an_empty_dataset_is_listed_with_no_rows(spark, empty_dir):
    inventory = queries.publish_dashboard(spark, empty_dir).collect()
    assert ("payment_mix", "sales_performance", 0) in inventory
    assert ("kpi_scorecard", "executive_summary", 15) in inventory


def test_a_refresh_carries_on_after_a_stop_in_any_stage(
    spark, small_csv, small_dir, namespace, tmp_path, monkeypatch
):
    def run():
        return refresh.refresh(spark, small_csv, str(tmp_path), namespace)

    def versions():
        stages = ("exports", "warehouse", "analytics")
        return [
            VersionedFolder(spark, str(tmp_path / stage)).current() for stage in stages
        ]

    stop = Mock(side_effect=Stop, __name__="stop")
    stops = [
        (export, "check_row_counts", stop, 0),
        (refresh, "check_row_counts", stop, 1),
        (refresh, "publish_star", stop, 2),
        (refresh, "ANALYTICAL_QUERIES", [stop], 2),
    ]
    finished = []
    for module, step, replacement, stages_done in stops:
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(module, step, replacement)
            run()
        assert versions()[: len(finished)] == finished
        finished = [version for version in versions() if version]
        assert len(finished) == stages_done

    run()
    complete = versions()
    assert complete[:2] == finished
    assert_same_rows(refresh.yearly_headlines(run()).collect(), EXPECTED_SIX_ORDER_KPIS)
    assert versions() == complete
    for query in ANALYTICAL_QUERIES:
        stored = spark.read.parquet(f"{complete[2].path}/{query.__name__}").toArrow()
        assert_same_result(
            stored, connect_duckdb(small_dir).sql(load_all_sql()[query.__name__])
        )


def test_a_refresh_packs_its_copies_and_spares_shuffles_in_any_session(
    spark, small_csv, namespace, tmp_path, monkeypatch
):
    def conditions(star):
        seen.append((star.clean is not None, star.spark.conf.get(FORCE_SKEW_JOIN_KEY)))
        return star.spark.range(1)

    seen, plain_session = [], spark.newSession()
    monkeypatch.setattr(refresh, "ANALYTICAL_QUERIES", [conditions])
    refresh.refresh(plain_session, small_csv, str(tmp_path), namespace)
    for stage, suffixes in (("exports", ".csv.gz"), ("warehouse", ".zstd.parquet")):
        assert {
            "".join(file.suffixes)
            for file in tmp_path.glob(f"{stage}/*/*_clean*/part-*")
        } == {suffixes}
    assert seen == [(True, "true")]
    assert plain_session.conf.get(FORCE_SKEW_JOIN_KEY, None) is None


def test_new_exports_replace_the_tables_unless_their_keys_are_broken(
    spark, small_csv, as_csv, store, namespace, tmp_path
):
    def published_orders():
        return spark.table(f"{namespace}.fact_orders").count()

    refresh.refresh(spark, small_csv, str(tmp_path), namespace)
    marketplace = make_six_order_marketplace()
    marketplace[ORDERS].append({"order_id": "o1"})
    with pytest.raises(PrimaryKeyError):
        refresh.refresh(spark, as_csv(store(marketplace)), str(tmp_path), namespace)
    assert published_orders() == 6
    marketplace[ORDERS][-1] = {"order_id": "o7"}
    refresh.refresh(spark, as_csv(store(marketplace)), str(tmp_path), namespace)
    assert (
        published_orders()
        == refresh.read_refreshed_star(spark, str(tmp_path))["fact_orders"].count()
        == 7
    )
