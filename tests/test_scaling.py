"""Test physical plans with broadcast joins disabled and one hot key on a third of the rows."""

import re
import shutil
from collections.abc import Iterator
from contextlib import redirect_stdout
from io import StringIO

import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F

from ordermart.concurrency import run_concurrently
from ordermart.jobs.load import append_load
from ordermart.jobs.locations import store_zip_locations
from ordermart.jobs.monthly_summary import MonthlySummary
from ordermart.jobs.order_history import OrderHistory
from ordermart.jobs.order_updates import OrderStore
from ordermart.jobs.publish_star import publish_star
from ordermart.jobs.refresh import yearly_headlines
from ordermart.jobs.snapshot import read_snapshot, write_snapshot
from ordermart.model.slicing import slice_measures
from ordermart.operators.cleaning import flag_shared_review_id
from ordermart.operators.joins import lookup
from ordermart.plans.catalog import discover_queries
from ordermart.plans.inputs import load_clean_inputs, load_star_schema
from ordermart.reports.analytics import ANALYTICAL_QUERIES
from ordermart.session import FORCE_SKEW_JOIN_KEY
from ordermart.sources.parquet_files import read_raw_table, read_raw_tables
from ordermart.sources.tables import (
    EXPORTED_TABLES,
    ORDER_ITEMS,
    ORDER_REVIEWS,
    ORDER_UPDATES,
    ORDERS,
    TEXT,
)
from ordermart.sources.warehouse import Warehouse
from ordermart.streaming.landing import read_landing_stream
from ordermart.streaming.revenue import start_daily_revenue_stream
from tests.background import started_cases
from tests.marketplaces import make_raw_df

QUERIES = discover_queries()
READ_ONLY_TOPICS = (
    "analytics",
    "dashboard",
    "findings",
    "measures",
    "profiling",
    "quality",
    "star",
)
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[-2] in READ_ONLY_TOPICS
]
MATERIALIZING_QUERIES = (
    "append_new_orders",
    "approx_unique_customers",
    "audit_raw_records",
    "delivery_by_distance",
    "delivery_days_model",
    "describe_numeric",
    "incremental_monthly_refresh",
    "low_review_model",
    "merge_order_updates",
    "order_history",
    "publish_dashboard",
    "refresh_report_model",
    "repeat_purchase_loyalty",
    "review_bundles",
    "stream_daily_revenue",
)

# Lower the thresholds so that Spark plans a few thousand rows like a large table.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.files.minPartitionNum": "6",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
}

# A shuffle of at least LARGE_SHUFFLE_ROWS rows is skewed if any partition's share of the bytes exceeds SKEW_THRESHOLD.
LARGE_SHUFFLE_ROWS = 3_000
SKEW_THRESHOLD = 0.1


@pytest.fixture(scope="module")
def large(spark):
    session = spark.newSession()
    for key, value in LARGE_SCALE_CONFIG.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="module")
def hot_dir(spark, sample_dir, tmp_path_factory):
    """Write the sample tables with a hot key on a third of the rows of each ID column, except primary keys."""
    output_dir = str(tmp_path_factory.mktemp("hot"))
    raw_tables = read_raw_tables(spark, sample_dir, (*EXPORTED_TABLES, ORDER_UPDATES))
    hot_keys = {
        table.primary_key: df.first()[0]
        for table, df in raw_tables.items()
        if table.primary_key
    }
    for table, df in raw_tables.items():
        for seed, field in enumerate(table.fields):
            if (
                field.type == TEXT
                and field.name.endswith("_id")
                and field.name != table.primary_key
            ):
                skewed_id = F.when(
                    F.rand(seed) < 1 / 3, hot_keys.get(field.name, "hot")
                ).otherwise(F.col(field.name))
                df = df.withColumn(field.name, skewed_id)
        df.repartition(6).write.parquet(f"{output_dir}/{table.raw_name}.parquet")
    return output_dir


@pytest.fixture(scope="module")
def executed_plans(request, large, hot_dir):
    with started_cases(
        request, lambda name: get_executed_plan(QUERIES[name](large, hot_dir))
    ) as plans:
        yield plans


def get_executed_plan(df: DataFrame) -> JavaObject:
    df.collect()
    return df._jdf.queryExecution().executedPlan()


def children(node: JavaObject) -> list[JavaObject]:
    if node.nodeName() == "AdaptiveSparkPlan":
        return [node.executedPlan()]
    if node.nodeName().endswith("QueryStage"):
        return [node.plan()]
    return [node.children().apply(index) for index in range(node.children().size())]


def iter_descendants(node: JavaObject) -> Iterator[JavaObject]:
    for child in children(node):
        yield child
        yield from iter_descendants(child)


def find_skewed_shuffles(node: JavaObject, skew_handled: bool = False) -> Iterator[str]:
    """Yield a description of each large, skewed shuffle that AQE did not split."""
    if (
        node.nodeName() == "ShuffleQueryStage"
        and not skew_handled
        and node.mapStats().isDefined()
    ):
        sizes = list(node.mapStats().get().bytesByPartitionId())
        row_count = node.shuffle().metrics().apply("shuffleRecordsWritten").value()
        if row_count >= LARGE_SHUFFLE_ROWS and max(sizes) > SKEW_THRESHOLD * sum(sizes):
            yield f"{max(sizes) / sum(sizes):.0%} of {row_count} rows by {node.outputPartitioning().toString()}"
    handles_skew = node.nodeName() == "AQEShuffleRead" and node.hasSkewedPartition()
    for child in children(node):
        yield from find_skewed_shuffles(child, handles_skew)


def assert_plan_is_scalable(plan: JavaObject) -> None:
    assert not list(find_skewed_shuffles(plan))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan.toString()
    )


def get_scanned_columns(df: DataFrame) -> dict[str, list[str]]:
    """Return the columns read from each raw table, listed once per scan."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    columns = {}
    for table, schema in re.findall(
        r"raw_(\w+)\.parquet\]\n(?:.*\n)?ReadSchema: struct<(.*)>", plan.getvalue()
    ):
        columns.setdefault(table, []).extend(re.findall(r"(\w+):", schema))
    return columns


@pytest.mark.parametrize("name", sorted(READ_ONLY_QUERIES))
def test_read_only_query_plans_are_scalable(request, executed_plans, name):
    assert_plan_is_scalable(executed_plans[request.node].result())


@pytest.fixture
def checked(monkeypatch):
    """Assert that each Parquet write has a scalable plan and record its output path."""
    original_write = DataFrameWriter.parquet
    checked_paths = []

    def check_and_write(writer, path):
        assert_plan_is_scalable(get_executed_plan(writer._df))
        checked_paths.append(path)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)
    return checked_paths


def test_materializing_query_plans_are_scalable(large, hot_dir, checked):
    run_concurrently(
        large,
        lambda name: assert_plan_is_scalable(
            get_executed_plan(QUERIES[name](large, hot_dir))
        ),
        MATERIALIZING_QUERIES,
    )
    assert len(checked) > len(MATERIALIZING_QUERIES)


def test_order_history_scales_with_skewed_order_id(large, tmp_path, checked):
    updates = large.range(30_000, numPartitions=6).selectExpr(
        "id AS update_id",
        "TIMESTAMP_NTZ '2018-11-01' + id * INTERVAL 1 SECOND AS exported_at",
        "if(id % 3 = 0, 'hot', string(id)) AS order_id",
        *(f"string(id) AS {name}" for name in ORDERS.raw_schema.names[1:]),
    )
    history = OrderHistory(large, str(tmp_path))
    history.initialize(make_raw_df(large, ORDERS, []))
    history.apply(updates)
    assert (
        checked
        and history.versions().where("order_id = 'hot' AND is_current").first().version
        == 10_000
    )


def test_zip_locations_scale_with_skewed_zip_prefix(large, tmp_path, checked):
    points = large.range(30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS geolocation_zip_code_prefix",
        "id / 1024 AS geolocation_lat",
        "0d AS geolocation_lng",
    )
    locations = store_zip_locations(points, str(tmp_path))
    assert checked and locations.where("zip_code_prefix = 0").collect() == [
        (0, 29_997 / 2 / 1024, 0)
    ]


def test_published_view_query_plans_are_scalable(large, hot_dir, tmp_path):
    warehouse = Warehouse(large, "hot_keys", str(tmp_path))
    append_load(large, load_clean_inputs(large, hot_dir), warehouse)
    star = publish_star(warehouse)
    run_concurrently(
        large,
        lambda query: assert_plan_is_scalable(get_executed_plan(query(star))),
        (*ANALYTICAL_QUERIES, yearly_headlines),
    )


def test_skew_is_detected_in_hot_key_window_but_not_in_review_flag(large, hot_dir):
    reviews = read_raw_table(large, hot_dir, ORDER_REVIEWS)
    windowed_df = reviews.withColumn(
        "rows", F.count("*").over(Window.partitionBy("review_id"))
    )
    assert list(find_skewed_shuffles(get_executed_plan(windowed_df)))
    assert not list(
        find_skewed_shuffles(get_executed_plan(flag_shared_review_id(reviews)))
    )


def test_lookup_uses_skew_join_between_aggregations_unlike_plain_join(large, hot_dir):
    items = read_raw_table(large, hot_dir, ORDER_ITEMS)
    max_prices = items.groupBy("order_id").agg(F.max("price").alias("dearest"))

    def get_aggregation_plan(joined_df: DataFrame) -> str:
        return get_executed_plan(
            joined_df.groupBy("order_id", "product_id").agg(F.sum("dearest"))
        ).toString()

    assert "skew=true" not in get_aggregation_plan(
        items.join(max_prices, "order_id", "left")
    )
    assert "skew=true" in get_aggregation_plan(lookup(items, max_prices, "order_id"))


@pytest.mark.parametrize("query", ["revenue_by_category", "top_sellers"])
def test_order_count_reuses_join_partitioning_unless_skewed(
    large, sample_dir, hot_dir, query
):
    skew_join_session = large.newSession()
    for key, value in {**LARGE_SCALE_CONFIG, FORCE_SKEW_JOIN_KEY: "true"}.items():
        skew_join_session.conf.set(key, value)
    skew_join_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2.5"
    )

    def count_shuffles(session):
        plan = get_executed_plan(QUERIES[query](session, sample_dir))
        return sum(
            node.nodeName() == "ShuffleQueryStage" for node in iter_descendants(plan)
        )

    assert count_shuffles(skew_join_session) == count_shuffles(large) - 1
    assert_plan_is_scalable(
        get_executed_plan(QUERIES[query](skew_join_session, hot_dir))
    )


def test_queries_scan_each_table_once_and_prune_columns(spark, sample_dir):
    assert get_scanned_columns(
        QUERIES["revenue_time_intelligence"](spark, sample_dir)
    ) == {
        "order_items": ["order_id", "price", "freight_value"],
        "orders": ["order_id", "order_purchase_timestamp"],
    }
    assert get_scanned_columns(
        QUERIES["review_score_distribution"](spark, sample_dir)
    ) == {
        "orders": ["order_id"],
        "order_reviews": ["order_id", "review_score"],
    }
    assert get_scanned_columns(
        QUERIES["repeat_customer_summary"](spark, sample_dir)
    ) == {
        "orders": ["customer_id"],
        "customers": ["customer_id", "customer_unique_id"],
    }


@pytest.mark.parametrize(
    "name, scans",
    [("slice_measures", 2), ("measures_by_status", 2), ("kpi_scorecard", 1)],
)
def test_measures_share_orders_table_scans(spark, sample_dir, name, scans):
    assert (
        get_scanned_columns(QUERIES[name](spark, sample_dir))["orders"].count(
            "order_id"
        )
        == scans
    )


@pytest.fixture
def rows_shuffled(monkeypatch):
    """Record the row count of every shuffle in the plan of each Parquet write."""
    original_write = DataFrameWriter.parquet
    row_counts = []

    def count_and_write(writer, path):
        stages = (
            node
            for node in iter_descendants(get_executed_plan(writer._df))
            if node.nodeName() == "ShuffleQueryStage"
        )
        row_counts.extend(
            stage.shuffle().metrics().apply("shuffleRecordsWritten").value()
            for stage in stages
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    return row_counts


def test_single_update_does_not_shuffle_stored_orders(
    large, sample_dir, tmp_path, rows_shuffled
):
    raw_tables = read_raw_tables(
        large, sample_dir, (ORDERS, ORDER_ITEMS, ORDER_UPDATES)
    )
    store = OrderStore(large, str(tmp_path / "orders"))
    summary = MonthlySummary(large, str(tmp_path / "summary"))
    store.initialize(raw_tables[ORDERS])
    summary.rebuild(raw_tables[ORDERS], raw_tables[ORDER_ITEMS])
    rows_shuffled.clear()
    for update in (
        raw_tables[ORDER_UPDATES]
        .join(raw_tables[ORDERS], "order_id", "left_semi")
        .take(2)
    ):
        batch = make_raw_df(large, ORDER_UPDATES, [update.asDict()])
        store.append(batch)
        store.merge(batch)
        summary.apply_updates(batch, raw_tables[ORDER_ITEMS])
    assert 0 < max(rows_shuffled) < 20


def test_small_item_batch_does_not_shuffle_orders_or_products(
    large, sample_dir, tmp_path, rows_shuffled
):
    star = load_star_schema(large, sample_dir)
    read_raw_table(large, sample_dir, ORDER_ITEMS).limit(5).write.parquet(
        f"{tmp_path}/{ORDER_ITEMS.raw_name}.parquet"
    )
    products = large.createDataFrame(star["dim_products"].toArrow())
    rows_shuffled.clear()
    items = read_landing_stream(large, str(tmp_path), ORDER_ITEMS)
    start_daily_revenue_stream(
        items, star.clean[ORDERS], products, str(tmp_path / "job")
    ).wait()
    assert 0 < max(rows_shuffled) <= 5


def test_filter_is_pushed_down_to_dimension_scan(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    filtered_df = slice_measures(
        load_star_schema(spark, sample_dir),
        ["total_revenue"],
        filters={"customer_state": "NO"},
    )
    assert "EqualTo(customer_state,NO)" in get_executed_plan(filtered_df).toString()


@pytest.mark.parametrize(
    "measure, value, days_read", [("total_revenue", 300, 2), ("revenue_py", 150, 1)]
)
def test_date_filters_prune_snapshot_partitions(
    spark, small_star, tmp_path, measure, value, days_read
):
    write_snapshot(small_star, str(tmp_path), partition_by_day=True)
    january_df = slice_measures(
        read_snapshot(spark, str(tmp_path)),
        [measure],
        filters={"year": 2018, "month": 1},
    )
    (scan,) = (
        node
        for node in iter_descendants(get_executed_plan(january_df))
        if node.nodeName().startswith("Scan parquet")
    )
    assert scan.metrics().apply("numPartitions").value() == days_read
    assert january_df.collect() == [(value,)]


def test_query_skips_file_listing_for_unused_tables(spark, small_dir, tmp_path):
    for name in ("raw_orders.parquet", "raw_customers.parquet"):
        shutil.copy(f"{small_dir}/{name}", tmp_path)
    assert QUERIES["regional_delivery"](spark, str(tmp_path)).count() == 2
