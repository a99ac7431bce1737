"""Tests that cleaning flags anomalies without dropping rows."""

import pytest

from ordermart.jobs.guards import row_counts
from ordermart.operators import cleaning
from ordermart.plans.inputs import load_clean_inputs
from ordermart.sources.tables import (
    CORE_TABLES,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    conform_schema,
)
from tests.comparison import assert_same_rows
from tests.marketplaces import make_df, generate_dirty_marketplace


def test_order_flags_and_delivery_days(small_clean):
    orders_df = small_clean[ORDERS].select(
        "order_id", "delivery_time_days", *ORDERS.flag_columns
    )
    assert_same_rows(
        orders_df.collect(),
        [
            ("o1", 7, False, False, False),
            ("o2", 60, False, False, False),
            ("o3", 61, False, True, True),
            ("o4", None, True, False, False),
            ("o5", 70, False, False, True),
            ("o6", -1, False, False, False),
        ],
    )


def test_flag_thresholds_are_configurable(small_clean):
    orders_df = cleaning.flag_suspicious_approval(
        cleaning.flag_extreme_delay(small_clean[ORDERS], days=61), days=6
    )
    assert [
        row.order_id
        for row in orders_df.filter("extreme_delivery_delay_flag").collect()
    ] == ["o5"]
    assert [
        row.order_id
        for row in orders_df.filter("approval_date_suspicious_flag").collect()
    ] == ["o2", "o3"]


def test_flags_all_rows_with_duplicate_review_id_including_nulls(spark):
    reviews_df = make_df(
        spark,
        "review_id string",
        [("a",), ("b",), ("b",), ("b",), ("B",), ("",), (None,), (None,)],
    )
    expected = [
        ("a", False),
        *[("b", True)] * 3,
        ("B", False),
        ("", False),
        *[(None, True)] * 2,
    ]
    assert_same_rows(cleaning.flag_shared_review_id(reviews_df).collect(), expected)


def test_product_flags(small_clean):
    products_df = small_clean[PRODUCTS].select("product_id", *PRODUCTS.flag_columns)
    assert_same_rows(
        products_df.collect(),
        [("p1", False, False), ("p2", True, False), ("p3", False, True)],
    )


def test_cleaning_preserves_row_counts(spark, messy_dir):
    raw = generate_dirty_marketplace()
    assert row_counts(load_clean_inputs(spark, messy_dir)) == {
        table: len(raw[table]) for table in CORE_TABLES
    }


@pytest.mark.parametrize(
    "table", [ORDERS, ORDER_REVIEWS, PRODUCTS], ids=lambda table: table.name
)
def test_flags_are_never_null(spark, messy_dir, table):
    df = load_clean_inputs(spark, messy_dir)[table]
    assert df.schema.simpleString() == table.clean_schema.simpleString()
    assert df.dropna(subset=table.flag_columns).count() == df.count()


def test_conform_schema_reorders_casts_and_drops_extra_columns(spark):
    schema = "extra int, seller_state string, seller_city string, seller_zip_code_prefix string, seller_id int"
    conformed_df = conform_schema(
        make_df(spark, schema, [(0, "NO", "northport", "01234", 7)]),
        SELLERS.clean_schema,
    )
    assert conformed_df.collect() == [("7", 1234, "northport", "NO")]
