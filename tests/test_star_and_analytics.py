"""Test the star schema and analytical queries against hand-calculated results for six orders."""

from datetime import date

import pytest

from ordermart.model.calendar import DEFAULT_CALENDAR, Calendar, dim_date
from ordermart.model.star import (
    DIM_PRODUCTS,
    FACT_ORDER_ITEMS,
    FACT_ORDERS,
    STAR_COLUMNS,
    build_star,
)
from ordermart.plans.inputs import load_star_schema
from ordermart.reports import analytics
from ordermart.sources.tables import ORDER_ITEMS, ORDERS, SELLERS
from tests.comparison import assert_same_rows
from tests.marketplaces import records


def test_star_tables_have_declared_columns(small_star):
    assert {
        name: tuple(small_star[name].columns) for name in STAR_COLUMNS
    } == STAR_COLUMNS


def test_date_dimension_covers_every_day(spark):
    days = {row.date_key: row[1:] for row in dim_date(spark).collect()}
    assert len(days) == 1_096
    assert days[date(2016, 2, 29)] == (2016, 2, "February", 29, 1, "Monday", 0)
    assert days[date(2018, 12, 30)] == (2018, 12, "December", 30, 4, "Sunday", 1)


def test_calendar_range_is_derived_from_orders(small_clean):
    assert Calendar.covering(small_clean[ORDERS]) == Calendar.of_years(2017, 2018)
    assert Calendar.covering(small_clean[ORDERS].limit(0)) == DEFAULT_CALENDAR
    with pytest.raises(ValueError, match="before it starts"):
        Calendar.of_years(2018, 2017)


def test_categories_default_to_unknown_and_only_missing_ones_are_flagged(small_star):
    products = small_star[DIM_PRODUCTS].select(
        "product_id", "product_category_english", "missing_category_flag"
    )
    assert_same_rows(
        products.collect(),
        [("p1", "books", False), ("p2", "unknown", False), ("p3", "unknown", True)],
    )


def test_fact_order_items_drops_only_items_without_matching_order(small_star):
    order_ids = sorted(row.order_id for row in small_star[FACT_ORDER_ITEMS].collect())
    assert order_ids == ["o1", "o1", "o2", "o3", "o4", "o5"]


def test_payment_and_review_joins_do_not_fan_out(small_star):
    order_aggregates = {
        row.order_id: row[-4:] for row in small_star[FACT_ORDERS].collect()
    }
    assert len(order_aggregates) == small_star[FACT_ORDERS].count() == 6
    assert order_aggregates["o1"] == (150, 2, 4.5, 2)
    assert order_aggregates["o6"] == (None, None, None, None)


EXPECTED_RESULTS = {
    analytics.revenue_by_category: [("books", 2, 350), ("unknown", 3, 180)],
    analytics.top_sellers: [("s1", "NO", 3, 350), ("s2", "WE", 3, 180)],
    analytics.delivery_by_state: [("SO", 2, 60, 0, 0), ("NO", 3, 67 / 3, 1, 1 / 3)],
    analytics.monthly_revenue: [
        (2017, 1, "January", 150, 1),
        (2017, 3, "March", 50, 1),
        (2018, 1, "January", 300, 2),
        (2018, 2, "February", 30, 1),
    ],
    analytics.payment_type_breakdown: [
        ("credit_card", 3, 3, 350, 1, 5 / 3),
        ("bank_slip", 1, 1, 100, 1, 1),
        ("voucher", 2, 2, 50, 0, 0.5),
    ],
    analytics.review_by_delivery_bucket: [
        ("Unknown / Not Delivered", 1, 1),
        ("0-7 days", 2, 4.5),
        ("30+ days", 3, 2),
    ],
    analytics.repeat_customer_summary: [(5, 1, 0.2)],
}


@pytest.mark.parametrize("query", analytics.ANALYTICAL_QUERIES)
def test_analytical_queries_return_expected_results(small_star, query):
    assert_same_rows(query(small_star).collect(), EXPECTED_RESULTS[query], ordered=True)


def test_monthly_revenue_is_limited_to_calendar_range(spark, small_clean):
    star = build_star(
        spark, small_clean, Calendar(date(2018, 1, 15), date(2018, 1, 31))
    )
    assert analytics.monthly_revenue(star).collect() == [(2018, 1, "January", 100, 1)]


def test_top_sellers_breaks_rounded_revenue_ties_by_id(spark, store):
    items = (
        ("o", "s3", 0.1, 0.2),
        ("o", "s2", 0.3, 0.0),
        ("o", "s4", 0.301, 0.0),
        ("o", "s1", None, 1.0),
    )
    marketplace = {
        ORDERS: [{"order_id": "o"}],
        SELLERS: [{"seller_id": item[1]} for item in items],
        ORDER_ITEMS: records("order_id seller_id price freight_value", *items),
    }
    star = load_star_schema(spark, store(marketplace))
    assert [row.seller_id for row in analytics.top_sellers(star).collect()] == [
        "s2",
        "s3",
        "s4",
        "s1",
    ]
    assert [
        row.seller_id
        for row in analytics.top_sellers(star, count=2, offset=1).collect()
    ] == ["s3", "s4"]
