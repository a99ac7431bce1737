"""Tests for grouped and filtered measures against hand-computed values, a brute-force model and each other."""

from dataclasses import replace
from datetime import date, timedelta
from itertools import chain

import pytest
from pyspark.sql import functions as F

from ordermart.concurrency import run_concurrently
from ordermart.functions.blanks import BAD_COLOR, GOOD_COLOR
from ordermart.model.calendar import Calendar
from ordermart.model.facts import get_fact_rows
from ordermart.model.measures import MEASURES
from ordermart.model.relationships import FACTS, MODEL_COLUMNS, filter_applies_to
from ordermart.model.slicers import between
from ordermart.model.slicing import slice_measures
from ordermart.model.star import FACT_ORDER_ITEMS, FACT_ORDERS, PAYMENTS, build_star
from ordermart.model.timeline import DateScope
from ordermart.plans.inputs import load_clean_inputs
from ordermart.plans.measures import queries
from ordermart.reports import dashboard, trends
from ordermart.sources.tables import ORDERS
from tests.background import started_cases
from tests.brute_force import Model
from tests.comparison import assert_same_rows

CATEGORY_COLUMN = "product_category_english"
LEAP_BOUNDARY_DATES = [
    date(2017, 2, 26) + timedelta(days=offset) for offset in range(6)
]
CURRENT_PERIOD_MEASURES = [
    name
    for name, measure in MEASURES.items()
    if {agg.dates for agg in measure.aggregates} == {DateScope.SELECTED}
]

SLICE_CASES = {
    "everything": ([], {}),
    "months of one year and state": (
        ["year", "month"],
        {"year": [2018], "customer_state": ["NO"]},
    ),
    "months without their year": (["month_abbr"], {}),
    "scattered days": (["year", "weekday_name"], {"quarter": [1, 3]}),
    "single days": (["date_key"], {"date_key": LEAP_BOUNDARY_DATES}),
    "a date range": (["seller_state"], {"date_key": LEAP_BOUNDARY_DATES}),
    "no day at all": ([], {"year": [1999]}),
    "undated orders": (["year"], {"year": [2017, None]}),
    "the map label": (["state_location"], {"review_score_whole": [1, 2, None]}),
    "a line column": ([CATEGORY_COLUMN, "year"], {"order_status": ["canceled"]}),
    "overridden columns": (
        ["order_status"],
        {"extreme_delivery_delay_flag": [False], CATEGORY_COLUMN: ["books"]},
    ),
    "a payment column": (["payment_type"], {"customer_state": ["SO", None]}),
    "line and order columns": ([CATEGORY_COLUMN, "delivery_bucket", "year"], {}),
    "line and payment columns": (["seller_id", "payment_type"], {"year": [2017]}),
}


@pytest.fixture(scope="module")
def model(messy_star):
    return Model.of(messy_star)


def assert_cells_match_model(model, rows, by, filters):
    assert rows
    assert len({row[: len(by)] for row in rows}) == len(rows)
    for row in rows:
        expected = model.cell(
            [*filters.items(), *((column, [row[column]]) for column in by)]
        ).measures()
        actual = {name: value for name, value in row.asDict().items() if name not in by}
        assert actual == pytest.approx({name: expected[name] for name in actual}), row[
            : len(by)
        ]


@pytest.fixture(scope="module")
def slice_results(request, messy_star):
    with started_cases(
        request, lambda **case: slice_measures(messy_star, **case).collect()
    ) as results:
        yield results


@pytest.mark.parametrize("by, filters", SLICE_CASES.values(), ids=SLICE_CASES)
@pytest.mark.parametrize(
    "measures",
    [list(MEASURES), CURRENT_PERIOD_MEASURES],
    ids=["all", "without other dates"],
)
def test_slices_match_brute_force_and_include_all_groups(
    request, slice_results, model, measures, by, filters
):
    rows = slice_results[request.node].result()
    assert list(rows[0].asDict()) == [*by, *measures]
    assert_cells_match_model(model, rows, by, filters)
    filtered_cell = model.cell(list(filters.items()))
    for fact in (model.lines, model.orders, model.payments):
        expected_groups = {
            tuple(row[c] for c in by)
            for row in filtered_cell.rows(fact)
            if all(c in row for c in by)
        }
        assert expected_groups <= {row[: len(by)] for row in rows}


@pytest.mark.parametrize("stored", [False, True], ids=["clean tables", "stored facts"])
def test_measure_subsets_with_shared_scan_or_grouping_override(
    messy_star, model, stored
):
    star = replace(messy_star, clean=None) if stored else messy_star
    requests = [
        (["revenue_ytd", "orders_py"], ["year", "order_status"], {}),
        (["revenue_py"], ["order_status"], {"year": [2018]}),
        (
            ["total_revenue", "payment_rows"],
            ["customer_state"],
            {"order_status": ["canceled", None]},
        ),
        (["repeat_customer_rate_all_time"], ["year"], {}),
        (["revenue_py", "repeat_customer_rate_all_time"], ["year"], {}),
        (
            ["total_payment_value", "delivered_orders"],
            [],
            {"order_status": ["canceled"]},
        ),
        (["repeat_customers", "avg_delivery_days"], ["customer_unique_id"], {}),
    ]
    results = run_concurrently(
        star.spark, lambda request: slice_measures(star, *request).collect(), requests
    )
    for rows, (_, by, filters) in zip(results, requests, strict=True):
        assert_cells_match_model(model, rows, by, filters)


def test_slice_measures_query_matches_brute_force(spark, messy_dir, empty_dir, model):
    rows = queries.slice_measures(spark, messy_dir).collect()
    assert_cells_match_model(
        model, rows, ["year", "customer_state"], queries.EXAMPLE_SLICERS
    )
    assert queries.slice_measures(spark, empty_dir).isEmpty()


def test_every_model_column_can_group_and_filter_related_facts(small_star):
    for fact in FACTS:
        columns = [
            column for column in MODEL_COLUMNS if filter_applies_to(column, fact)
        ]
        df = get_fact_rows(
            small_star,
            fact,
            columns,
            dict.fromkeys(columns, lambda value: value.eqNullSafe(value)),
        )
        assert len(df.select(*columns).collect()) == small_star[fact].count()


@pytest.mark.parametrize(
    "column, facts",
    [
        ("year", {FACT_ORDER_ITEMS, FACT_ORDERS, PAYMENTS}),
        ("customer_state", {FACT_ORDER_ITEMS, FACT_ORDERS, PAYMENTS}),
        (CATEGORY_COLUMN, {FACT_ORDER_ITEMS}),
        ("seller_state", {FACT_ORDER_ITEMS}),
        ("order_status", {FACT_ORDERS, PAYMENTS}),
        ("payment_type", {PAYMENTS}),
    ],
)
def test_filter_propagates_to_expected_facts(column, facts):
    assert {fact for fact in FACTS if filter_applies_to(column, fact)} == facts


HAND_COMPUTED_CASES = [
    (
        {},
        dict(
            total_revenue=530,
            total_orders=6,
            total_freight_value=60,
            delivered_orders=5,
            extreme_delay_orders=2,
            delivery_delay_rate=0.4,
            avg_delivery_days=39.4,
            avg_review_score=2.375,
            total_sellers=2,
            total_orders_by_category=5,
            avg_estimated_delivery_days=19,
        ),
    ),
    (
        {CATEGORY_COLUMN: "books"},
        dict(total_orders=6, total_orders_by_category=2, average_order_value=350 / 6),
    ),
    (
        {"year": 2017},
        dict(
            total_revenue=200,
            delivery_delay_rate=None,
            revenue_py=None,
            revenue_yoy_pct=None,
            review_score_point_diff=3.25,
            revenue_yoy_color=GOOD_COLOR,
        ),
    ),
    (
        {"year": 2018},
        dict(
            total_revenue=330,
            revenue_py=200,
            revenue_yoy_pct=0.65,
            orders_yoy_pct=1,
            average_order_value_yoy_pct=-0.175,
            review_score_point_diff=-1.75,
            delivery_delay_rate_point_diff=2 / 3,
            delivery_delay_rate_color=BAD_COLOR,
            repeat_customer_rate=None,
            one_time_customers=4,
            repeat_customer_rate_all_time=0.2,
        ),
    ),
    (
        {"year": 2018, "month": 2},
        dict(
            total_revenue=30,
            revenue_py=None,
            revenue_ytd=330,
            revenue_ytd_py=150,
            revenue_ytd_yoy_pct=1.2,
        ),
    ),
    (
        {"date_key": between(date(2018, 3, 1), date(2018, 3, 31))},
        dict(
            total_revenue=None,
            revenue_py=50,
            revenue_yoy_pct=-1,
            revenue_ytd=330,
            revenue_ytd_py=200,
        ),
    ),
]


@pytest.mark.parametrize("filters, expected", HAND_COMPUTED_CASES)
def test_measures_match_hand_computed_values(small_star, filters, expected):
    (row,) = slice_measures(small_star, list(expected), filters=filters).collect()
    assert row.asDict() == pytest.approx(expected)


def test_measure_repeats_total_when_grouped_by_unrelated_column(small_star):
    assert_same_rows(
        slice_measures(small_star, ["total_orders"], [CATEGORY_COLUMN]).collect(),
        [("books", 6), ("unknown", 6)],
    )


def test_prior_year_includes_leap_day_at_month_grain_but_not_day_grain(spark, store):
    days = ["2019-02-28", "2020-02-28", "2020-02-29", "2020-02-29"]
    orders = [
        {"order_id": str(n), "order_purchase_timestamp": f"{day} 12:00:00"}
        for n, day in enumerate(days)
    ]
    star = build_star(
        spark,
        load_clean_inputs(spark, store({ORDERS: orders})),
        Calendar.of_years(2019, 2021),
    )
    assert_same_rows(
        trends.trend(star, ["orders_py"], "day").dropna().collect(),
        [(date(2020, 2, 28), 1), (date(2020, 2, 29), 1), (date(2021, 2, 28), 1)],
    )
    assert_same_rows(
        trends.trend(star, ["orders_py"], "month").dropna().collect(),
        [(2020, 2, 1), (2021, 2, 3)],
    )


def test_user_slicers_combine_with_dataset_filters(small_star):
    user_filters = {"date_key": lambda day: F.month(day) == 1, "customer_state": "NO"}
    monthly_df = dashboard.coverage_window_trend(
        small_star, user_filters, Calendar.parse("2017-06-01/2018-08-31")
    )
    assert_same_rows(monthly_df.collect(), [(2018, 1, 200, 200, 150, 1 / 3)])


def test_every_dashboard_dataset_accepts_slicers(spark, small_star):
    def assert_returns_rows(dataset):
        assert dataset(
            small_star, {"year": 2018, "customer_state": "NO", CATEGORY_COLUMN: "books"}
        ).collect()

    run_concurrently(spark, assert_returns_rows, chain(*dashboard.PAGES.values()))


@pytest.mark.parametrize(
    "measures, by, filters, message",
    [
        ([], [], {}, "at least one"),
        (["profit"], [], {}, "Unknown measures"),
        (["total_orders"], ["colour"], {}, "Unknown model column"),
        (["total_orders"], [], {"colour": "red"}, "Unknown model column"),
        (["avg_review_score"], ["avg_review_score"], {}, "twice"),
    ],
)
def test_rejects_invalid_requests(small_star, measures, by, filters, message):
    with pytest.raises(ValueError, match=message):
        slice_measures(small_star, measures, by, filters)


def test_year_to_date_requires_additive_measure():
    with pytest.raises(ValueError, match="additive"):
        MEASURES["total_sellers"].over(DateScope.YEAR_TO_DATE)
