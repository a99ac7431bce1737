"""Tests for reports against hand-computed values on the six-order dataset and a few edge cases."""

import math
from datetime import date, datetime

import pytest

from ordermart.plans.catalog import discover_queries
from ordermart.sources.tables import (
    CATEGORY_TRANSLATION,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDERS,
    PRODUCTS,
)
from tests.background import started_cases
from tests.comparison import assert_same_rows
from tests.marketplaces import records

GOOD, BAD = "#00D9A3", "#FF5C5C"
LATE_APPROVAL = datetime(2018, 1, 20, 8, 0, 1)

# Wilson score interval for 1 of 3, and the upper bound for 0 of 2, with z = 1.96.
CENTRE = (1 + 3.8416 / 2) / 6.8416
MARGIN = 1.96 * math.sqrt(2 / 3 + 3.8416 / 4) / 6.8416
WILSON_UPPER_ZERO_OF_TWO = 3.8416 / 5.8416

EXPECTED_SIX_ORDERS = {
    "time_granularity": [
        ("month", 2017, 1, "Jan", 150, 1, 150),
        ("month", 2017, 3, "Mar", 50, 1, 50),
        ("month", 2018, 1, "Jan", 300, 2, 150),
        ("month", 2018, 2, "Feb", 30, 2, 15),
        ("quarter", 2017, 1, "Q1", 200, 2, 100),
        ("quarter", 2018, 1, "Q1", 330, 4, 82.5),
    ],
    "revenue_breakdown": [
        (2017, "category", "books", 150, 1),
        (2017, "category", "unknown", 50, 1),
        (2017, "customer_state", "NO", 150, 1),
        (2017, "customer_state", "SO", 50, 1),
        (2018, "category", "books", 200, 1),
        (2018, "category", "unknown", 130, 2),
        (2018, "customer_state", "NO", 230, 2),
        (2018, "customer_state", "SO", 100, 1),
    ],
    "kpi_scorecard": [
        *(
            (2016, kpi, None, None, None, GOOD)
            for kpi in "revenue orders order_value review_score delay_rate".split()
        ),
        (2017, "revenue", 200, None, None, GOOD),
        (2017, "orders", 2, None, None, GOOD),
        (2017, "order_value", 100, None, None, GOOD),
        (2017, "review_score", 3.25, None, 3.25, GOOD),
        (2017, "delay_rate", None, None, None, GOOD),
        (2018, "revenue", 330, 200, 0.65, GOOD),
        (2018, "orders", 4, 2, 1, GOOD),
        (2018, "order_value", 82.5, 100, -0.175, BAD),
        (2018, "review_score", 1.5, 3.25, -1.75, BAD),
        (2018, "delay_rate", 2 / 3, None, 2 / 3, BAD),
    ],
    "seller_scorecard": [
        ("s1", "NO", 3, 350, 128 / 3, 1, 8.5 / 3),
        ("s2", "WE", 3, 180, 38.5, 1, 2.75),
    ],
    "flag_impact": [
        ("delivery_date_missing_flag", True, 1, 100, None, 1),
        ("delivery_date_missing_flag", False, 5, 430, 197 / 5, 8.5 / 3),
        ("approval_date_suspicious_flag", True, 1, 200, 61, 2),
        ("approval_date_suspicious_flag", False, 5, 330, 34, 2.5),
        ("extreme_delivery_delay_flag", True, 2, 230, 65.5, 2),
        ("extreme_delivery_delay_flag", False, 4, 300, 22, 2.5),
    ],
    "flag_summary": [
        ("delivery_date_missing_flag", 1, 5),
        ("approval_date_suspicious_flag", 1, 5),
        ("extreme_delivery_delay_flag", 2, 4),
        ("shared_review_id_flag", 2, 3),
        ("zero_weight_flag", 1, 2),
        ("missing_category_flag", 1, 2),
    ],
    "regional_delay_confidence": [
        ("NO", 3, 1, 1 / 3, CENTRE - MARGIN, CENTRE + MARGIN, False),
        ("SO", 2, 0, 0, 0, WILSON_UPPER_ZERO_OF_TWO, False),
    ],
    # The (delivery days, review score) pairs are (7, 4.5) and (61, 2) for state NO, and (60, 2) for SO.
    "delivery_review_correlation": [
        (
            "all",
            None,
            3,
            -267.5 / math.sqrt(5726 * 12.5),
            -267.5 / 5726,
            (8.5 + 128 * 267.5 / 5726) / 3,
        ),
        ("state", "NO", 2, -1, -2.5 / 54, 4.5 + 7 * 2.5 / 54),
        ("state", "SO", 1, None, None, None),
    ],
    "cohort_retention": [
        (date(2017, 1, 1), 0, 1, 1, 1),
        (date(2017, 1, 1), 12, 1, 1, 1),
        (date(2017, 3, 1), 0, 1, 1, 1),
        (date(2018, 1, 1), 0, 1, 1, 1),
        (date(2018, 2, 1), 0, 2, 2, 1),
    ],
    "suspicious_approval_batches": [
        (date(2018, 1, 20), 1, 2, 1, LATE_APPROVAL, LATE_APPROVAL)
    ],
}

# Covers amounts that net to zero, half-cent rounding, two categories that tie when rounded to cents, and an order
# with no purchase timestamp or matching dimension rows.
EDGE_CASES = {
    ORDERS: records(
        "order_id customer_id order_purchase_timestamp",
        ("zero", "c", "2017-12-01 00:00:00"),
        ("halves", "c", "2018-12-01 00:00:00"),
        ("blank", "nobody", None),
    ),
    CUSTOMERS: records(
        "customer_id customer_unique_id customer_state", ("c", "u", "NO")
    ),
    PRODUCTS: records("product_id product_category_name", ("a", "a"), ("b", "b")),
    CATEGORY_TRANSLATION: records(
        "product_category_name product_category_name_english",
        ("a", "art"),
        ("b", "beds"),
    ),
    ORDER_ITEMS: records(
        "order_id product_id price freight_value",
        ("zero", "a", 0.1, 0.2),
        ("zero", "a", -0.3, 0.0),
        ("halves", "a", 1.005, 0.0),
        ("halves", "b", 1.014, 0.0),
        ("blank", "gone", 0.5, 0.0),
        ("no order", "a", 7.0, 0.0),
    ),
    ORDER_PAYMENTS: records(
        "order_id payment_type payment_value",
        ("zero", "voucher", 5.0),
        ("zero", "refund", -5.0),
        ("halves", "voucher", 2.025),
    ),
}

EXPECTED_EDGE_CASES = {
    "slicer_cube": [
        ("all", None, None, 3, 2.519, 2.519 / 3, 1, 2),
        ("state", None, None, 1, 0.5, 0.5, 1, 1),
        ("state", None, "NO", 2, 2.019, 1.0095, 1, 1),
        ("year", None, None, 1, 0.5, 0.5, 1, 1),
        ("year", 2017, None, 1, 0, 0, 1, 1),
        ("year", 2018, None, 1, 2.019, 2.019, 1, 1),
        ("year_state", None, None, 1, 0.5, 0.5, 1, 1),
        ("year_state", 2017, "NO", 1, 0, 0, 1, 1),
        ("year_state", 2018, "NO", 1, 2.019, 2.019, 1, 1),
    ],
    "metric_selector": [
        (metric, category, value, rank, category_aov)
        for metric, values, ranks in [
            ("total_revenue", (1.005, 1.014, 0.5), (1, 1, 3)),
            ("average_order_value", (0.335, 0.338, 0.5 / 3), (1, 1, 3)),
            ("total_orders_by_category", (2, 1, 1), (1, 2, 2)),
            ("total_freight_value", (0.2, 0, 0), (1, 2, 2)),
        ]
        for category, category_aov, value, rank in zip(
            ("art", "beds", None), (0.5025, 1.014, 0.5), values, ranks
        )
    ],
    "revenue_decomposition": [
        (0, None, None, None, 2.519),
        *((level, None, None, None, 0.5) for level in (1, 2, 3)),
        *(
            (level, "art", None, state, 1.005)
            for level, state in [(1, None), (2, None), (3, "NO")]
        ),
        *(
            (level, "beds", None, state, 1.014)
            for level, state in [(1, None), (2, None), (3, "NO")]
        ),
    ],
    "payment_mix": [
        (2017, "NO", "voucher", 1, 5, None),
        (2017, "NO", "refund", 1, -5, None),
        (2018, "NO", "voucher", 1, 2.025, 1),
    ],
    "seller_revenue_yoy": [
        (None, 2017, 12, 0, 0, None, None),
        (None, 2018, 12, 2.019, 2.019, 0, None),
    ],
    "revenue_reconciliation": [
        ("raw", 6, 9.519, 0, 0),
        ("fact", 5, 2.519, 1, 7),
        ("with_product", 4, 2.019, 1, 0.5),
        ("with_seller", 0, 0, 5, 2.519),
        ("with_customer", 4, 2.019, 1, 0.5),
        ("in_calendar", 4, 2.019, 1, 0.5),
    ],
    "payment_reconciliation": [
        ("halves", None, "overpaid", 2.02, 2.03, 0.01),
        ("blank", None, "no_payment_total", 0.5, None, None),
    ],
}

EXPECTED = EXPECTED_SIX_ORDERS | EXPECTED_EDGE_CASES


@pytest.fixture(scope="module")
def reports(request, spark, small_dir, store):
    data_dirs = dict.fromkeys(EXPECTED_SIX_ORDERS, small_dir) | dict.fromkeys(
        EXPECTED_EDGE_CASES, store(EDGE_CASES)
    )
    with started_cases(
        request, lambda name: discover_queries()[name](spark, data_dirs[name]).collect()
    ) as results:
        yield results


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_values(request, reports, name):
    assert_same_rows(reports[request.node].result(), EXPECTED[name])
