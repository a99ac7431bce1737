"""Tests for shipping distances, delay causes and repeat purchases against hand-computed values."""

import math

from ordermart.jobs.locations import zip_locations
from ordermart.plans.findings.queries import (
    late_delivery_causes,
    repeat_purchase_loyalty,
    weekend_delay_test,
)
from ordermart.plans.jobs.queries import delivery_by_distance
from ordermart.sources.tables import (
    CUSTOMERS,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDERS,
    SELLERS,
)
from tests.comparison import assert_same_rows
from tests.marketplaces import make_raw_df, records

GEOLOCATION_COLUMNS = "geolocation_zip_code_prefix geolocation_lat geolocation_lng"
KM_PER_DEGREE = 6_371 * math.pi / 180


def june_timestamp(day: int, time: str = "12:00:00") -> str:
    """Return a timestamp string in June 2018. June 1 is a Friday."""
    return f"2018-06-{day:02d} {time}"


def test_zip_location_is_median_of_distinct_valid_coordinates(spark):
    valid = [*[(1, 1.0, 10.0)] * 5, (1, 2.0, 10.0), (1, 4.0, 10.0), (1, 90.0, -180.0)]
    invalid = [
        (1, 91.0, 0.0),
        (1, 0.0, 181.0),
        (1, math.nan, 0.0),
        (2, 1.0, None),
        (None, 1.0, 1.0),
    ]
    assert zip_locations(
        make_raw_df(spark, GEOLOCATION, records(GEOLOCATION_COLUMNS, *valid, *invalid))
    ).collect() == [(1, 3, 10)]


def test_shipments_are_bucketed_by_distance(spark, store):
    data_dir = store(
        {
            GEOLOCATION: records(
                GEOLOCATION_COLUMNS, (1, 0.0, 0.0), (2, 0.0, 3.0), (3, 0.0, 180.0)
            ),
            CUSTOMERS: records("customer_id customer_zip_code_prefix", ("c1", 1)),
            SELLERS: records(
                "seller_id seller_zip_code_prefix",
                ("here", 1),
                ("near", 2),
                ("far", 3),
                ("lost", 4),
            ),
            ORDERS: records(
                "order_id customer_id order_purchase_timestamp order_delivered_customer_date",
                ("o1", "c1", june_timestamp(1), june_timestamp(5)),
                ("o2", "c1", june_timestamp(1), None),
            ),
            ORDER_ITEMS: records(
                "order_id seller_id freight_value",
                *[("o1", "near", 5.0)] * 2,
                ("o2", "near", 20.0),
                ("o1", "here", None),
                ("o2", "far", 9.0),
                ("o1", "lost", 1.0),
                ("o1", None, 2.0),
                ("gone", "near", 99.0),
            ),
        }
    )
    assert_same_rows(
        delivery_by_distance(spark, data_dir).collect(),
        [
            (0, 1, 0, None, 4),
            (250, 2, 3 * KM_PER_DEGREE, 15, 4),
            (20_000, 1, 180 * KM_PER_DEGREE, 9, None),
            (None, 2, None, 1.5, 4),
        ],
    )


def test_each_late_order_has_one_cause(spark, store):
    estimated_delivery = june_timestamp(10, "00:00:00")
    data_dir = store(
        {
            ORDERS: records(
                "order_id order_delivered_carrier_date order_delivered_customer_date order_estimated_delivery_date",
                (
                    "on the day",
                    june_timestamp(9),
                    june_timestamp(10, "23:59:59"),
                    estimated_delivery,
                ),
                (
                    "seller",
                    june_timestamp(3, "12:00:01"),
                    june_timestamp(11, "00:00:00"),
                    estimated_delivery,
                ),
                ("carrier", june_timestamp(3), june_timestamp(12), estimated_delivery),
                ("no lines", june_timestamp(3), june_timestamp(16), estimated_delivery),
                ("under way", june_timestamp(3), None, estimated_delivery),
            ),
            ORDER_ITEMS: records(
                "order_id shipping_limit_date",
                ("seller", june_timestamp(3)),
                ("seller", june_timestamp(8)),
                ("carrier", june_timestamp(3)),
            ),
        }
    )
    assert late_delivery_causes(spark, data_dir).collect() == [
        (None, 4, 3, 0.75, 3, 1, 1, 1)
    ]


def test_weekend_delay_compares_friday_and_saturday_with_other_days(spark, store):
    delivery_days = {1: 10, 2: 12, 3: 2, 7: 4}
    orders = [
        (f"o{day}", june_timestamp(day), june_timestamp(day + days))
        for day, days in delivery_days.items()
    ]
    data_dir = store(
        {
            ORDERS: records(
                "order_id order_purchase_timestamp order_delivered_customer_date",
                *orders,
            )
        }
    )
    expected = [
        (level, None, 2, 2, 8, math.sqrt(2), True) for level in ("all", "state")
    ]
    assert_same_rows(weekend_delay_test(spark, data_dir).collect(), expected)


def test_orders_with_tied_timestamps_do_not_count_as_prior_purchases(spark, store):
    tie = june_timestamp(4, "11:00:00")
    purchase_times = {
        "o1": june_timestamp(1),
        "o2": tie,
        "o3": tie,
        "o4": june_timestamp(9),
        "o5": june_timestamp(9, "13:00:00"),
    }
    sellers = {
        "o1": ["a"],
        "o2": ["a", "a", "b"],
        "o3": ["b", None],
        "o4": ["a", "b", "c"],
        "undated": ["c"],
    }
    orders = [
        (order, "c1", purchase_times.get(order))
        for order in (*purchase_times, "undated")
    ]
    data_dir = store(
        {
            CUSTOMERS: records("customer_id customer_unique_id", ("c1", "u1")),
            ORDERS: records("order_id customer_id order_purchase_timestamp", *orders),
            ORDER_ITEMS: records(
                "order_id seller_id",
                *((order, seller) for order in sellers for seller in sellers[order]),
            ),
        }
    )
    assert_same_rows(
        repeat_purchase_loyalty(spark, data_dir).collect(),
        [
            ("o2", "u1", 1, 2, 2, 1),
            ("o3", "u1", 1, 2, 1, 0),
            ("o4", "u1", 3, 5, 3, 2),
            ("o5", "u1", 4, 0, 0, 0),
        ],
    )
