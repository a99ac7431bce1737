"""Tests that each data quality check detects a known defect in the test data."""

import math
from datetime import date, datetime

from pyspark.sql import functions as F

from ordermart.operators import order_checks, quality
from ordermart.sources.parquet_files import read_raw_table
from ordermart.sources.tables import CUSTOMERS, ORDERS
from tests.marketplaces import make_df


def test_duplicate_counts_exclude_first_occurrence_and_treat_nulls_as_equal(spark):
    df = make_df(
        spark,
        "key string, count int",
        [("a", None)] * 3 + [("a", 1), (None, 1), (None, 2), ("A", 1)],
    )
    assert quality.full_row_duplicates(df).first() == (7, 2)
    assert quality.key_duplicates(df, ["key"]).first() == (2, 4)


def test_duplicate_key_rows_lists_all_occurrences_with_nulls_last(spark):
    df = make_df(
        spark,
        "n int, key string",
        [(1, None), (2, None), (3, "a"), (5, "b"), (4, "b"), (6, "b")],
    )
    assert quality.duplicate_key_rows(df, ["key"], count=4).collect() == [
        (1, 4, "b"),
        (2, 5, "b"),
        (3, 6, "b"),
        (4, 1, None),
    ]


def test_null_and_duplicate_primary_keys_are_counted_separately(spark):
    def get_violations(*keys):
        return quality.primary_key_violations(
            make_df(spark, "id string", [(key,) for key in keys]), "id"
        ).first()

    assert get_violations("a", "a", "a", "b") == ("id", 0, 1, 2, False)
    assert get_violations("a", None, None) == ("id", 2, 0, 0, False)
    assert get_violations("a", "A") == ("id", 0, 0, 0, True)


def test_only_values_strictly_above_upper_fence_are_outliers(spark):
    df = make_df(
        spark,
        "x double",
        [(x,) for x in (-500, 10, 10, 12, 12, 12, 14, 20, 21, None, math.nan)],
    )
    assert quality.iqr_outliers(df, "x").first() == (10, 14, 20, 1)
    assert quality.iqr_outliers(df, "x", width=1).first() == (10, 14, 18, 2)


def test_zero_and_negative_checks_count_rows_once_and_ignore_nulls(spark):
    df = make_df(spark, "a int, b int", [(0, 0), (None, 0), (-1, None), (None, None)])
    assert quality.zero_value_counts(df, {"a": ["a"], "any": ["a", "b"]}).collect() == [
        ("a", 1),
        ("any", 2),
    ]
    assert quality.negative_value_counts(df, {"a": "a", "b": "b"}).collect() == [
        ("a", 1),
        ("b", 0),
    ]


def test_text_hygiene(small_clean):
    assert quality.text_hygiene(
        small_clean[CUSTOMERS], ["customer_city"]
    ).collect() == [("customer_city", 6, 1)]


def test_detects_missing_delivery_dates(small_clean):
    assert order_checks.missing_delivery_by_status(small_clean[ORDERS]).collect() == [
        ("delivered", 1)
    ]
    assert [
        row.order_id
        for row in order_checks.delivered_without_date(small_clean[ORDERS]).collect()
    ] == ["o4"]


def test_detects_date_order_violations(small_clean):
    assert quality.date_order_violations(
        small_clean[ORDERS], order_checks.ORDER_SEQUENCES
    ).first() == (1, 2)


def test_approval_gap_of_exactly_seven_days_is_minor(small_clean):
    gaps_df = order_checks.approval_gaps(small_clean[ORDERS])
    assert gaps_df.select("order_id", "gap_seconds").collect() == [
        ("o2", 604_800),
        ("o3", 604_801),
    ]
    assert order_checks.approval_gap_split(gaps_df).first() == (2, 1, 1)
    assert [
        row.order_id for row in order_checks.top_approval_gaps(gaps_df).collect()
    ] == ["o3"]
    assert order_checks.approval_gap_stats(gaps_df).first().median_seconds == 604_800.5


def test_slowest_deliveries_excludes_null_delivery_times(small_clean):
    slowest = order_checks.slowest_deliveries(small_clean[ORDERS]).collect()
    assert [row.order_id for row in slowest] == ["o5", "o3", "o2", "o1", "o6"]


def test_monthly_coverage_flags_low_volume_months(spark):
    timestamps = [
        datetime(2015, 12, 31),
        None,
        *(datetime(2017, month, 1 + n % 2) for month in (1, 2) for n in range(11)),
    ]
    orders_df = make_df(
        spark, "order_purchase_timestamp timestamp_ntz", [(ts,) for ts in timestamps]
    )
    assert order_checks.monthly_coverage(orders_df).collect() == [
        (date(2015, 12, 1), 1, 1, True),
        (date(2017, 1, 1), 11, 2, False),
        (date(2017, 2, 1), 11, 2, False),
    ]


def test_validation_fails_on_missing_rows_duplicate_rows_and_missing_columns(
    spark, small_dir, small_clean
):
    raw_df = read_raw_table(spark, small_dir, ORDERS)
    clean_df = small_clean[ORDERS]
    incomplete_df = clean_df.filter(F.col("order_id") != "o1")
    assert order_checks.validation_report(raw_df, clean_df).first() == (
        6,
        6,
        0,
        2,
        3,
        1,
        4,
        True,
    )
    for invalid_df in (
        incomplete_df,
        incomplete_df.union(incomplete_df.limit(1)),
        clean_df.drop("delivery_time_days"),
    ):
        assert not order_checks.validation_report(raw_df, invalid_df).first().passed
