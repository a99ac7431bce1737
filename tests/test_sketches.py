"""Test that approximate queries match exact results within their stated error bounds."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermart.jobs.buyer_sketches import monthly_buyers, store_daily_buyers
from ordermart.model.facts import get_fact_rows
from ordermart.model.star import FACT_ORDERS, build_star
from ordermart.operators import sketches
from ordermart.plans.inputs import load_clean_inputs, load_star_schema
from ordermart.plans.jobs.queries import approx_unique_customers
from ordermart.plans.profiling import queries
from ordermart.sources.parquet_files import read_raw_tables
from ordermart.sources.table_sets import key_by_raw_name
from ordermart.sources.tables import ORDER_ITEMS, ORDER_PAYMENTS, ORDERS
from tests.comparison import assert_same_rows
from tests.marketplaces import make_df


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def collect_non_null_values(df, column):
    return df.select(column).dropna().toArrow()[column].to_pylist()


def assert_close_count(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_close_quartiles(row, values):
    values, count = sorted(values), len(values)
    assert row.value_count == count
    if not values:
        assert (row.q1, row.median, row.q3, row.upper_bound, row.outlier_count) == (
            None,
            None,
            None,
            None,
            0,
        )
        return
    for quantile, estimate in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
        min_rank = math.floor((quantile - 0.001) * count)
        max_rank = math.ceil((quantile + 0.001) * count) + 1
        assert (
            values[max(min_rank, 1) - 1] <= estimate <= values[min(max_rank, count) - 1]
        )
    assert row.upper_bound == row.q3 + 1.5 * (row.q3 - row.q1)
    assert row.outlier_count == sum(value > row.upper_bound for value in values)


def assert_close_text_profile(row, values):
    frequencies = Counter(values)
    assert row.value_count == len(values)
    assert_close_count(row.approx_unique_count, len(frequencies))
    if values:
        assert row.top_value in frequencies
        assert max(frequencies.values()) - frequencies[row.top_value] <= 0.005 * len(
            values
        )
    else:
        assert (row.approx_unique_count, row.top_value) == (0, None)


def test_approx_quartiles_within_error_bounds(spark, data_dir):
    table_by_column = {
        "price": ORDER_ITEMS,
        "freight_value": ORDER_ITEMS,
        "payment_value": ORDER_PAYMENTS,
        "delivery_time_days": ORDERS,
    }
    clean_tables = load_clean_inputs(spark, data_dir)
    rows = queries.approx_quartiles(spark, data_dir).collect()
    assert sorted(row.column_name for row in rows) == sorted(table_by_column)
    for row in rows:
        assert_close_quartiles(
            row,
            collect_non_null_values(
                clean_tables[table_by_column[row.column_name]], row.column_name
            ),
        )


def test_approx_text_profile_within_error_bounds(spark, data_dir):
    raw_tables = key_by_raw_name(read_raw_tables(spark, data_dir))
    rows = queries.approx_text_profile(spark, data_dir).collect()
    assert len(rows) == 10
    for row in rows:
        assert_close_text_profile(
            row, collect_non_null_values(raw_tables[row.table_name], row.column_name)
        )


def test_sketches_stay_accurate_when_input_exceeds_capacity(spark):
    rng, count = random.Random(5), 120_000
    numbers = [rng.lognormvariate(3, 1) for _ in range(count)]
    text_columns = {
        "all_different": [str(n) for n in range(count)],
        "one_warm": ["warm" if rng.random() < 0.007 else str(n) for n in range(count)],
        "all_empty": [""] * count,
    }
    schema = "x double, " + ", ".join(f"{name} string" for name in text_columns)
    df = make_df(spark, schema, zip(numbers, *text_columns.values())).repartition(7)
    assert_close_quartiles(
        sketches.approx_quartiles({"t": df.select("x")}).first(), numbers
    )
    for row in sketches.approx_text_profile({"t": df.select(*text_columns)}).collect():
        assert_close_text_profile(row, text_columns[row.column_name])


def test_approx_unique_customers_within_error_bounds(spark, data_dir):
    star = load_star_schema(spark, data_dir)
    columns = ["year", "month", "customer_unique_id"]
    orders = (
        get_fact_rows(star, FACT_ORDERS, columns)
        .select(*columns)
        .dropna(subset="year")
        .collect()
    )
    rows = approx_unique_customers(spark, data_dir).collect()
    assert {(row.year, row.month): row.total_orders for row in rows} == Counter(
        order[:2] for order in orders
    )

    def count_distinct_customers(start_month, end_month):
        return len(
            {
                order.customer_unique_id
                for order in orders
                if start_month <= order[:2] <= end_month
            }
            - {None}
        )

    for row in rows:
        assert_close_count(
            row.approx_customers, count_distinct_customers(row[:2], row[:2])
        )
        assert_close_count(
            row.approx_customers_ytd, count_distinct_customers((row.year, 1), row[:2])
        )
        assert_close_count(
            row.approx_customers_to_date, count_distinct_customers((0, 0), row[:2])
        )


def test_daily_sketches_support_incremental_loads_and_reruns(
    spark, small_clean, tmp_path
):
    for year in (2017, 2018, 2018):
        orders = small_clean[ORDERS].filter(F.year("order_purchase_timestamp") == year)
        daily_sketches = store_daily_buyers(
            build_star(spark, {**small_clean, ORDERS: orders}), str(tmp_path)
        )
    expected = [
        (2017, 1, 1, 1, 1, 1),
        (2017, 3, 1, 1, 2, 2),
        (2018, 1, 2, 2, 2, 3),
        (2018, 2, 2, 2, 4, 5),
    ]
    assert_same_rows(monthly_buyers(daily_sketches).collect(), expected)


def test_late_arriving_orders_are_merged_idempotently(spark, sample_dir, tmp_path):
    clean_tables = load_clean_inputs(spark, sample_dir)

    def load_and_summarize(output_dir, *batch_filters):
        for predicate in batch_filters:
            daily_sketches = store_daily_buyers(
                build_star(
                    spark,
                    {**clean_tables, ORDERS: clean_tables[ORDERS].filter(predicate)},
                ),
                str(output_dir),
            )
        return monthly_buyers(daily_sketches).collect()

    is_late = F.crc32("order_id") % 10 == 0
    incremental = sorted(load_and_summarize(tmp_path / "a", ~is_late, is_late, is_late))
    full_load = sorted(load_and_summarize(tmp_path / "b", F.lit(True)))
    assert [row[:3] for row in incremental] == [row[:3] for row in full_load]
    assert [row[3:] for row in incremental] == [
        pytest.approx(row[3:], rel=0.01) for row in full_load
    ]
