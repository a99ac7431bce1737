"""Tests that compare the models with baselines on held-out orders and check for target leakage."""

import math
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordermart.functions.timestamps import parse_timestamp
from ordermart.learning import delivery_days
from ordermart.plans.inputs import load_clean_inputs, load_clean_orders
from ordermart.plans.learning.queries import delivery_days_model, low_review_model
from ordermart.sources.parquet_files import read_raw_table
from ordermart.sources.tables import CUSTOMERS, ORDER_REVIEWS, ORDERS
from tests.comparison import assert_same_rows
from tests.marketplaces import generate_dirty_marketplace, records


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.fixture(params=[0, 60, 400], ids=lambda days: f"{days} days slower")
def slowed_dir(request, spark, sample_dir, tmp_path):
    """Copy the sample data with actual and estimated delivery dates shifted forward by `request.param` days."""

    def shift(column):
        return (
            parse_timestamp(column) + F.expr(f"INTERVAL {request.param} DAYS")
        ).cast("string")

    shifted = {
        column: shift(column)
        for column in ("order_delivered_customer_date", "order_estimated_delivery_date")
    }
    read_raw_table(spark, sample_dir, ORDERS).withColumns(shifted).write.parquet(
        f"{tmp_path}/{ORDERS.raw_name}.parquet"
    )
    for table in (CUSTOMERS, ORDER_REVIEWS):
        shutil.copy(f"{sample_dir}/{table.raw_name}.parquet", tmp_path)
    return str(tmp_path)


def test_low_review_model_auc_is_comparable_to_delivery_time_baseline(
    spark, slowed_dir
):
    orders = (
        low_review_model(spark, slowed_dir)
        .join(load_clean_orders(spark, slowed_dir), "order_id")
        .toPandas()
    )
    delivery_seconds = (
        orders.order_delivered_customer_date - orders.order_purchase_timestamp
    ).dt.total_seconds()
    baseline_auc = area_under_roc(orders.low_review, delivery_seconds.fillna(math.inf))
    assert len(orders) >= 500
    assert area_under_roc(orders.low_review, orders.probability) >= baseline_auc - 0.03
    assert orders.probability.mean() == pytest.approx(
        orders.low_review.mean(), abs=0.03
    )


def test_delivery_model_beats_median_and_estimated_date_baselines(spark, slowed_dir):
    tables = load_clean_inputs(spark, slowed_dir)
    train_df, _ = delivery_days.split(tables[ORDERS], tables[CUSTOMERS])
    orders = (
        delivery_days_model(spark, slowed_dir)
        .join(tables[ORDERS], ["order_id", "delivery_time_days"])
        .toPandas()
    )
    estimated_days = (
        orders.order_estimated_delivery_date - orders.order_purchase_timestamp
    ).dt.days

    def compute_mae(predictions):
        return np.abs(orders.delivery_time_days - predictions).mean()

    assert len(orders) >= 500
    assert compute_mae(orders.predicted_days) < compute_mae(
        train_df.toPandas().delivery_time_days.median()
    )
    assert compute_mae(orders.predicted_days) < compute_mae(estimated_days)


def test_holdout_reviews_do_not_leak_into_predictions(spark, messy_dir, store):
    before = (
        low_review_model(spark, messy_dir).select("order_id", "probability").collect()
    )
    assert before and all(0 <= row.probability <= 1 for row in before)
    marketplace = generate_dirty_marketplace()
    holdout_ids = {row.order_id for row in before}
    for review in marketplace[ORDER_REVIEWS]:
        if review["order_id"] in holdout_ids and review["review_score"] is not None:
            review["review_score"] = 1
    assert_same_rows(
        low_review_model(spark, store(marketplace))
        .select("order_id", "probability")
        .collect(),
        before,
    )


def test_post_purchase_columns_do_not_leak_into_predictions(spark, messy_dir, store):
    before = (
        delivery_days_model(spark, messy_dir)
        .select("order_id", "predicted_days")
        .collect()
    )
    assert before and all(math.isfinite(row.predicted_days) for row in before)
    marketplace = generate_dirty_marketplace()
    holdout_ids = {row.order_id for row in before}
    for order in marketplace[ORDERS]:
        if order["order_id"] in holdout_ids:
            order.update(
                order_status=None,
                order_approved_at=None,
                order_delivered_customer_date="2016-01-01 00:00:00",
            )
    after_df = delivery_days_model(spark, store(marketplace)).select(
        "order_id", "predicted_days"
    )
    assert_same_rows(after_df.collect(), before)


def test_train_test_split_excludes_orders_in_transit_at_cutoff(spark, store):
    orders = records(
        "order_id order_purchase_timestamp order_delivered_customer_date",
        ("done", "2018-04-01 00:00:00", "2018-04-30 23:59:59"),
        ("under way", "2018-04-30 23:59:59", "2018-05-01 00:00:00"),
        ("later", "2018-05-01 00:00:00", "2018-04-01 00:00:00"),
        ("never arrived", "2018-06-01 00:00:00", None),
    )
    tables = load_clean_inputs(spark, store({ORDERS: orders}))
    splits = delivery_days.split(tables[ORDERS], tables[CUSTOMERS])
    assert [[row.order_id for row in split_df.collect()] for split_df in splits] == [
        ["done"],
        ["later"],
    ]


def test_models_score_orders_with_empty_training_set(spark, store):
    times = {
        "order_purchase_timestamp": "2018-06-01 00:00:00",
        "order_delivered_customer_date": "2018-06-04 00:00:00",
    }
    data_dir = store(
        {
            ORDERS: [{"order_id": "o", **times}],
            ORDER_REVIEWS: [{"order_id": "o", "review_score": 2}],
        }
    )
    assert low_review_model(spark, data_dir).collect() == [("o", True, 0.5)]
    assert delivery_days_model(spark, data_dir).collect() == [("o", 3, 10)]
