"""Train each model on earlier orders, save it, and score later orders with the reloaded model."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.learning import delivery_days, low_review
from ordermart.learning.common import load_model, save_model
from ordermart.model.facts import get_fact_rows
from ordermart.model.star import FACT_ORDERS
from ordermart.plans.inputs import load_clean_inputs, load_star_schema
from ordermart.sources.scratch import new_scratch_path
from ordermart.sources.tables import CUSTOMERS, ORDERS


def low_review_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the low-review label and predicted probability for each test order with a review score."""
    train_df, test_df = low_review.split(
        get_fact_rows(
            load_star_schema(spark, data_dir), FACT_ORDERS, ["avg_review_score"]
        )
    )
    model_dir = new_scratch_path(spark, "low-review-model")
    save_model(spark, low_review.train(train_df), model_dir)
    return low_review.predict(load_model(spark, model_dir), test_df).select(
        "order_id", "low_review", "probability"
    )


def delivery_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual delivery days and the purchase-time prediction for each delivered test order."""
    clean_tables = load_clean_inputs(spark, data_dir)
    train_df, test_df = delivery_days.split(
        clean_tables[ORDERS], clean_tables[CUSTOMERS]
    )
    model_dir = new_scratch_path(spark, "delivery-days-model")
    save_model(spark, delivery_days.train(train_df), model_dir)
    predictions = delivery_days.predict(load_model(spark, model_dir), test_df)
    return predictions.select("order_id", "delivery_time_days", "predicted_days")
