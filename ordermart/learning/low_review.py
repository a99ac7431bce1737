"""Predict which orders will get a low review score, using logistic regression on delivery features."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.columns import alias_columns
from ordermart.functions.timestamps import SECONDS_PER_DAY, seconds_between
from ordermart.learning.common import (
    HOLDOUT_START_DATE,
    constant_model,
    signed_log,
    is_before,
)
from ordermart.sources.scratch import materialize

MAX_LOW_SCORE = 2

_DURATION_FEATURES = ("days_waited", "days_late")


def split(
    fact_orders: DataFrame, holdout_start: date = HOLDOUT_START_DATE
) -> tuple[DataFrame, DataFrame]:
    """Add the `low_review` label to orders with a review score, and split them into training and holdout sets."""
    reviewed = fact_orders.dropna(subset="avg_review_score")
    labelled = reviewed.withColumn(
        "low_review", F.col("avg_review_score") <= MAX_LOW_SCORE
    )
    purchased_before_holdout = is_before("order_purchase_timestamp", holdout_start)
    return labelled.filter(purchased_before_holdout), labelled.filter(
        ~purchased_before_holdout
    )


def train(labelled_orders: DataFrame) -> PipelineModel:
    """Fit the model on orders that have a `low_review` label.

    Orders with the same label and features (rounded to whole days) are aggregated into one weighted example,
    so the input is scanned once and the solver iterates over a few thousand rows regardless of input size.
    If either class is missing, the model predicts the Laplace-smoothed rate of low reviews.
    """
    features = _features()
    orders = labelled_orders.select(
        F.col("low_review").cast("double").alias("label"), *alias_columns(features)
    )
    # Sort the examples so that training is exactly reproducible.
    examples = materialize(
        orders.groupBy("label", *features).count().orderBy("label", *features),
        "review-examples",
    )
    label_counts = dict(examples.groupBy("label").sum("count").collect())
    if len(label_counts) < 2:
        return constant_model(
            (label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2)
        )
    # Impute missing durations with the mean. Filling with zero would dominate the variance of the observed values.
    means = examples.agg(
        *(F.zeroifnull(F.round(F.avg(name), 3)) for name in _DURATION_FEATURES)
    ).first()
    impute_sql = ", ".join(
        f"coalesce({name}, {mean}D) AS {name}_filled"
        for name, mean in zip(_DURATION_FEATURES, means, strict=True)
    )
    input_columns = [
        f"{name}_filled" if name in _DURATION_FEATURES else name for name in features
    ]
    stages = [
        SQLTransformer(statement=f"SELECT *, {impute_sql} FROM __THIS__"),
        VectorAssembler(inputCols=input_columns, outputCol="features"),
        LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(examples)


def predict(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Add the `probability` of a low review to cleaned orders, without reading their reviews."""
    scored = model.transform(orders.withColumns(_features()))
    probability = (
        vector_to_array("probability")[1]
        if "probability" in scored.columns
        else F.col("prediction")
    )
    return scored.select(*orders.columns, probability.alias("probability"))


def _features() -> dict[str, Column]:
    delivery_column = "order_delivered_customer_date"
    days_waited = (
        seconds_between("order_purchase_timestamp", delivery_column) / SECONDS_PER_DAY
    )
    days_late = (
        seconds_between("order_estimated_delivery_date", delivery_column)
        / SECONDS_PER_DAY
    )
    return {
        "days_waited": signed_log(F.rint(days_waited)),
        "days_late": signed_log(F.when(days_late <= 0, 0).otherwise(F.rint(days_late))),
        "came_late": (days_late > 0).eqNullSafe(True).cast("double"),
        "no_delivery_time": F.isnull(delivery_column).cast("double"),
        "delivered_without_time": F.col("delivery_date_missing_flag").cast("double"),
    }
