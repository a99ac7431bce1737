"""Predict an order's delivery time from features available at purchase time.

Delivery times are long-tailed, so the regression is fitted to their logarithm. It then targets the
typical time, which keeps the absolute error low, rather than the mean, which the tail inflates.
"""

import math
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import TargetEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.columns import alias_columns
from ordermart.functions.report_columns import estimated_delivery_days
from ordermart.learning.common import (
    HOLDOUT_START_DATE,
    constant_model,
    signed_log,
    is_before,
    inverse_signed_log,
)
from ordermart.operators.joins import lookup
from ordermart.sources.scratch import materialize

# Fallback prediction when the training set is empty.
_DEFAULT_DAYS = 10

# States are hashed into this many buckets, which bounds the model's size however dirty the column is.
_STATE_HASH_BUCKETS = 65_536

# Target encoding: a state or weekday needs about this many orders before its mean outweighs the global mean.
_SMOOTHING_ORDERS = 5.0

_CATEGORIES = ("state_slot", "purchase_weekday")
_NUMERIC_FEATURES = ("log_promised_days", "no_promise")


def split(
    orders: DataFrame, customers: DataFrame, holdout_start: date = HOLDOUT_START_DATE
) -> tuple[DataFrame, DataFrame]:
    """Join orders that have a delivery time to their customers, and split them into training and holdout sets.

    Orders still undelivered at `holdout_start` are excluded from both, as their label was not yet known.
    """
    labelled = lookup(
        orders.dropna(subset="delivery_time_days"), customers, "customer_id"
    )
    purchased_before_holdout = is_before("order_purchase_timestamp", holdout_start)
    delivered_before_holdout = is_before("order_delivered_customer_date", holdout_start)
    return labelled.filter(
        purchased_before_holdout & delivered_before_holdout
    ), labelled.filter(~purchased_before_holdout)


def train(orders: DataFrame) -> PipelineModel:
    """Fit the model on orders that have `delivery_time_days` and a `customer_state` column."""
    label = signed_log(F.col("delivery_time_days")).alias("label")
    examples = materialize(
        orders.select(label, *alias_columns(_features())), "delivery-examples"
    )
    if examples.isEmpty():
        return constant_model(math.log1p(_DEFAULT_DAYS))
    encoded_columns = [f"{category}_mean" for category in _CATEGORIES]
    stages = [
        TargetEncoder(
            inputCols=list(_CATEGORIES),
            outputCols=encoded_columns,
            targetType="continuous",
            smoothing=_SMOOTHING_ORDERS,
            handleInvalid="keep",
        ),
        VectorAssembler(
            inputCols=[*encoded_columns, *_NUMERIC_FEATURES], outputCol="features"
        ),
        LinearRegression(regParam=0.001),
    ]
    return Pipeline(stages=stages).fit(examples)


def predict(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Add `predicted_days`, in whole days, to cleaned orders that have a `customer_state` column."""
    days = F.rint(inverse_signed_log(F.col("prediction")))
    return model.transform(orders.withColumns(_features())).select(
        *orders.columns, days.alias("predicted_days")
    )


def _features() -> dict[str, Column]:
    promised_days = estimated_delivery_days(
        "order_purchase_timestamp", "order_estimated_delivery_date"
    )
    return {
        "state_slot": F.pmod(
            F.xxhash64("customer_state"), F.lit(_STATE_HASH_BUCKETS)
        ).cast("double"),
        "purchase_weekday": F.weekday("order_purchase_timestamp").cast("double"),
        "log_promised_days": signed_log(
            F.when(promised_days > 0, promised_days).otherwise(0)
        ),
        "no_promise": (~(promised_days > 0).eqNullSafe(True)).cast("double"),
    }
