"""Shared model utilities: time-based splitting, feature scaling and persistence."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ordermart.sources.versioned_folder import VersionedFolder

# Orders placed on or after this date are held out from training.
HOLDOUT_START_DATE = date(2018, 5, 1)


def is_before(timestamp_column: str, cutoff_date: date) -> Column:
    """Return whether a timestamp is before the start of `cutoff_date`, or null if the timestamp is null."""
    return F.col(timestamp_column).cast("date") < cutoff_date


def signed_log(value: Column) -> Column:
    """Apply a signed log transform, which preserves ordering but limits the effect of misdated orders on a fit."""
    return F.signum(value) * F.log1p(F.abs(value))


def inverse_signed_log(value: Column) -> Column:
    """Invert `signed_log`."""
    return F.signum(value) * F.expm1(F.abs(value))


def constant_model(prediction: float) -> PipelineModel:
    """Return a fallback model with a constant `prediction`, for when the training data cannot support a fit."""
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, double('{prediction}') AS prediction FROM __THIS__"
            )
        ]
    )


def save_model(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    """Save `model` as the current version in `folder`."""
    with VersionedFolder(spark, folder).draft() as draft_path:
        model.save(draft_path)


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the current model from `folder`."""
    return PipelineModel.load(VersionedFolder(spark, folder).require_current().path)
