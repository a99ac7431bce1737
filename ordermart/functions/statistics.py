"""Statistical helper functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.columns import ColumnOrName, as_column

FENCE_WIDTH = 1.5
Z_95_PERCENT = 1.96


def as_number(value: ColumnOrName) -> Column:
    """Cast to double and replace NaN with null, since Spark sorts NaN above every number."""
    return F.nanvl(as_column(value).cast("double"), F.lit(None))


def upper_fence(
    q1: ColumnOrName, q3: ColumnOrName, iqr_multiplier: float = FENCE_WIDTH
) -> Column:
    """Return Tukey's upper outlier fence: `iqr_multiplier` interquartile ranges above the third quartile."""
    return as_column(q3) + iqr_multiplier * (as_column(q3) - as_column(q1))


def wilson_interval(
    successes: ColumnOrName, trials: ColumnOrName, z: float = Z_95_PERCENT
) -> tuple[Column, Column]:
    """Return the Wilson score interval bounds for `successes / trials`, exactly 0 or 1 at the extremes."""
    successes = as_column(successes).cast("double")
    trials = as_column(trials).cast("double")
    centre = (successes + z * z / 2) / (trials + z * z)
    margin = (
        z
        * F.sqrt(successes * (trials - successes) / trials + z * z / 4)
        / (trials + z * z)
    )
    return (
        F.when(successes == 0, 0.0).otherwise(centre - margin),
        F.when(successes == trials, 1.0).otherwise(centre + margin),
    )
