"""Test running aggregates and medians across partitions against plain Python results."""

import random
from statistics import median

import pytest

from ordermart.operators.distributions import compute_medians
from ordermart.operators.sequences import (
    Sequences,
    first_following,
    last_preceding,
    sum_following,
    sum_preceding,
)
from tests.comparison import assert_same_rows
from tests.marketplaces import make_df

ROWS_PER_KEY = {"a": 1, "b": 2, "c": 30, "hot": 200, "x": 7, "y": 40}


@pytest.fixture(autouse=True)
def many_slices(configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "12",
        }
    )


def test_running_aggregates_propagate_across_all_null_partitions(spark):
    rows, expected = [], []
    for key, count in ROWS_PER_KEY.items():
        values = [
            position + 1 if position % 70 < 3 else None for position in range(count)
        ]
        for position, value in enumerate(values):
            preceding, following = (
                list(filter(None, frame))
                for frame in (values[:position], values[position + 1 :])
            )
            rows.append((key, position or None, value))
            expected.append(
                (
                    *rows[-1],
                    sum(preceding),
                    sum(following),
                    [None, *preceding][-1],
                    [*following, None][0],
                )
            )

    sequences = Sequences.of(
        make_df(spark, "key string, place int, value int", rows), "key", "place"
    )
    sums = sequences.storing(
        before=sum_preceding("value"), after=sum_following("value")
    )
    result = sums.with_figures(
        last=last_preceding("value"), next=first_following("value")
    )
    assert_same_rows(result.drop("slice").collect(), expected)
    assert sequences.rows.filter("key = 'hot'").select("slice").distinct().count() > 5


def test_medians_of_odd_and_even_counts_with_ties(spark):
    rng = random.Random(3)
    series = {
        key: [float(rng.randrange(50)) for _ in range(count)]
        for key, count in ROWS_PER_KEY.items()
    }
    rows = [
        (key, value) for key, values in series.items() for value in (*values, None)
    ] + [("blank", None)]
    result = compute_medians(make_df(spark, "series string, value double", rows))
    assert dict(result.collect()) == {
        key: median(values) for key, values in series.items()
    }
