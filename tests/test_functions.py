"""Edge-case tests for the column expressions."""

import math
import random
from contextlib import suppress
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ordermart.functions import (
    blanks,
    money,
    report_columns,
    statistics,
    text,
    timestamps,
)
from ordermart.functions.blanks import BAD_COLOR, GOOD_COLOR
from tests.marketplaces import UNPARSEABLE_TIMESTAMPS, make_df


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against `(*inputs, expected)` test cases."""

    def assert_cases(column_fn, schema, *cases):
        df = make_df(spark, schema, [case[:-1] for case in cases])
        results = [row[0] for row in df.select(column_fn(*df.columns)).collect()]
        assert results == [case[-1] for case in cases]

    return assert_cases


def test_parse_timestamp_requires_valid_value_in_exact_format(check):
    check(
        timestamps.parse_timestamp,
        "text string",
        ("2016-02-29 23:59:59", datetime(2016, 2, 29, 23, 59, 59)),
        ("0001-01-01 00:00:00", datetime(1, 1, 1)),
        ("2017-02-29 00:00:00", None),
        ("0000-01-01 00:00:00", None),
        ("٢٠١٨-01-01 00:00:00", None),
        (None, None),
        *((value, None) for value in UNPARSEABLE_TIMESTAMPS),
    )


def test_fuzzed_timestamps_parse_only_if_they_round_trip(check):
    def parse_strict(value):
        with suppress(ValueError):
            parsed = datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
            return parsed if parsed.isoformat(" ") == value else None

    rng, fuzzed_values = random.Random(7), []
    # Generate synthetic inputs by replacing or deleting up to three characters of a valid timestamp.
    for _ in range(20_000):
        characters = list(
            rng.choice(
                ["2016-02-29 23:59:59", "1582-10-10 00:00:00", "0100-01-31 20:00:50"]
            )
        )
        for index in rng.sample(range(len(characters)), rng.randint(0, 3)):
            characters[index] = rng.choice([*"0123456789 -+:.TZ", ""])
        fuzzed_values.append("".join(characters))
    check(
        timestamps.parse_timestamp,
        "text string",
        *((value, parse_strict(value)) for value in fuzzed_values),
    )


def test_parses_timestamp_in_daylight_saving_gap(check):
    check(
        timestamps.parse_timestamp,
        "text string",
        ("2017-10-15 00:30:00", datetime(2017, 10, 15, 0, 30)),
    )


def test_elapsed_days_are_floored_and_ignore_daylight_saving(check):
    check(
        timestamps.elapsed_days,
        "start timestamp_ntz, end timestamp_ntz",
        (datetime(2018, 1, 1, 23), datetime(2018, 1, 2, 1), 0),
        (datetime(2018, 1, 1, 10), datetime(2018, 1, 1, 5), -1),
        (datetime(2017, 10, 14, 12), datetime(2017, 10, 15, 12), 1),
        (datetime(2018, 2, 17, 12), datetime(2018, 2, 18, 11, 59, 59), 0),
        (None, datetime(2018, 1, 1), None),
    )


def test_estimated_delivery_days_counts_calendar_days(check):
    check(
        report_columns.estimated_delivery_days,
        "start timestamp_ntz, end timestamp_ntz",
        (datetime(2018, 1, 1, 23), datetime(2018, 1, 2, 1), 1),
        (datetime(2018, 1, 2, 1), datetime(2018, 1, 1, 23), -1),
    )


def test_from_epoch_seconds_floors_fractional_seconds(check):
    check(
        timestamps.from_epoch_seconds,
        "seconds double",
        (1.75, datetime(1970, 1, 1, 0, 0, 1)),
        (-0.25, datetime(1969, 12, 31, 23, 59, 59)),
    )


def test_offsetting_amounts_sum_to_exactly_zero(spark):
    amounts_df = make_df(spark, "amount double", [(0.1,), (0.2,), (-0.3,), (None,)])
    assert amounts_df.agg(money.total("amount")).first()[0] == 0


def test_round_to_cents_rounds_half_away_from_zero(check):
    check(
        lambda amount: money.round_to_cents(amount).cast("double"),
        "amount double",
        (1.005, 1.01),
        (-2.675, -2.68),
    )


def test_difference_treats_single_null_operand_as_zero(check):
    check(
        blanks.difference,
        "a int, b int",
        (5, 3, 2),
        (5, None, 5),
        (None, 3, -3),
        (None, None, None),
    )


def test_growth_is_null_when_prior_value_is_null_or_zero(check):
    check(
        blanks.growth,
        "a int, b int",
        (3, 2, 0.5),
        (None, 2, -1),
        (3, None, None),
        (3, 0, None),
    )


def test_zero_and_null_changes_map_to_good_color(check):
    check(
        blanks.rise_is_good,
        "x int",
        (1, GOOD_COLOR),
        (0, GOOD_COLOR),
        (None, GOOD_COLOR),
        (-1, BAD_COLOR),
    )
    check(
        blanks.rise_is_bad,
        "x double",
        (1.0, BAD_COLOR),
        (0.0, GOOD_COLOR),
        (None, GOOD_COLOR),
        (-1.0, GOOD_COLOR),
    )


def test_is_untidy_flags_uppercase_untrimmed_and_null_text(check):
    clean = ("são nada", "two  spaces", "")
    dirty = (
        "São",
        "sÃo",
        " a",
        "a\t",
        "a\n",
        "a\N{NO-BREAK SPACE}",
        "\N{EM SPACE}a",
        None,
    )
    check(
        text.is_untidy,
        "text string",
        *((value, False) for value in clean),
        *((value, True) for value in dirty),
    )


def test_delivery_bucket_upper_bounds_are_inclusive(check):
    check(
        lambda days: F.concat_ws(
            " ",
            report_columns.delivery_bucket_sort(days),
            report_columns.delivery_bucket(days),
        ),
        "days int",
        (-1, "1 0-7 days"),
        (7, "1 0-7 days"),
        (8, "2 8-14 days"),
        (14, "2 8-14 days"),
        (15, "3 15-30 days"),
        (30, "3 15-30 days"),
        (31, "4 30+ days"),
        (None, "5 Unknown / Not Delivered"),
    )


def test_delivery_buckets_are_configurable(check):
    buckets = {"next day": 1, "later": math.inf}
    check(
        lambda days: report_columns.delivery_bucket(days, buckets),
        "days int",
        (1, "next day"),
        (2, "later"),
    )
    check(
        lambda days: report_columns.delivery_bucket_sort(days, buckets),
        "days int",
        (2, 2),
        (None, 3),
    )


def test_review_score_rounds_half_away_from_zero(check):
    check(
        report_columns.review_score_whole,
        "score double",
        (2.5, 3),
        (4.49, 4),
        (-0.5, -1),
        (None, None),
    )


def test_state_location_treats_null_state_as_empty_string(check):
    check(
        report_columns.state_location,
        "state string",
        ("NO ", "NO , Brazil"),
        (None, ", Brazil"),
    )


def test_weeks_start_on_monday(check):
    check(
        report_columns.weekday_number,
        "day date",
        (date(2018, 1, 1), 1),
        (date(2018, 1, 7), 7),
    )


def test_wilson_interval(check):
    check(
        lambda successes, trials: F.array(
            *statistics.wilson_interval(successes, trials)
        ),
        "hits long, trials long",
        (5, 10, pytest.approx([0.2366, 0.7634], abs=1e-4)),
        (0, 10, [0, pytest.approx(0.2775, abs=1e-4)]),
        (10, 10, [pytest.approx(0.7225, abs=1e-4), 1]),
        (10**11, 10**12, pytest.approx([0.1, 0.1], abs=1e-5)),
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_total_includes_very_large_and_infinite_amounts(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    infinity = float("inf")
    groups = {
        "huge": [1e20, 1e14],
        "infinite": [-infinity, 1.0],
        "cancelling": [1e300, 0.1, -1e300],
        "none": [None],
    }
    df = make_df(
        spark,
        "name string, amount double",
        [(name, x) for name, xs in groups.items() for x in xs],
    )
    totals_df = df.groupBy("name").agg(
        money.round_to_cents(money.total("amount")), F.expr(money.total_sql("amount"))
    )
    expected = {
        "huge": 1.000001e20,
        "infinite": -infinity,
        "cancelling": 0.1,
        "none": None,
    }
    assert sorted(totals_df.collect()) == sorted(
        (name, total, total) for name, total in expected.items()
    )
