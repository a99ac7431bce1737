"""Tests for generic table profiling against NumPy and hand-computed values."""

import json
import math
import random
from datetime import datetime

import numpy as np
import pytest

from ordermart.operators import profiling
from ordermart.operators.distributions import compute_partitioned_frequencies
from ordermart.plans.profiling import queries
from ordermart.sources.tables import CORE_TABLES, SELLERS
from tests.comparison import assert_same_rows
from tests.marketplaces import make_df, generate_dirty_marketplace, make_raw_df

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_quartiles_are_interpolated(spark):
    df = make_df(
        spark,
        "x int, label string",
        [(1, "a"), (2, "b"), (3, "c"), (10, "d"), (None, "e")],
    )
    summary = profiling.describe_numeric({"t": df}).collect()
    assert_same_rows(
        summary, [("t", "x", 4, 4.0, math.sqrt(50 / 3), 1.0, 1.75, 2.5, 4.75, 10.0)]
    )


def test_statistics_match_numpy_across_partitions(spark, configure):
    configure(NO_COALESCE_CONFIG)
    rng = random.Random(3)
    columns = {
        "spread": [rng.gauss(1e9, 5) for _ in range(2_001)],
        "hot_value": [rng.choice([7.0, rng.uniform(-50, 50)]) for _ in range(2_001)],
        "few_values": [float(rng.randrange(3)) for _ in range(2_001)],
    }
    df = make_df(
        spark, ", ".join(f"{name} double" for name in columns), zip(*columns.values())
    )
    expected = [
        (
            "t",
            name,
            len(x),
            np.mean(x),
            np.std(x, ddof=1),
            *np.quantile(x, [0, 0.25, 0.5, 0.75, 1]),
        )
        for name, x in columns.items()
    ]
    assert_same_rows(profiling.describe_numeric({"t": df}).collect(), expected)


def test_column_values_are_distributed_across_partitions(spark, configure):
    configure(NO_COALESCE_CONFIG)
    partition_sizes_df = (
        compute_partitioned_frequencies(
            spark.range(8_000).selectExpr("0 AS series", "id AS value")
        )
        .groupBy("slice")
        .count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) < 2_000


def test_describe_numeric_handles_single_value_and_all_missing_columns(spark):
    df = make_df(spark, "one double, none double", [(5.0, None), (math.nan, math.nan)])
    assert_same_rows(
        profiling.describe_numeric({"t": df}).collect(),
        [
            ("t", "one", 1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0),
            ("t", "none", 0, *[None] * 7),
        ],
    )


def test_describe_numeric_raises_without_numeric_columns(spark):
    with pytest.raises(ValueError, match="wanted type"):
        profiling.describe_numeric({"t": make_df(spark, "label string", [])})


def test_timestamp_statistics_are_floored_before_epoch(spark):
    timestamps = [datetime(1969, 12, 31, 23, 59, second) for second in (50, 51, 52, 53)]
    df = make_df(spark, "at timestamp_ntz", [(timestamps[0],), (timestamps[3],)])
    expected = [
        (
            "t",
            "at",
            2,
            timestamps[1],
            timestamps[0],
            timestamps[0],
            timestamps[1],
            timestamps[2],
            timestamps[3],
        )
    ]
    assert profiling.describe_timestamps({"t": df}).collect() == expected


def test_mode_ties_are_broken_by_lowest_code_point(spark):
    df = make_df(
        spark,
        "word string",
        [(word,) for word in ("\U0001f44d", "\uff21") * 2 + ("a", None)],
    )
    assert profiling.describe_categorical({"t": df}).collect() == [
        ("t", "word", 5, 3, "\uff21", 2)
    ]


def test_value_counts_distinct_values_and_null_counts(spark):
    df = make_df(
        spark, "word string", [("b",), ("b",), ("b",), (None,), (None,), ("a",)]
    )
    assert profiling.value_counts(df, "word").collect() == [("b", 3), ("a", 1)]
    assert profiling.value_counts(df, "word", keep_null=True).collect() == [
        ("b", 3),
        (None, 2),
        ("a", 1),
    ]
    assert profiling.distinct_values(df, "word").collect() == [("a",), ("b",), (None,)]
    assert profiling.null_counts(df).collect() == [("word", 2)]


def test_schema_audit_measures_length_in_code_points(spark):
    sellers_df = make_raw_df(
        spark, SELLERS, [{"seller_state": "\U0001f44d" * 5}, {"seller_state": "NO    "}]
    )
    assert profiling.schema_audit(sellers_df, SELLERS).collect() == [
        ("seller_id", 50, None, 0),
        ("seller_city", 100, None, 0),
        ("seller_state", 5, 6, 1),
    ]


def test_preview_supports_ordering_and_keeps_duplicates(spark):
    df = make_df(spark, "a string, b int", [(None, 1), ("y", 2), ("x", 3), ("x", 3)])
    assert profiling.table_preview(df).collect() == [
        (1, "x", 3),
        (2, "x", 3),
        (3, "y", 2),
        (4, None, 1),
    ]
    assert profiling.table_preview(df, 1, order_by=["b"]).collect() == [(1, None, 1)]


def test_preview_query_returns_first_rows_with_all_columns(spark, messy_dir, empty_dir):
    previews = queries.table_preview(spark, messy_dir).collect()
    marketplace = generate_dirty_marketplace()
    for table in CORE_TABLES:
        first_column = table.fields[0].name
        preview_rows = sorted(
            row for row in previews if row.table_name == table.raw_name
        )
        expected_values = sorted(
            row[first_column]
            for row in marketplace[table]
            if row[first_column] is not None
        )[:5]
        assert [(row.position, row.first_value) for row in preview_rows] == list(
            enumerate(expected_values, start=1)
        )
        source_rows = [
            {k: None if v is math.nan else v for k, v in row.items()}
            for row in marketplace[table]
        ]
        assert all(json.loads(row.row_json) in source_rows for row in preview_rows)
    assert queries.table_preview(spark, empty_dir).isEmpty()
