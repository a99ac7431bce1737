"""Test shard assignment against the optimal partitioning computed by dynamic programming."""

import random
import zlib
from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from ordermart.llm import sharding
from ordermart.llm.sharding import assign_shards
from tests.comparison import assert_same_rows
from tests.llm.corpora import corpus, make_edge_case_rows


def optimal_shard_capacity(sizes, num_shards):
    prefix_sums = dp = [0, *accumulate(sizes)]
    for _ in range(num_shards - 1):
        dp = [
            min(max(dp[j], total - prefix_sums[j]) for j in range(i + 1))
            for i, total in enumerate(prefix_sums)
        ]
    return dp[-1]


def collect_ordered_rows(assignments):
    rows = sorted(assignments.collect(), key=lambda row: (row.shard, row.slot))
    for _, shard_rows in groupby(rows, lambda row: row.shard):
        slots = [row.slot for row in shard_rows]
        assert slots == list(range(len(slots)))
    return rows


@pytest.mark.parametrize(
    "shards, detail_bits", [(1, 8), (3, 8), (8, 3), (17, 4), (200, 8)]
)
def test_minimises_max_shard_size(spark, monkeypatch, shards, detail_bits):
    monkeypatch.setattr(sharding, "DETAIL_BITS", detail_bits)
    rng = random.Random(shards)
    texts = ["x" * int(rng.lognormvariate(4, 1.3)) for _ in range(360)]
    rows = collect_ordered_rows(
        assign_shards(
            corpus(spark, enumerate(texts)), shards, group=F.floor(F.col("doc_id") / 3)
        )
    )

    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    assert max(shard_sizes.values()) == optimal_shard_capacity(
        [len("".join(texts[n : n + 3])) + 3 for n in range(0, 360, 3)], shards
    )
    assert [row.doc_id for row in rows] == list(range(360))
    assert len({(row.doc_id // 3, row.shard) for row in rows}) == 120
    assert set(shard_sizes) == set(range(min(shards, 120)))


def test_assigns_all_edge_case_rows_and_colocates_identical_texts(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        *make_edge_case_rows(),
        *((n, "copy " * 400) for n in range(100)),
        *((n, f"{n} " * 500) for n in range(100, 300)),
    ]
    assignments = collect_ordered_rows(assign_shards(corpus(spark, rows), 8))
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_same_rows(
        [row[:3] for row in assignments],
        [(n, len(text) + 1, zlib.crc32(text)) for n, text in encoded],
    )
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {text for _, text in encoded}
    )


def test_handles_empty_corpus_and_rejects_zero_shards(spark):
    assert assign_shards(corpus(spark, []), 8).isEmpty()
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(corpus(spark, []), 0)
