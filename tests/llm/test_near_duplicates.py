"""Test near-duplicate groups against brute-force comparison, and check the index's pigeonhole guarantee."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordermart.llm import near_duplicates
from ordermart.llm.minhash import MinHash
from ordermart.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from ordermart.llm.tiles import replicate_to_tiles
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    corpus,
    replace_random_words,
    make_edge_case_rows,
    generate_prose,
)


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_near_duplicates(rows, shingle_size):
    shingle_sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    root_by_id = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, set_a), (id_b, set_b) in combinations(
        [(n, s) for n, s in shingle_sets if s and n is not None], 2
    ):
        intersection_size = len(set_a & set_b)
        if 100 * intersection_size >= 80 * (
            len(set_a) + len(set_b) - intersection_size
        ):
            min_root, max_root = sorted([root_by_id[id_a], root_by_id[id_b]])
            root_by_id = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in root_by_id.items()
            }
    return [
        (doc_id, len(s), root_by_id[doc_id], root_by_id[doc_id] == doc_id)
        for doc_id, s in shingle_sets
    ]


def test_groups_match_brute_force_across_many_small_tiles(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})
    for name, value in {
        "SIGNATURES_PER_BLOCK": 16,
        "SETS_PER_BLOCK": 8,
        "EDGES_PER_TASK": 300,
    }.items():
        monkeypatch.setattr(near_duplicates, name, value)
    rng = random.Random(5)
    chain = [generate_prose(1, 150)]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], 3, seed))
    variants = [
        replace_random_words(generate_prose(2, 120), rng.randrange(1, 6), seed)
        for seed in range(120)
    ]
    pairs = [
        replace_random_words(generate_prose(seed, 100), num_edits, seed)
        for seed in range(10, 60)
        for num_edits in (0, 2 + seed % 3)
    ]
    boilerplate = [
        f"{generate_prose(3, 60)} {generate_prose(seed, seed % 20)}"
        for seed in range(100, 160)
    ]
    boundary_cases = [
        generate_prose(4, 103),
        generate_prose(4, 83),
        generate_prose(5, 103),
        generate_prose(5, 82),
        "ONE",
        "one\n",
        "a b",
        "a b a",
    ]
    texts = (
        chain
        + variants
        + pairs
        + boilerplate
        + boundary_cases
        + [generate_prose(6)] * 150
    )
    rows = [
        *zip(rng.sample(range(-300, 800), len(texts)), texts),
        *make_edge_case_rows(),
        (-400, generate_prose(-5_001)),
    ]

    result = find_near_duplicates(corpus(spark, rows), MinHash(shingle_words=4))
    assert_same_rows(
        result.drop("row_key").collect(), brute_force_near_duplicates(rows, 4)
    )


def test_keeps_one_row_per_group(spark):
    expected = [
        (1, generate_prose(1, 200)),
        (3, None),
        (4, ""),
        (None, generate_prose(1, 200)),
        (5, generate_prose(2)),
    ]
    documents = corpus(
        spark,
        [
            *expected,
            (2, replace_random_words(generate_prose(1, 200), 1, 0)),
            (5, generate_prose(2)),
            (6, generate_prose(2)),
        ],
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert_same_rows(deduplicated.select("doc_id", "text").collect(), expected)


def test_handles_empty_corpus(spark):
    assert find_near_duplicates(corpus(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "minhash",
    [MinHash(), MinHash(similarity_percent=70), MinHash(chunk_length=16, bits=1)],
)
def test_signatures_within_hamming_radius_share_a_key_with_evenly_spread_mismatches(
    minhash,
):
    rng = np.random.default_rng(6)
    for _ in range(200):
        positions = rng.permuted(
            np.arange(minhash.length).reshape(minhash.chunks, -1), axis=1
        )
        pair = np.tile(
            rng.integers(2**minhash.bits, size=minhash.length, dtype=np.uint8), (2, 1)
        )
        pair[1, rng.permutation(positions).T.ravel()[: minhash.radius]] ^= 1
        assert len(np.intersect1d(*minhash.keys(pair))) > 0


def test_signature_distances_at_threshold_are_binomial():
    minhash = MinHash(shingle_words=1)
    words = [f"w{i}" for i in range(200_000)]
    texts = [
        " ".join(words[i + offset : i + offset + 90])
        for i in range(0, len(words), 100)
        for offset in (0, 10)
    ]
    signatures = minhash.signatures(*minhash.shingle_sets(pa.array(texts)))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * minhash.length, rel=0.02)
    assert distances.var() == pytest.approx(0.16 * minhash.length, rel=0.1)


def test_large_group_with_few_non_core_nodes_has_linear_replication_and_bounded_tiles(
    spark,
):
    columns = {"group": F.lit(1), "core": F.col("node") >= 20, "weight": F.lit(0.01)}
    tile_sizes = (
        replicate_to_tiles(spark.range(20_000).toDF("node").withColumns(columns))
        .groupBy("tile")
        .count()
    )
    max_tile_size, total_rows = tile_sizes.agg(F.max("count"), F.sum("count")).first()
    assert max_tile_size < 200 and total_rows < 25_000
