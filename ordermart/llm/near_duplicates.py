"""Cluster near-duplicate documents with a multi-index Hamming join on their MinHash signatures.

1. Collapse documents with identical shingle sets into one node, so exact duplicates add no further work.
2. Bucket nodes by index key. Every pair within the Hamming radius shares a bucket.
3. Compare each node with two of its bucket leaders. This connects most of a large cluster.
4. In each bucket, compare the signatures of all pairs that are not yet connected. Pairs within the radius
   merge their components into neighbourhoods.
5. In each neighbourhood, verify all such pairs on their full shingle sets.

The result is equivalent to verifying every pair within the radius, but pairs are never materialized: they are
compared in bounded-size tiles that return a spanning forest. Only nodes that are close to a large cluster
without being connected to it require work proportional to that cluster's size.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.arrays import (
    lengths_to_offsets,
    pack,
    pack_rows,
    concat_ranges,
    split_batches,
    sums,
    unpack,
)
from ordermart.llm.documents import select_id_and_text, row_key, exclude_rows
from ordermart.llm.minhash import MinHash, set_digests
from ordermart.llm.tiles import Matcher, replicate_to_tiles, link_within_tiles
from ordermart.operators.components import connected_components
from ordermart.operators.joins import broadcast_if_small, lookup
from ordermart.sources.scratch import Materializer, materialize, working_tables

SIGNATURES_PER_BLOCK = 512
SETS_PER_BLOCK = 128
SHINGLES_PER_BLOCK = 1_000_000
EDGES_PER_TASK = 2_000_000


def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `row_key` for every row.

    Documents are connected if their shingle sets meet the similarity threshold. `component_id` is the smallest
    id in the connected component, and that document is kept. Texts without words, including nulls, never match.
    Neither do rows with a null id, which are kept with a null component. Rows that share an id are treated as
    one document, which can match on any of their texts.
    """
    texts = select_id_and_text(documents)
    with working_tables(documents.sparkSession, "near-duplicates") as store:
        signatures = store(_compute_signatures(texts, minhash))
        eligible_docs = signatures.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        by_shingle_set = eligible_docs.groupBy("digest", "n_shingles", "signature")
        nodes = store(
            by_shingle_set.agg(
                F.min("doc_id").alias("node"), F.count("*").alias("rows")
            )
        )
        duplicated_nodes = broadcast_if_small(
            nodes.filter(F.col("rows") > 1).select("digest", "node")
        )
        duplicate_edges = lookup(
            eligible_docs, duplicated_nodes, "digest", "inner"
        ).select("doc_id", "node")
        roots = _find_components(
            duplicate_edges.union(
                _build_similarity_edges(texts, nodes, minhash, store)
            ),
            store,
        )
        component_id = F.coalesce("root", "doc_id")
        assignments = lookup(signatures, roots, {"doc_id": "node"}).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            F.col("root").isNull().alias("kept"),
            "row_key",
        )
        return materialize(assignments, "near-duplicates")


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with all their columns.

    Rows that contain words are also deduplicated by id and text.
    """
    assignments = find_near_duplicates(documents, minhash)
    counts = (
        assignments.filter(F.col("kept") & (F.col("n_shingles") > 0))
        .groupBy("doc_id", "row_key")
        .count()
    )
    duplicate_keys = counts.filter(F.col("count") > 1).drop("count")
    retained_docs = exclude_rows(documents, assignments.filter(~F.col("kept")))
    return (
        retained_docs
        if duplicate_keys.isEmpty()
        else _deduplicate_rows(retained_docs, duplicate_keys)
    )


def _deduplicate_rows(documents: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    keyed_docs = documents.select(
        "doc_id", row_key().alias("row_key"), F.struct("*").alias("document")
    )
    deduplicated = lookup(
        keyed_docs, duplicate_keys, duplicate_keys.columns, "left_semi"
    ).dropDuplicates(duplicate_keys.columns)
    return exclude_rows(documents, duplicate_keys).union(
        deduplicated.select("document.*")
    )


def _build_similarity_edges(
    texts: DataFrame, nodes: DataFrame, minhash: MinHash, store: Materializer
) -> DataFrame:
    """Return edges that produce the same connected components as the full similarity graph."""
    buckets = store(_find_candidate_buckets(nodes, minhash))
    candidates = store(
        nodes.join(buckets.select("node").distinct(), "node", "left_semi")
    )
    shingle_sets = store(_shingle_sets(texts, candidates, minhash))
    block_fraction = F.greatest(
        F.max("n_shingles") / SHINGLES_PER_BLOCK, F.lit(1 / SETS_PER_BLOCK)
    )
    weights = candidates.groupBy("node").agg(
        F.least(block_fraction, F.lit(1.0)).alias("weight")
    )

    def verify_candidates(members: DataFrame) -> DataFrame:
        tiled = replicate_to_tiles(store(lookup(members, weights, "node", "inner")))
        return link_within_tiles(
            lookup(tiled, shingle_sets, "node", "inner"),
            lambda rows: _jaccard_matcher(rows, minhash),
        )

    roots = _find_components(verify_candidates(_group_by_leader(buckets)), store)
    labels = lookup(candidates.select("node").distinct(), roots, "node")
    labels = store(labels.select("node", F.coalesce("root", "node").alias("label")))
    component_sizes = labels.groupBy("label").agg(F.count("*").alias("size"))
    labels = store(lookup(labels, component_sizes, "label", "inner"))

    members = _mark_core(
        lookup(
            buckets.select(F.col("key").alias("group"), "node"), labels, "node", "inner"
        )
    )
    tiled = replicate_to_tiles(
        store(members).withColumn("weight", F.lit(1 / SIGNATURES_PER_BLOCK))
    )
    tiled = lookup(tiled, candidates.select("node", "signature"), "node", "inner")
    hamming_roots = _find_components(
        link_within_tiles(tiled, lambda rows: _signature_matcher(rows, minhash)), store
    )

    neighbourhoods = hamming_roots.union(
        hamming_roots.select("root", "root").distinct()
    ).toDF("label", "group")
    return roots.union(
        verify_candidates(_mark_core(lookup(labels, neighbourhoods, "label", "inner")))
    )


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, offsets = minhash.shingle_sets(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "n_shingles": np.diff(offsets),
                "digest": set_digests(shingles, offsets),
                "signature": pack_rows(minhash.signatures(shingles, offsets)),
            }
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, row_key long, n_shingles long, digest binary, signature binary"
    )
    return texts.withColumn("row_key", row_key()).mapInArrow(hash_partition, schema)


def _find_candidate_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return `key`, `node` and `leader` (the bucket's smallest node) for every bucket with multiple nodes."""

    def explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = minhash.keys(_unpack_signatures(batch, minhash))
            yield pa.record_batch(
                {
                    "key": keys.ravel(),
                    "node": np.repeat(batch["node"].to_numpy(), keys.shape[1]),
                }
            )

    # Each node fans out to over a hundred keys, so use more partitions than the input size would suggest.
    num_partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = (
        nodes.select("node", "signature")
        .repartition(num_partitions, "node")
        .mapInArrow(explode_keys, "key long, node long")
    )
    node_ranges = entries.groupBy("key").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    return lookup(
        entries,
        node_ranges.filter(F.col("leader") < F.col("last")).drop("last"),
        "key",
        "inner",
    )


def _shingle_sets(
    texts: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Recompute the candidates' shingle sets. Sets are larger than their texts, so they are not stored for all rows."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = minhash.shingle_sets(batch["text"])
            signatures = pack_rows(minhash.signatures(*shingle_sets))
            yield pa.record_batch(
                {
                    "node": batch["doc_id"],
                    "signature": signatures,
                    "shingles": pack(*shingle_sets),
                }
            )

    candidate_texts = texts.join(
        broadcast_if_small(candidates.select(F.col("node").alias("doc_id"))),
        "doc_id",
        "left_semi",
    )
    return candidate_texts.distinct().mapInArrow(
        shingle_partition, "node long, signature binary, shingles binary"
    )


def _group_by_leader(buckets: DataFrame) -> DataFrame:
    """Group each node with its smallest leader and with the leader that shares the most buckets with it."""
    shared_counts = (
        buckets.filter(F.col("node") != F.col("leader"))
        .groupBy("node", "leader")
        .count()
    )
    closest_leader = F.min_by("leader", F.struct(-F.col("count"), "leader"))
    node_leaders = shared_counts.groupBy("node").agg(
        F.array(F.min("leader"), closest_leader).alias("leaders")
    )
    pairs = node_leaders.select(F.explode("leaders").alias("group"), "node")
    members = pairs.select(
        "group", F.explode(F.array("group", "node")).alias("node")
    ).distinct()
    return members.withColumns(
        {"label": F.col("node"), "core": F.col("node") != F.col("group")}
    )


def _mark_core(members: DataFrame) -> DataFrame:
    """Keep groups that span multiple components, and flag the members of each group's largest component as `core`."""
    sort_key = F.struct("size", "label")
    extremes = members.groupBy("group").agg(
        F.min(sort_key).label.alias("least"), F.max(sort_key).label.alias("largest")
    )
    mixed_groups = lookup(
        members, extremes.filter(F.col("least") != F.col("largest")), "group", "inner"
    )
    return mixed_groups.select(
        "group", "node", "label", (F.col("label") == F.col("largest")).alias("core")
    )


def _unpack_signatures(rows: pa.Table | pa.RecordBatch, minhash: MinHash) -> np.ndarray:
    return unpack(rows["signature"], np.uint8)[0].reshape(-1, minhash.length)


def _signature_matcher(rows: pa.Table, minhash: MinHash) -> Matcher:
    signatures = _unpack_signatures(rows, minhash)
    radius = minhash.radius
    return lambda row, candidates: candidates[
        (signatures[candidates] != signatures[row]).sum(axis=1, dtype=np.int16)
        <= radius
    ]


def _jaccard_matcher(rows: pa.Table, minhash: MinHash) -> Matcher:
    filter_by_radius = _signature_matcher(rows, minhash)
    shingles, offsets = unpack(rows["shingles"], np.uint64)
    sizes = np.diff(offsets)

    def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        candidates = filter_by_radius(row, candidates)
        row_set = shingles[offsets[row] : offsets[row + 1]]
        candidate_sets = shingles[concat_ranges(offsets[candidates], sizes[candidates])]
        overlap = sums(
            row_set.take(row_set.searchsorted(candidate_sets), mode="clip")
            == candidate_sets,
            lengths_to_offsets(sizes[candidates]),
            np.int64,
        )
        return candidates[
            100 * overlap
            >= minhash.similarity_percent * (len(row_set) + sizes[candidates] - overlap)
        ]

    return find_matches


def _find_components(edges: DataFrame, store: Materializer) -> DataFrame:
    """Compute connected components, first contracting each bounded-size partition of edges into star graphs."""

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if edge_arrays := [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]:
            node_ids, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
            endpoints = endpoints.reshape(2, -1)
            roots = np.arange(len(node_ids))
            while (roots[endpoints[0]] != roots[endpoints[1]]).any():
                np.minimum.at(
                    roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
                )
                while (roots[roots] != roots).any():
                    roots = roots[roots]
            yield pa.record_batch({"node": node_ids, "root": node_ids[roots]})

    edges = store(edges.toDF("one", "other").filter(F.col("one") != F.col("other")))
    partitioned_edges = edges.repartition(ceil(edges.count() / EDGES_PER_TASK) or 1)
    return connected_components(
        partitioned_edges.mapInArrow(contract_edges, "node long, root long")
    )
