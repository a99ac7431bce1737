"""Compare members of arbitrarily large groups pairwise in bounded-size tiles, returning only a spanning forest.

A group's members are hash-partitioned into blocks, and a tile is a pair of blocks. Core members do not
need to be compared with each other, so core blocks are never paired together. A very large group made up
almost entirely of core members therefore takes linear work.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.joins import lookup

# Takes a row index and candidate row indices, and returns the candidates that match the row.
Matcher = Callable[[int, np.ndarray], np.ndarray]


def replicate_to_tiles(members_df: DataFrame) -> DataFrame:
    """Replicate each member once per `tile` it belongs to. Groups with only core members produce no tiles.

    Members have a `group`, a `node`, a `core` flag that is true for at least one member per group, and a
    `weight`, which is the fraction of a block they occupy. Other columns are passed through.
    """
    is_core = F.col("core")

    def count_blocks(condition: Column) -> Column:
        # Decimal sums are order-independent, so block assignment is deterministic across task retries.
        return F.ceil(
            F.sum(F.when(condition, F.col("weight").cast("decimal(18,8)")))
        ).cast("int")

    block_counts_df = members_df.groupBy("group").agg(
        count_blocks(~is_core).alias("outer"), count_blocks(is_core).alias("inner")
    )
    assigned_df = lookup(
        members_df, block_counts_df.filter(F.col("outer") > 0), "group", "inner"
    )
    noncore_blocks = F.col("outer")
    core_blocks = F.col("inner")
    node_hash = F.hash("node")
    assigned_df = assigned_df.withColumn(
        "block",
        F.when(is_core, noncore_blocks + F.pmod(node_hash, core_blocks)).otherwise(
            F.pmod(node_hash, noncore_blocks)
        ),
    )
    other_blocks = F.array_remove(
        F.sequence(
            F.lit(0),
            F.when(is_core, noncore_blocks).otherwise(noncore_blocks + core_blocks) - 1,
        ),
        F.col("block"),
    )
    replicated_df = assigned_df.withColumn("other", F.explode(other_blocks))
    low = F.least("block", "other").cast("long")
    high = F.greatest("block", "other")
    # Consecutive tile ids distribute a group's tiles across tasks more evenly than hashing would.
    pair_offset = low * (noncore_blocks + core_blocks) - F.shiftright(
        low * (low + 1), 1
    )
    tile_id = F.shiftright(F.xxhash64("group"), 1) + pair_offset + high - low
    return replicated_df.select(
        tile_id.alias("tile"), *members_df.drop("group", "core", "weight").columns
    )


def link_within_tiles(
    tiled_df: DataFrame, matcher_factory: Callable[[pa.Table], Matcher]
) -> DataFrame:
    """Return edges `(one, other)` between labels that span the connected components of each `tile`'s matches.

    Rows with the same long `label` are already known to be connected. A tile emits fewer edges than it has rows.
    """

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(batches):
            matcher, labels, tile_ids = (
                matcher_factory(table),
                table["label"].to_numpy().copy(),
                table["tile"].to_numpy(),
            )
            bounds = [
                0,
                *(np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1).tolist(),
                len(table),
            ]
            edges = {
                edge
                for start, stop in pairwise(bounds)
                for edge in _spanning_edges(labels[start:stop], start, matcher)
            }
            endpoints = np.array(sorted(edges), np.int64).reshape(-1, 2)
            yield pa.record_batch({"one": endpoints[:, 0], "other": endpoints[:, 1]})

    # An explicit partition count stops AQE from coalescing partitions that are small but expensive to compare.
    num_partitions = int(tiled_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = tiled_df.repartitionById(
        num_partitions, F.pmod("tile", F.lit(num_partitions)).cast("int")
    )
    return partitioned_df.sortWithinPartitions("tile", "node").mapInArrow(
        link_partition, "one long, other long"
    )


def _spanning_edges(
    labels: np.ndarray, start: int, matcher: Matcher
) -> Iterator[tuple[int, int]]:
    """Yield one tile's spanning edges, merging its labels in place. Rows that share a label are never compared."""
    for row in range(len(labels) - 1):
        candidates = (labels[row + 1 :] != labels[row]).nonzero()[0]
        if len(candidates):
            for label in set(
                labels[
                    matcher(start + row, start + row + 1 + candidates) - start
                ].tolist()
            ):
                yield int(labels[row]), label
                labels[labels == label] = labels[row]


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables so that no tile is split across tables."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        tile_ids = batch["tile"].to_numpy()
        if last_tile_start := int(np.searchsorted(tile_ids, tile_ids[-1])):
            yield pa.Table.from_batches([*buffer, batch[:last_tile_start]])
            buffer = []
        buffer.append(batch[last_tile_start:])
    if buffer:
        yield pa.Table.from_batches(buffer)
