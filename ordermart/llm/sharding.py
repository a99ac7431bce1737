"""Partition a corpus into contiguous shards, minimising the size of the largest shard.

Documents are ordered by group, and a shard boundary must fall on a group's end offset. A capacity is
feasible if greedily filling each shard in turn covers the corpus, and binary search finds the smallest
such capacity. When several sets of boundaries are possible, they are chosen to balance the shard sizes.

Group end offsets stay in Spark. The search uses buckets of offsets, each summarised by its minimum and
maximum, and allows a boundary anywhere inside a bucket, which gives a lower bound on the capacity. Buckets
containing a boundary are then refined until every boundary is an actual group end and therefore optimal.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate, pairwise
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.llm.documents import text_or_empty
from ordermart.operators.reshape import union_all
from ordermart.sources.scratch import Materializer, materialize, working_tables

# A bucket splits into at most 2 ** DETAIL_BITS sub-buckets, so a pass collects a few hundred rows per shard.
DETAIL_BITS = 8


class _OffsetBucket(NamedTuple):
    """A bucket of group end offsets that differ only in their lowest `bits` bits. `ends` is their count."""

    first: int
    last: int
    ends: int
    bits: int


class _GroupEndIndex:
    """An approximate index of group `end` offsets. Any offset inside a bucket is treated as a group end."""

    def __init__(self, group_ends_df: DataFrame, total_size: int) -> None:
        self._ends = group_ends_df
        zero_bucket = _OffsetBucket(0, 0, 1, 0)
        root_bucket = _OffsetBucket(1, total_size, total_size, total_size.bit_length())
        self._stretches = sorted(
            {zero_bucket} | _refine_buckets(group_ends_df, {root_bucket})
        )

    def at_most(self, limit: int) -> int:
        return min(limit, self._stretches[self._number(limit)].last)

    def at_least(self, limit: int) -> int:
        return max(
            limit,
            self._stretches[
                bisect_left(self._stretches, limit, key=attrgetter("last"))
            ].first,
        )

    def confirm(self, points: Sequence[int]) -> bool:
        """Return whether all `points` are known group ends, refining the buckets around any that are not."""
        buckets_to_refine = set()
        for point in points:
            index = self._number(point)
            bucket = self._stretches[index]
            if bucket.first < point < bucket.last:
                # Resolving one boundary shifts later ones slightly, so also refine the neighbours of small buckets.
                radius = 2**DETAIL_BITS // bucket.ends
                buckets_to_refine.update(
                    self._stretches[max(index - radius, 1) : index + radius + 1]
                )
        if buckets_to_refine:
            self._stretches = sorted(
                set(self._stretches) - buckets_to_refine
                | _refine_buckets(self._ends, buckets_to_refine)
            )
        return not buckets_to_refine

    def _number(self, point: int) -> int:
        return bisect_right(self._stretches, point, key=attrgetter("first")) - 1


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    group: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Return `doc_id`, `size`, `text_crc32`, `shard` and `slot` for each row. Shards and slots are zero-based.

    Rows with the same `group`, including null, share a shard, and rows are ordered by group and then by
    id. By default the group is a digest of the text, which co-locates duplicates and orders other rows
    pseudo-randomly, and `size` is the text's UTF-8 byte length plus one for a separator. A size that is
    null or below 1 is treated as 1, and a null text as empty. Rows with null or duplicate ids each get
    a slot. Trailing shards are empty only if there are fewer groups than shards.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    text_bytes = text_or_empty().cast("binary")
    rows = documents.select(
        (F.unhex(F.md5(text_bytes)) if group is None else group).alias("group"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.greatest(F.length(text_bytes) + 1 if size is None else size, F.lit(1))
        .cast("long")
        .alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    with working_tables(documents.sparkSession, "sharding") as store:
        offsets_df, total_size = _with_cumulative_sizes(store(rows), store)
        group_ends_df = store(
            offsets_df.groupBy("group").agg(F.max("end").alias("end")).select("end")
        )
        boundaries = minimax_cuts(group_ends_df, total_size, num_shards)

    sharded_df = _place(offsets_df, boundaries)
    shard_starts_df = sharded_df.groupBy("shard").agg(F.min("number").alias("first"))
    slot = (F.col("number") - F.col("first")).alias("slot")
    return sharded_df.join(F.broadcast(shard_starts_df), "shard").select(
        "doc_id", "size", "text_crc32", "shard", slot
    )


def minimax_cuts(
    group_ends_df: DataFrame, total_size: int, num_shards: int
) -> list[int]:
    """Return shard end offsets at the smallest feasible capacity, given every group's `end` up to `total_size`."""
    end_index = _GroupEndIndex(group_ends_df, total_size)

    def is_feasible(capacity: int) -> bool:
        return (
            reduce(
                lambda end, _: end_index.at_most(end + capacity), range(num_shards), 0
            )
            == total_size
        )

    def scan_backwards(step: Callable[[int], int]) -> list[int]:
        return list(
            accumulate(
                range(num_shards - 1), lambda end, _: step(end), initial=total_size
            )
        )[::-1]

    while True:
        capacity = bisect_left(range(total_size), True, key=is_feasible)
        # The data after a boundary must fit in the remaining shards and include at least one group for each.
        lower_bounds = scan_backwards(lambda end: end_index.at_least(end - capacity))
        upper_bounds = scan_backwards(lambda end: end_index.at_most(max(end - 1, 0)))
        boundaries = [0]
        for remaining_shards, low, high in zip(
            range(num_shards, 0, -1), lower_bounds, upper_bounds, strict=True
        ):
            balanced_end = end_index.at_least(
                boundaries[-1]
                + (total_size - boundaries[-1] + remaining_shards - 1)
                // remaining_shards
            )
            boundaries.append(
                min(
                    max(balanced_end, low),
                    high,
                    end_index.at_most(boundaries[-1] + capacity),
                )
            )
        if end_index.confirm([*boundaries, *upper_bounds]):
            return sorted(boundary or total_size for boundary in boundaries[1:])


def _refine_buckets(
    group_ends_df: DataFrame, buckets: set[_OffsetBucket]
) -> set[_OffsetBucket]:
    def split_buckets(bits: int) -> DataFrame:
        prefixes = [bucket.last >> bits for bucket in buckets if bucket.bits == bits]
        child_bits = max(bits - DETAIL_BITS, 0)
        grouped_ends = group_ends_df.filter(
            F.shiftright("end", bits).isin(prefixes)
        ).groupBy(F.shiftright("end", child_bits).alias("part"))
        return grouped_ends.agg(
            F.min("end"), F.max("end"), F.count("*"), F.lit(child_bits).alias("bits")
        ).drop("part")

    return {
        _OffsetBucket(*row)
        for row in union_all(
            map(split_buckets, {bucket.bits for bucket in buckets})
        ).collect()
    }


def _with_cumulative_sizes(
    rows: DataFrame, store: Materializer
) -> tuple[DataFrame, int]:
    """Return the rows with their row `number` and cumulative size `end`, along with the total size.

    Range partitions are summed in parallel. Large groups and duplicate rows can span several partitions.
    Only each partition's row count and total size are collected, to compute the partition offsets.
    """
    partitioned_df = rows.withColumn(
        "tie", F.monotonically_increasing_id()
    ).repartitionByRange(*rows.columns, "tie")
    partitioned_df = store(
        partitioned_df.select(*rows.columns, F.spark_partition_id().alias("range"))
    )
    partition_totals = sorted(
        partitioned_df.groupBy("range").agg(F.count("*"), F.sum("size")).collect()
    )
    partition_ids, counts, sizes = zip(*partition_totals or [(0, 0, 0)])

    def get_partition_offset(totals: Sequence[int]) -> Column:
        offsets = dict(zip(partition_ids, accumulate(totals, initial=0)))
        return _long_array_literal(
            [
                offsets.get(partition_id, 0)
                for partition_id in range(partition_ids[-1] + 1)
            ]
        )[F.col("range")]

    window = (
        Window.partitionBy("range")
        .orderBy(*rows.columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        "number": get_partition_offset(counts) + F.count("*").over(window),
        "end": get_partition_offset(sizes) + F.sum("size").over(window),
    }
    return materialize(
        partitioned_df.withColumns(running_totals).drop("range"), "laid-out"
    ), sum(sizes)


def _place(offsets_df: DataFrame, boundaries: Sequence[int]) -> DataFrame:
    """Add the `shard` column, comparing each row only with the boundaries in its equal-width offset bin."""
    bin_width = boundaries[-1] // len(boundaries) + 1
    bin_starts = _long_array_literal(
        [
            bisect_left(boundaries, bin_id * bin_width)
            for bin_id in range(len(boundaries) + 1)
        ]
    ).cast("array<int>")
    bin_id = F.expr(f"`end` div {bin_width}").cast("int")
    bin_boundaries = F.slice(
        _long_array_literal(boundaries),
        bin_starts[bin_id] + 1,
        bin_starts[bin_id + 1] - bin_starts[bin_id],
    )
    return offsets_df.withColumn(
        "shard",
        bin_starts[bin_id]
        + F.size(F.filter(bin_boundaries, lambda boundary: boundary < F.col("end"))),
    )


def _long_array_literal(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")
