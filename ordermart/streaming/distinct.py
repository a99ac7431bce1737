"""Skew-tolerant deduplication for streaming DataFrames."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    On a stream, `dropDuplicates` shuffles all duplicates of a row to the same task. To limit skew,
    each task first deduplicates its own Arrow batches, like a partial aggregate in a batch query.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable()).dropDuplicates()
