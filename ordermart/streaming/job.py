"""Shared infrastructure for streaming jobs: triggers, checkpoints and idempotent sinks.

Late data is never dropped, since a review can arrive months after its order. The jobs therefore set
no watermark and use the RocksDB state store, which is not limited by executor memory.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ordermart.session import get_local_settings, filter_unset_settings
from ordermart.sources.folders import Folder
from ordermart.sources.upsert_table import UpsertTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = threading.Lock()


class StreamJob:
    """A group of streaming queries that feed one output table, with all their files under `folder`.

    With a trigger `interval` such as '5 minutes', the queries run until stopped. Otherwise they process
    the available data and terminate. A job restarted with the same folder resumes from its checkpoints.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        interval: str | None,
    ) -> None:
        self.table = UpsertTable(spark, f"{folder}/table", keys)
        self.queries: list[StreamingQuery] = []
        self._spark = spark
        self._folder = folder
        self._interval = interval
        self._schema = StructType()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Append each row exactly once to `<folder>/<name>`, and return the stored rows as a stream."""
        path = f"{self._folder}/{name}"
        return self._relay(
            df.writeStream.format("parquet").option("path", path), name, df.schema, path
        )

    def store_prepared(
        self,
        df: DataFrame,
        name: str,
        transform: Callable[[DataFrame], DataFrame],
        schema: StructType,
    ) -> DataFrame:
        """Like `store`, but transform each micro-batch and write it to its own folder, which replays skip."""
        Folder(self._spark, self._folder).make_subfolder(name)
        output_folder = Folder(self._spark, f"{self._folder}/{name}")

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            output_folder.create_subfolder(
                f"batch-{batch_id}", lambda path: transform(batch).write.parquet(path)
            )

        return self._relay(
            df.writeStream.foreachBatch(write_batch),
            name,
            schema,
            f"{self._folder}/{name}/batch-*",
        )

    def maintain(
        self,
        changes: DataFrame,
        settle: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    ) -> "StreamJob":
        """Upsert each micro-batch of `changes` after applying `settle`, which must return one row per key.

        Changes contain full current values rather than deltas, so replaying a batch is idempotent.
        """
        self._schema = changes.schema
        writer = changes.writeStream.outputMode("update")
        self._start(
            writer.foreachBatch(lambda batch, _: self.table.upsert(settle(batch))),
            "table",
        )
        return self

    def wait(self) -> DataFrame:
        """Block until the job terminates and return the table. If one query fails, the others are stopped."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()
        # No micro-batch runs until the first file arrives, so the table may not exist yet.
        return (
            self.table.read()
            if self.table.exists()
            else self._spark.createDataFrame([], self._schema)
        )

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries:
            query.stop()

    def _relay(
        self, writer: DataStreamWriter, name: str, schema: StructType, path: str
    ) -> DataFrame:
        query = self._start(writer, name)
        if self._interval is None:
            query.awaitTermination()
        return self._spark.readStream.schema(schema).parquet(path)

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self._interval}
            if self._interval
            else {"availableNow": True}
        )
        with _temporary_state_settings(self._spark):
            query = writer.trigger(**trigger).start(
                checkpointLocation=f"{self._folder}/checkpoints/{name}"
            )
        self.queries.append(query)
        return query


@contextmanager
def _temporary_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session settings. A query copies them when it starts."""
    with _SETTINGS_LOCK:
        defaults = filter_unset_settings(
            spark, _STATE_SETTINGS | get_local_settings(spark)
        )
        for key, value in defaults.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in defaults:
                spark.conf.unset(key)
