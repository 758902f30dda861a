"""Base class for streaming jobs, managing the checkpoint, trigger and per-batch table writes."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ticketrail.errors import InvalidInputError
from ticketrail.sources import files
from ticketrail.sources.batches import AppendTable, UpsertTable
from ticketrail.sources.buckets import RangeBuckets

# State grows with the input, so keep it on disk rather than on the heap. Explicit session config takes precedence.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming query whose checkpoint and tables are stored under one root directory.

    Spark retries the last micro-batch after a failure. ``store`` must therefore be idempotent: it writes only
    under the current batch ID and depends only on earlier batches, so no record is lost or counted twice.
    """

    source_table = "order_events"
    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._tables: list[AppendTable] = []

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including stateful operators managed by Spark."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch. Safe to read while the job is running."""

    def fixed_settings(self) -> dict[str, object]:
        """Return the parameters that stored state depends on, which must not change across restarts."""
        return {}

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. It stops after the available data unless ``every`` sets a trigger interval."""
        self.claim_root("stream")
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", files.join(self.root, "checkpoint"))
            .foreachBatch(self.store)
        )
        with _QUERY_START_LOCK, _use_default_conf(
            stream_df.sparkSession, STATE_STORE_CONF
        ):
            return (
                writer.trigger(processingTime=every)
                if every
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def compact(self) -> None:
        """Compact the batches of the job's tables. Run this periodically for long-running jobs."""
        for table in self._tables:
            table.compact()

    def append_table(
        self, name: str, schema: StructType, buckets: RangeBuckets | None = None
    ) -> AppendTable:
        """Declare an append-only table for this job."""
        table = AppendTable(self.spark, files.join(self.root, name), schema, buckets)
        self._tables.append(table)
        return table

    def state_table(self, name: str, schema: StructType) -> AppendTable:
        """Declare a small state table to which each batch writes a full snapshot."""
        return AppendTable(self.spark, files.join(self.root, name), schema)

    def upsert_table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        buckets: RangeBuckets | None = None,
    ) -> UpsertTable:
        """Declare a table for this job whose rows are upserted by key."""
        table = UpsertTable(
            self.spark, files.join(self.root, name), schema, keys, buckets
        )
        self._tables.append(table)
        return table

    def claim_root(self, mode: str) -> None:
        """Write an ownership marker under the root. Raise if an existing marker's job, mode or settings differ."""
        marker_dir = files.join(self.root, "settings")
        settings = [f"{name}={value}" for name, value in self.fixed_settings().items()]
        signature = ",".join([type(self).__name__, *settings, mode])
        for marker in files.matching(self.spark, marker_dir, "*"):
            if (owner := marker.rsplit("/", 1)[1]) != signature:
                raise InvalidInputError(
                    f"{self.root} holds the state of {owner}, not of {signature}"
                )
        files.make_folder(self.spark, files.join(marker_dir, signature))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist a micro-batch for multiple writes. Lost blocks are recomputed from the source."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _use_default_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
