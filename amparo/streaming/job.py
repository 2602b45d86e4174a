"""Base class for streaming jobs: one published version per micro-batch, and restart recovery."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from amparo.session import default_settings, is_single_process
from amparo.sources.files import SharedPath
from amparo.sources.outputs import Output, Version, Write
from amparo.sources.tables import DataDir, empty_table, read_table
from amparo.sources.workspace import scratch_scope, stage
from amparo.streaming.inbox import Inbox

REPLAY_BATCHES = 3

# A larger backlog is split into several micro-batches to limit the work lost on a restart.
MAX_BATCH_BYTES = 256 * 2**30

# State grows with the log, so keep it on disk in RocksDB and use changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class BatchUpdate(NamedTuple):
    """The table writes and progress metadata published by one micro-batch."""

    writes: Mapping[str, Write]
    marks: Mapping = {}


class StreamJob(ABC):
    """A streaming query that publishes one output version per micro-batch.

    Each version records its batch ID, which makes publishing idempotent: a batch that Spark
    redelivers after a restart changes nothing. The query's checkpoint is stored in the output
    folder so that the two stay together.
    """

    logs: ClassVar[tuple[str, ...]]
    # Files within a delivery are unordered, so order-sensitive jobs must read them in one batch.
    needs_order: ClassVar[bool] = False

    def __init__(
        self,
        spark: SparkSession,
        data_dir: DataDir,
        output_dir: str | None = None,
        inbox_dir: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.output = Output(spark, output_dir)
        self.replays = inbox_dir is None
        if self.replays:
            self.inbox = Inbox(self.output.root / "_inbox")
        else:
            self.inbox = Inbox.configured(SharedPath(spark, str(inbox_dir)))

    @abstractmethod
    def initial(self) -> BatchUpdate:
        """Return the initial tables, before any request is processed."""

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams, one per log, into the stream that feeds ``apply``."""
        (stream_df,) = streams
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, current: Version) -> BatchUpdate:
        """Return the changes that a transformed micro-batch makes to the current tables."""

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def empty(self, schema_ddl: str) -> DataFrame:
        return empty_table(self.spark, schema_ddl)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or keep running with trigger interval ``every``."""
        self._current()
        max_bytes = None if self.needs_order else MAX_BATCH_BYTES
        stream_df = self.transform(
            *[self.inbox.stream(log, max_bytes) for log in self.logs]
        )
        with default_settings(self.spark, self._settings()):
            return (
                stream_df.writeStream.outputMode("update")
                .option("checkpointLocation", (self.output.root / "_checkpoint").uri)
                .trigger(
                    **({"processingTime": every} if every else {"availableNow": True})
                )
                .foreachBatch(self._publish_batch)
                .start()
            )

    def run(self, n_batches: int = REPLAY_BATCHES) -> Version:
        """Process the inbox backlog, or replay the stored logs with a restart after each batch."""
        if self.replays:
            deliveries = self.inbox.replay(
                {log: self.table(log) for log in self.logs}, n_batches
            )
            for _ in deliveries:
                self.start().awaitTermination()
        else:
            self.start().awaitTermination()
        return self._current()

    def _current(self) -> Version:
        """Return the latest version, publishing the initial one if none exists."""
        latest = self.output.latest()
        return latest if latest.tables else self.output.publish(*self.initial())

    def _settings(self) -> dict[str, str]:
        if not is_single_process(self.spark):
            return STATE_SETTINGS
        # Each shuffle partition has its own state store, so use one per core on a single machine.
        n_cores = self.spark.sparkContext.defaultParallelism
        return {**STATE_SETTINGS, "spark.sql.shuffle.partitions": str(n_cores)}

    def _publish_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            # Materialize the batch even if it is already published, to commit the query's state.
            staged_df = stage(batch_df, self.spark)
            current = self.output.latest()
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            last_batch_id = current.marks.get("batch", -1)
            is_same_query = current.marks.get("query", query_id) == query_id
            if not is_same_query or batch_id not in (last_batch_id, last_batch_id + 1):
                raise RuntimeError(
                    f"{current.root.uri}: the checkpoint does not match the tables"
                )
            if batch_id > last_batch_id:
                writes, marks = self.apply(staged_df, current)
                self.output.publish(
                    writes, {**marks, "query": query_id, "batch": batch_id}
                )
