"""Landing folder for request files, which arrive at any depth under ``<inbox>/<log name>/``."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame

from amparo.operators.running import Slices
from amparo.schemas import SCHEMAS
from amparo.sources.files import ManagedFolder, SharedPath, unique_name
from amparo.sources.tables import FILE_FORMATS

# By default, Spark ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"

FORMAT_SETTING = "spark.amparo.inbox.format"


@dataclass(frozen=True)
class Inbox:
    root: SharedPath
    file_format: str = "parquet"

    @classmethod
    def configured(cls, root: SharedPath) -> Inbox:
        """Create an inbox for external producers, using the file format in the session config."""
        file_format = root.spark.conf.get(FORMAT_SETTING, cls.file_format)
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"{FORMAT_SETTING} must be one of {FILE_FORMATS}, not {file_format!r}"
            )
        return cls(root, file_format)

    def stream(self, log_name: str, max_batch_bytes: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over a log's files, using its declared schema."""
        folder = self.root / log_name
        folder.make_folder()
        reader = self.root.spark.readStream.schema(SCHEMAS[log_name])
        if max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        reader = reader.options(
            recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE, mode="FAILFAST"
        )
        return reader.load(folder.uri, self.file_format)

    def deliver(self, log_name: str, source_folder: SharedPath) -> None:
        """Move a fully written folder into the inbox, so one micro-batch sees all its files."""
        folder = self.root / log_name
        folder.make_folder()
        source_folder.move_to(folder / unique_name("delivery"))

    def replay(self, logs: Mapping[str, DataFrame], n_batches: int) -> Iterator[None]:
        """Deliver stored logs unchanged in ``n_batches`` ranges of ``seq``, yielding after each."""
        staging = ManagedFolder(self.root, "_outbox")
        try:
            queues = [
                _split_into_batches(df, n_batches, staging.path / name)
                for name, df in logs.items()
            ]
            for batch_folders in zip_longest(*queues):
                for name, folder in zip(logs, batch_folders, strict=True):
                    if folder:
                        self.deliver(name, folder)
                yield
        finally:
            staging.remove()


def _split_into_batches(
    log_df: DataFrame, n_batches: int, folder: SharedPath
) -> list[SharedPath]:
    batched_df = Slices.of(log_df, "seq", n_batches).label(log_df, "seq", "part")
    batched_df.write.partitionBy("part").parquet(folder.uri)
    partition_paths = (folder / f"part={i}" for i in range(n_batches))
    return [path for path in partition_paths if path.exists()]
