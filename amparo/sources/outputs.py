"""Atomic publishing of a job's tables as one version of an output folder.

Every write goes to a new subfolder. A version is a small manifest that lists the subfolders of
each table and is committed last. As a result, readers never see a partial version, an interrupted
job leaves the previous version readable, and nothing is ever overwritten::

    _versions/0000000002.json
    incidents/0000000001-<token>/part-*.parquet
    incidents/0000000002-<token>/part-*.parquet

An output folder supports one writer at a time. See ``retention`` for cleanup of old versions.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number
from pyspark.sql.types import BooleanType, LongType, StructType

from amparo.session import concurrently
from amparo.sources.files import SharedPath, unique_name
from amparo.sources.retention import RetentionManager
from amparo.sources.sizes import estimate_size_bytes
from amparo.sources.workspace import WRITE_OPTIONS, get_shared_folder

# Tiered compaction: this many appended or merged folders are compacted into one of the next tier,
# so both the folder count and the write amplification grow logarithmically.
FOLD_EVERY = 16

# A lookup that touches more partitions than this skips partition pruning.
MAX_LISTED_PARTITIONS = 10_000

_PARTITION = "_partition"
_VERSION = "_version"
_DELETED = "_deleted"


@dataclass(frozen=True)
class AsJson:
    """Replace a table with ``rows``, written as JSON Lines."""

    rows: DataFrame


@dataclass(frozen=True)
class Partitioned:
    """Replace a table with ``rows``, partitioned ``by`` an integer SQL expression on its key."""

    rows: DataFrame
    by: str


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to a table without rewriting it."""

    rows: DataFrame


@dataclass(frozen=True)
class Merge:
    """Upsert ``rows`` and delete the keys in ``deletes``, without rewriting the table.

    Keys must be non-null and unique across ``rows`` and ``deletes`` combined.
    """

    key: Sequence[str]
    rows: DataFrame
    deletes: DataFrame | None = None


Write = DataFrame | AsJson | Partitioned | Append | Merge


@dataclass(frozen=True)
class TableFiles:
    """A table's manifest entry: its base data folders and the change folders merged on read."""

    schema: dict
    format: str
    folders: list[str]
    n_appends: int = 1
    changes: list[str] = field(default_factory=list)
    n_merges: int = 0
    key: list[str] = field(default_factory=list)
    partition_by: str | None = None

    def read(self, root: SharedPath, only: DataFrame | None = None) -> DataFrame:
        partition_filter = lit(True)
        if only is not None and self.partition_by:
            partitions = (
                only.selectExpr(self.partition_by)
                .distinct()
                .take(MAX_LISTED_PARTITIONS + 1)
            )
            if len(partitions) <= MAX_LISTED_PARTITIONS:
                partition_filter = col(_PARTITION).isin([row[0] for row in partitions])

        def filter_by_keys(df: DataFrame) -> DataFrame:
            if only is None:
                return df
            return df.filter(partition_filter).join(only, only.columns, "left_semi")

        columns = StructType.fromJson(self.schema).names
        df = filter_by_keys(self.read_rows(root, self.folders))
        if not self.changes:
            return df.select(columns)
        changes = filter_by_keys(self.read_changes(root, self.changes))
        upserts = (
            _get_latest_changes(changes, self.key)
            .filter(~col(_DELETED))
            .select(columns)
        )
        return (
            df.join(changes, self.key, "left_anti").select(columns).unionByName(upserts)
        )

    def read_rows(self, root: SharedPath, folders: list[str]) -> DataFrame:
        return self._load(root, folders, StructType.fromJson(self.schema))

    def read_changes(self, root: SharedPath, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self.schema)
        schema.add(_DELETED, BooleanType()).add(_VERSION, LongType())
        return self._load(root, folders, schema)

    def _load(
        self, root: SharedPath, folders: list[str], schema: StructType
    ) -> DataFrame:
        if self.partition_by:
            schema.add(_PARTITION, LongType())
        # ignoreInvalidPartitionPaths allows loading several separately partitioned folders.
        reader = root.spark.read.options(
            mode="FAILFAST", ignoreInvalidPartitionPaths=True
        )
        return reader.load(
            [(root / folder).uri for folder in folders], self.format, schema
        )


def _get_latest_changes(changes: DataFrame, key: list[str]) -> DataFrame:
    recency_rank = row_number().over(Window.partitionBy(*key).orderBy(desc(_VERSION)))
    return (
        changes.withColumn("_recency", recency_rank)
        .filter("_recency = 1")
        .drop("_recency")
    )


@dataclass(frozen=True)
class Version:
    """A consistent snapshot of an output. ``marks`` holds the job's progress metadata."""

    root: SharedPath
    number: int = 0
    tables: dict[str, TableFiles] = field(default_factory=dict)
    marks: dict = field(default_factory=dict)

    def read(self, name: str, only: DataFrame | None = None) -> DataFrame:
        """Read a table as of this version, using the schema it was written with.

        ``only`` is a DataFrame of key values to filter by. The filter runs before changes are
        merged, so looking up a few keys avoids a large shuffle. For a partitioned table, only the
        partitions containing those keys are read.
        """
        return self.tables[name].read(self.root, only)

    def folders(self, name: str) -> list[str]:
        """Return the URIs of a table's folders, for readers and cleanup tools outside Spark."""
        table = self.tables[name]
        return [(self.root / folder).uri for folder in table.folders + table.changes]


def _manifest_name(number: int) -> str:
    return f"{number:010d}.json"


class Output:
    """A versioned output folder. ``folder`` defaults to a new path in the shared folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        if folder is None:
            self.root = get_shared_folder(spark) / unique_name("amparo-output")
        else:
            self.root = SharedPath(spark, str(folder))
        self._manifests = self.root / "_versions"
        self._newest_seen = 0
        self._retention = RetentionManager(self.root)

    def latest(self) -> Version:
        """Return the latest committed version, or an empty version 0 if there is none."""
        # Streaming jobs call this for every batch, so only the first call lists all manifests.
        if not self._newest_seen:
            names = (name.removesuffix(".json") for name in self._manifests.names())
            self._newest_seen = max(
                (int(name) for name in names if name.isdigit()), default=0
            )
        while (self._manifests / _manifest_name(self._newest_seen + 1)).exists():
            self._newest_seen += 1
        if not self._newest_seen:
            return Version(self.root)
        manifest = json.loads(
            (self._manifests / _manifest_name(self._newest_seen)).read_text()
        )
        tables = {
            name: TableFiles(**table) for name, table in manifest["tables"].items()
        }
        return Version(self.root, manifest["number"], tables, manifest["marks"])

    def publish(
        self, writes: Mapping[str, Write], marks: Mapping | None = None
    ) -> Version:
        """Commit ``writes`` and ``marks`` atomically. A plain DataFrame replaces its table.

        Tables and marks that are not specified carry over from the previous version.
        """
        previous = self.latest()
        write_tasks = [
            partial(_TableWriter(previous, name, self._retention).write, operation)
            for name, operation in writes.items()
        ]
        try:
            written_tables = concurrently(self.spark, *write_tasks)
        except Exception:
            self._retention.abandon(previous.number + 1)
            raise
        version = Version(
            self.root,
            previous.number + 1,
            {**previous.tables, **dict(zip(writes, written_tables, strict=True))},
            {**previous.marks, **(marks or {})},
        )
        manifest = {
            "number": version.number,
            "marks": version.marks,
            "tables": {name: asdict(table) for name, table in version.tables.items()},
        }
        self._manifests.add_file(_manifest_name(version.number), json.dumps(manifest))

        referenced = {
            path
            for table in version.tables.values()
            for path in table.folders + table.changes
        }
        self._retention.expire(version.number, referenced)
        for name, operation in writes.items():
            if isinstance(operation, AsJson):
                self._retention.set_aside(name, referenced)
        return version


@dataclass(frozen=True)
class _TableWriter:
    """Writes the files of one table for the version after ``previous``."""

    previous: Version
    name: str
    retention: RetentionManager

    def write(self, operation: Write) -> TableFiles:
        table = self.previous.tables.get(self.name)
        if table and isinstance(operation, Append):
            return self._append(table, operation.rows)
        if table and isinstance(operation, Merge):
            return self._merge(table, operation)
        if isinstance(operation, AsJson):
            return self._replace(operation.rows, "json")
        if isinstance(operation, Partitioned):
            return self._replace(operation.rows, by=operation.by)
        return self._replace(
            operation if isinstance(operation, DataFrame) else operation.rows
        )

    def _replace(
        self, df: DataFrame, file_format: str = "parquet", by: str | None = None
    ) -> TableFiles:
        table = TableFiles(df.schema.jsonValue(), file_format, [], partition_by=by)
        return replace(table, folders=[self._save(table, df)])

    def _append(self, table: TableFiles, df: DataFrame) -> TableFiles:
        n_appends = table.n_appends + 1
        read_rows = partial(table.read_rows, self.previous.root)
        folders = self._fold(
            table, [*table.folders, self._save(table, df)], n_appends, read_rows
        )
        return replace(table, folders=folders, n_appends=n_appends)

    def _merge(self, table: TableFiles, merge: Merge) -> TableFiles:
        changes = merge.rows.withColumn(_DELETED, lit(False))
        if merge.deletes is not None:
            tombstones = merge.deletes.select(*merge.key, lit(True).alias(_DELETED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn(
            _VERSION, lit(self.previous.number + 1).cast("long")
        )
        table = replace(table, key=list(merge.key), n_merges=table.n_merges + 1)
        folders = [*table.changes, self._save(table, changes)]

        root = self.previous.root
        if table.n_merges % FOLD_EVERY == 0:
            change_bytes = estimate_size_bytes(table.read_changes(root, folders))
            if change_bytes >= estimate_size_bytes(
                table.read_rows(root, table.folders)
            ):
                merged_df = replace(table, changes=folders).read(root)
                return self._replace(merged_df, by=table.partition_by)

        def read_deduplicated(recent_folders: list[str]) -> DataFrame:
            return _get_latest_changes(
                table.read_changes(root, recent_folders), table.key
            )

        return replace(
            table, changes=self._fold(table, folders, table.n_merges, read_deduplicated)
        )

    def _fold(
        self,
        table: TableFiles,
        folders: list[str],
        count: int,
        read: Callable[[list[str]], DataFrame],
    ) -> list[str]:
        """Compact the newest folders, once for each tier that is full after ``count`` writes."""
        while count % FOLD_EVERY == 0:
            folders = [
                *folders[:-FOLD_EVERY],
                self._save(table, read(folders[-FOLD_EVERY:])),
            ]
            count //= FOLD_EVERY
        return folders

    def _save(self, table: TableFiles, df: DataFrame) -> str:
        folder = self.retention.new_folder(self.name, self.previous.number + 1)
        writer = df.write
        if table.partition_by:
            df = df.withColumn(_PARTITION, expr(table.partition_by))
            writer = df.hint("rebalance", _PARTITION).write.partitionBy(_PARTITION)
        writer = writer.options(ignoreNullFields=False, **WRITE_OPTIONS)
        writer.save((self.previous.root / folder).uri, table.format, "append")
        return folder
