"""Intermediate tables, staged in the cluster's shared folder so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from amparo.session import default_settings, is_single_node
from amparo.sources.files import ManagedFolder, SharedPath, unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Folders are only read after their write returns, so _SUCCESS markers are unnecessary.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# Reduce disk usage. By default, shuffle files are only cleaned up after garbage collection.
_SPARING_DISK = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_application_scratch: dict[str, str] = {}
_scoped_scratch: ContextVar[SharedPath | None] = ContextVar(
    "scoped_scratch", default=None
)


def get_shared_folder(spark: SparkSession) -> SharedPath:
    """Return the session's checkpoint folder, which must be configured on a cluster."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_single_node(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="amparo-"))
        folder = sc.getCheckpointDir()
    return SharedPath(spark, folder)


def new_scratch_path(spark: SparkSession, prefix: str) -> SharedPath:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` or application ends."""
    return (_scoped_scratch.get() or _get_application_scratch(spark)) / unique_name(
        prefix
    )


def _get_application_scratch(spark: SparkSession) -> SharedPath:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_scratch:
        folder = ManagedFolder(get_shared_folder(spark), "amparo-scratch")
        folder.remove_at_exit()
        _application_scratch[app_id] = folder.path.uri
    return SharedPath(spark, _application_scratch[app_id])


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit. Long-running jobs need this to free disk."""
    folder = ManagedFolder(get_shared_folder(spark), "amparo-scratch")
    token = _scoped_scratch.set(folder.path)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        folder.remove()


def stage(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` to Parquet and read them back with ``spark`` or their own session.

    This truncates the lineage like a checkpoint. Unlike a checkpoint, the Parquet copy supports
    column pruning, predicate pushdown and join planning based on the actual data size.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "stage").uri
    rows.write.options(**WRITE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_in_batches(spark: SparkSession, turns: Iterator[DataFrame]) -> DataFrame:
    """Stage one or more batches from ``turns`` as a single table and clean up intermediate files.

    Each batch's shuffle files are deleted once it is written. Any data staged by the iterator
    itself is deleted after the last batch.
    """
    path = new_scratch_path(spark, "stage").uri
    with scratch_scope(spark), default_settings(spark, _SPARING_DISK):
        for batch_df in turns:
            batch_df.write.options(**WRITE_OPTIONS).parquet(path, mode="append")
    return spark.read.schema(batch_df.schema).parquet(path)
