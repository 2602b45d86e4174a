"""Utilities for estimating and measuring DataFrame sizes."""

from collections.abc import Callable
from functools import wraps
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

# Minimum input size that justifies the overhead of a separate task.
MIN_BYTES_PER_TASK = 128 * 1024

# In-memory size of a row header and of each field, excluding variable-length data.
FIELD_BYTES = 8


def once_per_table(examine: Callable) -> Callable:
    """Memoize ``examine`` by DataFrame and arguments, until the DataFrame is garbage collected."""
    cache: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()

    @wraps(examine)
    def wrapper(rows: DataFrame, *args):
        results = cache.setdefault(rows, {})
        if args not in results:
            results[args] = examine(rows, *args)
        return results[args]

    return wrapper


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes. Does not trigger a Spark job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


@once_per_table
def measured_bytes(rows: DataFrame, *columns: str) -> int:
    """Measure the approximate in-memory size of ``rows``.

    Runs as a single task, so it is intended for DataFrames estimated to be small.
    """
    rows = _select_columns(rows, columns)
    size_exprs = [str(FIELD_BYTES * (len(rows.columns) + 1))]
    for name, dtype in rows.dtypes:
        if dtype.startswith(("string", "binary", "array", "struct", "map")):
            size_exprs.append(f"coalesce(octet_length(string(`{name}`)), 0L)")
    return (
        rows.coalesce(1).selectExpr(f"sum({' + '.join(size_exprs)})").collect()[0][0]
        or 0
    )


def fits_in_broadcast(rows: DataFrame, *columns: str) -> bool:
    """Whether ``rows``, or their ``columns``, are within ``spark.sql.autoBroadcastJoinThreshold``.

    Files can be a thousand times smaller than their rows, so an estimate that fits is confirmed.
    """
    threshold = _settings(rows).autoBroadcastJoinThreshold()
    estimate_fits = estimate_size_bytes(_select_columns(rows, columns)) <= threshold
    return estimate_fits and measured_bytes(rows, *columns) <= threshold


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across cores before expensive per-row work.

    A scan within ``spark.sql.files.maxPartitionBytes`` may be a single Parquet row group, which
    only one task can read. Larger scans are not shuffled.
    """
    size = estimate_size_bytes(df)
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size // MIN_BYTES_PER_TASK
    )
    is_small = size <= _settings(df).filesMaxPartitionBytes()
    return df.repartition(n_partitions) if is_small and n_partitions > 1 else df


def _select_columns(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return rows.select(*columns) if columns else rows


def _settings(rows: DataFrame):
    """Return the session's SQLConf, which reports sizes in bytes whatever the configured unit."""
    return rows.sparkSession._jsparkSession.sessionState().conf()
