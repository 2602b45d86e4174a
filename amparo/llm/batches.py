"""Helpers for running NumPy and Arrow code over a DataFrame in size-limited batches."""

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The kernels use tens of bytes of memory per byte of text, so batches are kept small. Rows are
# never split: a row that exceeds this limit gets its own batch.
BATCH_BYTES = 2 * 1024 * 1024
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[pa.Array | np.ndarray | list]
T = TypeVar("T")


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[list[pa.Array]]], Iterator[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's column batches, producing batches that match ``schema``.

    Also sets the session's Arrow batch size limit if it is not already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch.columns for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[..., Columns], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to the columns of each batch. It must return columns matching ``schema``."""
    return map_partitions(
        df, lambda batches: (func(*batch) for batch in batches), schema
    )


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[Column],
    func: Callable[..., Columns],
    schema: str,
    drop_cols: Sequence[str] = (),
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``func`` to ``input_cols``.

    Other columns, except ``drop_cols``, are passed through by position to avoid name conflicts.
    """
    new_schema = StructType.fromDDL(schema)
    excluded_cols = {name.lower() for name in (*new_schema.names, *drop_cols)}
    keep_idx = [
        i for i, name in enumerate(df.columns) if name.lower() not in excluded_cols
    ]
    aliases = [f"_{i}" for i in range(len(df.columns) + len(input_cols))]
    input_df = df.select("*", *input_cols).toDF(*aliases)
    input_df = input_df.select(
        *(aliases[i] for i in keep_idx), *aliases[len(df.columns) :]
    )

    def extend_batch(*columns: pa.Array) -> Columns:
        return [*columns[: len(keep_idx)], *func(*columns[len(keep_idx) :])]

    result_df = map_batches(
        input_df,
        extend_batch,
        StructType(input_df.schema.fields[: len(keep_idx)] + new_schema.fields),
    )
    return result_df.toDF(*(df.columns[i] for i in keep_idx), *new_schema.names)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Broadcast ``args`` and return a getter that calls ``factory(*args)`` once per worker.

    ``args`` must be plain data of bounded size. A worker's tasks share the instance and its caches.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_instance() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_instance
