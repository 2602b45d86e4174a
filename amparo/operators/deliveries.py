"""Request deduplication for logs that contain a duplicate row for every redelivery."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, isnotnull, isnull

_DELIVERIES = "_deliveries"


def deduplicate_requests(log_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per ``seq`` with the given columns.

    Rows with the same ``seq`` are exact duplicates, so ``distinct`` is sufficient. Duplicates are
    dropped map-side first, and only the selected columns are shuffled.
    """
    return log_df.select("seq", *columns).distinct()


def count_deliveries(
    stream_df: DataFrame, key_cols: Sequence[str] = ("seq",)
) -> DataFrame:
    """Append rows to each micro-batch with the cumulative delivery count of its requests.

    Together with ``filter_new_requests``, this replaces streaming ``dropDuplicates``, which would
    shuffle all duplicates of a request to one task. The state holds one count per request.
    """
    counts = stream_df.groupBy(*key_cols).agg(count("*").alias(_DELIVERIES))
    return stream_df.unionByName(counts, allowMissingColumns=True)


def filter_new_requests(
    batch_df: DataFrame, key_cols: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return one row per request first seen in this micro-batch of ``count_deliveries`` output."""
    cumulative_counts = batch_df.filter(isnotnull(_DELIVERIES)).select(
        *key_cols, _DELIVERIES
    )
    deliveries = batch_df.filter(isnull(_DELIVERIES)).drop(_DELIVERIES)
    batch_counts = deliveries.groupBy(deliveries.columns).agg(
        count("*").alias(_DELIVERIES)
    )
    return batch_counts.join(
        cumulative_counts, cumulative_counts.columns, "left_semi"
    ).select(deliveries.columns)
