"""Running totals stored in a published table and updated incrementally by each micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amparo.sources.outputs import Version
from amparo.sources.workspace import stage


def sum_by(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Group by ``key_cols`` and sum all remaining columns."""
    value_cols = df.drop(*key_cols).columns
    return df.groupBy(*key_cols).agg(*[F.sum(name).alias(name) for name in value_cols])


def compute_updated_totals(
    current: Version, table: str, increments: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add ``increments`` to the totals read from ``table`` and return only the affected rows."""
    increments = stage(sum_by(increments, key_cols))
    existing_totals = current.read(table, only=increments.select(*key_cols))
    return sum_by(existing_totals.unionByName(increments), key_cols)
