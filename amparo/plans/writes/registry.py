"""Persisted registry state and id allocation for new rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from amparo.operators.running import numbered
from amparo.sources.tables import DataDir, read_table, read_tables
from amparo.sources.workspace import stage

DEFAULT_SEED = "seed"


@dataclass(frozen=True)
class Registry:
    """A snapshot of the registry tables. ``last_id`` is the highest incident id ever issued.

    Incident changes do not depend on ``ongs``, so incident-only jobs omit it.
    """

    incidents: DataFrame
    last_id: int
    ongs: DataFrame | None = None

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: DataDir, *, with_ongs: bool = True
    ) -> Registry:
        incidents, counter = read_tables(
            spark, data_dir, "incidents", "incident_counter"
        )
        ongs = read_table(spark, data_dir, "ongs") if with_ongs else None
        return cls(incidents, get_max_id(incidents.select("id").union(counter)), ongs)


def get_max_id(ids: DataFrame) -> int:
    """Return the maximum of a single-column DataFrame, or 0 if it has no positive values."""
    return max(0, ids.agg(F.max(ids.columns[0])).first()[0] or 0)


def build_counter_table(spark: SparkSession, last_id: int) -> DataFrame:
    """Build the id counter table, which prevents reuse of deleted incidents' ids."""
    return spark.range(1, numPartitions=1).select(
        lit(last_id).cast("long").alias("last_id")
    )


def allocate_incident_ids(valid_requests: DataFrame, last_id: int) -> DataFrame:
    """Assign consecutive ``id`` values starting at ``last_id + 1``, in ``seq`` order."""
    return stage(
        numbered(valid_requests, "id", "seq").withColumn("id", col("id") + last_id)
    )
