"""Funding needs by organisation and location. Orphan incidents are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, grouping, trim, when

from amparo.functions.contacts import normalize_state_code
from amparo.functions.money import cast_total
from amparo.functions.paging import PAGE_SIZE
from amparo.functions.text import fold
from amparo.operators.running import top_n_per_group, with_global_rank
from amparo.plans.feed.pages import with_owner
from amparo.sources.tables import DataDir, read_tables
from amparo.sources.workspace import stage


def with_funding_metrics(ongs: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add each organisation's ``n_incidents``, ``total_value``, ``max_value`` and ``latest_id``."""
    metrics = incidents.groupBy("ong_id").agg(
        F.count("*").alias("n_incidents"),
        F.sum("value").alias("total_value"),
        F.max("value").alias("max_value"),
        F.max("id").alias("latest_id"),
    )
    return (
        ongs.join(metrics.withColumnRenamed("ong_id", "id"), "id", "left")
        .fillna(0, ["n_incidents"])
        .withColumn("total_value", cast_total(col("total_value")))
    )


def ong_funding_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarise each organisation's open incidents and rank it by the total amount needed."""
    ongs, incidents = read_tables(spark, data_dir, "ongs", "incidents")
    metrics = stage(
        with_funding_metrics(ongs.select("id", "name"), incidents).withColumnRenamed(
            "id", "ong_id"
        )
    )
    return with_global_rank(metrics, "need_rank", "total_value", spread_by="ong_id")


def need_by_location(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Roll up organisation counts, incident counts and amounts needed by city, state and overall.

    Locations are grouped ignoring surrounding spaces, letter case and, for cities, accents.
    """
    ongs, incidents = read_tables(spark, data_dir, "ongs", "incidents")
    locations = ongs.select(
        "id",
        normalize_state_code(col("uf")).alias("state"),
        fold(trim("city")).alias("city"),
    )
    level = (
        when(grouping("state") == 1, "all")
        .when(grouping("city") == 1, "state")
        .otherwise("city")
    )
    return (
        with_funding_metrics(locations, incidents)
        .rollup("state", "city")
        .agg(
            level.alias("level"),
            F.count("*").alias("n_ongs"),
            count_if(col("n_incidents") > 0).alias("n_active"),
            F.sum("n_incidents").alias("n_incidents"),
            cast_total(F.sum("total_value")).alias("total_value"),
        )
        .fillna("", ["state", "city"])
        .select(
            "level", "state", "city", "n_ongs", "n_active", "n_incidents", "total_value"
        )
    )


def top_incidents_per_state(
    spark: SparkSession, data_dir: DataDir, *, count: int = PAGE_SIZE
) -> DataFrame:
    """Return each state's top ``count`` incidents by value, with the owner's contact details."""
    incidents, ongs = read_tables(spark, data_dir, "incidents", "ongs")
    feed = with_owner(
        incidents,
        ongs,
        [normalize_state_code(col("uf")).alias("state"), "name", "whatsapp"],
    )
    top_incidents = top_n_per_group(
        feed, ["state"], [desc("value"), "id"], count, "slot"
    )
    return top_incidents.select(
        "state", "slot", "id", "title", "value", "name", "whatsapp"
    )
