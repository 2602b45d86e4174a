"""Detect duplicate incidents and incidents with a mistyped owner id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lower,
    sha2,
    trim,
    unhex,
    when,
    zeroifnull,
)

from amparo.functions.text import tidy
from amparo.operators.lookup import lookup_join
from amparo.operators.near_texts import match_within_one_edit
from amparo.sources.sizes import repartition_small_scan
from amparo.sources.tables import DataDir, read_table, read_tables
from amparo.sources.workspace import stage


def repeated_incidents(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find duplicate incidents, excluding the first occurrence of each.

    Duplicates have the same owner, amount, title and description after normalizing case and
    whitespace. The text is shuffled as a SHA-256 digest.
    """
    incidents = repartition_small_scan(read_table(spark, data_dir, "incidents"))
    # Normalized text contains no newlines, so a newline is a safe separator.
    normalized_text = concat_ws("\n", tidy(col("title")), tidy(col("description")))
    digest = unhex(sha2(normalized_text, 256)).alias("digest")
    dedup_keys = ["ong_id", "value", "digest"]
    hashed = stage(incidents.select("id", "ong_id", "value", digest))
    duplicate_groups = (
        hashed.groupBy(dedup_keys)
        .agg(F.min("id").alias("first_id"), count("*").alias("n_postings"))
        .filter("n_postings > 1")
    )
    return (
        lookup_join(hashed, duplicate_groups, dedup_keys, spread_by="id")
        .filter("id > first_id")
        .select("id", "ong_id", "value", "first_id", "n_postings")
    )


def suggest_orphan_owners(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Suggest the likely owner for each unregistered owner id referenced by incidents.

    Ids are trimmed and lowercased, then matched within an edit distance of one. An id is
    suggested only if it is the unique closest match.
    """
    incidents, ongs = read_tables(spark, data_dir, "incidents", "ongs")
    registered_ids = ongs.select(col("id").alias("ong_id"))
    unregistered = stage(
        incidents.groupBy("ong_id")
        .agg(count("*").alias("n_incidents"))
        .join(registered_ids, "ong_id", "left_anti")
        .withColumn("text", lower(trim("ong_id")))
    )
    matches = match_within_one_edit(
        unregistered.select("text").distinct(), registered_ids
    )
    return lookup_join(
        unregistered, matches, "text", "left", spread_by="ong_id"
    ).select(
        "ong_id",
        "n_incidents",
        zeroifnull("n_candidates").alias("n_candidates"),
        "distance",
        when(col("n_candidates") == 1, col("candidate")).alias("suggested_id"),
    )
