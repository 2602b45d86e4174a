"""Detect organisations that registered more than once or impersonate another."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    trim,
    zeroifnull,
)

from amparo.functions.contacts import normalize_email, normalize_phone
from amparo.functions.text import fold
from amparo.operators.graphs import connected_components
from amparo.operators.lookup import lookup_join
from amparo.operators.near_texts import match_within_two_edits
from amparo.operators.running import top_n_per_group
from amparo.plans.owners.profiles import reassign_incidents
from amparo.sources.outputs import Output
from amparo.sources.tables import DataDir, read_table, read_tables
from amparo.sources.workspace import stage


def similar_ong_names(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Match each organisation to the one with the most similar name in the same city.

    Names match within an edit distance of two, ignoring padding, case and accents. Ties are broken
    by lowest id.
    """
    name, city, uf = (fold(trim(column)) for column in ("name", "city", "uf"))
    normalized = stage(
        read_table(spark, data_dir, "ongs").select(
            "id",
            name.alias("text"),
            struct(city.alias("city"), uf.alias("uf")).alias("block"),
        )
    ).filter("text != '' AND block.city != ''")
    # Identical names match each other, and the lowest id represents them in fuzzy matching.
    name_groups = stage(
        top_n_per_group(normalized, ["block", "text"], ["id"], 2)
        .groupBy("block", "text")
        .agg(F.min("id").alias("lowest"), F.max("id").alias("second"))
    )
    exact_match_id = expr("IF(id = lowest, second, lowest)")
    exact_matches = lookup_join(
        normalized,
        name_groups.filter("lowest != second"),
        ["block", "text"],
        spread_by="id",
    ).select("id", exact_match_id.alias("match_id"), lit(0).alias("distance"))
    distinct_names = name_groups.withColumnRenamed("lowest", "id")
    fuzzy_matches = match_within_two_edits(distinct_names.select("id", "block", "text"))
    return exact_matches.unionByName(
        fuzzy_matches.join(distinct_names.filter("id = second"), "id", "left_semi")
    )


def extract_ong_contacts(ongs: DataFrame) -> DataFrame:
    """Return one ``(id, contact)`` row per valid email address or phone number."""
    contacts = array(normalize_email(col("email")), normalize_phone(col("whatsapp")))
    return ongs.select("id", explode(array_compact(contacts)).alias("contact"))


def cluster_by_shared_contact(ongs: DataFrame) -> DataFrame:
    """Map each ``id`` that shares a contact to ``survivor_id``, the lowest id in its component."""
    contacts = extract_ong_contacts(ongs)
    # Linking every id to its contact's lowest id connects the group with only one edge per id.
    contact_groups = contacts.groupBy("contact").agg(
        F.min("id").alias("lowest"), count("*").alias("n")
    )
    edges = lookup_join(
        contacts, contact_groups.filter("n > 1"), "contact", spread_by="id"
    ).filter("id != lowest")
    return connected_components(edges.select("id", "lowest")).toDF("id", "survivor_id")


def merge_duplicate_ongs(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Merge organisations that are transitively linked by shared emails or phone numbers.

    Publishes the surviving ``ongs``, the ``incidents`` reassigned to them, and ``merges``, which
    holds each organisation's survivor and group size. Returns ``merges``.
    """
    ongs, incidents = read_tables(spark, data_dir, "ongs", "incidents")
    duplicates = stage(cluster_by_shared_contact(ongs).filter("id != survivor_id"))
    members = (
        ongs.select("id")
        .join(duplicates, "id", "left")
        .withColumn("survivor_id", coalesce("survivor_id", "id"))
    )
    groups = (
        members.join(incidents.groupBy(col("ong_id").alias("id")).count(), "id", "left")
        .groupBy("survivor_id")
        .agg(
            count("*").alias("group_size"),
            zeroifnull(F.sum("count")).alias("group_incidents"),
        )
    )
    merges = lookup_join(members, groups, "survivor_id", spread_by="id")
    tables = {
        "ongs": ongs.join(duplicates, "id", "left_anti"),
        "incidents": reassign_incidents(incidents, duplicates),
        "merges": merges.select("id", "survivor_id", "group_size", "group_incidents"),
    }
    return Output(spark, output_dir).publish(tables).read("merges")
