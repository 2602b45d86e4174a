"""Owner profiles: the list of incidents that belong to each owner."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    size,
    sort_array,
    struct,
    to_json,
)

from amparo.functions.money import format_reais
from amparo.functions.times import floor_div
from amparo.operators.lookup import lookup_join
from amparo.operators.running import Slices, numbered
from amparo.plans.feed.pages import with_owner
from amparo.schemas import INCIDENT_COLUMNS
from amparo.sources.outputs import AsJson, Output
from amparo.sources.tables import DataDir, read_table, read_tables


def filter_incidents_by_owner(incidents: DataFrame, callers: DataFrame) -> DataFrame:
    """Return the incidents owned by the ids in the single-column ``callers``, registered or not."""
    owners = callers.toDF("ong_id").distinct()
    matched = lookup_join(incidents, owners, "ong_id", "left_semi", spread_by="id")
    return matched.select(incidents.columns)


def reassign_incidents(incidents: DataFrame, owner_mapping: DataFrame) -> DataFrame:
    """Reassign incidents using a mapping of old to new owner ids. Unmapped rows are unchanged."""
    owner_mapping = owner_mapping.toDF("ong_id", "successor")
    return (
        lookup_join(incidents, owner_mapping, "ong_id", "left", spread_by="id")
        .withColumn("ong_id", coalesce("successor", "ong_id"))
        .select(incidents.columns)
    )


def get_withdrawal_claims(deletes: DataFrame) -> DataFrame:
    """Return the distinct ``(id, ong_id)`` pairs claimed by delete requests.

    A request only takes effect if its caller actually owns the incident.
    """
    claims = deletes.select(
        col("incident_id").alias("id"), col("caller").alias("ong_id")
    )
    return claims.dropna().distinct()


def profile_incidents(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Fetch the incidents of every caller who requested a profile.

    Publishes ``profiles`` as JSON.
    """
    reads, incidents = read_tables(spark, data_dir, "read_requests", "incidents")
    profiles = filter_incidents_by_owner(
        incidents, reads.filter(col("route") == "profile").select("caller")
    )
    return (
        Output(spark, output_dir)
        .publish({"profiles": AsJson(profiles)})
        .read("profiles")
    )


def publish_profiles(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    part_size: int = 100,
) -> DataFrame:
    """Publish each owner's incidents as the bare JSON array that the service returns for a profile.

    To bound document size, incidents are split by ascending id into numbered parts of at most
    ``part_size``. The ``profiles`` table has one row per part. The result is read back from that
    table and gives each part's row count and JSON document.
    """
    if part_size < 1:
        raise ValueError(f"a part holds at least one case, not {part_size}")
    numbered_incidents = numbered(
        read_table(spark, data_dir, "incidents"), "line_no", "id", ["ong_id"]
    )
    part = (floor_div(col("line_no") - 1, part_size) + 1).alias("part")
    incident_array = sort_array(collect_list(struct(*INCIDENT_COLUMNS))).alias(
        "incidents"
    )
    parts = numbered_incidents.groupBy("ong_id", part).agg(incident_array)
    published = (
        Output(spark, output_dir).publish({"profiles": AsJson(parts)}).read("profiles")
    )
    return published.select(
        "ong_id",
        "part",
        size("incidents").alias("n_rows"),
        to_json("incidents").alias("document"),
    )


def format_brl(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Format the amount of every stored incident, including orphans, as Brazilian reais."""
    value_text = format_reais(col("value")).alias("value_text")
    return read_table(spark, data_dir, "incidents").select("id", "value", value_text)


def profile_report(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Report each organisation's incidents with line numbers and amounts formatted as reais.

    Publishes the ``reports`` table.
    """
    incidents, ongs = read_tables(spark, data_dir, "incidents", "ongs")
    incident_owners = with_owner(incidents.select("id", "ong_id"), ongs, ["name"])
    line_numbers = numbered(
        incident_owners, "line_no", "id", ["ong_id"], slices=Slices.of(incidents, "id")
    )
    numbered_incidents = incidents.join(line_numbers.drop("ong_id").hint("merge"), "id")
    value_text = format_reais(col("value")).alias("value_text")
    reports = numbered_incidents.select(
        "id", "ong_id", "name", "line_no", "title", "description", value_text
    )
    return Output(spark, output_dir).publish({"reports": reports}).read("reports")


def exclude_incidents(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the incidents that remain after applying their owners' delete requests."""
    incidents, deletes = read_tables(spark, data_dir, "incidents", "delete_requests")
    remaining = incidents.join(
        get_withdrawal_claims(deletes), ["id", "ong_id"], "left_anti"
    )
    return remaining.select(*INCIDENT_COLUMNS)
