"""Rotation of exposed organisation ids."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from amparo.operators.keys import issue_keys
from amparo.plans.owners.profiles import reassign_incidents
from amparo.plans.reports.funding import with_funding_metrics
from amparo.schemas import ONG_FIELDS
from amparo.sources.outputs import Output
from amparo.sources.tables import DataDir, read_tables
from amparo.sources.workspace import stage


def generate_id_mapping(
    ongs: DataFrame,
    incidents: DataFrame,
    secret: str,
    existing_map: DataFrame | None = None,
) -> DataFrame:
    """Map each ``old_id`` to a ``new_id``, preserving the pairs in ``existing_map``.

    New ids never collide with an old id or any incident's ``ong_id``, so orphan incidents are not
    accidentally assigned an owner.
    """
    unmapped_ids = ongs.select(col("id").alias("old_id"))
    reserved_ids = unmapped_ids.union(incidents.select("ong_id"))
    if existing_map is not None:
        unmapped_ids = unmapped_ids.join(existing_map, "old_id", "left_anti")
        reserved_ids = reserved_ids.union(existing_map.select("new_id"))
    new_map = issue_keys(
        unmapped_ids, "new_id", "old_id", stage(reserved_ids.distinct()), secret
    )
    return new_map if existing_map is None else existing_map.unionByName(new_map)


def rotate_ong_ids(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    secret: str | None = None,
) -> DataFrame:
    """Replace every organisation's id with a new opaque id and reassign its incidents.

    The old ids are public, so the new ones are derived from ``secret``, which is random by default.
    ``id_map`` is published first, then the rewritten ``ongs`` and ``incidents`` together. A rerun
    with the same output directory reuses the published ids.
    """
    ongs, incidents = read_tables(spark, data_dir, "ongs", "incidents")
    output = Output(spark, output_dir)
    previous_version = output.latest()
    existing_map = (
        previous_version.read("id_map") if "id_map" in previous_version.tables else None
    )
    id_map = generate_id_mapping(
        ongs, incidents, secret or secrets.token_hex(), existing_map
    )
    id_map = output.publish({"id_map": id_map}).read("id_map")

    mapped_ongs = ongs.join(id_map, col("id") == col("old_id"))
    rotated_version = output.publish(
        {
            "ongs": mapped_ongs.select(col("new_id").alias("id"), *ONG_FIELDS),
            "incidents": reassign_incidents(incidents, id_map),
        }
    )
    return (
        with_funding_metrics(
            rotated_version.read("ongs"), rotated_version.read("incidents")
        )
        .join(id_map, col("id") == col("new_id"))
        .select("old_id", "new_id", "name", "n_incidents", "total_value")
    )
