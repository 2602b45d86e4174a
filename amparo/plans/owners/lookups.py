"""Lookups by key. A single key is pushed down as a scan filter; otherwise all are looked up."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from amparo.sources.tables import DataDir, read_table


def scan_incidents(
    spark: SparkSession, data_dir: DataDir, *, owner: str | None = None
) -> DataFrame:
    """Return the stored incidents, including orphans, optionally filtered by ``owner``."""
    incidents = read_table(spark, data_dir, "incidents")
    return incidents if owner is None else incidents.filter(col("ong_id") == owner)


def lookup_ong_name(
    spark: SparkSession, data_dir: DataDir, *, login: str | None = None
) -> DataFrame:
    """Look up the organisation name for one ``login``, or for every id in the login attempts.

    Unknown ids return no rows.
    """
    names = read_table(spark, data_dir, "ongs").select("id", "name")
    if login is not None:
        return names.filter(col("id") == login).limit(1)
    return _filter_by_ids(names, read_table(spark, data_dir, "logins").select("login"))


def lookup_incident_owner(
    spark: SparkSession, data_dir: DataDir, *, incident_id: int | None = None
) -> DataFrame:
    """Look up the owner of one incident, or of every incident targeted by a delete request.

    Unknown ids return no rows.
    """
    owners = read_table(spark, data_dir, "incidents").select("id", "ong_id")
    if incident_id is not None:
        return owners.filter(col("id") == incident_id).limit(1)
    return _filter_by_ids(
        owners, read_table(spark, data_dir, "delete_requests").select("incident_id")
    )


def _filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    return df.join(ids.toDF("id").distinct(), "id", "left_semi")
