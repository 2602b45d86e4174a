"""Dry-run jobs that preview a batch of write requests without applying or publishing anything."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, zeroifnull

from amparo.operators.deliveries import deduplicate_requests
from amparo.plans.writes.deletes import DeleteRequests
from amparo.plans.writes.registry import (
    DEFAULT_SEED,
    Registry,
    allocate_incident_ids,
    issue_ong_ids,
)
from amparo.plans.writes.submissions import (
    get_valid_incidents,
    get_valid_registrations,
    read_cases,
    read_registrations,
    stage_requests,
)
from amparo.schemas import INCIDENT_FIELDS, ONG_FIELDS
from amparo.sources.tables import DataDir, read_table, read_tables


def ingest_ongs_json(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse raw registrations into columns, including the fields present in incomplete ones."""
    registrations = read_registrations(read_table(spark, data_dir, "ong_submissions"))
    return deduplicate_requests(registrations, *ONG_FIELDS, _is_valid("registered"))


def ingest_incidents_json(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse raw incident submissions into columns, with both the raw and the parsed amount.

    The owner is always the caller, regardless of the request body.
    """
    incidents = read_cases(read_table(spark, data_dir, "incident_submissions"))
    owner = col("caller").alias("ong_id")
    return deduplicate_requests(
        incidents, *INCIDENT_FIELDS, "value_text", owner, _is_valid("created")
    )


def assign_ong_ids(
    spark: SparkSession, data_dir: DataDir, *, seed: str = DEFAULT_SEED
) -> DataFrame:
    """Preview each valid registration's id and the number of orphaned incidents it would own."""
    submissions, ongs, incidents = read_tables(
        spark, data_dir, "ong_submissions", "ongs", "incidents"
    )
    requests = stage_requests(submissions, read_registrations, keep_texts=False)
    incident_counts = incidents.groupBy(col("ong_id").alias("id")).count()
    return (
        issue_ong_ids(get_valid_registrations(requests), ongs, seed)
        .join(incident_counts, "id", "left")
        .select("seq", "id", zeroifnull("count").alias("n_adopted"))
    )


def assign_incident_ids(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Preview the id that the counter would assign to each valid incident submission."""
    submissions = read_table(spark, data_dir, "incident_submissions")
    requests = stage_requests(submissions, read_cases, keep_texts=False)
    last_id = Registry.load(spark, data_dir, with_ongs=False).last_id
    return allocate_incident_ids(get_valid_incidents(requests), last_id).select(
        "seq", "id", "ong_id"
    )


def authorize_deletes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Preview deletes per target incident: its owner, the successful request and failure counts."""
    requests, incidents = read_tables(spark, data_dir, "delete_requests", "incidents")
    status = col("status")
    return (
        DeleteRequests.of(requests.distinct(), incidents)
        .outcomes.groupBy("incident_id")
        .agg(
            F.max("owner").alias("owner"),
            F.max(when(status == "deleted", col("seq"))).alias("deleted_seq"),
            count_if(status == "forbidden").alias("n_forbidden"),
            count_if(status == "not_found").alias("n_not_found"),
        )
    )


def _is_valid(success_status: str) -> Column:
    return (col("status") == success_status).alias("valid")
