"""Streaming jobs for write requests.

New change log requests arrive in seq order, so the highest applied seq (the high-water mark) is
enough to detect duplicates. It is published together with the tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from amparo.functions.money import cast_total
from amparo.operators.deliveries import count_deliveries, filter_new_requests
from amparo.operators.lookup import lookup_join
from amparo.plans.feed.pages import with_owner
from amparo.plans.writes.registry import DEFAULT_SEED, Registry, build_counter_table
from amparo.plans.writes.submissions import invalid, read_cases
from amparo.schemas import OWNER_CONTACT_COLUMNS, SCHEMAS
from amparo.sources.outputs import Append, Merge, Partitioned, Version
from amparo.sources.tables import DataDir
from amparo.sources.workspace import stage
from amparo.streaming.job import StreamJob, BatchUpdate
from amparo.streaming.totals import compute_updated_totals, sum_by

# Incidents are partitioned by id range, so a batch reads only the partitions its deletes target.
IDS_PER_PARTITION = 2**24


def _partition_by_id_range(incidents: DataFrame) -> Partitioned:
    return Partitioned(incidents, f"id DIV {IDS_PER_PARTITION}")


def _is_new(current: Version) -> Column:
    last_seq = current.marks["last_seq"]
    return lit(True) if last_seq is None else col("seq") > last_seq


def _get_target_ids(batch: DataFrame) -> DataFrame:
    """Return the incident ids a batch references. No other stored incident affects its outcome."""
    return batch.select(col("incident_id").alias("id")).distinct()


def _find_out_of_order_requests(
    earlier_requests: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return apparent duplicates with no recorded outcome. They arrived too late to be applied."""
    # Most duplicates are recent, so this lower bound lets the scan skip older outcome files.
    recent_outcomes = outcomes.filter(
        col("seq") >= earlier_requests.agg(F.min("seq")).scalar()
    )
    unmatched = lookup_join(
        earlier_requests.distinct(),
        recent_outcomes,
        "seq",
        "left_anti",
        spread_by="seq",
    )
    return unmatched.withColumn("status", lit("out_of_order"))


def _compute_owner_deltas(
    incidents: DataFrame, *, opened: int, created: int = 0, deleted: int = 0
) -> DataFrame:
    return incidents.select(
        "ong_id",
        lit(created).alias("n_created"),
        lit(deleted).alias("n_deleted"),
        lit(opened).alias("open_count"),
        cast_total(col("value") * opened).alias("open_value"),
    )


class NewIncidentStream(StreamJob):
    """Announce valid cases. Submissions may arrive out of order, so every seq is kept in state."""

    logs = ("incident_submissions",)

    def initial(self) -> BatchUpdate:
        empty_submissions = self.empty(SCHEMAS["incident_submissions"].toDDL())
        return self._announce(read_cases(empty_submissions))

    def transform(self, submissions: DataFrame) -> DataFrame:
        return count_deliveries(submissions)

    def apply(self, batch: DataFrame, current: Version) -> BatchUpdate:
        return self._announce(
            stage(read_cases(filter_new_requests(batch)).drop("description"))
        )

    def _announce(self, cases: DataFrame) -> BatchUpdate:
        owner_cols = [*OWNER_CONTACT_COLUMNS, lit(True).alias("known")]
        cases = cases.withColumn("ong_id", col("caller"))
        cases = with_owner(
            cases, self.table("ongs"), owner_cols, "left", spread_by="seq"
        )
        is_unknown_owner = (col("status") == "created") & isnull("known")
        cases = cases.withColumn(
            "status", when(is_unknown_owner, "unknown_owner").otherwise(cases.status)
        )
        announcements = cases.filter("status = 'created'").select(
            "seq", "requested_at", "title", "value", "ong_id", *OWNER_CONTACT_COLUMNS
        )
        request_cols = SCHEMAS["incident_submissions"].names
        rejected = cases.filter("status != 'created'").select(*request_cols, "status")
        return BatchUpdate(
            {"announcements": Append(announcements), "quarantine": Append(rejected)}
        )


def stream_new_incidents(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Announce each valid new case once on arrival, enriched with its owner's contact details.

    Each micro-batch appends valid cases to ``announcements``. Rejected requests and requests from
    unknown callers are appended to ``quarantine``.
    """
    return (
        NewIncidentStream(spark, data_dir, output_dir, inbox_dir)
        .run()
        .read("announcements")
    )
