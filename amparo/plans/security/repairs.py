"""Rollback of writes made after a suspected account takeover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from amparo.operators.lookup import lookup_join
from amparo.plans.security.audits import exposed_id_logins
from amparo.plans.writes.batches import separate_output
from amparo.plans.writes.changes import Changes, load_changes
from amparo.plans.writes.registry import build_counter_table
from amparo.schemas import INCIDENT_COLUMNS
from amparo.session import concurrently
from amparo.sources.tables import DataDir
from amparo.sources.workspace import scratch_scope, stage


def compute_rollback_changes(changes: Changes, takeovers: DataFrame) -> DataFrame:
    """Return the incidents to restore or remove to roll each ``ong_id`` back to its ``login_seq``."""

    def filter_after_takeover(writes: DataFrame, seq_alias: str) -> DataFrame:
        writes = lookup_join(
            writes.select("id", "ong_id", "seq"), takeovers, "ong_id", spread_by="id"
        )
        return writes.filter("seq > login_seq").select(
            "id", "login_seq", col("seq").alias(seq_alias)
        )

    net_changes = (
        filter_after_takeover(changes.created, "created_seq")
        .join(
            filter_after_takeover(changes.deleted, "deleted_seq"),
            ["id", "login_seq"],
            "full",
        )
        .filter("created_seq IS NULL OR deleted_seq IS NULL")
    )
    all_incidents = changes.before.incidents.unionByName(
        changes.created.select(*INCIDENT_COLUMNS)
    )
    return lookup_join(
        all_incidents, stage(net_changes), "id", spread_by="id"
    ).selectExpr(
        "id",
        "IF(created_seq IS NULL, 'restored', 'removed') AS action",
        *INCIDENT_COLUMNS[1:],
        "login_seq",
        "coalesce(created_seq, deleted_seq) AS request_seq",
    )


def undo_hijacked_writes(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Restore incidents deleted, and remove those created, after a suspected account takeover.

    Applies the change log, then rolls each organisation reported by ``exposed_id_logins`` back to
    the incidents it had at its first suspicious login. Publishes ``incidents``, an
    ``incident_counter`` that prevents reuse of removed ids, the removed incidents as
    ``quarantine``, and ``repairs``. Returns ``repairs``.
    """
    output = separate_output(spark, data_dir, output_dir)

    def load_incident_changes() -> Changes:
        return load_changes(spark, data_dir, with_ongs=False, keep_texts=True)

    def find_first_takeovers() -> DataFrame:
        logins_by_ong = exposed_id_logins(spark, data_dir).groupBy("ong_id")
        return stage(logins_by_ong.agg(F.min("seq").alias("login_seq")))

    with scratch_scope(spark):
        changes, takeovers = concurrently(
            spark, load_incident_changes, find_first_takeovers
        )
        repairs = stage(compute_rollback_changes(changes, takeovers))
        removed, restored = (
            repairs.filter(col("action") == action).select(*INCIDENT_COLUMNS)
            for action in ("removed", "restored")
        )
        tables = {
            "incidents": changes.after.incidents.join(removed, "id", "left_anti").union(
                restored
            ),
            "incident_counter": build_counter_table(spark, changes.after.last_id),
            "quarantine": removed,
            "repairs": repairs,
        }
        return output.publish(tables).read("repairs")
