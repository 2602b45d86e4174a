"""Evaluate delete requests as if they were applied sequentially in ``seq`` order.

Requests can be evaluated in parallel: an incident is deleted by its owner's first request after
its creation, and the status of every other request depends on its order relative to that one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, min_by, when

from amparo.operators.lookup import lookup_join
from amparo.sources.workspace import stage


def with_target(requests: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add the ``owner`` and ``value`` of each request's target incident, or nulls if not found.

    If ``incidents`` has a ``created_seq`` column, only incidents created before the request match.
    """
    created_seq = (
        col("created_seq") if "created_seq" in incidents.columns else lit(None)
    )
    targets = incidents.select(
        col("id").alias("incident_id"),
        "ong_id",
        "value",
        created_seq.cast("long").alias("since"),
    )
    target_existed = isnull("since") | (col("since") < col("seq"))
    return lookup_join(
        requests, targets, "incident_id", "left", spread_by="seq"
    ).select(
        *requests.columns,
        when(target_existed, col("ong_id")).alias("owner"),
        when(target_existed, col("value")).alias("value"),
    )


@dataclass(frozen=True)
class DeleteRequests:
    """Deduplicated delete requests enriched by ``with_target``, and their outcomes."""

    attempts: DataFrame

    @classmethod
    def of(cls, requests: DataFrame, incidents: DataFrame) -> DeleteRequests:
        requests = requests.select("seq", "requested_at", "caller", "incident_id")
        return cls(stage(with_target(requests, incidents)))

    @property
    def effective(self) -> DataFrame:
        """Each deleted incident's ``id``, ``ong_id`` and ``value``, with the successful request."""
        return (
            self.attempts.filter("caller = owner")
            .groupBy(
                col("incident_id").alias("id"), col("owner").alias("ong_id"), "value"
            )
            .agg(
                F.min("seq").alias("seq"),
                min_by("requested_at", "seq").alias("requested_at"),
            )
        )

    @property
    def outcomes(self) -> DataFrame:
        """Each request's ``status`` and its target's ``owner`` (null if not found)."""
        deleted = self.effective.selectExpr("id AS incident_id", "seq AS gone_seq")
        status = (
            when(isnull("owner") | (col("seq") > col("gone_seq")), "not_found")
            .when(col("seq") == col("gone_seq"), "deleted")
            .otherwise("forbidden")
        )
        return lookup_join(
            self.attempts, deleted, "incident_id", "left", spread_by="seq"
        ).select(
            "seq",
            "incident_id",
            status.alias("status"),
            when(status != "not_found", col("owner")).alias("owner"),
        )

    def remove_from(self, incidents: DataFrame) -> DataFrame:
        """Return ``incidents`` without the deleted rows."""
        return incidents.join(self.effective, "id", "left_anti").select(
            incidents.columns
        )
