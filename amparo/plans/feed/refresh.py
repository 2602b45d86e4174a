"""Incrementally refresh the materialized feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from amparo.plans.feed.pages import FEED_COLUMNS, with_owner
from amparo.plans.writes.changes import Changes, load_changes
from amparo.plans.writes.registry import DEFAULT_SEED
from amparo.sources.outputs import Merge, Output, Version
from amparo.sources.tables import DataDir
from amparo.sources.workspace import stage


def feed_changes(changes: Changes) -> DataFrame:
    """Return the feed rows ``added`` or ``removed`` by a batch of writes.

    An existing orphan is added if the batch registers its owner. An incident that is created and
    deleted in the same batch is omitted.
    """
    snapshot = changes.before
    created = with_owner(
        changes.new_incidents, snapshot.ongs.unionByName(changes.new_ongs)
    )
    newly_matched = changes.deletes.remove_from(
        stage(with_owner(snapshot.incidents, changes.new_ongs))
    )
    added = created.unionByName(newly_matched)
    removed = with_owner(
        snapshot.incidents.join(changes.deleted, "id", "left_semi"), snapshot.ongs
    )
    return added.withColumn("action", lit("added")).unionByName(
        removed.withColumn("action", lit("removed"))
    )


def merge_feed_changes(output: Output, delta: DataFrame) -> Version:
    """Merge ``feed_changes`` into an output's ``feed``. The merge is idempotent."""
    added = delta.filter("action = 'added'").select(*FEED_COLUMNS)
    merge = Merge(["id"], added, deletes=delta.filter("action = 'removed'"))
    return output.publish({"feed": merge, "feed_changes": delta})


def refresh_feed(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    seed: str = DEFAULT_SEED,
) -> DataFrame:
    """Merge the change log into the stored feed, and return the changes for downstream consumers.

    Publishes the initial ``feed``, then a version with the merged feed and its ``feed_changes``.
    """
    changes = load_changes(spark, data_dir, seed, keep_texts=True)
    output = Output(spark, output_dir)
    output.publish({"feed": with_owner(changes.before.incidents, changes.before.ongs)})
    merged = merge_feed_changes(output, stage(feed_changes(changes)))
    return merged.read("feed_changes").select(
        "id", "action", "title", "value", "ong_id", "name", "uf"
    )
