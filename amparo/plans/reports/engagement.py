"""Engagement reports: onboarding funnel, cohort retention and failed submissions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    isnull,
    lit,
    sequence,
)

from amparo.functions.times import utc_week
from amparo.operators.deliveries import deduplicate_requests
from amparo.operators.lookup import lookup_join
from amparo.operators.timelines import find_next_request_within
from amparo.plans.feed.pages import with_owner
from amparo.plans.writes.changes import load_changes
from amparo.plans.writes.registry import DEFAULT_SEED
from amparo.plans.writes.submissions import read_cases
from amparo.sources.sizes import repartition_small_scan
from amparo.sources.tables import DataDir, read_table, read_tables
from amparo.sources.workspace import stage

RETRY_WINDOW = timedelta(hours=24)


def _next_funnel_step(previous_step: DataFrame, events: DataFrame) -> DataFrame:
    """Return organisations with events after the previous step; ``since`` is the first such seq."""
    return stage(
        lookup_join(
            events.select("ong_id", "seq"), previous_step, "ong_id", spread_by="seq"
        )
        .filter("seq > since")
        .groupBy("ong_id", "week_start")
        .agg(F.min("seq").alias("since"))
    )


def onboarding_funnel(
    spark: SparkSession, data_dir: DataDir, *, seed: str = DEFAULT_SEED
) -> DataFrame:
    """Count new organisations reaching first login, first incident and first delete, in that order.

    Cohorts are grouped by the week of registration in the change log.
    """
    changes = load_changes(spark, data_dir, seed)
    logins = deduplicate_requests(
        read_table(spark, data_dir, "logins"), col("login").alias("ong_id")
    )
    steps = {
        "n_logged_in": logins,
        "n_posted": changes.created,
        "n_deleted": changes.deleted,
    }
    ongs_at_step = changes.registered.select(
        col("id").alias("ong_id"),
        utc_week(col("requested_at")).alias("week_start"),
        col("seq").alias("since"),
    )
    funnel = ongs_at_step.withColumn("step", lit("n_registered"))
    for step, events in steps.items():
        ongs_at_step = _next_funnel_step(ongs_at_step, events)
        funnel = funnel.unionByName(ongs_at_step.withColumn("step", lit(step)))
    return funnel.groupBy("week_start").agg(
        *[
            count_if(col("step") == step).alias(step)
            for step in ("n_registered", *steps)
        ]
    )


def owner_retention(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute weekly login retention, with organisations in cohorts by week of first login."""
    logins, ongs = read_tables(spark, data_dir, "logins", "ongs")
    # Each collected set is bounded by the number of calendar weeks, regardless of login volume.
    weekly_active = stage(
        logins.groupBy(col("login").alias("id"))
        .agg(collect_set(utc_week(col("requested_at"))).alias("weeks"))
        .join(ongs, "id", "left_semi")
        .select(array_min("weeks").alias("cohort_week"), explode("weeks").alias("week"))
        .groupBy("cohort_week", "week")
        .agg(count("*").alias("n_active"))
    )
    return (
        weekly_active.filter("week = cohort_week")
        .select("cohort_week", col("n_active").alias("cohort_size"))
        .withColumn("last_week", weekly_active.agg(F.max("week")).scalar())
        .withColumn("n_weeks", (datediff("last_week", "cohort_week") / 7).cast("int"))
        .withColumn("weeks_later", explode(sequence(lit(0), "n_weeks")))
        .withColumn("week", date_add("cohort_week", col("weeks_later") * 7))
        .join(weekly_active, ["cohort_week", "week"], "left")
        .fillna(0, ["n_active"])
        .select("cohort_week", "weeks_later", "cohort_size", "n_active")
        .withColumn("retention", col("n_active") / col("cohort_size"))
    )


def lost_submissions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find registered organisations' rejected incident submissions and any successful retries.

    The form does not report failures to the user. A submission is ``lost`` unless a later request
    within a day creates an incident with the same caller and title.
    """
    submissions, ongs = read_tables(spark, data_dir, "incident_submissions", "ongs")
    parsed = read_cases(repartition_small_scan(submissions)).dropna(
        subset=["caller", "title"]
    )
    requests = stage(
        deduplicate_requests(
            parsed, "requested_at", "status", col("caller").alias("ong_id"), "title"
        )
    )
    join_keys = ["ong_id", "title"]
    failures = stage(
        with_owner(
            requests.filter("status != 'created'"), ongs, ["email"], spread_by="seq"
        )
    )
    created = requests.filter("status = 'created'")
    retries = lookup_join(
        created,
        failures.select(join_keys).distinct(),
        join_keys,
        "left_semi",
        spread_by="seq",
    )
    first_retries = find_next_request_within(failures, retries, join_keys, RETRY_WINDOW)
    return failures.join(first_retries, "seq", "left").select(
        "seq",
        "status",
        "ong_id",
        "email",
        "title",
        col("next_seq").alias("retry_seq"),
        isnull("next_seq").alias("lost"),
    )
