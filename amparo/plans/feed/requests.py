"""Compute responses to logged feed requests from the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from amparo.functions.paging import concat_sorted_ids, parse_page_parameter
from amparo.operators.deliveries import deduplicate_requests
from amparo.operators.lookup import lookup_join
from amparo.plans.feed.pages import build_paged_feed, total_count
from amparo.sources.tables import DataDir, read_tables
from amparo.sources.workspace import stage


def feed_requests(reads: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated feed requests with their parsed ``page`` number (null if invalid)."""
    page = parse_page_parameter(col("page")).alias("page")
    return deduplicate_requests(
        reads.filter(col("route") == "incidents"), page, *columns
    )


def answer_feed_requests(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the page's incident ids and the total count for every feed request.

    The status is ``ok``, ``past_end`` with an empty list, or ``invalid_page`` with null fields.
    """
    reads, incidents, ongs = read_tables(
        spark, data_dir, "read_requests", "incidents", "ongs"
    )
    requests = feed_requests(reads)
    # Few of the pages are ever requested, so aggregate only those.
    requested_pages = requests.select("page").distinct()
    page_rows = build_paged_feed(incidents, ongs, ()).join(
        requested_pages, "page", "left_semi"
    )
    pages = stage(
        page_rows.groupBy("page").agg(concat_sorted_ids(col("id")).alias("ids"))
    )
    valid = col("page").isNotNull()
    status = (
        when(~valid, "invalid_page")
        .when(col("ids").isNull(), "past_end")
        .otherwise("ok")
    )
    return lookup_join(requests, pages, "page", "left", spread_by="seq").select(
        "seq",
        status.alias("status"),
        "page",
        when(valid, coalesce("ids", lit(""))).alias("incident_ids"),
        when(valid, total_count(incidents)).alias("total_count"),
    )


def incident_impressions(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count feed impressions per incident, including incidents with no views."""
    reads, incidents, ongs = read_tables(
        spark, data_dir, "read_requests", "incidents", "ongs"
    )
    views = (
        feed_requests(reads, "device", "requested_at")
        .groupBy("page")
        .agg(
            count("*").alias("n_views"),
            count_distinct("device").alias("n_devices"),
            F.max("requested_at").alias("last_viewed_at"),
        )
    )
    return (
        build_paged_feed(incidents, ongs, ())
        .join(views, "page", "left")
        .fillna(0, ["n_views", "n_devices"])
        .select("id", "ong_id", "page", "n_views", "n_devices", "last_viewed_at")
    )
