"""Build and paginate the feed.

The feed is every incident whose owner is registered, ordered by ascending id. The total returned
with a page counts all incidents, orphans included, and so can exceed the feed's row count.
"""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)

from amparo.functions.paging import (
    PAGE_SIZE,
    validate_page,
    position_to_page,
    position_to_slot,
)
from amparo.operators.lookup import lookup_join
from amparo.operators.running import Slices, numbered
from amparo.schemas import INCIDENT_COLUMNS, OWNER_CONTACT_COLUMNS
from amparo.session import get_shuffle_partitions
from amparo.sources.outputs import AsJson, Output
from amparo.sources.tables import DataDir, read_tables

FEED_COLUMNS = (*INCIDENT_COLUMNS, *OWNER_CONTACT_COLUMNS)

# Top-k collects each task's rows up to the page on one node, so deeper pages use row numbering.
MAX_TOP_K_PAGE = 10


def with_owner(
    df: DataFrame,
    ongs: DataFrame,
    columns: Sequence[Column | str] = OWNER_CONTACT_COLUMNS,
    how: str = "inner",
    *,
    spread_by: str = "id",
) -> DataFrame:
    """Add columns from the organisation whose id exactly matches each row's ``ong_id``."""
    owners = ongs.select(col("id").alias("ong_id"), *columns)
    joined = lookup_join(df, owners, "ong_id", how, spread_by=spread_by)
    return joined.select(*df.columns, *owners.columns[1:])


def filter_feed_incidents(incidents: DataFrame, ongs: DataFrame) -> DataFrame:
    """Return the incidents whose owner is registered."""
    return with_owner(incidents, ongs, (), "left_semi")


def total_count(incidents: DataFrame) -> Column:
    """Return the total incident count as a scalar subquery column."""
    return incidents.agg(count("*")).scalar().alias("total_count")


def build_paged_feed(
    incidents: DataFrame,
    ongs: DataFrame,
    owner_columns: Sequence[str] = OWNER_CONTACT_COLUMNS,
) -> DataFrame:
    """Build the entire feed, with each row's ``page`` and its ``slot`` on that page."""
    feed = with_owner(incidents, ongs, owner_columns)
    position = col("position")
    return numbered(feed, "position", "id", slices=Slices.of(incidents, "id")).select(
        *feed.columns,
        position_to_page(position).alias("page"),
        position_to_slot(position).alias("slot"),
    )


def build_full_feed(incidents: DataFrame, ongs: DataFrame) -> DataFrame:
    """Run ``build_paged_feed`` on keys, then join the other columns so text is shuffled once."""
    paged_keys = build_paged_feed(incidents.select("id", "ong_id"), ongs).drop("ong_id")
    return incidents.join(paged_keys.hint("merge"), "id").select(
        *FEED_COLUMNS, "page", "slot"
    )


def get_feed_page(incidents: DataFrame, ongs: DataFrame, page: int = 1) -> DataFrame:
    """Return one page of the feed, or no rows if the page is past the end.

    The page is located from the key columns alone. Its five ids are then pushed down as scan
    filters, so no text is shuffled and most is never read.
    """
    validate_page(page)
    keys = incidents.select("id", "ong_id")
    rows = _try_get_early_page(keys, ongs, page) if page <= MAX_TOP_K_PAGE else None
    if rows is None:
        rows = (
            build_paged_feed(keys, ongs, ())
            .filter(col("page") == min(page, sys.maxsize))
            .collect()
        )
    return with_owner(
        incidents.filter(col("id").isin([row.id for row in rows])),
        _lookup_owners(rows, ongs),
    )


def _try_get_early_page(
    keys: DataFrame, ongs: DataFrame, page: int
) -> list[Row] | None:
    """Try to find a page with a top-k of the oldest incidents, avoiding a join and a shuffle.

    Returns None if too many of them are orphans to determine the page.
    """
    stop = page * PAGE_SIZE
    n_oldest = 3 * stop + 20
    n_partitions = get_shuffle_partitions(keys.sparkSession)
    oldest = keys.coalesce(n_partitions).orderBy("id").limit(n_oldest).collect()
    registered_ids = {
        row.id for row in _lookup_owners(oldest, ongs).select("id").collect()
    }
    feed = [row for row in oldest if row.ong_id in registered_ids]
    is_complete = len(feed) >= stop or len(oldest) < n_oldest
    return feed[stop - PAGE_SIZE : stop] if is_complete else None


def _lookup_owners(keys: list[Row], ongs: DataFrame) -> DataFrame:
    return ongs.filter(col("id").isin(sorted({row.ong_id for row in keys})))


def incident_feed(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List every publicly visible incident with its owner's contact details."""
    return with_owner(*read_tables(spark, data_dir, "incidents", "ongs"))


def feed_page(
    spark: SparkSession, data_dir: DataDir, *, page: int = 1, after: int | None = None
) -> DataFrame:
    """Return one page of the public feed, counted from its start or from ``after`` an incident id.

    Passing the last id seen (keyset pagination) skips no incidents when older ones are deleted
    between requests, and makes a deep page no more expensive than the first.
    """
    incidents, ongs = read_tables(spark, data_dir, "incidents", "ongs")
    remaining = incidents if after is None else incidents.filter(col("id") > after)
    return get_feed_page(remaining, ongs, page).orderBy("id").limit(PAGE_SIZE)


def feed_page_with_total(
    spark: SparkSession, data_dir: DataDir, *, page: int = 1
) -> DataFrame:
    """Return one page of the public feed together with the total count."""
    incidents, ongs = read_tables(spark, data_dir, "incidents", "ongs")
    page_df = get_feed_page(incidents, ongs, page).select("*", total_count(incidents))
    return page_df.orderBy("id").limit(PAGE_SIZE)


def paginate_feed(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Assign a page and slot to every row of the feed.

    Publishes the table ``feed``.
    """
    feed = build_full_feed(*read_tables(spark, data_dir, "incidents", "ongs"))
    return Output(spark, output_dir).publish({"feed": feed}).read("feed")


def publish_feed_pages(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Publish every feed page as the JSON document that the service would return for it.

    The table ``pages`` holds one line per page, with its page number and the total count. The
    result summarizes the pages as read back from those files.
    """
    incidents, ongs = read_tables(spark, data_dir, "incidents", "ongs")
    pages = (
        build_full_feed(incidents, ongs)
        .groupBy("page")
        .agg(sort_array(collect_list(struct(*FEED_COLUMNS))).alias("incidents"))
        .select("page", total_count(incidents), "incidents")
    )
    published = (
        Output(spark, output_dir).publish({"pages": AsJson(pages)}).read("pages")
    )
    return published.select(
        "page",
        size("incidents").alias("n_rows"),
        array_min("incidents.id").alias("first_id"),
        array_max("incidents.id").alias("last_id"),
        "total_count",
        to_json(struct("incidents")).alias("document"),
    )


def count_incidents(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare the reported total with the actual feed size, in rows and pages."""
    incidents, ongs = read_tables(spark, data_dir, "incidents", "ongs")
    owner_counts = incidents.groupBy(col("ong_id").alias("id")).count()
    return (
        owner_counts.join(
            ongs.select("id", lit(True).alias("registered")), "id", "left"
        )
        .agg(
            zeroifnull(F.sum("count")).alias("total_count"),
            zeroifnull(F.sum(when(col("registered"), col("count")))).alias(
                "feed_count"
            ),
        )
        .withColumn("pages_announced", position_to_page(col("total_count")))
        .withColumn("pages_filled", position_to_page(col("feed_count")))
    )
