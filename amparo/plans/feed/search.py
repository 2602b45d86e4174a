"""Keyword search over the feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    col,
    explode,
    lit,
    size,
    transform,
)

from amparo.functions.paging import position_to_page
from amparo.functions.text import case_text, may_contain, words
from amparo.operators.running import Slices, numbered, with_global_rank
from amparo.plans.feed.pages import with_owner
from amparo.sources.tables import DataDir, read_tables
from amparo.sources.workspace import stage

DEFAULT_TERMS = ("ração", "filhotes")


def search_incidents(incidents: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return incidents containing every term as a whole word, with ``n_hits`` total occurrences."""
    query = terms if isinstance(terms, str) else " ".join(terms)
    if not any(character.isalpha() or character.isdecimal() for character in query):
        raise ValueError("a search needs at least one word")
    keywords = array_distinct(words(lit(query)))
    matches = F.filter(words(case_text()), lambda word: array_contains(keywords, word))
    # Filtering via a generator over a one-element array tokenizes each text once, not once per use.
    full_matches = F.filter(
        array(matches), lambda hits: size(array_except(keywords, hits)) == 0
    )
    for term in query.split():
        incidents = incidents.filter(may_contain(case_text(), term))
    return incidents.withColumn("n_hits", explode(transform(full_matches, size)))


def search_feed(
    spark: SparkSession, data_dir: DataDir, *, terms: Sequence[str] = DEFAULT_TERMS
) -> DataFrame:
    """Search the feed by keywords, ignoring case and accents, and paginate the results.

    Results are ordered by descending hit count, with the oldest incident first on ties.
    """
    incidents, ongs = read_tables(spark, data_dir, "incidents", "ongs")
    matches = stage(search_incidents(incidents, terms).drop("description"))
    results = with_owner(matches, ongs, ["name"]).select(
        "id", "title", "value", "name", "n_hits"
    )
    ranked = with_global_rank(results, "rank", "n_hits", spread_by="id")
    position = col("rank") + col("among_equals") - 1
    ordered = numbered(
        ranked, "among_equals", "id", ["n_hits"], slices=Slices.of(matches, "id")
    )
    return ordered.select(*results.columns, position_to_page(position).alias("page"))
