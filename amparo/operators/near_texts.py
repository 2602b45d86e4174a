"""Exact edit-distance matching without an all-pairs comparison.

An edit inserts, deletes or substitutes one code point.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    bool_or,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    log,
    overlay,
    posexplode,
    sequence,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from amparo.operators.lookup import lookup_join
from amparo.operators.running import top_n_per_group
from amparo.sources.workspace import stage

# A bucket with more texts than this is split further instead of being searched.
BUCKET_SIZE = 32

# Weight of length relative to entropy when choosing split points, so that a zero-entropy run is
# removed in one iteration.
LENGTH_WEIGHT = 0.25


def match_within_one_edit(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Count the nearest reference texts for each query. Each input is one column of distinct texts.

    Returns ``text``, ``distance`` (0 or 1), ``n_candidates`` and the lowest ``candidate``. Queries
    with no match within one edit are omitted. Both inputs are indexed by patterns such that a pair
    one edit apart shares exactly one. Reference texts are aggregated per pattern, so candidate
    pairs are never materialized.
    """
    query_df = query_df.toDF("text")
    reference_df = reference_df.toDF("text")
    text = col("text")
    positions = F.slice(sequence(lit(0), F.length(text)), 2, F.length(text))

    def delete_char(pos: Column) -> Column:
        return overlay(text, lit(""), pos, 1)

    def tag_full_text(tag: str) -> Column:
        return array(concat(lit(tag), text))

    def tag_deletions(tag: str) -> Column:
        return array_distinct(
            transform(positions, lambda pos: concat(lit(tag), delete_char(pos)))
        )

    substitutions = transform(
        positions, lambda pos: concat_ws(":", pos, delete_char(pos))
    )
    max_length = reference_df.agg(F.max(F.length("text"))).scalar()
    patterns = concat(
        tag_full_text("="), tag_full_text("-"), tag_deletions("="), substitutions
    )
    probes = stage(
        query_df.filter(F.length(text) <= max_length + 1).select(
            "text", posexplode(patterns).alias("kind", "pattern")
        )
    )
    index = stage(
        reference_df.withColumn(
            "pattern",
            explode(concat(tag_full_text("="), tag_deletions("-"), substitutions)),
        )
        .join(probes.select("pattern").distinct(), "pattern", "left_semi")
        .groupBy("pattern")
        .agg(F.count("*").alias("n_candidates"), F.min("text").alias("candidate"))
    )
    has_exact_match = bool_or(col("kind") == 0)
    return (
        lookup_join(probes, index, "pattern", spread_by="text")
        .groupBy("text")
        .agg(
            when(has_exact_match, 0).otherwise(1).alias("distance"),
            when(has_exact_match, 1)
            .otherwise(F.sum("n_candidates"))
            .alias("n_candidates"),
            when(has_exact_match, text)
            .otherwise(F.min("candidate"))
            .alias("candidate"),
        )
    )


def match_within_two_edits(
    texts: DataFrame, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """For each ``id``, find the nearest other ``text`` in its ``block`` within edit distance 2.

    Texts must be distinct within a block. Returns ``id``, ``match_id`` and ``distance``, breaking
    ties by the lowest id.

    For any split of a text into three segments, two edits leave at least one intact. Texts are
    therefore indexed by segment and probed with the few substrings that can align with one
    (Pass-Join; Li, Deng, Wang and Feng, 2011). Common words produce oversized buckets. In those,
    the shared segment is removed from both sides and the remainder is split again, until the
    bucket is small enough or at most two characters remain.
    """
    length = F.length("text")
    index_entries = texts.withColumns({"probes": lit(False), "width": length})
    probe_entries = texts.withColumn("probes", lit(True)).withColumn(
        "width", explode(sequence(greatest(length - 2, lit(0)), length + 2))
    )
    # "rest" is the remaining text; "width" is the remaining length of the bucket's indexed texts.
    entries = index_entries.unionByName(probe_entries).select(
        "id",
        "text",
        "probes",
        to_json(struct("block", "width")).alias("bucket"),
        col("text").alias("rest"),
        "width",
    )
    searchable, too_short = [], []
    while True:
        sizes = (
            entries.filter("NOT probes")
            .groupBy("bucket")
            .agg(F.count("*").alias("size"))
        )
        sized_entries = stage(lookup_join(entries, sizes, "bucket", spread_by="id"))
        searchable.append(sized_entries.filter(col("size") <= bucket_size))
        oversized = sized_entries.filter(col("size") > bucket_size).drop("size")
        too_short.append(oversized.filter("width < 3"))
        splittable = oversized.filter("width >= 3")
        if splittable.isEmpty():
            break
        split_points = stage(_choose_split_points(splittable.filter("NOT probes")))
        entries = _split_in_three(
            lookup_join(splittable, split_points, "bucket", spread_by="id")
        )

    searchable.append(_split_by_characters(reduce(DataFrame.unionByName, too_short)))
    entry_dfs = [df.select("bucket", "id", "text", "probes") for df in searchable]
    entries = reduce(DataFrame.unionByName, entry_dfs)
    candidates = entries.filter("NOT probes").select(
        "bucket", col("id").alias("match_id"), col("text").alias("match_text")
    )
    matches = (
        lookup_join(entries.filter("probes"), candidates, "bucket", spread_by="id")
        .filter("id != match_id")
        .select(
            "id", "match_id", levenshtein("text", "match_text", 2).alias("distance")
        )
        .filter("distance > 0")
    )
    return top_n_per_group(matches, ["id"], ["distance", "match_id"])


def _choose_split_points(index_entries: DataFrame) -> DataFrame:
    """Return the lengths of the ``first`` and ``last`` segments for each bucket.

    Split points do not affect correctness. They are chosen to divide the entropy of the bucket's
    texts evenly, so that every segment is selective. Each position is scored by the collision
    entropy of its characters.
    """
    count = col("count").cast("double")
    width = col("width")
    entropy = log(F.pow(F.sum(count), 2) / F.sum(count * count)).alias("variety")
    bucket_window = Window.partitionBy("bucket")
    weight = zeroifnull(try_divide("variety", F.sum("variety").over(bucket_window)))
    midpoint = F.sum("weight").over(bucket_window.orderBy("pos")) - col("weight") / 2
    first_len = greatest(lit(1), least(count_if(col("piece") < 1), width - 2))
    last_len = greatest(
        lit(1), least(count_if(col("piece") > 2), width - first_len - 1)
    )
    return (
        index_entries.select("bucket", "width", posexplode(split("rest", "")))
        .groupBy("bucket", "width", "pos", "col")
        .count()
        .groupBy("bucket", "width", "pos")
        .agg(entropy)
        .withColumn("weight", weight + LENGTH_WEIGHT / width)
        .withColumn("piece", 3 * midpoint / (1 + LENGTH_WEIGHT))
        .groupBy("bucket", "width")
        .agg(first_len.cast("int").alias("first"), last_len.cast("int").alias("last"))
        .drop("width")
    )


def _split_in_three(entries: DataFrame) -> DataFrame:
    """Rebucket each entry by every segment of ``rest``, removing that segment from ``rest``."""
    rest = col("rest")
    width = col("width")
    rest_len = F.length("rest")
    first_len = col("first")
    last_len = col("last")
    middle_len = width - first_len - last_len

    def build_entry(
        label: str, start: Column, size: Column, condition: Column | bool = True
    ) -> Column:
        entry = struct(
            concat("bucket", lit(label), rest.substr(start + 1, size)).alias("bucket"),
            overlay(rest, lit(""), start + 1, size).alias("rest"),
            (width - size).alias("width"),
        )
        return when((start >= 0) & (start + size <= rest_len) & condition, entry)

    # The middle segment is needed only if each outer segment has one edit, so it shifts by at most 1.
    shifted_entries = [
        build_entry(
            "2",
            first_len + shift,
            middle_len,
            col("probes") & (F.abs(rest_len - width - shift) <= 1),
        )
        for shift in (-1, 1)
    ]
    segment_entries = array(
        build_entry("1", lit(0), first_len),
        build_entry("2", first_len, middle_len, F.abs(rest_len - width) <= 1),
        build_entry("3", rest_len - last_len, last_len),
        *shifted_entries,
    )
    return entries.select(
        "id", "text", "probes", inline(array_distinct(segment_entries))
    ).dropna()


def _split_by_characters(entries: DataFrame) -> DataFrame:
    """Split buckets with at most two remaining characters by which of them a probe preserves.

    Indexed texts that agree on the preserved characters are reachable by the same edits. Only the
    lowest id is needed to represent them, plus the second lowest in case the lowest is the probe.
    """

    def explode_preserved_chars(pos: int) -> Column:
        indexed_char = array(col("rest").substr(pos, 1))
        characters = when(col("probes"), split("rest", "")).otherwise(indexed_char)
        return explode(array_union(characters, array(lit(""))))

    entries = (
        entries.withColumn("first", explode_preserved_chars(1))
        .withColumn("second", explode_preserved_chars(2))
        .withColumn("bucket", to_json(array("bucket", "first", "second")))
    )
    representatives = top_n_per_group(
        entries.filter("NOT probes"), ["bucket"], ["id"], 2
    )
    return entries.filter("probes").unionByName(representatives)
