"""Shared DataFrame helpers for corpus operators: document keys, staging and skew-aware joins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from amparo.operators.running import MAX_SLICES, SLICES_PER_TASK, Slices
from amparo.session import default_settings, get_shuffle_partitions
from amparo.sources.workspace import stage

DOC_TYPE = "struct<doc_id: bigint, content: bigint>"

# A hot key's salt buckets are hashed to tasks; several small buckets per task even out collisions.
PARTS_PER_TASK = 4

# Keys with fewer rows than this are not worth salting.
MIN_PART_ROWS = 64

_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def doc_key(*extra_cols: Column) -> Column:
    """Build the key that identifies and orders documents: the id, then a content hash.

    The key is cast to the type it has when read back, so that a join can reuse its partitioning.
    """
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(coalesce("text", lit("")), *extra_cols).alias("content"),
    ).cast(DOC_TYPE)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``doc`` key and sanitized ``text`` of rows with a non-null id."""
    with_id = docs.filter(col("doc_id").isNotNull())
    return with_id.select(doc_key().alias("doc"), sanitized_text().alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def materialize(df: DataFrame) -> DataFrame:
    """Stage ``df`` in the shared directory and clean up its upstream shuffle files."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONFIG):
        return stage(df)


def uniform_slices(
    df: DataFrame,
    low: float = -(2**63),
    high: float = 2**63,
    *,
    at_most: int = MAX_SLICES,
) -> Slices:
    """Return equal-width slices for a uniformly distributed sort key, such as a 64-bit hash."""
    n_slices = min(
        SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_SLICES, at_most
    )
    return Slices(tuple(low + (high - low) * i / n_slices for i in range(1, n_slices)))


def join_doc_results(
    docs: DataFrame,
    results: DataFrame,
    how: str = "left",
    *,
    key: Column | None = None,
    once: bool = False,
) -> tuple[DataFrame, str]:
    """Join ``results`` (document key, value) to ``docs``; return it with the value column's name.

    With ``once``, ``docs`` is deterministically deduplicated to one row per key. This is the only
    place where full documents are shuffled. Neither side is ever broadcast.
    """
    key_name = unique_column_name(docs, "_doc")
    value_name = unique_column_name(docs, "_finding")
    keyed = docs.withColumn(key_name, doc_key() if key is None else key)
    if once:
        row_num_name = unique_column_name(docs, "_copy")
        order_cols = [
            col(_quoted(name)) for name in docs.columns if name.lower() != "text"
        ]
        dedup_window = Window.partitionBy(key_name).orderBy(
            struct(*order_cols).cast("string")
        )
        keyed = keyed.withColumn(row_num_name, row_number().over(dedup_window))
        keyed = keyed.filter(col(row_num_name) == 1).drop(row_num_name)
    joined = keyed.join(results.toDF(key_name, value_name).hint("merge"), key_name, how)
    return joined.drop(key_name), value_name


def salted_group_join(
    df: DataFrame, groups: DataFrame, on: list[str], salt_by: Column
) -> DataFrame:
    """Inner-join ``df`` to the staged ``groups``, whose ``size`` column counts each group's rows.

    Skewed groups are salted in proportion to their size. There are fewer hot keys than salt
    buckets, which bounds their broadcast, and detecting them does not require scanning ``df``.
    """
    n_buckets = PARTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    total_rows, max_group_size = groups.agg(F.sum("size"), F.max("size")).first()
    rows_per_bucket = max(MIN_PART_ROWS, (total_rows or 0) / n_buckets)
    if (max_group_size or 0) <= rows_per_bucket:
        return df.join(groups.hint("merge"), on)

    fanout = ceil(col("size") / rows_per_bucket)
    hot_keys = groups.filter(fanout > 1).select(*on, fanout.alias("_fanout"))
    salt = pmod(xxhash64(salt_by), coalesce("_fanout", lit(1))) + 1
    salted = (
        df.join(broadcast(hot_keys), on, "left")
        .withColumn("_salt", salt)
        .drop("_fanout")
    )
    replicated_groups = groups.withColumn("_salt", explode(sequence(lit(1), fanout)))
    return salted.join(replicated_groups.hint("merge"), [*on, "_salt"]).drop("_salt")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
