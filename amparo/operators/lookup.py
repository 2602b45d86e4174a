"""Many-to-one joins that stay balanced when the join key is skewed."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from amparo.session import get_shuffle_partitions
from amparo.sources.sizes import fits_in_broadcast, once_per_table

# A hot key's salt buckets are hashed to tasks; several small ones per task even out collisions.
PARTS_PER_TASK = 4


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | Column,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has one row, or a small bounded number, per join key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The strategy depends on size:

    * if ``lookup_df`` fits the broadcast threshold, it is broadcast and ``rows`` is not shuffled;
    * if the join keys of ``rows`` fit instead, they filter ``lookup_df`` before the shuffle;
    * otherwise each hot key is salted in proportion to its row count. ``spread_by`` determines the
      salt and should differ between rows with the same key, so deduplicate logs first.

    An input estimated to be small is measured before it is broadcast, so ``stage`` expensive
    inputs. Sizes and hot keys are computed once per DataFrame and reused across joins.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how!r} join")
    keys = [on] if isinstance(on, str) else list(on)
    if how in ("left_semi", "left_anti"):
        lookup_df = lookup_df.select(keys)
    if fits_in_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), keys, how)
    if fits_in_broadcast(rows, *keys):
        distinct_keys = broadcast(rows.select(keys).distinct())
        return _shuffled_join(
            rows, lookup_df.join(distinct_keys, keys, "left_semi"), keys, how
        )
    hot_keys = _find_hot_keys(
        rows, PARTS_PER_TASK * get_shuffle_partitions(rows.sparkSession), *keys
    )
    if hot_keys is None:
        return _shuffled_join(rows, lookup_df, keys, how)
    key_types = dict(rows.select(keys).dtypes)
    salted, replicated = (
        _with_fanout(df, key_types, hot_keys) for df in (rows, lookup_df)
    )
    salted = salted.withColumn("_salt", pmod(xxhash64(spread_by), "_fanout") + 1)
    replicated = replicated.withColumn("_salt", explode(sequence(lit(1), "_fanout")))
    joined = _shuffled_join(
        salted.drop("_fanout"), replicated.drop("_fanout"), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def _shuffled_join(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Force a sort-merge join. Without the hint, Spark would broadcast an input with small files."""
    return rows.join(lookup_df.hint("merge"), keys, how)


def _key_hash(df: DataFrame, keys: dict[str, str]) -> Column:
    """Hash the join keys, cast to the given types so matching keys hash equally on both sides."""
    dtypes = dict(df.dtypes)
    cast_keys = [
        key if dtypes[key] == dtype else col(key).try_cast(dtype)
        for key, dtype in keys.items()
    ]
    return xxhash64(*cast_keys).alias("_key_hash")


@once_per_table
def _find_hot_keys(rows: DataFrame, parts: int, *keys: str) -> DataFrame | None:
    """Return the hash and fanout of each key with over ``1 / parts`` of the rows, or ``None``.

    There are always fewer than ``parts`` such keys.
    """
    counts = rows.groupBy(_key_hash(rows, dict(rows.select(*keys).dtypes))).count()
    rows_per_part = counts.agg(F.sum("count") / parts).scalar()
    fanouts = counts.select(
        "_key_hash", ceil(col("count") / rows_per_part).alias("_fanout")
    )
    hot_keys = [row.asDict() for row in fanouts.filter("_fanout > 1").collect()]
    return (
        rows.sparkSession.createDataFrame(pa.Table.from_pylist(hot_keys))
        if hot_keys
        else None
    )


def _with_fanout(df: DataFrame, keys: dict[str, str], hot_keys: DataFrame) -> DataFrame:
    return (
        df.select("*", _key_hash(df, keys))
        .join(broadcast(hot_keys), "_key_hash", "left")
        .select(*df.columns, coalesce("_fanout", lit(1)).alias("_fanout"))
    )
