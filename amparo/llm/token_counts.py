"""Exact token counts using a two-tier map-side lookup.

The first tier is a broadcast hash table of token counts for the corpus's most frequent pre-tokens.
On a miss, the pre-token is encoded through the worker-local cache. Neither texts nor their
pre-tokens are shuffled: the table is built from one fixed-size summary per task.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from amparo.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    read_longs,
    unpack_bytes,
)
from amparo.llm.batches import (
    Columns,
    map_batches,
    map_partitions,
    cache_per_worker,
    with_computed_columns,
)
from amparo.llm.encoder import Encoder
from amparo.llm.frames import sanitized_text
from amparo.llm.pretokens import PreTokenizer, character_classes
from amparo.llm.vocabulary import Vocabulary

# At 17 bytes per slot and two slots per entry, the broadcast table is at most 4.5 MB.
TABLE_ENTRIES = 2**17

# A key packs a pre-token's bytes and length into two 64-bit words, so there are no false positives.
MAX_KEY_BYTES = 15

_SUMMARY_SCHEMA = "pieces array<binary>, counts array<bigint>"
_SUMMARIES_PER_CORE = 2


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, table_entries: int = TABLE_ENTRIES
) -> DataFrame:
    """Add ``n_tokens``, the number of token ids ``bpe.encode`` would produce for each text.

    Null or empty text has zero tokens. Rows are counted independently, so duplicates are preserved
    and other columns may be null. ``table_entries`` affects only performance.
    """
    spark = docs.sparkSession
    get_pretokenizer = cache_per_worker(
        spark, PreTokenizer, character_classes(), vocabulary.specials
    )
    get_encoder = cache_per_worker(spark, Encoder, *vocabulary)

    def get_encoded_lengths(pretokens: pa.Array) -> np.ndarray:
        return get_encoder().encode(pretokens).value_lengths().to_numpy()

    frequent_pretokens = map_batches(
        _find_frequent_pretokens(docs, get_pretokenizer, table_entries).select(
            "pieces"
        ),
        lambda pretokens: [
            pretokens.flatten(),
            get_encoded_lengths(pretokens.flatten()),
        ],
        "piece binary, length tinyint",
    ).toArrow()
    broadcast_table = spark.sparkContext.broadcast(
        _build_hash_table(
            frequent_pretokens["piece"].combine_chunks(),
            frequent_pretokens["length"].to_numpy(),
        )
    )

    def count_batch_tokens(texts: pa.Array) -> Columns:
        pretokens, pretoken_offsets = get_pretokenizer().split(texts)
        pretokens = pretokens.dictionary_encode()
        lengths = _probe_hash_table(*broadcast_table.value, pretokens.dictionary)
        miss_indices = np.flatnonzero(lengths == 0)
        lengths[miss_indices] = get_encoded_lengths(
            pretokens.dictionary.take(miss_indices)
        )
        return [
            np.diff(
                lengths_to_offsets(lengths[pretokens.indices.to_numpy()])[
                    pretoken_offsets
                ]
            )
        ]

    return with_computed_columns(
        docs, [sanitized_text()], count_batch_tokens, "n_tokens bigint"
    )


def _find_frequent_pretokens(
    docs: DataFrame, get_pretokenizer: Callable[[], PreTokenizer], k: int
) -> DataFrame:
    """Tree-aggregate per-task top-k pre-token summaries into one summary for the corpus."""

    def summarize_partition(batches: Iterator[list[pa.Array]]) -> Iterator[Columns]:
        batch_counts = (
            get_pretokenizer().split(texts)[0].value_counts().flatten()
            for (texts,) in batches
        )
        return _summarize_top_k(batch_counts, k)

    def merge_summaries(batches: Iterator[list[pa.Array]]) -> Iterator[Columns]:
        return _summarize_top_k(
            ([column.flatten() for column in batch] for batch in batches), k
        )

    num_tasks = _SUMMARIES_PER_CORE * docs.sparkSession.sparkContext.defaultParallelism
    texts = docs.select(sanitized_text().alias("text")).coalesce(num_tasks)
    summaries = map_partitions(texts, summarize_partition, _SUMMARY_SCHEMA)
    for num_partitions in (math.isqrt(num_tasks), 1):
        summaries = map_partitions(
            summaries.repartition(num_partitions), merge_summaries, _SUMMARY_SCHEMA
        )
    return summaries


def _summarize_top_k(
    batch_counts: Iterable[list[pa.Array]], k: int
) -> Iterator[Columns]:
    """Aggregate pre-token counts into one row of the approximate top ``k``, in bounded memory."""
    schema = pa.schema({"piece": pa.binary(), "count": pa.int64()})

    def select_top_k(table: pa.Table) -> pa.Table:
        totals = table.group_by("piece", use_threads=False).aggregate(
            [("count", "sum")]
        )
        totals = pa.table([totals["piece"], totals["count_sum"]], schema=schema)
        return totals.take(np.argsort(-totals["count"].to_numpy())[:k])

    buffer = schema.empty_table()
    for pretokens, counts in batch_counts:
        fits_in_key = pc.less_equal(pc.binary_length(pretokens), MAX_KEY_BYTES)
        buffer = pa.concat_tables(
            [buffer, pa.table([pretokens, counts], schema=schema).filter(fits_in_key)]
        )
        if len(buffer) > 4 * k:
            buffer = select_top_k(buffer)
    columns = [column.combine_chunks() for column in select_top_k(buffer).columns]
    yield [pa.ListArray.from_arrays([0, len(column)], column) for column in columns]


def _keys(pretokens: pa.Array, num_slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each pre-token's key and initial slot. Oversized ones get a key that is never stored."""
    data, offsets = unpack_bytes(pretokens)
    starts = offsets[:-1]
    lengths = np.minimum(np.diff(offsets), MAX_KEY_BYTES + 1)
    head = read_longs(data, starts, lengths)
    tail = read_longs(data, starts + 8, lengths - 8) << np.uint64(8) | lengths.view(
        np.uint64
    )
    return np.column_stack([head, tail]), (
        mix64(head * GOLDEN_GAMMA + tail) % num_slots
    ).view(np.int64)


def _build_hash_table(
    pretokens: pa.Array, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the key and value arrays of a linear-probing hash table with a load factor of 0.5.

    A value of 0 marks an empty slot.
    """
    num_slots = 2 * len(pretokens) + 1
    table_keys = np.zeros((num_slots, 2), np.uint64)
    table_values = np.zeros(num_slots, np.int8)
    keys, slots = _keys(pretokens, num_slots)
    while len(keys):
        _, first_indices = np.unique(slots, return_index=True)
        to_insert = first_indices[table_values[slots[first_indices]] == 0]
        table_keys[slots[to_insert]], table_values[slots[to_insert]] = (
            keys[to_insert],
            lengths[to_insert],
        )
        keys, lengths, slots = (
            np.delete(x, to_insert, 0) for x in (keys, lengths, slots)
        )
        slots = (slots + 1) % num_slots
    return table_keys, table_values


def _probe_hash_table(
    table_keys: np.ndarray, table_values: np.ndarray, pretokens: pa.Array
) -> np.ndarray:
    """Look up each pre-token in the hash table, returning 0 on a miss."""
    keys, slots = _keys(pretokens, len(table_values))
    results = np.zeros(len(keys), np.int64)
    pending = np.arange(len(keys))
    while len(pending):
        is_hit = (table_keys[slots] == keys[pending]).all(axis=1)
        results[pending[is_hit]] = table_values[slots[is_hit]]
        is_collision = ~is_hit & (table_values[slots] != 0)
        pending = pending[is_collision]
        slots = (slots[is_collision] + 1) % len(table_values)
    return results
