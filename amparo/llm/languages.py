"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. All filters share the same hash functions and are
stored by slot, one bit per language, so a few lookups return the bitmask of all languages that
contain an n-gram. A text is assigned the language that matches the largest fraction of its n-grams,
after correcting for each filter's false-positive rate.
"""

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    bit_or,
    broadcast,
    col,
    count,
    desc,
    lit,
    pmod,
    xxhash64,
)

from amparo.llm.arrays import (
    GOLDEN_GAMMA,
    to_code_points,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from amparo.llm.batches import (
    Columns,
    map_batches,
    map_partitions,
    with_computed_columns,
)
from amparo.llm.frames import materialize, sanitized_text

UNDETERMINED = "und"

GRAM_LENGTHS = (2, 4)

# A filter has 2 ** SLOT_BITS slots, and each probe uses SLOT_BITS bits of an n-gram's hash.
SLOT_BITS = 21
PROBES = 3

# With one bit per slot and language, this caps the broadcast filters at 128 MB.
MAX_LANGUAGES = 512

_SPACE = ord(" ")
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


class LanguageFilters(NamedTuple):
    """Bloom filters and false-positive rates for ``languages``, ordered most frequent first.

    Bit ``b`` of ``masks[plane, slot]`` belongs to language ``8 * plane + b``.
    """

    languages: list[str]
    masks: np.ndarray
    false_positives: np.ndarray


def fit_language_filters(
    labelled_docs: DataFrame,
    texts_per_language: int = 5000,
    min_relative_rate: float = 0.2,
) -> LanguageFilters:
    """Fit the Bloom filters on ``text`` and ``lang``, ignoring rows that are missing either.

    Languages with more than ``texts_per_language`` texts are downsampled to about that many by
    text hash. Duplicate texts count once. An n-gram is added to a language's filter only if its
    frequency there is at least ``min_relative_rate`` times its highest frequency in any language,
    which filters out quotations and mislabelled rows.
    """
    examples = labelled_docs.select(col("lang").cast("string"), sanitized_text()).toDF(
        "lang", "text"
    )
    examples = examples.filter("lang IS NOT NULL AND text != ''")
    n_texts = approx_count_distinct("text").alias("n_texts")
    lang_counts = examples.groupBy("lang").agg(count("*").alias("n_rows"), n_texts)
    lang_counts = lang_counts.orderBy(desc("n_rows"), "lang").take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} different values of lang")
    languages = [row["lang"] for row in lang_counts]
    masks = np.zeros((-(-len(languages) // 8), 2**SLOT_BITS), np.uint8)
    if languages:
        lang_index = array_position(lit(languages), col("lang")).cast("int") - 1
        fraction = lit([texts_per_language / row["n_texts"] for row in lang_counts])[
            lang_index
        ]
        sample = examples.filter(pmod(xxhash64("text"), 2**52) < fraction * 2**52)
        sample = sample.select(lang_index.alias("language"), "text").distinct()
        slots = _build_sparse_masks(
            _select_typical_ngrams(sample, min_relative_rate)
        ).toArrow()
        masks[slots["plane"].to_numpy(), slots["slot"].to_numpy()] = slots[
            "mask"
        ].to_numpy()
    bits_set = [
        np.count_nonzero(masks[n // 8] & (1 << n % 8)) for n in range(len(languages))
    ]
    return LanguageFilters(
        languages, masks, (np.array(bits_set) / (2**SLOT_BITS + 1)) ** PROBES
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams found in that language.

    Only ``text`` is read. The result is ``und`` with score 0 if the text is null or has no letters,
    or if no languages were fitted. Ties are broken by most labelled rows, then by language name.
    Rows are classified independently, so duplicates are preserved.
    """
    tables_bc = docs.sparkSession.sparkContext.broadcast(
        (filters.masks, *_build_char_tables())
    )
    labels = np.array([*filters.languages, UNDETERMINED])
    fp_rates = filters.false_positives

    def predict(texts: pa.Array) -> Columns:
        masks, char_map, is_letter = tables_bc.value
        if not len(fp_rates):
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        code_points, lengths = _padded_code_points(texts)
        has_letter = np.logical_or.reduceat(
            is_letter.take(code_points), lengths_to_offsets(lengths)[:-1]
        )
        hits, totals = _count_filter_hits(masks, char_map.take(code_points), lengths)
        scores = (hits[:, : len(fp_rates)] / np.maximum(totals, 1) - fp_rates) / (
            1 - fp_rates
        )
        scores = scores.clip(0, 1)
        best_index = np.where(has_letter, scores.argmax(axis=1), -1)
        return [labels[best_index], np.where(has_letter, scores.max(axis=1), 0.0)]

    return with_computed_columns(
        docs, [sanitized_text()], predict, "lang_pred string, score double"
    )


@cache
def _build_char_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two code point lookups: lowercase (space for non-word characters) and a letter mask."""
    categories = np.fromiter(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1))), "U1"
    )
    word_chars = np.flatnonzero((categories == "L") | (categories == "M"))
    char_map = np.full(len(categories), _SPACE, np.uint32)
    char_map[word_chars] = np.fromiter(
        (ord(chr(cp).lower()[0]) for cp in word_chars), np.uint32
    )
    return char_map, categories == "L"


def _padded_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides; return all code points and the padded lengths."""
    joined = "".join(f" {text} " for text in texts.to_pylist())
    return to_code_points(joined), pc.utf8_length(texts).to_numpy() + 2


def _hash_ngrams(code_points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield start offsets and hashes per n-gram length, skipping n-grams with interior spaces."""
    in_word = code_points != _SPACE
    hashes = code_points.astype(np.uint64)
    is_valid = in_word[:-1] | in_word[1:]
    for length in range(2, max(GRAM_LENGTHS) + 1):
        hashes = hashes[:-1] * GOLDEN_GAMMA + code_points[length - 1 :]
        if length > 2:
            is_valid = is_valid[:-1] & in_word[length - 2 : -1]
        if length in GRAM_LENGTHS:
            starts = np.flatnonzero(is_valid)
            yield starts, mix64(hashes[starts])


def _bloom_slots(ngrams: np.ndarray) -> Iterator[np.ndarray]:
    return (
        ngrams.view(np.int64) >> probe * SLOT_BITS & 2**SLOT_BITS - 1
        for probe in range(PROBES)
    )


def _count_filter_hits(
    masks: np.ndarray, code_points: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-gram hit count per filter and its total n-gram count."""
    hits = np.zeros((len(masks), len(lengths), 8))
    totals = np.zeros((len(lengths), 1))
    for starts, ngrams in _hash_ngrams(code_points):
        ngram_counts = np.diff(np.searchsorted(starts, lengths_to_offsets(lengths)))
        bin_offsets, slots = 256 * lengths_to_segment_ids(ngram_counts), list(
            _bloom_slots(ngrams)
        )
        totals[:, 0] += ngram_counts
        for plane, plane_hits in zip(masks, hits):
            hit_masks = np.bitwise_and.reduce([plane.take(slot) for slot in slots])
            mask_counts = np.bincount(
                bin_offsets + hit_masks, minlength=256 * len(lengths)
            )
            plane_hits += mask_counts.reshape(-1, 256) @ _BITS_OF_BYTE
    return np.hstack(hits), totals


def _select_typical_ngrams(sample: DataFrame, min_relative_rate: float) -> DataFrame:
    char_map_bc = sample.sparkSession.sparkContext.broadcast(_build_char_tables()[0])

    def count_ngrams(batches: Iterator[list[pa.Array]]) -> Iterator[Columns]:
        for languages, texts in batches:
            for language in languages.unique().to_pylist():
                code_points, _ = _padded_code_points(
                    texts.filter(pc.equal(languages, language))
                )
                for _, ngrams in _hash_ngrams(char_map_bc.value.take(code_points)):
                    ngrams, frequencies = np.unique(
                        ngrams.view(np.int64), return_counts=True
                    )
                    yield [np.full(len(ngrams), language), ngrams, frequencies]

    counts = map_partitions(
        sample, count_ngrams, "language int, gram bigint, uses bigint"
    )
    counts = materialize(
        counts.groupBy("language", "gram").agg(F.sum("uses").alias("uses"))
    )
    totals = counts.groupBy("language").agg(F.sum("uses").alias("total"))
    rate = col("uses") / col("total")
    return (
        counts.join(broadcast(totals), "language")
        .withColumn(
            "relative_rate", rate / F.max(rate).over(Window.partitionBy("gram"))
        )
        .filter(col("relative_rate") >= min_relative_rate)
        .select("language", "gram")
    )


def _build_sparse_masks(language_ngrams: DataFrame) -> DataFrame:
    """Return one row per non-zero mask byte, so the filters' size in bytes bounds the row count."""

    def compute_probes(languages: pa.Array, ngrams: pa.Array) -> Columns:
        plane, bit = np.divmod(np.tile(languages.to_numpy(), PROBES), 8)
        return [plane, np.concatenate(list(_bloom_slots(ngrams.to_numpy()))), 1 << bit]

    probes = map_batches(
        language_ngrams, compute_probes, "plane tinyint, slot int, mask smallint"
    )
    return probes.groupBy("plane", "slot").agg(bit_or("mask").alias("mask"))
