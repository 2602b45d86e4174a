"""I-Match document fingerprints with randomised lexicons, in built-in functions only.

The lexicon holds the terms that are neither common nor rare: those within a band of inverse
document frequency. A document's signature is the hash of its distinct lexicon terms, sorted
(Chowdhury et al., 2002). One changed term changes that hash, so random subsets of the lexicon give
further signatures, which survive the edits that miss them (Kołcz, Chowdhury and Alspector, 2004).
Here they form chains in which each is a quarter of the one before, so that some suit short texts
and light edits, and others long or heavy ones.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    element_at,
    explode,
    flatten,
    isnull,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from amparo.llm.frames import materialize, sanitized_text

# There are CHAINS times DEPTH subsets. Each keeps one in THINNING terms of the one before it.
CHAINS = 8
DEPTH = 5
THINNING = 4

# Terms are 8-byte hashes. A larger lexicon than this is joined by a shuffle.
MAX_BROADCAST_TERMS = 2_000_000

# In that shuffle, the uses of each term are spread over this many tasks.
SALTS = 16

_SEPARATOR = "-"


class Lexicon(NamedTuple):
    """A staged table of hashed ``terms``, and its number of rows."""

    terms: DataFrame
    size: int


def build_lexicon(
    docs: DataFrame, min_idf: float = 2.0, max_idf: float = 9.0
) -> Lexicon:
    """The terms whose ln(texts / texts with the term) lies within the band, over all of ``docs``.

    A term is a run of letters, marks and digits, in lower case. Equal texts count once, so copying
    a text does not make its terms common. The upper limit bounds the lexicon by e ** ``max_idf``
    times the terms of an average text, at any scale.
    """
    texts = docs.select(sanitized_text().alias("text"))
    idf = log(lit(texts.select(xxhash64("text")).distinct().count()) / col("count"))
    uses = texts.distinct().select(explode(_extract_terms()).alias("word"))
    counts = uses.filter("word != ''").groupBy(xxhash64("word").alias("term")).count()
    terms = materialize(counts.filter(idf.between(min_idf, max_idf)).select("term"))
    return Lexicon(terms, terms.count())


def fingerprint(
    docs: DataFrame, lexicon: Lexicon, by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """The columns ``by`` and the ``fingerprint`` of each text: its signatures, joined by dashes.

    The first signature covers the whole lexicon. The others are empty where the text has no term of
    their subset. A text with no lexicon term is signed in the same way by all its own terms. One
    with no term at all, such as a null or empty one, is signed by a hash of itself, so it matches
    only its copies. Rows that are equal in ``by`` and text give one row; ``by`` may hold nulls.
    Fingerprints compare only under the same lexicon and seed.
    """
    whole = when(F.size("codes") > 0, xxhash64("codes")).otherwise(col("content"))
    subsets = flatten(transform(sequence(lit(0), lit(CHAINS - 1)), _nested_subsets))
    signatures = concat_ws(
        _SEPARATOR, F.hex(whole), transform(subsets, _short_signature)
    )
    kept = _collect_sorted_terms(docs, lexicon, by, seed)
    return kept.select("row.*", lower(signatures).alias("fingerprint"))


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """The share of equal signatures among those that either fingerprint has, from 0 to 1."""
    verdicts = array_compact(
        zip_with(
            split(first, _SEPARATOR),
            split(second, _SEPARATOR),
            lambda one, other: when((one != "") | (other != ""), one == other),
        )
    )
    return try_divide(array_size(array_remove(verdicts, False)), array_size(verdicts))


def _collect_sorted_terms(
    docs: DataFrame, lexicon: Lexicon, by: Sequence[str], seed: int
) -> DataFrame:
    """Each ``row`` of ``by``, a hash of its ``content`` and the ``codes`` of its signing terms.

    Only a text's first term carries the row, so that the many others stay narrow.
    """
    row = struct(*by)
    texts = docs.select(
        row.alias("row"),
        xxhash64(to_json(row)).alias("owner"),
        xxhash64(sanitized_text()).alias("content"),
        _extract_terms().alias("terms"),
    )
    uses = texts.select("row", "owner", "content", posexplode("terms")).selectExpr(
        "IF(pos = 0, row, NULL) AS row", "owner", "content", "xxhash64(col) AS term"
    )
    listed = lexicon.terms.select("term", lit(True).alias("listed"))
    if lexicon.size <= MAX_BROADCAST_TERMS:
        marked = uses.join(broadcast(listed), "term", "left")
    else:
        listed = listed.withColumn("salt", explode(sequence(lit(0), lit(SALTS - 1))))
        uses = uses.withColumn("salt", pmod("owner", SALTS))
        marked = uses.join(listed.hint("merge"), ["term", "salt"], "left")
    code = when(col("term") != xxhash64(lit("")), F.hash(lit(seed), "term"))
    return (
        marked.select("row", "owner", "content", "listed", code.alias("code"))
        .groupBy("owner", "content")
        .agg(
            F.first("row", True).alias("row"),
            collect_set(when(col("listed"), col("code"))).alias("inside"),
            collect_set(when(isnull("listed"), col("code"))).alias("outside"),
        )
        .selectExpr(
            "row",
            "content",
            "sort_array(IF(size(inside) > 0, inside, outside)) AS codes",
        )
    )


def _extract_terms() -> Column:
    """The text's distinct terms. The empty string may be among them, so there is always one."""
    return array_distinct(split(lower(sanitized_text()), r"[^\p{L}\p{M}\p{N}]+"))


def _nested_subsets(chain: Column) -> Column:
    """A chain's ever thinner subsets of ``codes``."""

    def thin(subsets: Column, depth: Column) -> Column:
        last = coalesce(element_at(subsets, -1), "codes")
        kept = F.filter(last, lambda code: F.hash(code, chain, depth) % THINNING == 0)
        return concat(subsets, array(kept))

    none_yet = array(lit(None).cast("array<int>"))
    return aggregate(sequence(lit(1), lit(DEPTH)), none_yet, thin, array_compact)


def _short_signature(codes: Column) -> Column:
    signature = F.hex(shiftrightunsigned(xxhash64(codes), 32))
    return when(F.size(codes) > 0, signature).otherwise("")
