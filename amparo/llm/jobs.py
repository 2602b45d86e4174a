"""Corpus jobs, each applying one operator with its default settings to a full stored table.

The data directory contains ``documents.parquet`` (doc_id, text, lang, source, n_chars) and
``embeddings.parquet`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
    when,
)

from amparo.llm import bpe, neighbours
from amparo.llm.fingerprints import build_lexicon, fingerprint
from amparo.llm.frames import materialize, sanitized_text
from amparo.llm.languages import identify_languages, fit_language_filters
from amparo.llm.lines import deduplicate_lines
from amparo.llm.mixing import MixtureLevel, mix_sources
from amparo.llm.near_duplicates import cluster_near_duplicates
from amparo.llm.shards import assign_shards
from amparo.llm.substrings import remove_repeated_passages
from amparo.llm.token_counts import count_tokens
from amparo.llm.vocabulary import read_vocabulary
from amparo.sources.sizes import repartition_small_scan

# Default mixture settings. Documents have no domain column, so text length is used as a proxy.
LONG_FORM_CHARS = 4000
DOMAIN_WEIGHTS = {"long_form": 0.6, "short_form": 0.4}
LANGUAGE_WEIGHTS = {"en": 2.0}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return repartition_small_scan(spark.read.parquet(f"{data_dir}/documents.parquet"))


def default_mixture() -> list[MixtureLevel]:
    """Return levels that favour long texts, weight English double and weight sources equally."""
    domain = when(length("text") >= LONG_FORM_CHARS, "long_form").otherwise(
        "short_form"
    )
    return [
        MixtureLevel(domain, DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS),
        MixtureLevel("source"),
    ]


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests for auditing both steps."""
    vocabulary = read_vocabulary(tokenizer)
    encoded = bpe.encode(
        read_documents(spark, data_dir).select("doc_id", "text"), vocabulary
    )
    ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    digests = {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": _sha256(ids_csv),
    }
    decoded = bpe.decode(encoded.withColumns(digests), vocabulary)
    return decoded.select("doc_id", *digests, _sha256("text").alias("decoded_sha256"))


def document_lengths(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    context_length: int = 1024,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed ``context_length``."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return count_tokens(docs, read_vocabulary(tokenizer)).select(
        "doc_id",
        octet_length(sanitized_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > context_length).alias("over_limit"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    filters = fit_language_filters(docs.filter(~held_out))
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify_languages(texts, filters).drop("text")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document for exact and near-duplicate detection."""
    docs = read_documents(spark, data_dir)
    return fingerprint(docs, build_lexicon(docs))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated runs of lines across all documents, keeping the first occurrence."""
    return deduplicate_lines(read_documents(spark, data_dir).select("doc_id", "text"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster, labelled with the kept document's id."""
    clusters = cluster_near_duplicates(read_documents(spark, data_dir))
    return clusters.withColumn("kept", col("doc_id") == col("class_id"))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in passages repeated from earlier documents, and hash the remaining text."""
    cleaned = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    digest = _sha256(normalized_text).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, count: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    queries = vectors.filter(col("vec_id") % query_every == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, count)


def shard_manifest(
    spark: SparkSession, data_dir: str, shard_count: int = 8, seed: int = 0
) -> DataFrame:
    """List every document's shard and slot, with a size and checksum for verifying the shards.

    ``law`` is the balancing strategy, here row count. Changing the shard count reassigns all
    documents, so ``grown_shard`` is always null.
    """
    entries = read_documents(spark, data_dir).select(
        "doc_id",
        "source",
        (octet_length(sanitized_text()).cast("long") + 1).alias("size"),
        crc32(sanitized_text()).alias("text_crc32"),
    )
    return assign_shards(entries, shard_count, seed=seed).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def training_mixture(
    spark: SparkSession, data_dir: str, budget: int | None = None, seed: int = 0
) -> DataFrame:
    """Sample documents for each epoch to fill ``budget`` tokens using the default mixture."""
    levels = default_mixture()
    with_counts = materialize(
        count_tokens(read_documents(spark, data_dir), read_vocabulary())
    )
    mixed = mix_sources(with_counts, levels, budget, tokens=col("n_tokens"), seed=seed)
    domain = levels[0].value().alias("domain")
    return mixed.select(
        "doc_id", "epoch", domain, "lang", "source", "n_tokens", "n_selected"
    )


def _sha256(text: Column | str) -> Column:
    return sha2(text, 256)
