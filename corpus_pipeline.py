"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All stages except the last preserve their input columns. Every stage accepts null, empty and very
long texts, empty tables and extra columns with arbitrary names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct

from amparo.llm import bpe
from amparo.llm.frames import materialize
from amparo.llm.jobs import default_mixture, read_documents
from amparo.llm.languages import UNDETERMINED, identify_languages, fit_language_filters
from amparo.llm.lines import deduplicate_lines
from amparo.llm.mixing import mix_sources
from amparo.llm.near_duplicates import drop_near_duplicates
from amparo.llm.token_counts import count_tokens
from amparo.llm.vocabulary import read_vocabulary
from amparo.sources.files import ManagedFolder
from amparo.sources.workspace import new_scratch_path, scratch_scope

# Typical scores: about 0.95 for prose, at least 0.5 for bilingual text, 0 for an unknown script.
MIN_LANGUAGE_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents in a language learned from labelled rows and set ``lang`` to the prediction.

    Null texts and texts with no letters are dropped; duplicate rows are preserved. If there are no
    labelled texts to train on, the input is returned unchanged.
    """
    filters = fit_language_filters(docs)
    if not filters.languages:
        return docs
    predictions = identify_languages(_pack_columns(docs, "text"), filters)
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return _restore_columns(
        predictions.filter(is_known), docs, text=col("text"), lang=col("lang_pred")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping first occurrences, and drop documents that become blank.

    Rows with a null id are unchanged, and duplicate rows receive identical edits.
    """
    deduplicated = deduplicate_lines(_pack_columns(docs, "doc_id", "text"))
    filtered = deduplicated.filter((col("n_removed") == 0) | col("text").rlike(r"\S"))
    return _restore_columns(filtered, docs, text=col("text"), n_chars=length("text"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, and one per distinct text with a null id."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Resample whole documents to match the default mixture, roughly preserving corpus size.

    Weights are measured in tokens emitted by the final stage. A document appears once per epoch
    that samples it. Null and blank texts are dropped, and duplicate rows count as one. A null
    language or source is treated as a regular branch of the mixture.
    """
    texts = _pack_columns(docs, "doc_id", "text", "lang", "source").filter(
        col("text").rlike(r"\S")
    )
    docs_with_counts = materialize(count_tokens(texts, read_vocabulary()))
    mixed = mix_sources(docs_with_counts, default_mixture(), tokens=col("n_tokens"))
    return _restore_columns(mixed, docs, text=col("text"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. A null text produces no tokens."""
    encoded = bpe.encode(docs, read_vocabulary())
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents.

    Between stages, the output is written to the shared folder and read back. The previous output
    and intermediate tables are then deleted, so the folder holds at most two copies of the corpus.
    """
    docs = read_documents(spark, sf_dir)
    scratch_path = new_scratch_path(spark, "corpus")
    previous_folder = None
    for name, apply_stage in STAGES[:-1]:
        folder = ManagedFolder(scratch_path, name)
        with scratch_scope(spark):
            apply_stage(spark, docs, sf_dir).write.parquet(folder.path.uri, "append")
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.parquet(folder.path.uri)
        previous_folder = folder
    return STAGES[-1][1](spark, docs, sf_dir)


def _pack_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and pack all but ``text`` into a struct so they cannot be overwritten."""
    return docs.select(*columns, struct("*").dropFields("text").alias("row"))


def _restore_columns(packed_df: DataFrame, docs: DataFrame, **overrides) -> DataFrame:
    """Unpack the columns of ``docs`` in their original order and types, applying ``overrides``."""
    return packed_df.select(
        [
            overrides.get(field.name, col("row")[field.name])
            .cast(field.dataType)
            .alias(field.name)
            for field in docs.schema.toNullable()
        ]
    )
