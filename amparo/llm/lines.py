"""Deduplication of repeated runs of lines, such as menus, footers and licences.

Each distinct line gets an id. A line that occurs once cannot be part of a repeat, so such lines
split a document into *candidate runs* of ids. Only the first of identical candidates needs further
analysis. A suffix array over those gives, for every line, the longest run starting there that also
starts earlier (the longest previous factor).
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    collect_set,
    count,
    lag,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    unhex,
    when,
)

from amparo.llm.batches import Columns, with_computed_columns
from amparo.llm.frames import (
    join_doc_results,
    select_keyed_texts,
    salted_group_join,
    materialize,
    sanitized_text,
)
from amparo.llm.suffix_arrays import find_longest_previous_factors


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """Remove repeated runs of lines from ``text``, and add ``n_lines`` and ``n_removed``.

    Lines are split on line feeds and compared exactly. A run of any length is a duplicate if it
    also starts earlier in the same document or in one with a smaller id. Blank lines are treated as
    formatting and are removed only as part of a run with non-blank lines. Duplicates are detected
    on the original input, so the first occurrence of every line is kept.

    A null or empty text has no lines and is unchanged; a text that loses every line becomes empty.
    Rows with a null id are excluded from matching and pass through unchanged. Rows with the same id
    and text count as one document and get the same result; rows that share only the id are ordered
    by text hash.
    """
    runs = find_repeated_runs(docs).groupBy("doc")
    joined, runs_col = join_doc_results(
        docs, materialize(runs.agg(collect_list(array("start", "length"))))
    )
    text = when(col("text").isNotNull(), sanitized_text())
    schema = "text string, n_lines bigint, n_removed bigint"
    return with_computed_columns(
        joined, [text, col(runs_col)], _delete_runs, schema, [runs_col]
    )


def find_repeated_runs(docs: DataFrame) -> DataFrame:
    """Return each maximal repeated run's ``doc``, zero-based ``start`` and ``length`` in lines."""
    candidates = materialize(
        _find_candidate_runs(docs).filter(array_contains("filled", True))
    )
    first_occurrence = F.min(struct("doc", "start", "symbols", "filled")).alias("first")
    sequences = materialize(
        candidates.groupBy("digest")
        .agg(first_occurrence, count("*").alias("size"))
        .select("digest", "size", "first.*")
        .orderBy("doc", "start")
        .withColumn("sequence", monotonically_increasing_id())
    )

    position = struct("doc", "start")
    originals = sequences.filter("size > 1").select(
        "digest", "size", position.alias("original")
    )
    full_duplicates = (
        salted_group_join(candidates, originals, ["digest"], position)
        .filter(position != col("original"))
        .select("doc", "start", size("symbols").alias("length"))
    )

    end = col("offset") + col("length")
    offset_window = Window.partitionBy("sequence").orderBy("offset")
    partial_duplicates = (
        find_longest_previous_factors(sequences)
        .withColumn("maximal", end > lag(end, default=0).over(offset_window))
        .filter("maximal")
        .join(sequences.hint("merge"), "sequence")
        .filter(array_contains(F.slice("filled", col("offset") + 1, "length"), True))
        .selectExpr("doc", "start + offset AS start", "length")
    )
    return full_duplicates.union(partial_duplicates)


def _find_candidate_runs(docs: DataFrame) -> DataFrame:
    """Find maximal runs of non-unique lines, with their line ids and non-blank flags."""
    exploded_lines = posexplode(when(col("text") != "", split("text", "\n")))
    lines = select_keyed_texts(docs).select("doc", exploded_lines.alias("line", "text"))
    is_non_blank = col("text").rlike(r"\S").alias("filled")
    lines = materialize(lines.select("doc", "line", _digest("text"), is_non_blank))
    line_ids = lines.groupBy("digest").agg(count("*").alias("size")).filter("size > 1")
    line_ids = materialize(line_ids.withColumn("id", monotonically_increasing_id()))
    return (
        salted_group_join(lines, line_ids, ["digest"], struct("doc", "line"))
        .groupBy("doc")
        .agg(sort_array(collect_set(struct("line", "id", "filled"))).alias("lines"))
        .select("doc", posexplode("lines").alias("place", "entry"))
        .groupBy("doc", col("entry.line") - col("place"))
        .agg(sort_array(collect_list("entry")).alias("lines"))
        .selectExpr(
            "doc", "lines[0].line AS start", "lines.id AS symbols", "lines.filled"
        )
        .select("*", _digest(col("symbols").cast("string")))
    )


def _digest(text: Column | str) -> Column:
    return unhex(substring(sha2(text, 256), 1, 32)).alias("digest")


def _delete_runs(texts: pa.Array, runs: pa.Array) -> Columns:
    cleaned_texts, n_lines, n_removed = [], [], []
    for text, doc_runs in zip(texts.to_pylist(), runs.to_pylist()):
        lines = text.split("\n") if text else []
        for start, length in doc_runs or ():
            lines[start : start + length] = [None] * length
        remaining_lines = [line for line in lines if line is not None]
        cleaned_texts.append("\n".join(remaining_lines) if doc_runs else text)
        n_lines.append(len(lines))
        n_removed.append(len(lines) - len(remaining_lines))
    return [cleaned_texts, n_lines, n_removed]
