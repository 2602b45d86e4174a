"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally, plus names that need quoting.
CLASHING_NAMES = (
    "doc",
    "_doc",
    "_finding",
    "_copy",
    "_0",
    "row",
    "size",
    "rank",
    "_slice",
    "a.b",
)


def documents(spark, rows):
    """Create a DataFrame from strings (indexed from 0) or tuples with optional lang and source."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        [row + ("en", "web")[len(row) - 2 :] for row in rows], DOCUMENT_SCHEMA
    )


def with_clashing_columns(docs, *extra_names):
    """Add columns that test for name collisions, each with its own name as its value."""
    return docs.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in (*CLASHING_NAMES, *extra_names))
    )


def preserves_clashing_columns(rows):
    return all(row[name] == name for row in rows for name in CLASHING_NAMES)


def read_documents(data_dir):
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist()


def words(count, seed):
    """Generate random words that are effectively unique, both within and across seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=9)) for _ in range(count)
    ]


def generate_text(count, seed):
    return " ".join(words(count, seed))


def to_multiset(rows):
    return Counter(map(tuple, rows))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
