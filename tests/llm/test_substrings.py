"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re

import pytest

from amparo.llm import jobs
from amparo.llm.substrings import remove_repeated_passages, find_repeated_spans
from tests.llm.support import (
    to_multiset,
    documents,
    preserves_clashing_columns,
    generate_text,
    read_documents,
    with_clashing_columns,
    words,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_substring_dedup(texts, window):
    """Deduplicate texts in order, returning (word count, removed count, kept words) for each."""
    seen, results = set(), []
    for text in texts:
        tokens = WORD_PATTERN.findall(text)
        windows = [
            tuple(tokens[n : n + window]) for n in range(len(tokens) - window + 1)
        ]
        removed = {
            n + k
            for n, span in enumerate(windows)
            if span in seen
            for k in range(window)
        }
        seen.update(windows)
        results.append(
            (
                len(tokens),
                len(removed),
                [w for n, w in enumerate(tokens) if n not in removed],
            )
        )
    return results


@pytest.mark.parametrize("window, alphabet", [(2, 40), (7, 3), (12, 2)])
def test_matches_brute_force_on_overlapping_repeats(large_spark, window, alphabet):
    rng = random.Random(window)
    vocabulary = words(alphabet, 0)
    separators = [" ", " ", "\n", "  ", "\t\x0b"]
    texts = [
        "".join(
            rng.choice(vocabulary) + rng.choice(separators)
            for _ in range(rng.randint(0, 40))
        )
        for _ in range(100)
    ]
    texts += [
        " ".join(vocabulary[:1] * 200),
        " ".join(vocabulary[:1] * 300),
        " ".join(vocabulary[:2] * 30),
    ] * 2
    result = remove_repeated_passages(
        documents(large_spark, texts).repartition(3), window
    )
    rows = result.sort("doc_id").collect()
    actual = [
        (row.n_words, row.n_removed, WORD_PATTERN.findall(row.text)) for row in rows
    ]
    assert actual == brute_force_substring_dedup(texts, window)


def test_splits_repeated_spans_only_at_branch_points(spark):
    passage = words(200, 1)
    texts = [
        " ".join([f"a{n}", *passage[:end], f"z{n}"])
        for n, end in enumerate((200, 200, 120))
    ]
    spans = find_repeated_spans(documents(spark, texts)).selectExpr(
        "doc.doc_id", "* EXCEPT (doc)"
    )
    assert to_multiset(spans.collect()) == to_multiset(
        [(1, 1, 121, 0), (1, 72, 201, 0), (2, 1, 121, 0)]
    )


def test_handles_edge_case_rows(spark):
    passage = generate_text(50, 1)
    unshared = generate_text(60, 2)
    long_text = generate_text(100_000, 3)
    short_passage = " ".join(words(50, 1)[1:])
    rows = [
        (-1, f"start {passage}", None, None),
        (1, None),
        (2, " \n"),
        (3, f" x\n{passage.replace(' ', chr(9))}\n\ny z "),
        (4, f"other {short_passage} end"),
        (5, f"{unshared} {unshared}"),
        (5, f"{unshared} {unshared}"),
        (6, f"{long_text} {passage}"),
        (7, passage.upper()),
        (None, passage),
    ]
    docs = with_clashing_columns(documents(spark, rows), "n_words")
    result = remove_repeated_passages(docs).collect()
    assert to_multiset(
        (r.doc_id, r.text, r.n_words, r.n_removed) for r in result
    ) == to_multiset(
        [
            (-1, f"start {passage}", 51, 0),
            (1, "", 0, 0),
            (2, " \n", 0, 0),
            (3, " x\ny z ", 52, 50),
            (4, f"other {short_passage} end", 51, 0),
            (5, f"{unshared} {unshared}", 120, 0),
            (5, f"{unshared} {unshared}", 120, 0),
            (6, f"{long_text} ", 100_050, 50),
            (7, passage.upper(), 50, 0),
            (None, passage, 50, 0),
        ]
    )
    assert preserves_clashing_columns(result)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, medium_dir):
    docs = sorted(read_documents(medium_dir), key=lambda doc: doc["doc_id"])
    expected = brute_force_substring_dedup([doc["text"] for doc in docs], 50)
    assert to_multiset(
        jobs.repeated_passage_report(spark, medium_dir).collect()
    ) == to_multiset(
        (
            doc["doc_id"],
            n_words,
            n_removed,
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc, (n_words, n_removed, kept_words) in zip(docs, expected)
    )
