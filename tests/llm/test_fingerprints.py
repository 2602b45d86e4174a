"""Tests for I-Match fingerprints, checked against the term sets they represent."""

import math
from collections import Counter, defaultdict

import regex
from pyspark.sql.functions import col, lit

from amparo.llm import fingerprints, jobs
from amparo.llm.fingerprints import build_lexicon, fingerprint, fingerprint_similarity
from tests.llm.support import (
    to_multiset,
    documents,
    get_executed_plan,
    generate_text,
    read_documents,
    with_clashing_columns,
    words,
)

TERM_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def groups(pairs):
    members = defaultdict(set)
    for member, key in pairs:
        members[key].add(member)
    return sorted(map(sorted, members.values()))


def compute_similarity_to_first(spark, texts, **idf_bounds):
    docs = documents(spark, texts)
    fingerprints_df = fingerprint(docs, build_lexicon(docs, **idf_bounds)).sort(
        "doc_id"
    )
    first = lit(fingerprints_df.first().fingerprint)
    return [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity(first, col("fingerprint"))
        ).collect()
    ]


def test_fingerprints_match_iff_terms_in_idf_range_match(spark, medium_dir):
    text_by_id = {doc["doc_id"]: doc["text"] for doc in read_documents(medium_dir)}
    terms_by_id = {
        doc_id: set(TERM_PATTERN.findall(text.lower()))
        for doc_id, text in text_by_id.items()
    }
    texts = set(text_by_id.values())
    doc_freqs = Counter(
        term for text in texts for term in set(TERM_PATTERN.findall(text.lower()))
    )
    lexicon_terms = {
        term
        for term, count in doc_freqs.items()
        if 2 <= math.log(len(texts) / count) <= 4
    }

    docs = jobs.read_documents(spark, medium_dir)
    lexicon = build_lexicon(docs, 2, 4)
    fingerprints_df = fingerprint(docs, lexicon)
    assert lexicon.size == len(lexicon_terms)
    assert groups(fingerprints_df.collect()) == groups(
        (doc_id, frozenset(terms & lexicon_terms or terms) or text_by_id[doc_id])
        for doc_id, terms in terms_by_id.items()
    )
    assert not regex.search("Python|Arrow|Pandas", get_executed_plan(fingerprints_df))


def test_similarity_decreases_with_edit_size(spark):
    base_words = words(3000, 1)
    edited = [
        " ".join(base_words[: 3000 - count] + words(count, 2))
        for count in (2, 60, 3000)
    ]
    same_terms, small_edit, large_edit, unrelated = compute_similarity_to_first(
        spark,
        [" ".join(base_words), ", ".join(reversed(base_words * 2)).upper(), *edited],
        min_idf=0,
    )[1:]
    assert same_terms == 1 and 1 > small_edit > 0.6 > large_edit > 0 and unrelated == 0


def test_near_duplicates_match_heavily_duplicated_text(spark):
    base_words = words(300, 1)
    unrelated_texts = [generate_text(30, seed) for seed in range(2, 60)]
    text = " ".join(base_words)
    near_duplicates = [
        ", ".join(base_words).upper() + "!",
        " ".join([*base_words[1:], "changed"]),
    ]
    texts = [text, *near_duplicates, *unrelated_texts, *[text] * 29]
    _, same_terms, small_edit, *rest = compute_similarity_to_first(spark, texts)
    assert same_terms == 1 and 1 > small_edit > 0.6 and rest == [0] * 58 + [1] * 29
    assert build_lexicon(documents(spark, texts)).size == 300 + 1 + 58 * 30


def test_text_without_lexicon_terms_falls_back_to_own_terms(spark):
    base_words = words(300, 1)
    texts = [
        " ".join(base_words),
        ", ".join(base_words).upper() + "!",
        " ".join(base_words[1:]),
        generate_text(300, 2),
    ]
    assert build_lexicon(documents(spark, texts)).size == 0
    _, same_terms, small_edit, unrelated = compute_similarity_to_first(spark, texts)
    assert same_terms == 1 and 1 > small_edit > 0.6 and unrelated == 0


def test_handles_edge_case_rows_with_and_without_broadcast(large_spark, monkeypatch):
    long_text = generate_text(50_000, 1)
    rows = [
        None,
        "",
        "?!",
        (None, "a b", None, None),
        (4, "b a"),
        (4, "b a"),
        long_text,
        f"{long_text} end",
    ]
    docs = with_clashing_columns(
        documents(large_spark, rows), "fingerprint", "term", "content"
    )
    lexicon = build_lexicon(docs, min_idf=0)
    result = fingerprint(docs, lexicon).fillna(-1).collect()
    assert len(result) == 7 and groups(result) == [[-1, 4], [0, 1], [2], [6], [7]]

    monkeypatch.setattr(fingerprints, "MAX_BROADCAST_TERMS", 10)
    shuffled = fingerprint(docs, lexicon).fillna(-1)
    assert to_multiset(shuffled.collect()) == to_multiset(
        result
    ) and "Broadcast" not in get_executed_plan(shuffled)


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert fingerprint(docs, build_lexicon(docs)).collect() == []
