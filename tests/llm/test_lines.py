"""Tests for the suffix array and line deduplication, checked against brute-force results."""

import random
from collections import defaultdict
from os.path import commonprefix

from amparo.llm import jobs
from amparo.llm.frames import materialize
from amparo.llm.lines import deduplicate_lines
from amparo.llm.suffix_arrays import (
    find_longest_previous_factors,
    build_lcp_array,
    build_suffix_array,
)
from tests.llm.support import (
    to_multiset,
    documents,
    preserves_clashing_columns,
    read_documents,
    with_clashing_columns,
    words,
)


def brute_force_line_dedup(texts):
    """Return (deduplicated text, original line count, removed line count) per text, in order."""
    occurrences, results = defaultdict(list), []
    for text in texts:
        lines, removed_indices = text.split("\n") if text else [], set()
        for index, line in enumerate(lines):
            runs = (
                commonprefix([lines[index:], other[offset:]])
                for other, offset in occurrences[line]
            )
            longest_run = max(runs, key=len, default=[])
            if "".join(longest_run).strip():
                removed_indices.update(range(index, index + len(longest_run)))
            occurrences[line].append((lines, index))
        deduplicated = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results.append((text and deduplicated, len(lines), len(removed_indices)))
    return results


def test_ranks_lcps_and_longest_previous_factors_match_brute_force(spark):
    rng = random.Random(3)
    symbol_lists = [rng.choices(range(3), k=rng.randint(1, 14)) for _ in range(25)]
    symbol_lists += [[7] * 13, symbol_lists[0], [0, 1] * 5]
    df = spark.createDataFrame(
        list(enumerate(symbol_lists)), "sequence bigint, symbols array<bigint>"
    )
    sequences = materialize(df)

    suffixes = [
        ([*symbols, -1 - sequence_id][offset:], sequence_id, offset)
        for sequence_id, symbols in enumerate(symbol_lists)
        for offset in range(len(symbols) + 1)
    ]
    ranked = sorted(suffixes)
    assert to_multiset(
        build_lcp_array(sequences, build_suffix_array(sequences)).collect()
    ) == to_multiset(
        (
            rank + 1,
            sequence_id,
            offset,
            len(commonprefix([suffix, ranked[rank - 1][0]])),
        )
        for rank, (suffix, sequence_id, offset) in enumerate(ranked)
    )
    longest_matches = [
        (
            *position,
            max(
                (len(commonprefix([suffix, other[0]])) for other in suffixes[:n]),
                default=0,
            ),
        )
        for n, (suffix, *position) in enumerate(suffixes)
    ]
    actual = find_longest_previous_factors(sequences, block=5).collect()
    assert to_multiset(actual) == to_multiset(
        match for match in longest_matches if match[2]
    )


def test_removes_repeated_runs_of_any_length(large_spark):
    rng = random.Random(5)
    pool = [
        "",
        "}",
        "Yes.",
        "a middling line",
        "a line that is long enough alone",
        *words(6, 1),
    ]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 12))) for _ in range(150)]
    result = deduplicate_lines(documents(large_spark, texts).repartition(3))
    rows = result.orderBy("doc_id").select("text", "n_lines", "n_removed").collect()
    assert list(map(tuple, rows)) == brute_force_line_dedup(texts)


def test_deduplicates_short_header_and_footer_but_preserves_paragraph_breaks(spark):
    bodies = [
        f"{word} begins\n\n{word} goes on\n \t\n{word} ends" for word in words(60, 4)
    ]
    texts = [f"*\n{body}\nAll rights reserved" for body in bodies]
    rows = deduplicate_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [texts[0], *bodies[1:]]


def test_handles_edge_case_rows(spark):
    footer = "All rights are reserved."
    long_text = "\n".join(words(30_000, 2))
    rows = [
        (-5, f"first\n{footer}\nBye", None, None),
        (1, None),
        (2, ""),
        (3, f"{footer}\nBye"),
        (4, f"twice the very same row\n{footer}"),
        (4, f"twice the very same row\n{footer}"),
        (5, f"Bye\n{footer} "),
        (6, f"{long_text}\n{footer}"),
        (None, footer),
    ]
    result = deduplicate_lines(
        with_clashing_columns(documents(spark, rows), "n_lines")
    ).collect()
    assert to_multiset(
        (r.doc_id, r.text, r.n_lines, r.n_removed) for r in result
    ) == to_multiset(
        [
            (-5, f"first\n{footer}\nBye", 3, 0),
            (1, None, 0, 0),
            (2, "", 0, 0),
            (3, "", 2, 2),
            (4, "twice the very same row", 2, 1),
            (4, "twice the very same row", 2, 1),
            (5, f"{footer} ", 2, 1),
            (6, long_text, 30_001, 1),
            (None, footer, 1, 0),
        ]
    )
    assert preserves_clashing_columns(result)


def test_long_repetitive_document_keeps_first_occurrence_of_each_line(spark):
    pool = [word * 3 for word in words(40, 3)]
    lines = random.Random(6).choices(pool, k=60_000) + pool[:1] * 100
    (row,) = deduplicate_lines(documents(spark, ["\n".join(lines)])).collect()
    assert row.text == "\n".join(dict.fromkeys(lines))


def test_handles_empty_input(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []


def test_job_matches_brute_force_on_stored_documents(spark, small_dir):
    stored_docs = sorted(read_documents(small_dir), key=lambda doc: doc["doc_id"])
    rows = (
        jobs.documents_without_repeated_lines(spark, small_dir)
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1:] for row in rows] == brute_force_line_dedup(
        [doc["text"] for doc in stored_docs]
    )
