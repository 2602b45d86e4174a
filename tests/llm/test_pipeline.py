"""Integration tests checking that each corpus pipeline stage's output propagates downstream."""

from collections import Counter

import pytest

import corpus_pipeline
from amparo.llm import bpe
from amparo.llm.frames import materialize
from amparo.llm.vocabulary import read_vocabulary
from tests.llm.support import (
    documents,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_languages import generate_sentence


def results_by_stage(spark, docs):
    results = {}
    for name, apply_stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(apply_stage(spark, docs, ""))
    return results


def test_removes_injected_defects_and_keeps_clean_documents(spark):
    footer = generate_sentence(0, 8, "footer")
    original = generate_sentence(0, 200, 1)
    rows = [
        (1, f"{original}\n{footer}"),
        (2, f"{generate_sentence(0, 200, 2)}\n{footer}", None, None),
        (3, f"{original}\n{footer}"),
        (4, f"{original} {generate_sentence(0, 3, 4)}"),
        *[(5, generate_sentence(9, 100, 5), "el")] * 2,
        (6, None),
        (7, "1234 ###"),
        (8, generate_sentence(10, 50), None),
        (9, generate_sentence(0, 50_000, 9)),
        (None, generate_sentence(0, 30, 10)),
    ]
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs = with_clashing_columns(
        docs, "score", "lang_pred", "n_removed", "epoch", "n_tokens"
    )
    stages = results_by_stage(spark, docs)
    stage_rows = {name: result.collect() for name, result in stages.items()}
    ids = {
        name: Counter(row.doc_id for row in result)
        for name, result in stage_rows.items()
    }

    assert ids["language_id"] == Counter([1, 2, 3, 4, 5, 5, 9, None])
    assert ids["line_dedup"] == Counter([1, 2, 4, 5, 5, 9, None])
    assert ids["near_dedup"] == Counter([1, 2, 5, 9, None])
    assert (
        ids["source_mixing"]
        == ids["bpe_encoding"]
        == Counter([9, *[1, 2, 5, None] * 2])
    )
    assert all(result.dtypes == docs.dtypes for result in list(stages.values())[:-1])
    assert all(
        row.score == "score" and row.epoch == "epoch"
        for row in stage_rows["source_mixing"]
    )
    assert preserves_clashing_columns(stage_rows["bpe_encoding"])

    decoded = (
        bpe.decode(stages["bpe_encoding"], read_vocabulary())
        .filter("doc_id = 2")
        .first()
    )
    text = generate_sentence(0, 200, 2)
    assert (decoded.text, decoded.lang, decoded.n_chars) == (text, "en", len(text))


def test_output_token_counts_match_mixture_weights(spark):
    rows = [(n, "the " * 20, "en") for n in range(400)]
    rows += [(n, generate_text(20, n), "es") for n in range(400, 480)]
    mixed = corpus_pipeline.mix_to_target_weights(spark, documents(spark, rows), "")
    encoded = corpus_pipeline.encode_tokens(spark, mixed, "")
    tokens_by_lang = dict(encoded.groupBy("lang").sum("n_tokens").collect())
    assert tokens_by_lang["en"] / tokens_by_lang["es"] == pytest.approx(2, rel=0.05)


def test_skips_language_filter_for_unlabelled_corpus(spark):
    docs = documents(spark, [(1, "some words", None), (2, None, "en")])
    assert (
        corpus_pipeline.keep_known_languages(spark, docs, "").collect()
        == docs.collect()
    )


def test_handles_empty_input(spark, out):
    documents(spark, []).write.parquet(f"{out}/documents.parquet")
    result = corpus_pipeline.run(spark, out)
    assert result.columns == ["doc_id", "lang", "source", "token_ids", "n_tokens"]
    assert result.collect() == []
