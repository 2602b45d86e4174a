"""Tests for language identification, evaluated on held-out documents."""

import random
import zlib

import numpy as np
import pytest

from amparo.llm import jobs
from amparo.llm.languages import (
    PROBES,
    LanguageFilters,
    identify_languages,
    fit_language_filters,
)
from tests.llm.support import (
    documents,
    preserves_clashing_columns,
    get_executed_plan,
    read_documents,
    with_clashing_columns,
)

ALPHABETS = ["abcdefghijklmnop"] * 9 + ["αβγδεζηθικλ", "日本語中文字漢東京"]


def generate_sentence(language, n_words, seed=0):
    """Generate a sentence in a synthetic language that has its own set of syllables."""
    syllable_rng = random.Random(language)
    word_rng = random.Random(f"{language} {seed}")
    syllables = [
        "".join(syllable_rng.choices(ALPHABETS[language], k=3)) for _ in range(12)
    ]
    words = (
        word_rng.choices(syllables, k=word_rng.randint(1, 3)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (n, generate_sentence(k, 60, n), f"l{k}")
        for k in range(len(ALPHABETS))
        for n in range(20 + k)
    ]
    mislabelled = [(n, generate_sentence(0, 60), "l1") for n in range(5)]
    return fit_language_filters(
        documents(spark, [*rows, *mislabelled, (0, None, "x"), (0, "y", None)])
    )


def collect_predictions(spark, filters, texts):
    result = identify_languages(documents(spark, texts), filters)
    return result.sort("doc_id").select("lang_pred", "score").collect()


def test_supports_more_than_eight_languages(spark, filters):
    predictions = collect_predictions(
        spark, filters, [generate_sentence(k, 12, -1) for k in range(len(ALPHABETS))]
    )
    assert [row.lang_pred for row in predictions] == [
        f"l{k}" for k in range(len(ALPHABETS))
    ]
    assert min(row.score for row in predictions) > 0.85


def test_prediction_uses_full_text(spark, filters):
    (prediction,) = collect_predictions(
        spark,
        filters,
        [f"{generate_sentence(2, 40_000)} {generate_sentence(9, 60_000)}"],
    )
    assert prediction.lang_pred == "l9" and prediction.score == pytest.approx(
        0.6, abs=0.02
    )


def test_corrects_for_false_positives_of_saturated_bloom_filter(spark, filters):
    noise = np.random.default_rng(0).random(filters.masks.shape[1]) < 0.9
    masks = filters.masks.copy()
    masks[1] |= noise.astype(np.uint8) << len(filters.languages) % 8
    saturated = LanguageFilters(
        [*filters.languages, "noise"],
        masks,
        np.append(filters.false_positives, 0.9**PROBES),
    )
    mixed_text = " ".join(
        generate_sentence(k, 300 if k == 9 else 100) for k in (1, 2, 3, 9, 10)
    )
    assert collect_predictions(spark, saturated, [mixed_text])[0].lang_pred == "l9"
    uncorrected = saturated._replace(false_positives=np.zeros(len(saturated.languages)))
    assert collect_predictions(spark, uncorrected, [mixed_text])[0].lang_pred == "noise"


def test_handles_edge_case_rows(spark, filters):
    noisy_text = generate_sentence(3, 9).upper().replace(" ", "!! 12\n")
    rows = [
        None,
        "",
        "12 + 3½ 😀 ́",
        (3, noisy_text, None, None),
        (3, noisy_text, "l5"),
        (None, "ж"),
    ]
    docs = with_clashing_columns(documents(spark, rows), "score")
    predictions_df = identify_languages(docs, filters)
    result = predictions_df.collect()
    assert [row.lang_pred for row in result] == ["und", "und", "und", "l3", "l3", "l10"]
    assert [row.score > 0 for row in result] == [False, False, False, True, True, False]
    assert preserves_clashing_columns(result) and "Exchange" not in get_executed_plan(
        predictions_df
    )


def test_duplicates_do_not_dominate_training_sample(spark):
    rows = [(0, generate_sentence(0, 60), "copied")] * 3000 + [
        (n, generate_sentence(1, 60, n)) for n in range(300)
    ]
    filters = fit_language_filters(documents(spark, rows), texts_per_language=10)
    predictions = collect_predictions(
        spark, filters, [generate_sentence(0, 20, 1), generate_sentence(1, 20, -1)]
    )
    assert [row.lang_pred for row in predictions if row.score > 0.5] == ["copied", "en"]


def test_handles_empty_input(spark, filters):
    assert collect_predictions(spark, filters, []) == []
    empty_filters = fit_language_filters(documents(spark, []))
    assert tuple(collect_predictions(spark, empty_filters, ["words"])[0]) == (
        "und",
        0.0,
    )


def test_held_out_accuracy_on_stored_documents(spark, medium_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_documents(medium_dir)}
    result = jobs.document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in result
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        > 0.97
    )
