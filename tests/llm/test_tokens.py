"""Tests for BPE encoding, decoding and token counting against the tokenizers library."""

import hashlib
import os
import random
import sys
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from amparo.llm import bpe, encoder, jobs
from amparo.llm.encoder import Encoder
from amparo.llm.pretokens import PreTokenizer, character_classes
from amparo.llm.token_counts import _build_hash_table, _probe_hash_table, count_tokens
from amparo.llm.vocabulary import DEFAULT_FILE, TOKENIZER_DIR_ENV_VAR, read_vocabulary
from tests.llm.support import (
    to_multiset,
    documents,
    preserves_clashing_columns,
    get_executed_plan,
    generate_text,
    read_documents,
    with_clashing_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "'s it's 'S ''s don't we'll I'd'm x' s'",
    "s",
    "a  b \n c\t\td  e　 \u0085f\x1c\x1fg  ",
    "<|endoftext|>",
    " <|endoftext|> a<|endoftext|><|endoftext|>'s <|endof",
    "text|>",
    "naïve café 漢字かな 😀👩‍👩‍👧 ١٢٣ ½ 12345678 \x00﻿",
    "a" * 5001 + "=" * 3000,
    generate_text(40_000, 0),
]
FRAGMENTS = [*" \n\t 'stdm1.é漢", "re", "ll", "ve", "the", "  ", "<|endoftext|>", "<|"]
ENCODER_SETTINGS = {
    "as usual": {"MIN_ABREAST": encoder.MIN_ABREAST},
    "all abreast, tiny caches": {"MIN_ABREAST": 0, "MEMO_BITS": 4, "CACHED_PIECES": 5},
}


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE))
    )


@pytest.fixture(scope="module", params=ENCODER_SETTINGS)
def encode_batch(request, vocabulary):
    patch_settings = patch.multiple(encoder, **ENCODER_SETTINGS[request.param])
    pre_tokenizer = PreTokenizer(character_classes(), vocabulary.specials)
    encode_pieces = patch_settings(lambda: Encoder(*vocabulary))().encode

    @patch_settings
    def encode(texts):
        pieces, offsets = pre_tokenizer.split(pa.array(texts, pa.string()))
        pieces = pieces.dictionary_encode()
        ids = encode_pieces(pieces.dictionary).take(pieces.indices).to_pylist()
        return [
            [n for piece_ids in ids[a:b] for n in piece_ids]
            for a, b in zip(offsets, offsets[1:])
        ]

    return encode


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encoding_matches_reference_on_arbitrary_batches(encode_batch, library, texts):
    assert encode_batch(texts) == [get_token_ids(library, text) for text in texts]


def test_character_classes_match_reference_across_unicode_planes(encode_batch, library):
    code_points = [p for p in range(0, sys.maxunicode, 13) if not 0xD800 <= p < 0xE000]
    text = "".join(f"a{chr(point)}1 {chr(point)}'s" for point in code_points[:16_000])
    assert encode_batch([text]) == [get_token_ids(library, text)]


def test_encoding_matches_reference_on_concatenated_tokens(
    encode_batch, library, vocabulary
):
    rng = random.Random(1)
    parts = [token.decode().strip() for token in vocabulary.tokens if token.isascii()]
    texts = ["".join(rng.choices(parts, k=3)) for _ in range(5000)]
    assert encode_batch(texts) == [get_token_ids(library, text) for text in texts]


def test_round_trips_edge_case_rows(spark, vocabulary, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id", None, None),
        (3, EDGE_CASE_TEXTS[3]),
    ]
    encoded = bpe.encode(
        with_clashing_columns(documents(spark, rows), "TOKEN_IDS"), vocabulary
    )
    result = bpe.decode(
        encoded.selectExpr("*", "token_ids AS ids"), vocabulary
    ).collect()
    assert to_multiset((r.doc_id, r.text, tuple(r.ids)) for r in result) == to_multiset(
        (row[0], row[1] or "", tuple(get_token_ids(library, row[1]))) for row in rows
    )
    assert preserves_clashing_columns(result)
    assert "Exchange" not in get_executed_plan(encoded)


def test_decoding_matches_reference_on_invalid_ids(spark, vocabulary, library):
    truncated_emoji = get_token_ids(library, "😀 ok")[1:]
    id_lists = [
        truncated_emoji,
        [64, 99_999, 50_256, 187, 65],
        [],
        None,
        [None, 64, -1],
    ]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "token_ids array<int>")
    expected = [
        library.decode(ids, skip_special_tokens=False) for ids in id_lists[:3]
    ] + ["", "a"]
    assert [row.text for row in bpe.decode(df, vocabulary).collect()] == expected


def test_encodes_invalid_utf8_as_replacement_character(spark, vocabulary, library):
    docs = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert bpe.encode(docs, vocabulary).first().token_ids == get_token_ids(
        library, "a�b"
    )


@pytest.mark.parametrize("table_entries", [0, 7, 100_000])
def test_token_counts_are_independent_of_hash_table_size(
    spark, vocabulary, library, table_entries
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id", None, None),
        (3, EDGE_CASE_TEXTS[3]),
    ]
    docs = with_clashing_columns(documents(spark, rows), "n_tokens")
    counts_df = count_tokens(docs, vocabulary, table_entries)
    result = counts_df.collect()
    assert to_multiset((r.doc_id, r.n_tokens) for r in result) == to_multiset(
        (row[0], len(get_token_ids(library, row[1]))) for row in rows
    )
    assert preserves_clashing_columns(result)
    assert "Exchange" not in get_executed_plan(counts_df)


def test_hash_table_matches_only_exact_keys():
    keys = [b"a", b"a\x00", b"x" * 15, *(b"%d" % n for n in range(500))]
    values = np.arange(len(keys)) % 15 + 1
    table = _build_hash_table(pa.array(keys), values)
    missing_keys = [b"a\x00\x00", b"x" * 14, b"x" * 16, b"x" * 271, b"500"]
    assert _probe_hash_table(*table, pa.array(keys + missing_keys)).tolist() == [
        *values,
        0,
        0,
        0,
        0,
        0,
    ]


def test_handles_empty_input(spark, vocabulary):
    docs = documents(spark, [])
    assert bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect() == []
    assert count_tokens(docs, vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(
            str(Path(os.environ[TOKENIZER_DIR_ENV_VAR], "word_bpe_49k.json"))
        )


def test_jobs_match_reference_on_sample_data(spark, small_dir, library):
    digests, lengths = [], []
    for doc in read_documents(small_dir):
        ids, data = get_token_ids(library, doc["text"]), doc["text"].encode()
        hashes = [
            hashlib.sha256(x).hexdigest()
            for x in (",".join(map(str, ids)).encode(), data)
        ]
        digests.append((doc["doc_id"], len(ids), *hashes))
        lengths.append((doc["doc_id"], len(data), len(ids), len(ids) > 1024))
    assert to_multiset(jobs.token_digests(spark, small_dir).collect()) == to_multiset(
        digests
    )
    assert to_multiset(
        jobs.document_lengths(spark, small_dir).collect()
    ) == to_multiset(lengths)
