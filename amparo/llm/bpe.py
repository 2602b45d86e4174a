"""Shuffle-free byte-pair encoding and decoding of a corpus. See ``encoder`` for the algorithm."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from amparo.llm.arrays import lengths_to_offsets, unpack_bytes
from amparo.llm.batches import Columns, cache_per_worker, with_computed_columns
from amparo.llm.encoder import Encoder
from amparo.llm.frames import sanitized_text
from amparo.llm.pretokens import PreTokenizer, character_classes
from amparo.llm.vocabulary import Vocabulary


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``text`` with its ``token_ids``, matching the output of the tokenizers library.

    No special tokens are added, but any in the text map to their ids. Null or empty text yields no
    ids. Rows are encoded independently, so duplicates are preserved and other columns may be null.
    """
    spark = docs_df.sparkSession
    get_pretokenizer = cache_per_worker(
        spark, PreTokenizer, character_classes(), vocabulary.specials
    )
    get_encoder = cache_per_worker(spark, Encoder, *vocabulary)

    def encode_batch(texts: pa.Array) -> Columns:
        pieces, piece_offsets = get_pretokenizer().split(texts)
        pieces = pieces.dictionary_encode()
        ids = get_encoder().encode(pieces.dictionary).take(pieces.indices)
        return [pa.ListArray.from_arrays(ids.offsets.take(piece_offsets), ids.values)]

    return with_computed_columns(
        docs_df, [sanitized_text()], encode_batch, "token_ids array<int>", ["text"]
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``token_ids`` with the decoded ``text``, including special tokens.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD. Rows are decoded independently.
    """
    get_token_bytes = cache_per_worker(
        df.sparkSession, pa.array, [*vocabulary.tokens, b""]
    )
    unknown_id = len(vocabulary.tokens)

    def decode_batch(token_ids: pa.Array) -> Columns:
        ids = token_ids.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, offsets = unpack_bytes(get_token_bytes().take(ids))
        bounds = offsets[
            lengths_to_offsets(pc.list_value_length(token_ids).fill_null(0).to_numpy())
        ]
        return [
            [
                str(data[start:end], "utf-8", "replace")
                for start, end in zip(bounds, bounds[1:])
            ]
        ]

    return with_computed_columns(
        df, [col("token_ids")], decode_batch, "text string", ["token_ids"]
    )
