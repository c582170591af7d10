"""Byte-level BPE encoding and decoding of a column. Neither operation requires a shuffle."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from tillhouse.llm.batches import make_arrow_udf, make_struct_array
from tillhouse.llm.columns import named, text_or_empty, unpack_struct
from tillhouse.llm.vocabulary import Vocabulary

_TOKEN_SCHEMA = "token_ids array<int>, token_starts array<int>, token_ends array<int>"


def encode(
    documents: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and each token's character offsets, ``token_starts`` and ``token_ends``.

    Offsets are zero-based code point indices with exclusive ends. Null and empty strings produce empty arrays, and
    text is never truncated. All rows are preserved, including duplicates. Columns with the same names are overwritten.
    """
    tokenize_udf = make_arrow_udf(
        documents.sparkSession, partial(_tokenize_batch, vocabulary), _TOKEN_SCHEMA
    )
    return unpack_struct(
        documents, tokenize_udf(text_or_empty(text_column)), _TOKEN_SCHEMA
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each array of token ids, adding the exact ``decoded_bytes`` and ``decoded_text``.

    Bytes are concatenated before UTF-8 decoding, so characters that span tokens are restored. If an array starts or
    ends mid-character, the text contains U+FFFD and the bytes retain the partial character. A null array is treated as
    empty, and a null or unknown id becomes U+FFFD. All rows are preserved. Columns with the same names are overwritten.
    """
    decoded_bytes = make_arrow_udf(df.sparkSession, vocabulary.decode, "binary")(
        named(ids_column)
    )
    return df.withColumns(
        {
            "decoded_bytes": decoded_bytes,
            "decoded_text": make_valid_utf8(decoded_bytes.cast("string")),
        }
    )


def _tokenize_batch(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    ids = vocabulary.encode(texts)
    starts, ends = vocabulary.offsets(texts, ids)
    return make_struct_array(token_ids=ids, token_starts=starts, token_ends=ends)
