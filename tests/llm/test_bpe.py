"""Test that BPE token ids match tiktoken and tokenizers on full texts, and that decoding round-trips."""

import base64
import hashlib
import os
import sys
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, table
from tests.support import sort_rows, collect_sorted_rows
from tillhouse.llm import bpe, jobs
from tillhouse.llm.vocabulary import Vocabulary

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [
    *" \n\t\r\x85\xa0\u2003\u3000'.1aAé×漢😀\u0301\x00\x1f",
    "  ",
    "'s",
    "'ll",
    "the",
    "aaa",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8", max_codepoint=0x3000)
    ).map("".join)
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(jobs.MULTILINGUAL_VOCABULARY)


@pytest.fixture(scope="module")
def by_ranks():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], jobs.MULTILINGUAL_VOCABULARY)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_job_matches_tiktoken(spark, sample_dir, sample_documents, by_ranks):
    def build_expected_row(row: dict) -> tuple:
        ids = by_ranks(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        return row["doc_id"], len(ids), *digests, len(row["text"])

    assert collect_sorted_rows(jobs.bpe_round_trip(spark, sample_dir)) == sort_rows(
        map(build_expected_row, sample_documents)
    )


def test_edge_case_rows_round_trip(spark, vocabulary, by_ranks):
    decoded_df = bpe.decode(
        bpe.encode(table(spark, EDGE_CASE_ROWS), vocabulary), vocabulary
    )
    expected = [
        (doc_id, text or "", by_ranks(text or ""), "extra")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert collect_sorted_rows(
        decoded_df.select("doc_id", "decoded_text", "token_ids", "score")
    ) == sort_rows(expected)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_arbitrary_texts_match_tiktoken_and_round_trip(vocabulary, by_ranks, texts):
    ids = vocabulary.encode(pa.array(["before", *texts], pa.string())[1:])
    assert ids.to_pylist() == list(map(by_ranks, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_tokenization_matches_tiktoken_for_all_assigned_characters(
    vocabulary, by_ranks
):
    characters = [
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if char.isprintable() or char.isspace()
    ]
    text = "".join(f" {char}'s" for char in characters)
    assert vocabulary.encode(pa.array([text]))[
        0
    ].values.to_numpy().tolist() == by_ranks(text)


def test_ids_and_offsets_match_tokenizers_library():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.PACKING_VOCABULARY)
    )
    tokenizer.encode_special_tokens = True
    texts = ["".join(FRAGMENTS), "", "naïve 😀漢字 end\n\n", " ".join(FRAGMENTS)]
    vocabulary = Vocabulary.load(jobs.PACKING_VOCABULARY)
    encodings = [tokenizer.encode(text) for text in texts]
    ids = vocabulary.encode(pa.array(texts))
    starts, ends = (
        offsets.to_pylist() for offsets in vocabulary.offsets(pa.array(texts), ids)
    )
    assert ids.to_pylist() == [encoding.ids for encoding in encodings]
    assert [list(zip(*spans)) for spans in zip(starts, ends)] == [
        encoding.offsets for encoding in encodings
    ]


def test_decode_preserves_bytes_of_partial_characters(spark, vocabulary, by_ranks):
    ids = by_ranks("a𐍈")
    tokens_df = table(
        spark,
        enumerate([ids[:-1], ids[-1:], None, [None, -1, 10**6]]),
        "doc_id long, token_ids array<long>",
    )
    decoded_df = bpe.decode(tokens_df, vocabulary)
    head_row, tail_row, null_row, invalid_row = collect_sorted_rows(
        decoded_df.select("doc_id", "decoded_bytes", "decoded_text")
    )
    assert (head_row[1] + tail_row[1]).decode() == "a𐍈"
    assert [head_row[2], null_row[2], invalid_row[2]] == ["a\ufffd", "", "\ufffd" * 3]


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load("word_bpe_49k.json")


def test_handles_empty_input(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(table(spark, []), vocabulary), vocabulary).collect() == []
    )
