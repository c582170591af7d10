"""Test that every token is packed exactly once, sequences need little padding, and the pattern search is optimal."""

import os
import zlib
from collections import Counter
from itertools import groupby, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table
from tests.support import sort_rows, collect_sorted_rows
from tillhouse.llm import jobs
from tillhouse.llm.cutting_stock import (
    find_best_pattern,
    plan_splits,
    plan_bins,
    solve_relaxation,
)
from tillhouse.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_pieces_to_sequences,
)
from tillhouse.llm.vocabulary import Vocabulary
from tillhouse.session import create_small_df

PIECE_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(jobs.PACKING_VOCABULARY)


def expected_pieces(rows: list[tuple], max_length: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.PACKING_VOCABULARY)
    )
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = [
            (start, ids[start : start + max_length])
            for start in range(0, len(ids), max_length)
        ]
        pieces += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(ids), chunk.tolist())
            for start, chunk in chunks
        ]
    return sort_rows(pieces)


def sequence_lengths(pieces_df, max_length: int) -> list[int]:
    """Return each sequence's length, asserting that it fits and that ids and offsets are contiguous from 0."""
    lengths = []
    for sequence_id, pieces in groupby(
        collect_sorted_rows(pieces_df.select("sequence_id", "offset", "length")),
        lambda row: row[0],
    ):
        assert sequence_id == len(lengths)
        lengths.append(0)
        for _, offset, length in pieces:
            assert offset == lengths[-1]
            lengths[-1] += length
    assert max(lengths) <= max_length
    return lengths


def test_job_packs_every_token_with_little_padding(spark, sample_dir, sample_documents):
    pieces_df = jobs.sequence_packing(spark, sample_dir)
    expected = expected_pieces(
        [(row["doc_id"], row["text"]) for row in sample_documents], 2048
    )
    assert pieces_df.columns == [*PIECE_COLUMNS, "sequence_id", "offset"]
    assert collect_sorted_rows(pieces_df.select(PIECE_COLUMNS)) == [
        piece[:-1] for piece in expected
    ]
    assert np.mean(sequence_lengths(pieces_df, 2048)) > 0.99 * 2048


def test_job_computes_checksums_from_packed_token_ids(spark, tmp_path, monkeypatch):
    # Simulate data loss by dropping the first token id of each piece.
    def pack_with_token_loss(*args, **kwargs):
        pieces_df = pack_documents(*args, **kwargs)
        return pieces_df.withColumn(
            "token_ids", F.slice("token_ids", 2, jobs.SEQUENCE_LENGTH)
        )

    rows = [(1, generate_text(1)), (2, generate_text(2, 3_000)), (3, None)]
    table(spark, rows).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    monkeypatch.setattr(jobs, "pack_documents", pack_with_token_loss)
    expected = [
        (doc_id, start, length - 1, zlib.crc32(np.array(ids[1:], "<u4")), doc_tokens)
        for doc_id, start, length, _, doc_tokens, ids in expected_pieces(rows, 2048)
    ]
    assert (
        collect_sorted_rows(
            jobs.sequence_packing(spark, str(tmp_path)).select(PIECE_COLUMNS)
        )
        == expected
    )


def test_edge_case_rows_round_trip_through_sequences(spark, vocabulary):
    pieces_df = pack_documents(
        table(spark, EDGE_CASE_ROWS), vocabulary, 1_001, end_id=1
    )
    assert collect_sorted_rows(
        pieces_df.select(*PIECE_COLUMNS, "token_ids")
    ) == expected_pieces(EDGE_CASE_ROWS, 1_001)
    sequences = {
        row[0]: row[1]
        for row in collect_sorted_rows(assemble_sequences(pieces_df, 1_001, pad_id=0))
    }
    assert len(sequences) == len(sequence_lengths(pieces_df, 1_001))
    for sequence_id, offset, ids in collect_sorted_rows(
        pieces_df.select("sequence_id", "offset", "token_ids")
    ):
        assert sequences[sequence_id][offset : offset + len(ids)] == ids


@pytest.mark.parametrize("n_words", [700, 1_100, 1_800])
def test_splits_documents_when_dominant_length_packs_poorly(spark, vocabulary, n_words):
    rows = list(
        enumerate(
            [" ".join(["one", "two", "red", "sea", "old"] * (n_words // 5))] * 400
            + [None, generate_text(1)]
        )
    )
    expected_ids = {piece[0]: piece[-1] for piece in expected_pieces(rows, 2048)}
    pieces_df = pack_documents(table(spark, rows), vocabulary, 2048, end_id=1)
    assert np.mean(sequence_lengths(pieces_df, 2048)) > 0.97 * 2048

    reassembled_ids = {doc_id: [] for doc_id in expected_ids}
    for doc_id, start, length, checksum, doc_tokens, ids in collect_sorted_rows(
        pieces_df.select(*PIECE_COLUMNS, "token_ids")
    ):
        assert (start, length, doc_tokens) == (
            len(reassembled_ids[doc_id]),
            len(ids),
            len(expected_ids[doc_id]),
        )
        assert checksum == zlib.crc32(np.array(ids, "<u4"))
        reassembled_ids[doc_id] += ids
    assert reassembled_ids == expected_ids


def test_splits_only_sizes_that_cause_excess_padding():
    def build_plan(counts: dict[int, int]) -> list:
        return plan_bins(np.array([counts.get(size, 0) for size in range(1, 65)]))

    assert plan_splits(build_plan({36: 1_000, 64: 50, 32: 50}), 0.02) == {36: 32}
    assert plan_splits(build_plan({36: 1_000}), 1) == {}
    assert plan_splits(build_plan({36: 1_000, 28: 990}), 0.02) == {}
    assert (
        plan_splits(build_plan({36: 1}), 0.02)
        == plan_splits(build_plan({}), 0.02)
        == {}
    )


@pytest.mark.parametrize("capacity", [64, 100])
def test_splits_bound_padding_for_every_dominant_size(capacity):
    def apply_splits(size: int, splits: dict[int, int]) -> list[int]:
        return (
            [splits[size], *apply_splits(size - splits[size], splits)]
            if size in splits
            else [size]
        )

    def build_plan(sizes: list[int]) -> list:
        return plan_bins(10_000 * np.bincount(sizes, minlength=capacity + 1)[1:])

    for size in range(1, capacity + 1):
        n_bins = sum(
            count
            for _, count in build_plan(
                apply_splits(size, plan_splits(build_plan([size]), 0.02))
            )
        )
        assert 10_000 * size >= (0.98 * n_bins - 1) * capacity


def test_pads_sequences_unless_length_is_power_of_two(spark):
    schema = "sequence_id long, offset long, length long, token_ids array<int>"
    pieces_df = create_small_df(
        spark, [(0, 2, 1, [7]), (0, 0, 2, [5, 6]), (1, 0, 4, [1, 2, 3, 4])], schema
    )
    assert collect_sorted_rows(assemble_sequences(pieces_df, 6, pad_id=0)) == [
        (0, [5, 6, 7, 0, 0, 0], [2, 1]),
        (1, [1, 2, 3, 4], [4]),
    ]


def test_packs_repeated_piece_lengths_optimally(spark):
    # Greedy largest-first packing would need 1,100 sequences.
    lengths = Counter({51: 600, 27: 600, 26: 600, 23: 1_200}).elements()
    assigned_df = assign_pieces_to_sequences(
        create_small_df(spark, enumerate(lengths), "n long, length long"), 100, ["n"]
    )
    assert sequence_lengths(assigned_df, 100) == [100] * 900


@pytest.mark.parametrize("seed", range(6))
def test_plans_meet_demand_and_stay_close_to_lp_relaxation(seed):
    rng = np.random.default_rng(seed)
    sizes = np.arange(1, 61)
    demand = (
        rng.integers(0, 10 ** (1 + 2 * seed), 60)
        * (rng.random(60) < 0.5)
        * (sizes < 45)
    )
    plan, (patterns, bin_counts) = plan_bins(demand), solve_relaxation(demand)
    assert (sum(pattern * count for pattern, count in plan) == demand).all()
    assert all(pattern @ sizes <= 60 for pattern, _ in plan)
    assert np.allclose(bin_counts @ patterns, demand)
    assert sum(count for _, count in plan) <= bin_counts.sum() + 3


def test_knapsack_solver_matches_brute_force():
    for prices in np.random.default_rng(0).normal(0.3, 0.5, (20, 7)) * np.arange(1, 8):
        patterns = np.array(
            list(product(*(range(7 // size + 1) for size in range(1, 8))))
        )
        feasible_patterns = patterns[patterns @ np.arange(1, 8) <= 7]
        assert find_best_pattern(prices) @ prices == pytest.approx(
            (feasible_patterns @ prices).max()
        )


def test_handles_empty_input(spark, vocabulary):
    assert pack_documents(table(spark, []), vocabulary, 64, end_id=1).collect() == []
