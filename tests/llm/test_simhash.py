"""SimHash fingerprints and connected components match brute force, and the covering code misses no pairs."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, table
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows
from tillhouse.llm import jobs
from tillhouse.llm.covering import HammingCode, find_near_duplicate_pairs
from tillhouse.llm.simhash import find_near_duplicates
from tillhouse.session import create_small_df


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= 2:
            groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    docs = [(doc_id, value) for (doc_id, _), value in zip(rows, fingerprints)]
    min_ids = {
        v: min((i for i, w in docs if w in group and i is not None), default=None)
        for v, group in groups.items()
    }
    return sort_rows(
        (doc_id, f"{value:016x}", min_ids[value]) for doc_id, value in docs
    )


def test_job_matches_brute_force(spark, sample_dir, sample_documents):
    expected = brute_force_dedup(
        [(row["doc_id"], row["text"]) for row in sample_documents]
    )
    assert collect_sorted_rows(jobs.simhash_dedup(spark, sample_dir)) == expected


def test_handles_edge_case_rows_and_transitive_near_duplicates(spark):
    words = generate_text(4, 1_500).split()
    rows = [
        *EDGE_CASE_ROWS,
        *((200 + offset, " ".join(words[offset:])) for offset in range(40)),
    ]
    expected = brute_force_dedup(rows)
    component_fingerprints = [
        int(value, 16) for _, value, component in expected if component == 200
    ]
    assert (
        max(
            (left ^ right).bit_count()
            for left, right in combinations(component_fingerprints, 2)
        )
        > 2
    )
    assert collect_sorted_rows(find_near_duplicates(table(spark, rows))) == expected


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("length", "distance"), [(7, 2), (15, 3), (31, 2), (36, 1), (63, 2)]
)
def test_finds_each_near_duplicate_pair_exactly_once(spark, length, distance):
    rng, values = random.Random(length), {0, -1, -(2**63), 1}
    for _ in range(40):
        centre = rng.getrandbits(64)
        neighbours = (
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
            for _ in range(8)
        )
        values |= {value - 2**63 for value in neighbours}
    expected = [
        (a, b)
        for a, b in combinations(sorted(values), 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    fingerprints = create_small_df(spark, zip(values), "fingerprint long")
    assert (
        collect_sorted_rows(
            find_near_duplicate_pairs(fingerprints, distance, HammingCode(length))
        )
        == expected
    )


@pytest.mark.parametrize(("length", "distance"), [(15, 3), (31, 2), (36, 1), (61, 2)])
def test_splits_skewed_anchors_without_missing_or_duplicate_pairs(
    spark, length, distance
):
    rng = random.Random(length)
    centre = rng.getrandbits(64)
    variable_bits = [0, 9, 20, 33, 37, 43, 50, 58, 61, 62, 63]
    dense_cluster = {
        centre ^ sum(rng.getrandbits(1) << bit for bit in variable_bits)
        for _ in range(700)
    }
    isolated_pairs = {
        value ^ mask
        for value in (rng.getrandbits(64) for _ in range(20))
        for mask in (0, 1 << 40)
    }
    values = sorted(value - 2**63 for value in dense_cluster | isolated_pairs)
    expected = [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    pairs = find_near_duplicate_pairs(
        create_small_df(spark, zip(values), "fingerprint long"),
        distance,
        HammingCode(length),
        3,
    )
    assert "mask" in get_physical_plan(pairs)
    assert collect_sorted_rows(pairs) == expected


def test_each_fingerprint_maps_to_exactly_one_codeword(spark):
    fingerprints = spark.range(2**7).toDF("fingerprint")
    assignments = collect_sorted_rows(HammingCode(7).homes(fingerprints))
    assert sorted(value for _, value in assignments) == list(range(2**7))
    assert len({anchor for anchor, _ in assignments}) == 2**4
    assert all((anchor ^ value).bit_count() <= 1 for anchor, value in assignments)


def test_codeword_count_scales_with_corpus_size():
    for n_fingerprints in (0, 10**6, 10**9, 10**11):
        code = HammingCode.for_size(n_fingerprints)
        assert 2 ** (code.length - code.checks) > n_fingerprints
