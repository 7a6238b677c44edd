"""Tests for SimHash fingerprints and near-duplicate groups, checked against a reference implementation."""

from itertools import combinations
from random import Random

import pytest
import xxhash

from brinelab.llm import queries, simhash
from tests.llm.support import corpus, lower, edge_case_rows, generate_prose, split
from tests.support import brute_force
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, collect_rows, read_table_rows


def fingerprint(text):
    words = split(lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    bit_columns = zip(
        *[
            f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}"
            for shingle in shingles
        ]
    )
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(shingles)] for column in bit_columns
        ),
        2,
    )


def cluster_fingerprints(fingerprints, radius):
    return brute_force.connected_components(
        fingerprints,
        lambda a: [b for b in fingerprints if (a ^ b).bit_count() <= radius],
    )


def expected_groups(documents):
    rows = [(doc_id, fingerprint(text)) for doc_id, text, *_ in documents]
    for group in cluster_fingerprints({value for _, value in rows}, 3):
        members = [row for row in rows if row[1] in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((doc_id, f"{value:016x}", min_doc_id) for doc_id, value in members)


@pytest.mark.parametrize(
    ("radius", "settled"), [(0, 0), (1, 0), (2, 0), (3, 0), (3, -(2**20))]
)
def test_masks_cover_all_bit_differences_within_radius(radius, settled):
    masks = simhash.covering_masks(radius, settled)
    free_bits = [1 << bit for bit in range(64) if not settled >> bit & 1]
    assert all(
        any(not mask & sum(bits) for mask in masks)
        for bits in combinations(free_bits, radius)
    )
    assert all(mask != settled and mask & settled == settled for mask in masks)


@pytest.mark.parametrize(("radius", "bucket_size"), [(3, 1024), (3, 8), (1, 2)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, radius, bucket_size
):
    rng = Random(0)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(40, 64), rng.randrange(8)))
        for _ in range(500)
    ]
    fingerprints = {rng.choice(centres) ^ mask for mask in flip_masks}
    fingerprints_df = make_df(
        spark,
        [((value + 2**63) % 2**64 - 2**63,) for value in fingerprints],
        "fingerprint bigint",
    )
    edges = {
        (a % 2**64, b % 2**64)
        for a, b in collect_rows(
            simhash.build_similarity_edges(fingerprints_df, radius, bucket_size)
        )
    }
    components = brute_force.connected_components(
        fingerprints,
        lambda a: [b for b in fingerprints if (a, b) in edges or (b, a) in edges],
    )
    assert sorted(map(sorted, components)) == sorted(
        map(sorted, cluster_fingerprints(fingerprints, radius))
    )


def test_query_matches_brute_force(spark, corpus_dir):
    expected = expected_groups(read_table_rows(corpus_dir, "documents"))
    assert_same_rows(queries.near_duplicate_groups(spark, corpus_dir), expected)


def test_handles_edge_case_and_empty_tables(odd, empty):
    groups = collect_rows(simhash.near_duplicate_groups(odd))
    actual = [
        (doc_id, f"{value % 2**64:016x}", min_doc_id)
        for doc_id, value, min_doc_id in groups
    ]
    assert_same_rows(actual, expected_groups(edge_case_rows()))
    assert simhash.near_duplicate_groups(empty).isEmpty()


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rng = Random(1)
    text = generate_prose(rng, 20_000)
    unrelated_text = generate_prose(rng, 50)
    documents_df = corpus(
        spark, [unrelated_text, f"{text} more", text, text.replace("a", "A"), None, " "]
    )
    deduplicated_df = simhash.drop_near_duplicates(documents_df.union(documents_df))
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(0, unrelated_text), (1, f"{text} more"), (4, None)],
    )
