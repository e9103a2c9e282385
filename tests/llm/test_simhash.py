import random
import re
import string

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from leadflow import schemas
from leadflow.llm import queries, simhash
from leadflow.llm.bitslice import to_bit_planes, find_close_pairs, build_bucket_edges
from tests.helpers import make_df, rows, values
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    stored,
    with_conflicting_columns,
)


def compute_reference_fingerprint(text: str | None, shingle_length: int = 3) -> int:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + shingle_length])
        for i in range(max(len(words) - shingle_length + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def compute_reference_components(
    fingerprints: dict[int, int], radius: int
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component, using brute-force pairwise comparison."""
    roots = {}
    for start in sorted(fingerprints):
        frontier = [] if start in roots else [start]
        roots.setdefault(start, start)
        for node in frontier:
            for other in fingerprints.keys() - roots.keys():
                if (
                    (fingerprints[node] ^ fingerprints[other]) % 2**64
                ).bit_count() <= radius:
                    roots[other] = start
                    frontier.append(other)
    return roots


def make_clustered_fingerprints(seed: int, count: int, num_clusters: int) -> np.ndarray:
    """Generate distinct fingerprints using random walks that flip one to four bits per step."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(num_clusters)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return np.array(list(dict.fromkeys(fingerprints)), np.uint64)


def test_fingerprints_and_components_match_brute_force(spark, corpus_dir):
    fingerprints = {
        doc["doc_id"]: compute_reference_fingerprint(doc["text"])
        for doc in stored(corpus_dir, "documents")
    }
    roots = compute_reference_components(fingerprints, 2)
    assert any(
        fingerprints[doc_id] != fingerprints[root] for doc_id, root in roots.items()
    )
    actual = rows(
        queries.near_copies(spark, corpus_dir), "doc_id", "fingerprint", "component_id"
    )
    assert actual == sorted(
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    )


@pytest.mark.parametrize("length", [1, 5])
def test_fingerprint_supports_custom_shingle_lengths(spark, long_text, length):
    texts = [*EDGE_CASE_TEXTS, long_text]
    actual = rows(
        documents(spark, enumerate(texts)),
        "doc_id",
        simhash.fingerprint("text", length),
    )
    assert [value % 2**64 for _, value in actual] == [
        compute_reference_fingerprint(text, length) for text in texts
    ]


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 10**6), st.integers(2, 200), st.integers(0, 9))
def test_bit_plane_search_finds_exactly_the_pairs_within_hamming_radius(
    seed, count, radius
):
    fingerprints = make_clustered_fingerprints(seed, count, 2)
    starts = np.arange(len(fingerprints) - 1)
    actual = find_close_pairs(
        fingerprints,
        to_bit_planes(fingerprints),
        starts,
        np.full(len(starts), len(fingerprints)),
        radius,
    )
    expected = np.nonzero(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius, 1)
    )
    assert sorted(zip(*actual)) == sorted(zip(*expected))


def test_links_within_buckets_and_emits_one_edge_per_fingerprint():
    src, dst = build_bucket_edges(
        np.array([1, 1, 1, 1, 2, 3, 3]), np.array([3, 1, 2, 0, 4, 3, 7]), 2
    )
    assert dict(zip(src, dst)) == {1: 0, 2: 0, 3: 0, 7: 0}


def test_splitting_oversized_buckets_preserves_components(spark):
    fingerprints = make_clustered_fingerprints(1, 900, 3).view(np.int64).tolist()
    df = make_df(
        spark,
        schemas.struct(fingerprint=schemas.LONG),
        [{"fingerprint": value} for value in fingerprints],
    )
    assert (
        max(
            values(
                simhash._assign_buckets(df, 3, 20).groupBy("bucket").count(), "count"
            )
        )
        <= 20
    )
    roots = compute_reference_components({value: value for value in fingerprints}, 2)
    components_df = simhash.cluster_fingerprints(df, 2, bucket_rows=20)
    assert dict(rows(components_df)) == {
        value: root for value, root in roots.items() if value != root
    }


def test_dedup_keeps_one_row_per_cluster_with_duplicate_rows_and_null_or_shared_ids(
    spark,
):
    text, other_text = prose(1, 3000), prose(2)
    records = [
        (5, text),
        (5, text),
        (None, text.upper()),
        (7, text + " more"),
        (7, other_text),
        (9, None),
        (8, " "),
    ]
    docs_df = with_conflicting_columns(documents(spark, records))
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df) == [
        (*row, None, None, None, *CONFLICTING_COLUMNS)
        for row in [(5, text), (7, other_text), (8, " ")]
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(simhash.find_near_duplicates(documents(spark, []))) == []
