"""Bit-sliced Hamming distance search over the fingerprint buckets of a single task.

Each block of 64 consecutive fingerprints is stored as 64 words, where word ``p`` holds bit ``p`` of
every fingerprint. A single XOR compares one query bit against the whole block, and a few more
bitwise operations update all 64 distance counters in parallel.
"""

from __future__ import annotations

import numpy as np

_LANES = 64
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
_PLANES_PER_CHECK = 8
_COMPARISON_BATCH_SIZE = 1 << 14


def build_bucket_edges(
    buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(high, low)`` edges spanning the connected components of same-bucket pairs within ``radius``.

    Rows in the same bucket must be contiguous. Pairs are merged with union-find as they are found,
    so each fingerprint yields at most one edge, to the smallest fingerprint in its component.
    """
    ends = np.append(np.flatnonzero(buckets[1:] != buckets[:-1]) + 1, len(buckets))
    ends = np.repeat(ends, np.diff(ends, prepend=0))
    queries = np.flatnonzero(np.arange(1, len(buckets) + 1) < ends)
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    if len(queries):
        values = fingerprints.view(np.uint64)
        planes = to_bit_planes(values)
        batch_ids = (
            np.cumsum((ends[queries] - queries) // _LANES + 1) // _COMPARISON_BATCH_SIZE
        )
        for batch in np.split(queries, np.flatnonzero(np.diff(batch_ids)) + 1):
            left, right = find_close_pairs(values, planes, batch, ends[batch], radius)
            _union(roots, node_indices[left], node_indices[right])
    roots = _find_roots(roots, np.arange(len(nodes)))
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


def to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: bit ``lane`` of ``planes[p, block]`` is bit ``p`` of ``values[64 * block + lane]``."""
    blocks = _bits(np.pad(values, (0, -len(values) % _LANES))).reshape(-1, _LANES, 64)
    return np.packbits(
        np.ascontiguousarray(blocks.transpose(2, 0, 1)), axis=2, bitorder="little"
    ).view("<u8")[..., 0]


def find_close_pairs(
    values: np.ndarray,
    planes: np.ndarray,
    queries: np.ndarray,
    ends: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs ``(query, other)`` within Hamming distance ``radius``, where ``query < other < end``."""
    query, block, active_mask = _get_candidate_blocks(queries, ends)
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    counter_bits = max(radius.bit_length(), 1)
    bias = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(query), _ALL if bias >> bit & 1 else 0, np.uint64)
        for bit in range(counter_bits)
    ]
    for first_plane in range(0, 64, _PLANES_PER_CHECK):
        query_values = values[query]
        for plane in range(first_plane, first_plane + _PLANES_PER_CHECK, 2):
            diff_a, diff_b = (
                planes[p][block] ^ (query_values >> p & 1) * _ALL
                for p in (plane, plane + 1)
            )
            counters[0], carry = _carry_save(counters[0], diff_a, diff_b)
            for bit in range(1, counter_bits):
                counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
            active_mask &= ~carry
        candidates = np.flatnonzero(active_mask)
        query, block, active_mask, *counters = (
            column[candidates] for column in (query, block, active_mask, *counters)
        )
        if not len(candidates):
            break
    match_idx, lane = np.nonzero(_bits(active_mask))
    return query[match_idx], block[match_idx] * _LANES + lane


def _get_candidate_blocks(
    queries: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each query with every block containing later rows of its bucket, plus a lane mask for those rows."""
    first_block = (queries + 1) // _LANES
    counts = (ends - 1) // _LANES - first_block + 1
    query = np.repeat(queries, counts)
    end = np.repeat(ends, counts)
    block = np.repeat(first_block - (np.cumsum(counts) - counts), counts) + np.arange(
        len(query)
    )
    skip_low = np.maximum(query + 1 - block * _LANES, 0).astype(np.uint64)
    skip_high = np.maximum((block + 1) * _LANES - end, 0).astype(np.uint64)
    return query, block, (_ALL << skip_low) & (_ALL >> skip_high)


def _carry_save(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits in each lane and return the sum and carry bits."""
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the root of each node, applying path halving to ``parents`` in place."""
    while not np.array_equal(parent_nodes := parents[nodes], nodes):
        parents[nodes] = parents[parent_nodes]
        nodes = parents[nodes]
    return nodes


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the trees of each pair under the smaller root."""
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        disjoint = left != right
        left, right = (
            np.maximum(left, right)[disjoint],
            np.minimum(left, right)[disjoint],
        )
        np.minimum.at(parents, left, right)
