"""SimHash near-duplicate detection: link documents whose 64-bit fingerprints have a small Hamming distance.

Two fingerprints within distance ``d`` match exactly on at least one of any ``d + 1`` disjoint bands
of bits, so only fingerprints that share a band are compared. Oversized buckets are split the same
way, using the bits that still vary within them. No matches are lost, and no task receives an
oversized bucket. Buckets are then searched using bit planes; see ``bitslice``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from leadflow.functions import ColumnOrName
from leadflow.llm.bitslice import build_bucket_edges
from leadflow.llm.selection import select_representatives, filter_representatives
from leadflow.llm.text import map_texts, iter_chunks
from leadflow.operators.components import connected_components
from leadflow.operators.joins import absent_from, lookup, match, union_by_name
from leadflow.scratch import materialize, materialize_with_metrics

_SEED = 42
_BYTE_OFFSETS = np.arange(0, 8 * 256, 256)
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text column as a long.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` words, joined by spaces, is
    hashed with XXH64. A bit is set if it is set in more than half of the hashes. A text with fewer
    words is treated as a single shingle. Null text and text with no words have fingerprint zero.
    """

    def hash_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [_compute_simhash(data, shingle_words) for data in texts], pa.int64()
        )

    return map_texts(hash_batch, "long", text)


def find_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``group_size`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the minimum id in the connected component, and the row with that id is kept.

    Null, empty and blank texts form one group. Null ids sort last. Identical rows are treated like
    any other duplicates, and exactly one is kept. Other columns are ignored, and empty input
    produces empty output.
    """
    fingerprints = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            fingerprint(text_col, shingle_words).alias("fingerprint"),
        )
    )
    roots = cluster_fingerprints(fingerprints.select("fingerprint"), max_distance)
    clustered_df = lookup(fingerprints, roots, "fingerprint").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    return select_representatives(clustered_df, "root").select(
        "doc_id",
        "fingerprint",
        F.col("keep_id").alias("component_id"),
        "group_size",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, preserving all input columns regardless of name."""
    decisions_df = find_near_duplicates(
        docs,
        id_col=id_col,
        text_col=text_col,
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    return filter_representatives(
        docs,
        decisions_df,
        id_col,
        "fingerprint",
        lambda row: fingerprint(row[text_col], shingle_words),
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = 4096
) -> DataFrame:
    """Map each non-root ``fingerprint`` to its ``root``, the minimum fingerprint in its connected component.

    Edges connect fingerprints that differ in at most ``max_distance`` bits. Buckets with more than
    ``bucket_rows`` fingerprints are split, which affects only performance.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15")
    # Below this size, a bucket may have too few varying bits for a split to make progress.
    bucket_rows = max(bucket_rows, 2**max_distance)
    bucketed_df = _assign_buckets(
        materialize(fingerprints.distinct()), max_distance + 1, bucket_rows
    )
    sorted_df = bucketed_df.repartition("bucket").sortWithinPartitions("bucket")
    edges = sorted_df.mapInArrow(
        partial(_find_partition_edges, radius=max_distance), "high long, low long"
    )
    return connected_components(edges).toDF("fingerprint", "root")


def _assign_buckets(
    fingerprints: DataFrame, n_bands: int, bucket_rows: int
) -> DataFrame:
    """Return ``(bucket, fingerprint)`` rows where near duplicates share a bucket of at most ``bucket_rows`` rows."""
    masks = np.array(
        [sum(1 << bit for bit in range(band, 64, n_bands)) for band in range(n_bands)],
        np.uint64,
    )
    pending_df = fingerprints.withColumns(
        {"bucket": F.lit(0), "masks": F.lit(masks.view(np.int64))}
    )
    completed_dfs = []
    while True:
        bucketed_df = pending_df.select(
            "bucket", "fingerprint", F.explode("masks").alias("mask")
        ).select(
            F.xxhash64(
                "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
            ).alias("bucket"),
            "fingerprint",
        )
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        bucket_stats = bucketed_df.groupBy("bucket").agg(
            F.count("*").alias("rows"), varying_bits.alias("varying")
        )
        oversized_df = bucket_stats.filter(F.col("rows") > bucket_rows).select(
            "bucket", _split_mask("varying", n_bands).alias("masks")
        )
        oversized_df, metrics = materialize_with_metrics(
            oversized_df, buckets=F.count("*")
        )
        if not metrics["buckets"]:
            return union_by_name(*completed_dfs, bucketed_df)
        completed_dfs.append(absent_from(bucketed_df, oversized_df, "bucket"))
        pending_df = materialize(match(bucketed_df, oversized_df, "bucket"))


def _split_mask(mask_col: str, n_bands: int) -> Column:
    """Distribute the set bits of ``mask_col`` round-robin across ``n_bands`` masks."""
    powers_of_two = F.lit(
        (np.uint64(1) << np.arange(64, dtype=np.uint64)).view(np.int64)
    )
    set_bits = F.filter(powers_of_two, lambda bit: F.col(mask_col).bitwiseAND(bit) != 0)

    def build_band_mask(band: int) -> Column:
        band_bits = F.filter(set_bits, lambda _, index: index % n_bands == band)
        return F.aggregate(
            band_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.array(*map(build_band_mask, range(n_bands)))


def _find_partition_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from a partition sorted by bucket, buffering each batch's last bucket until it is complete."""
    buckets = fingerprints = np.empty(0, np.int64)
    for batch in filter(len, batches):
        buckets = np.concatenate([buckets, batch["bucket"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        tail_start = np.searchsorted(buckets, buckets[-1])
        yield pa.record_batch(
            list(
                build_bucket_edges(
                    buckets[:tail_start], fingerprints[:tail_start], radius
                )
            ),
            ["high", "low"],
        )
        buckets = buckets[tail_start:]
        fingerprints = fingerprints[tail_start:]
    if len(buckets):
        yield pa.record_batch(
            list(build_bucket_edges(buckets, fingerprints, radius)), ["high", "low"]
        )


def _compute_simhash(data: bytes, shingle_words: int) -> int:
    byte_counts = np.zeros(8 * 256, np.int64)
    n_shingles = 0
    for shingles in _iter_shingle_chunks(data, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        byte_counts += np.bincount(
            (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS).ravel(),
            minlength=8 * 256,
        )
        n_shingles += len(hashes)
    bit_counts = byte_counts.reshape(8, 256) @ _BITS_OF_BYTE
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def _iter_shingle_chunks(data: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield the text's shingles one chunk at a time."""
    buffer, has_full_shingle = [], False
    for chunk in iter_chunks(data):
        buffer += chunk.lower().split()
        if len(buffer) >= shingle_words:
            yield map(
                b" ".join, zip(*[buffer[start:] for start in range(shingle_words)])
            )
            buffer, has_full_shingle = buffer[len(buffer) - shingle_words + 1 :], True
    if buffer and not has_full_shingle:
        yield iter([b" ".join(buffer)])
