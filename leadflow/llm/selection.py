"""Select one representative document per group and filter the corpus while minimizing shuffled text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.operators.dedupe import first_per_key
from leadflow.operators.joins import absent_from, lookup
from leadflow.scratch import materialize, materialize_with_metrics

# Maximum number of rows in the Bloom filter built by ``split_by_ids``. Each row holds two longs.
_SCREEN_WORDS = 1 << 20


def select_representatives(rows: DataFrame, group_col: str) -> DataFrame:
    """Add ``keep_id`` (the group's minimum ``doc_id``), ``group_size`` and ``kept`` to ``rows``.

    Null ids sort last. Exactly one row per group is kept, even if its id is duplicated. Groups are
    partially aggregated before the shuffle and joined back in a way that lets Spark split skewed groups.
    """
    indexed_df = materialize(rows.withColumn("_row", F.monotonically_increasing_id()))
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_row")
    group_stats = indexed_df.groupBy(group_col).agg(
        F.min(sort_key).alias("_first"), F.count("*").alias("_size")
    )
    return lookup(indexed_df, group_stats.filter("_size > 1"), group_col).select(
        *rows.columns,
        F.coalesce("_first.doc_id", "doc_id").alias("keep_id"),
        F.coalesce("_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("_first._row") == F.col("_row"), F.lit(True)).alias("kept"),
    )


def split_by_ids(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those whose ``doc_id`` is definitely not in ``ids`` and the rest.

    Uses a Bloom filter of at most 64 Mbit, regardless of the number of ids. As the filter saturates,
    more false positives land in the second DataFrame, which adds work but never affects correctness.
    """
    id_hash = F.xxhash64("doc_id")
    word_index = F.pmod(id_hash, F.lit(_SCREEN_WORDS))
    first_bit, second_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(id_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (40, 50)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = materialize(
        ids.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    joined_df = rows.join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    might_contain = F.coalesce("_bits", F.lit(0)).bitwiseAND(mask) == mask
    return joined_df.filter(~might_contain).select(rows.columns), joined_df.filter(
        might_contain
    ).select(rows.columns)


def filter_representatives(
    docs: DataFrame,
    decisions_df: DataFrame,
    id_col: str,
    key: str,
    key_func: Callable[[Column], Column],
) -> DataFrame:
    """Return the rows of ``docs`` flagged as ``kept`` in ``decisions_df``, which has one row per input row.

    Matching on id is almost always sufficient. When rows sharing an id have conflicting ``kept``
    flags, ``key_func`` recomputes ``key`` from each row as an additional join key. Among rows with
    the same id and key, the one whose JSON serialization sorts first is kept.
    """
    status_by_id = decisions_df.groupBy("doc_id").agg(
        F.bool_and("kept").alias("safe"), F.bool_or("kept").alias("disputed")
    )
    dropped_ids, metrics = materialize_with_metrics(
        status_by_id.filter("NOT safe").drop("safe"), disputed=F.count_if("disputed")
    )
    unmatched_df, candidates_df = split_by_ids(
        docs.select(F.col(id_col).alias("doc_id"), F.struct("*").alias("row")),
        dropped_ids,
    )
    result_df = unmatched_df.unionByName(
        absent_from(candidates_df, dropped_ids, "doc_id", null_is_key=True)
    ).select("row")
    if metrics["disputed"]:
        conflicts_df = lookup(
            candidates_df, dropped_ids, "doc_id", null_is_key=True
        ).filter("disputed")
        deduped_df = first_per_key(
            conflicts_df.withColumn(key, key_func(F.col("row"))),
            ["doc_id", key],
            F.to_json("row"),
        )
        kept_keys = decisions_df.filter("kept").select("doc_id", key, "kept")
        result_df = result_df.union(
            lookup(deduped_df, kept_keys, ["doc_id", key], null_is_key=True)
            .filter("kept")
            .select("row")
        )
    return result_df.select("row.*")
