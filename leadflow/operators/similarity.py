"""Exact similarity joins that use lossless candidate filtering to avoid comparing all pairs."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.dates import integer_divide
from leadflow.operators.dedupe import top_per_key
from leadflow.operators.graph import BipartiteGraph
from leadflow.operators.joins import lookup, many_to_many_join
from leadflow.scratch import materialize


def find_common_neighbour_pairs(graph: BipartiteGraph, min_shared: int) -> DataFrame:
    """Find pairs of right nodes with at least ``min_shared`` common neighbours.

    Returns pairs ``name_a < name_b`` with their ``shared`` neighbour count and ``jaccard`` similarity.

    Each right node excludes its ``min_shared - 1`` highest-degree neighbours (``held``). A qualifying
    pair must share a neighbour that is not excluded by both nodes, so only those generate candidates.
    A supernode therefore generates no candidates, but still counts towards ``shared``.
    """
    edges = materialize(
        graph.edges().filter(
            (F.col("left_degree") > 1) & (F.col("right_degree") >= min_shared)
        )
    )
    top_neighbours = top_per_key(
        edges, ["right_node"], [F.desc("left_degree"), "left_node"], min_shared - 1
    )
    excluded = top_neighbours.groupBy("right_node").agg(
        F.collect_list("left_node").alias("held")
    )
    flagged_edges = lookup(edges, excluded, "right_node").withColumn(
        "held", F.coalesce("held", F.array())
    )
    flagged_edges = flagged_edges.withColumn(
        "is_held", F.array_contains("held", F.col("left_node"))
    )
    endpoint = F.struct("right_node", "right_degree", "held", "is_held")
    candidates = many_to_many_join(
        flagged_edges.filter(~F.col("is_held")).select(
            "left_node", endpoint.alias("one")
        ),
        flagged_edges.select("left_node", endpoint.alias("other")),
        "left_node",
    ).filter(
        F.col("other.is_held") | (F.col("one.right_node") < F.col("other.right_node"))
    )
    pairs = (
        candidates.groupBy(
            F.least("one.right_node", "other.right_node").alias("a"),
            F.greatest("one.right_node", "other.right_node").alias("b"),
        )
        .agg(
            (
                F.count("*")
                + F.max(F.size(F.array_intersect("one.held", "other.held")))
            ).alias("shared"),
            F.max(F.col("one.right_degree") + F.col("other.right_degree")).alias(
                "degrees"
            ),
        )
        .filter(F.col("shared") >= min_shared)
    )
    names = graph.side(graph.right).select("node", "name")
    named_pairs = lookup(
        lookup(pairs, names.toDF("a", "name_a"), "a"), names.toDF("b", "name_b"), "b"
    )
    jaccard = F.col("shared") / (F.col("degrees") - F.col("shared"))
    return named_pairs.select("name_a", "name_b", "shared", jaccard.alias("jaccard"))


def jaccard_similarity_join(token_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs ``name_a < name_b`` whose token sets have a Jaccard ``similarity`` of at least ``threshold``.

    ``token_sets`` has a unique ``name`` and an array of distinct ``tokens``. This uses prefix filtering:
    with tokens sorted by ascending frequency, similar sets must share two tokens in their prefixes.
    Only those sets are compared, so frequent tokens do not generate candidates. See Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection" (2008), and Wang et al., "Can We Beat the
    Prefix Filtering?" (2012).
    """
    sorted_df = materialize(
        _sort_tokens_by_frequency(token_sets).withColumn(
            "set_no", F.monotonically_increasing_id()
        )
    )
    # Minimum overlap of two similar sets, as a fraction of the sum of their sizes.
    min_overlap = threshold / (1 + threshold)
    signature_matches = many_to_many_join(
        _prefix_signatures(sorted_df, threshold).toDF(
            "signature", "a", "size_a", "reach_a"
        ),
        _prefix_signatures(sorted_df, 2 * min_overlap).toDF(
            "signature", "b", "size_b", "reach_b"
        ),
        "signature",
    )
    candidates = (
        signature_matches.filter(F.array("size_b", "b") < F.array("size_a", "a"))
        .filter(
            F.least("reach_a", "reach_b")
            >= _ceil_fraction(F.col("size_a") + F.col("size_b"), min_overlap)
        )
        .select("a", "b")
        .distinct()
    )
    for side in "ab":
        full_sets = sorted_df.select("set_no", "name", "tokens").toDF(
            side, f"name_{side}", f"tokens_{side}"
        )
        candidates = lookup(candidates, full_sets, side)
    intersection_size = F.size(F.array_intersect("tokens_a", "tokens_b"))
    total_size = F.size("tokens_a") + F.size("tokens_b")
    return candidates.filter(
        intersection_size >= _ceil_fraction(total_size, min_overlap)
    ).select(
        F.least("name_a", "name_b").alias("name_a"),
        F.greatest("name_a", "name_b").alias("name_b"),
        (intersection_size / (total_size - intersection_size)).alias("similarity"),
    )


def join_within_one_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ``(text, other)`` pairs with a Levenshtein ``distance`` of at most one.

    ``left`` has the single column ``text``, and ``right`` has the single column ``other``. Matching
    strings are equal after deleting at most one character from each, so distinct strings are joined
    on their deletion variants. The number of strings per variant is bounded by the number of possible
    single-character insertions.
    """

    def to_variants(df: DataFrame, column: str) -> DataFrame:
        positions = df.distinct().select(
            column, F.explode(F.sequence(F.lit(1), F.length(column) + 1)).alias("cut")
        )
        return positions.select(
            column, F.xxhash64(F.overlay(column, F.lit(""), "cut", 1)).alias("variant")
        )

    pairs = (
        to_variants(left, "text")
        .join(to_variants(right, "other"), "variant")
        .select("text", "other")
        .distinct()
    )
    return pairs.withColumn("distance", F.levenshtein("text", "other", 1)).filter(
        F.col("distance") >= 0
    )


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    """Compute ``ceil(count * fraction)`` using exact integer arithmetic."""
    return integer_divide(
        count.cast("bigint") * fraction.numerator + fraction.denominator - 1,
        fraction.denominator,
    )


def _sort_tokens_by_frequency(token_sets: DataFrame) -> DataFrame:
    tokens = token_sets.select("name", F.explode("tokens").alias("token"))
    tokens_with_counts = lookup(tokens, tokens.groupBy("token").count(), "token")
    sorted_tokens = F.sort_array(F.collect_list(F.struct("count", "token")))
    return tokens_with_counts.groupBy("name").agg(
        sorted_tokens["token"].alias("tokens")
    )


def _prefix_signatures(sorted_df: DataFrame, min_overlap: Fraction) -> DataFrame:
    """Generate a signature for each token pair that could be the first two shared with a similar set.

    ``min_overlap`` is the fraction of the set that must be shared. The last column (``reach``) is an
    upper bound on the number of shared tokens for that signature. An index just past the end of the
    array yields null, which lets sets match when they need only one common token.
    """
    size = F.size("tokens")
    max_index = (size - _ceil_fraction(size, min_overlap) + 1).cast("int")
    return (
        sorted_df.withColumn("second", F.explode(F.sequence(F.lit(1), max_index)))
        .withColumn("first", F.explode(F.slice("tokens", 1, F.col("second"))))
        .select(
            F.xxhash64("first", F.get("tokens", "second")),
            "set_no",
            size,
            size - F.col("second") + 1,
        )
    )
