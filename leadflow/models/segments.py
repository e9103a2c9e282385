"""Cluster the leads' free-text headlines into segments for tailored outreach."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions import with_optimizer_barrier
from leadflow.functions.text import words
from leadflow.models import ModelResult, report_metrics
from leadflow.models.features import with_hashed_features
from leadflow.operators.dedupe import top_per_key
from leadflow.scratch import materialize, materialize_with_metrics
from leadflow.sinks.table import Table

_NUM_HASH_FEATURES = 1 << 15
_NUM_TOP_WORDS = 8


def segment_occupations(
    contacts: DataFrame, folder: str, num_segments: int = 12, seed: int = 0
) -> ModelResult:
    """Return the ``contacts`` count and ``segment`` for each distinct headline with at least one word.

    Headlines are encoded as L2-normalized bag-of-words vectors and clustered with k-means. Each
    segment's size and top words are written to the ``segments`` table in ``folder``. Reports the
    ratio of within-cluster to total sum of squares.
    """
    headlines = (
        contacts.groupBy("occupation")
        .agg(F.count_distinct("profile_link").alias("contacts"))
        .withColumn("words", with_optimizer_barrier(words("occupation")))
        .filter(F.size("words") > 0)
    )
    hashed = with_hashed_features(
        headlines, F.col("words"), _NUM_HASH_FEATURES, "flags"
    )
    vectors, counts = materialize_with_metrics(
        Normalizer(inputCol="flags", outputCol="features")
        .transform(hashed)
        .drop("flags"),
        rows=F.count("*"),
    )
    # Spark's k-means fails if k exceeds the number of distinct vectors.
    num_clusters = vectors.select("features").distinct().limit(num_segments).count()
    if num_clusters > 1:
        assignments = (
            KMeans(k=num_clusters, seed=seed, predictionCol="segment", tol=0.01)
            .fit(vectors)
            .transform(vectors)
        )
    else:
        assignments = vectors.withColumn("segment", F.lit(0))
    summary, unexplained_variance_ratio = _summarize_segments(
        assignments, counts["rows"]
    )
    Table(contacts.sparkSession, f"{folder}/segments", summary.schema).replace(summary)
    return report_metrics(
        assignments.select("occupation", "contacts", "segment"),
        folder,
        spread_left=unexplained_variance_ratio,
    )


def _summarize_segments(
    assignments: DataFrame, row_count: int
) -> tuple[DataFrame, float | None]:
    sizes = assignments.groupBy("segment").agg(
        F.count("*").alias("occupations"), F.sum("contacts").alias("contacts")
    )
    weights = materialize(
        assignments.select(
            "segment",
            F.explode("words").alias("word"),
            (1 / F.sqrt(F.size("words"))).alias("weight"),
        )
        .groupBy("segment", "word")
        .agg(F.sum("weight").alias("weight"))
        # ``sizes`` has one row per segment, so it is safe to broadcast.
        .join(F.broadcast(sizes), "segment")
    )
    summary = (
        top_per_key(weights, ["segment"], [F.desc("weight"), "word"], _NUM_TOP_WORDS)
        .groupBy("segment", "occupations", "contacts")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "word")))["word"].alias(
                "leading_words"
            )
        )
    )
    # For n unit vectors that sum to s, the sum of squared distances to their centroid is n - |s|^2 / n.
    per_word = weights.groupBy("word").agg(
        F.sum(F.col("weight") ** 2 / F.col("occupations")).alias("by_segment"),
        (F.sum("weight") ** 2 / row_count).alias("overall"),
    )
    return (
        summary,
        per_word.select(
            F.try_divide(row_count - F.sum("by_segment"), row_count - F.sum("overall"))
        ).first()[0],
    )
