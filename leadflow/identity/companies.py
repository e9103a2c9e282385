"""Resolve companies that appear under multiple URLs, names or spellings."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import blank_to_null, company_key, trigrams
from leadflow.operators.components import cluster_by_shared_keys
from leadflow.operators.joins import lookup, union_by_name
from leadflow.operators.similarity import jaccard_similarity_join
from leadflow.scratch import materialize


def cluster_company_urls(reactions: DataFrame, companies: DataFrame) -> DataFrame:
    """Cluster company URLs that are connected, directly or transitively, by shared company ids."""
    pairs = materialize(
        _ids_and_urls(reactions, companies)
        .filter(F.isnotnull("company_url"))
        .distinct()
    )
    pairs_with_id = pairs.filter(F.isnotnull("company_id"))
    url_clusters = materialize(
        cluster_by_shared_keys(
            pairs.select("company_url").distinct(),
            pairs_with_id,
            "company_url",
            ["company_id"],
        )
    )
    id_counts = (
        lookup(pairs_with_id, url_clusters, "company_url")
        .groupBy("cluster")
        .agg(F.count_distinct("company_id").alias("ids"))
    )
    return lookup(url_clusters, id_counts, "cluster").select(
        "company_url",
        F.col("cluster").alias("cluster_url"),
        F.col("cluster_size").alias("urls"),
        F.coalesce("ids", F.lit(0)).alias("ids"),
    )


def find_similar_ids(
    reactions: DataFrame, companies: DataFrame, threshold: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Return all pairs of company ids whose trigram sets have a Jaccard similarity of at least ``threshold``."""
    ids = (
        _ids_and_urls(reactions, companies)
        .select(F.col("company_id").alias("name"))
        .distinct()
    )
    trigram_sets = ids.filter(F.length("name") >= 3).withColumn(
        "tokens", trigrams("name")
    )
    return jaccard_similarity_join(trigram_sets, threshold).toDF(
        "id_a", "id_b", "similarity"
    )


def _ids_and_urls(reactions: DataFrame, companies: DataFrame) -> DataFrame:
    company_reactions = reactions.filter(
        F.isnotnull("company_name") | F.isnotnull("company_url")
    )
    scraped_pairs = company_reactions.select(
        company_key("company_name").alias("company_id"), "company_url"
    )
    all_pairs = union_by_name(
        scraped_pairs, companies.select("company_id", "company_url")
    )
    return all_pairs.withColumn("company_id", blank_to_null("company_id"))
