"""Post recommendations using collaborative filtering on reactions.

Each person is assigned to a few clusters by MinHash of their full history, so the probability that two
people share a cluster is the Jaccard similarity of their posts (Das et al., "Google News
Personalization", 2007). Every training reaction counts toward each of that person's clusters. A post's
score for a person is its largest share of the reactions in any of their clusters, with popularity as
the fallback. Training and inference both use a fixed number of rows per reaction, regardless of
history length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.dates import integer_divide
from leadflow.functions.rules import is_person_on_post
from leadflow.models import ModelResult, report_metrics
from leadflow.operators.dedupe import top_per_key
from leadflow.operators.joins import lookup, match, union_by_name
from leadflow.operators.sequences import with_global_row_number, with_neighbours
from leadflow.scratch import materialize, materialize_with_metrics

_MIN_POSTS_FOR_HOLDOUT = 3

# Added to a cluster's reaction count so that a few coincidental reactions do not produce a high score.
_SHRINKAGE = 20

# A cluster's posts are ranked best first and joined in pages of this size.
_PAGE_SIZE = 8


def recommend_posts(
    reactions: DataFrame, folder: str, top_k: int = 10, num_hashes: int = 4
) -> ModelResult:
    """Return each person's ``top_k`` posts outside their training history, ranked by ``place``.

    A person belongs to up to ``num_hashes`` clusters. The last post of each person with three or more
    is held out of training. Reports how many held-out posts are recommended, alongside the hit count
    of a baseline that recommends the most popular posts to everyone.
    """
    interactions = materialize(
        reactions.filter(is_person_on_post())
        .groupBy("profile_link", "post_url")
        .agg(F.min("seq").alias("seq"))
    )
    has_holdout = F.count("*") >= _MIN_POSTS_FOR_HOLDOUT
    # Use a person's first ``seq`` as their ID, and a post's popularity rank as its ID.
    person_stats = interactions.groupBy("profile_link").agg(
        F.min("seq").alias("person"),
        F.when(has_holdout, F.max("seq")).alias("hidden_seq"),
        (F.count("*") - has_holdout.cast("int") + top_k).alias("depth"),
    )
    history, counts = materialize_with_metrics(
        lookup(interactions, person_stats, "profile_link").withColumn(
            "hidden", F.col("seq").eqNullSafe(F.col("hidden_seq"))
        ),
        hidden=F.count_if("hidden"),
    )
    posts, post_count = _rank_by_popularity(history.filter("NOT hidden"))
    indexed_history = materialize(
        match(history, posts, "post_url").select(
            "person", "post", "seq", "depth", "hidden"
        )
    )
    train_df = indexed_history.filter("NOT hidden")
    people = history.filter(F.col("seq") == F.col("person"))

    # A person has ``depth - top_k`` training posts, so their ``top_k`` unseen posts are in the first ``depth`` of any ranking.
    max_popularity_rank = F.least("depth", F.lit(post_count))
    popular = people.select(
        "person", F.explode(F.sequence(F.lit(1), max_popularity_rank)).alias("post")
    )
    top_posts = materialize(
        _top_unseen_posts(
            union_by_name(get_neighbourhood_top_posts(train_df, num_hashes), popular),
            train_df,
            top_k,
        )
    )

    with_urls = lookup(
        lookup(top_posts, people.select("person", "profile_link"), "person"),
        posts,
        "post",
    )
    result = with_urls.select("profile_link", "place", "post_url")
    return report_metrics(
        result,
        folder,
        hidden=counts["hidden"],
        **_count_hits(indexed_history, top_posts, top_k),
    )


def get_neighbourhood_top_posts(train_df: DataFrame, num_hashes: int) -> DataFrame:
    """Return ``person``, ``post`` and ``score`` for roughly the top ``depth`` posts in each of a person's clusters."""
    # A cluster's ID is the post with the lowest hash among its members' posts.
    min_hash_posts = [
        F.min_by("post", F.xxhash64(F.concat_ws(":", F.lit(seed), "post")))
        for seed in range(num_hashes)
    ]
    assignments = train_df.groupBy("person", "depth").agg(
        F.array_distinct(F.array(*min_hash_posts)).alias("circles")
    )
    members = materialize(
        assignments.select("person", "depth", F.explode("circles").alias("circle"))
    )
    cluster_posts = match(train_df.select("person", "post"), members, "person").groupBy(
        "circle", "post"
    )
    cluster_posts = materialize(cluster_posts.agg((-F.count("*")).alias("rarity")))
    totals = cluster_posts.groupBy("circle").agg(
        F.count("*").alias("posts"), (-F.sum("rarity")).alias("reactions")
    )
    pages = with_neighbours(
        cluster_posts, ["circle"], ["rarity", "post"], ["post"]
    ).select(
        "circle",
        integer_divide(F.col("position") - 1, _PAGE_SIZE).alias("page"),
        "post",
        "rarity",
    )
    last_page = integer_divide(F.least("depth", "posts") - 1, _PAGE_SIZE)
    required_pages = match(members, totals, "circle").withColumn(
        "page", F.explode(F.sequence(F.lit(0), last_page))
    )
    score = -F.col("rarity") / (F.col("reactions") + _SHRINKAGE)
    return match(required_pages, pages, ["circle", "page"]).select(
        "person", "post", score.alias("score")
    )


def _rank_by_popularity(train_df: DataFrame) -> tuple[DataFrame, int]:
    ranked = with_global_row_number(
        train_df.groupBy("post_url").count(), F.desc("count"), "post_url"
    )
    posts, counts = materialize_with_metrics(
        ranked.select("post_url", F.col("place").alias("post")), n=F.count("*")
    )
    return posts, counts["n"]


def _top_unseen_posts(
    candidates: DataFrame, train_df: DataFrame, top_k: int
) -> DataFrame:
    unseen = (
        union_by_name(candidates, train_df.select("person", "post", "seq"))
        .groupBy("person", "post")
        .agg(F.max("score").alias("score"), F.count("seq").alias("known"))
        .filter("known = 0")
    )
    return top_per_key(unseen, ["person"], [F.desc("score"), "post"], top_k).select(
        "person", "post", "place"
    )


def _count_hits(
    indexed_history: DataFrame, top_posts: DataFrame, top_k: int
) -> dict[str, int]:
    """Count model and popularity baseline hits on held-out posts.

    A held-out post is a baseline hit if fewer than ``top_k`` eligible posts outrank it.
    """
    targets = indexed_history.filter("hidden").select(
        "person", F.col("post").alias("target")
    )
    is_train = F.isnull("place")
    outcomes = (
        match(
            union_by_name(
                indexed_history.filter("NOT hidden").select("person", "post"), top_posts
            ),
            targets,
            "person",
        )
        .groupBy("person", "target")
        .agg(
            F.bool_or(F.col("post") == F.col("target")).alias("hit"),
            F.count_if(is_train & (F.col("post") < F.col("target"))).alias("skipped"),
        )
    )
    is_popularity_hit = F.col("target") - F.col("skipped") <= top_k
    hits, popularity_hits = outcomes.select(
        F.count_if("hit"), F.count_if(is_popularity_hit)
    ).first()
    return {"hits": hits, "popularity_hits": popularity_hits}
