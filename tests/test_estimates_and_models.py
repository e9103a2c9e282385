"""Validate approximate queries against exact results and evaluate models on held-out data."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from leadflow.catalog import named_queries
from leadflow.functions.sql import IS_PERSON, utc_date, utc_week
from leadflow.identity.queries import approx_seen_filter
from leadflow.models import linkless, qualification, recommendations, revenue, segments
from leadflow.models.queries import QUALIFICATION_CUTOFF, REVENUE_CUTOFF
from leadflow.reports.queries import approx_sync_latency
from leadflow.schemas import DOUBLE, struct
from leadflow.sinks.table import Table
from leadflow.sources.dataset import Dataset
from tests.helpers import rows, run_sql, arrow_to_tuples, values


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def sample(spark, sample_dir):
    return Dataset(spark, sample_dir)


def test_latency_percentiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    exact_sql = f"""
        SELECT {utc_week("sent")} AS week, list_sort(list((epoch_us(sent) - epoch_us(seen)) // 1000000))
        FROM (SELECT profile_link, min(scraped_at) AS seen FROM engagements GROUP BY 1)
        JOIN (SELECT record_key, min(sent_at) AS sent FROM delivery_log WHERE op = 'create' AND status = 201 GROUP BY 1)
            ON profile_link = record_key AND sent >= seen
        GROUP BY week ORDER BY week
    """
    weeks = zip(
        rows(approx_sync_latency(spark, any_dir)),
        arrow_to_tuples(run_sql(exact_sql, any_dir)),
        strict=True,
    )
    for (week, lead_count, *percentiles), (expected_week, latencies) in weeks:
        assert (week, lead_count) == (expected_week, len(latencies))
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            ranks = range(
                bisect_left(latencies, value) + 1, bisect_right(latencies, value) + 1
            )
            assert any(
                abs(rank - quantile * lead_count) <= 1 + lead_count / 1000
                for rank in ranks
            )


def test_seen_filter_has_no_false_negatives_and_few_false_positives(spark, any_dir):
    data = Dataset(spark, any_dir)
    stored, scraped = (
        set(values(data[name], "profile_link")) - {None}
        for name in ("stored_contacts", "engagements")
    )
    results = rows(approx_seen_filter(spark, any_dir))
    positives = {link for link, maybe_seen in results if maybe_seen}
    assert [link for link, _ in results] == sorted(scraped)
    assert positives >= stored & scraped
    assert len(positives - stored) <= 2 + len(scraped - stored) / 100


def test_qualification_meets_auc_threshold_and_saved_model_reproduces_scores(
    spark, data_root, tmp_path
):
    data = Dataset(spark, str(data_root / "sf0.1"))
    contacts_df = data["crm_contacts"]
    reactions_df = data["engagements"]
    result = qualification.train_and_score(
        contacts_df, reactions_df, QUALIFICATION_CUTOFF, str(tmp_path)
    )
    neg_scores, pos_scores = (
        sorted(
            values(result.rows.filter(f"split = 'test' AND label = {label}"), "score")
        )
        for label in (0, 1)
    )
    auc = fmean(
        (bisect_left(neg_scores, score) + bisect_right(neg_scores, score)) / 2
        for score in pos_scores
    ) / len(neg_scores)
    assert auc >= 0.75
    metrics_df = Table(
        spark, f"{tmp_path}/quality", struct(area_under_roc=DOUBLE)
    ).read()
    assert values(metrics_df, "area_under_roc") == [pytest.approx(auc, abs=0.005)]

    unlabeled_df = contacts_df.drop("social_stage", "social_outreached", "modified_at")
    assert rows(qualification.score(unlabeled_df, reactions_df, str(tmp_path))) == rows(
        result.rows, "vid", "score"
    )


def test_qualification_ignores_test_set_labels(spark, awkward_dir, tmp_path):
    data = Dataset(spark, awkward_dir)
    contacts_df = data["crm_contacts"]
    stage = F.when(
        F.col("created_at") < F.lit(QUALIFICATION_CUTOFF), F.col("social_stage")
    ).otherwise("Won")
    scores = [
        dict(rows(qualification.train_and_score(*inputs).rows, "vid", "score"))
        for inputs in [
            (contacts_df, data["engagements"], QUALIFICATION_CUTOFF, f"{tmp_path}/a"),
            (
                contacts_df.withColumn("social_stage", stage),
                data["engagements"],
                QUALIFICATION_CUTOFF,
                f"{tmp_path}/b",
            ),
        ]
    ]
    assert scores[0] == pytest.approx(scores[1])
    assert list(scores[0]) == values(contacts_df, "vid") and all(
        0 < score < 1 for score in scores[0].values()
    )


def test_revenue_estimates_outperform_median_baseline(sample, tmp_path):
    result = revenue.estimate_revenue(
        sample["org_responses"], REVENUE_CUTOFF, str(tmp_path)
    )
    baseline = median(values(result.rows.filter("split = 'train'"), "annual_revenue"))
    test_rows = rows(result.rows.filter("split = 'test'"), "annual_revenue", "estimate")
    log_error = fmean(
        abs(math.log(estimate / actual)) for actual, estimate in test_rows
    )
    assert len(test_rows) >= 40 and log_error <= 0.5 * fmean(
        abs(math.log(baseline / actual)) for actual, _ in test_rows
    )
    assert result.quality["log_error"] == pytest.approx(log_error)


def test_revenue_estimates_are_positive_despite_missing_values(spark, any_dir):
    estimates = values(named_queries()["revenue_estimates"](spark, any_dir), "estimate")
    assert estimates and all(0 < estimate < math.inf for estimate in estimates)


def spread(word_sets) -> float:
    vector_sum = Counter()
    for words in word_sets:
        vector_sum.update(dict.fromkeys(words, len(words) ** -0.5))
    return len(word_sets) - sum(weight**2 for weight in vector_sum.values()) / len(
        word_sets
    )


def test_segments_reduce_variance_and_match_their_summaries(spark, sample, tmp_path):
    result = segments.segment_occupations(sample["stored_contacts"], str(tmp_path))
    members = defaultdict(list)
    for occupation, segment in rows(result.rows, "occupation", "segment"):
        members[segment].append(frozenset(re.findall(r"[^\W\d_]+", occupation.lower())))
    all_word_sets = [words for group in members.values() for words in group]
    unexplained_ratio = sum(map(spread, members.values())) / spread(all_word_sets)
    assert sorted(members) == list(range(12)) and unexplained_ratio <= 0.85
    assert sum(len(set(group)) for group in members.values()) == len(set(all_word_sets))
    assert result.quality["spread_left"] == pytest.approx(unexplained_ratio)

    summaries = rows(
        spark.read.parquet(f"{tmp_path}/segments/snapshot-*"),
        "segment",
        "occupations",
        "leading_words",
    )
    assert {segment: size for segment, size, _ in summaries} == {
        key: len(group) for key, group in members.items()
    }
    assert all(
        set(words) <= frozenset().union(*members[segment])
        for segment, _, words in summaries
    )


def test_distinct_occupations_get_separate_segments_when_fewer_than_segment_count(
    spark, awkward_dir
):
    assignments = dict(
        rows(
            named_queries()["occupation_segments"](spark, awkward_dir),
            "occupation",
            "segment",
        )
    )
    assert (
        len(assignments) == 5
        and assignments["Analyst"] == assignments[" analyst\t"] != assignments["Chef"]
    )


def test_recommendations_and_hit_counts_match_reference_implementation(
    spark, any_dir, sample_dir, tmp_path
):
    history_sql = f"""
        SELECT profile_link, list(post_url ORDER BY seq) FROM (
            SELECT profile_link, post_url, min(seq) AS seq FROM engagements
            WHERE {IS_PERSON} AND post_url IS NOT NULL GROUP BY ALL
        ) GROUP BY ALL
    """
    histories = dict(arrow_to_tuples(run_sql(history_sql, any_dir)))
    held_out = {
        person: posts.pop() for person, posts in histories.items() if len(posts) >= 3
    }
    popularity = Counter(post for posts in histories.values() for post in posts)
    ranked_posts = sorted(popularity, key=lambda post: (-popularity[post], post))
    post_ranks = {post: rank for rank, post in enumerate(ranked_posts, 1)}

    def get_minhash_post(posts, salt):
        return min(
            posts,
            key=lambda post: xxh64_intdigest(f"{salt}:{post_ranks[post]}".encode(), 42)
            ^ 2**63,
        )

    buckets = {
        person: {get_minhash_post(posts, salt) for salt in range(4)}
        for person, posts in histories.items()
    }
    post_counts_by_bucket = defaultdict(Counter)
    for person, posts in histories.items():
        for bucket in buckets[person]:
            post_counts_by_bucket[bucket].update(posts)

    expected, hits, popularity_hits = [], 0, 0
    for person, posts in histories.items():
        scores = Counter()
        for post_counts in map(post_counts_by_bucket.get, buckets[person]):
            total = post_counts.total()
            scores |= {
                post: count / (total + 20) for post, count in post_counts.items()
            }
        candidates = [post for post in ranked_posts if post not in posts]
        top_posts = sorted(candidates, key=scores.__getitem__, reverse=True)[:10]
        expected += [(person, rank, post) for rank, post in enumerate(top_posts, 1)]
        hits += held_out.get(person) in top_posts
        popularity_hits += held_out.get(person) in candidates[:10]

    result = recommendations.recommend_posts(
        Dataset(spark, any_dir)["engagements"], str(tmp_path)
    )
    assert rows(result.rows) == sorted(expected)
    assert result.quality == {
        "hidden": len(held_out),
        "hits": hits,
        "popularity_hits": popularity_hits,
    }
    assert any_dir != sample_dir or hits >= 1.5 * popularity_hits


@pytest.mark.parametrize("history", [100, 400])
def test_candidate_count_scales_linearly_with_interactions(spark, history):
    interactions_df = spark.range(50 * history).selectExpr(
        "id % 50 AS person",
        "(id % 50 * 37 + id div 50) % 2000 AS post",
        f"{history + 10} AS depth",
    )
    assert (
        recommendations.get_neighbourhood_top_posts(interactions_df, 4).count()
        <= 5 * interactions_df.count()
    )


def test_recovers_masked_profile_links(sample, tmp_path):
    reactions_df = sample["engagements"]
    is_masked = F.expr(f"{IS_PERSON} AND pmod(hash(seq), 20) = 0")
    true_links = dict(rows(reactions_df.filter(is_masked), "seq", "profile_link"))
    masked_df = reactions_df.withColumn(
        "profile_link", F.when(~is_masked, F.col("profile_link"))
    )
    result = linkless.match_unlinked_reactions(
        masked_df, sample["stored_contacts"], str(tmp_path)
    )

    def normalize_link(link):
        return link.strip().lower().split("?")[0].rstrip("/")

    matches = {
        seq: link
        for seq, link in rows(result.rows, "seq", "profile_link")
        if link and seq in true_links
    }
    num_correct = sum(
        normalize_link(link) == normalize_link(true_links[seq])
        for seq, link in matches.items()
    )
    assert (
        num_correct >= 0.98 * len(matches)
        and num_correct >= 0.9 * len(true_links) > 400
    )
    assert result.quality["precision"] >= 0.98 and result.quality["recall"] >= 0.9
    unlinked_df = masked_df.filter(
        "profile_link IS NULL AND company_name IS NULL AND company_url IS NULL"
    )
    assert values(result.rows, "seq") == values(unlinked_df, "seq")


def test_people_with_same_name_are_disambiguated_by_headline_or_left_unmatched(
    sample, dataset, tmp_path
):
    # Append these synthetic people to the sample so that the model has training data.
    profiles = [("in/chef", "Chef"), ("in/pilot", "Pilot")]
    profiles += [(None, headline) for headline in ("pilot ", None, "Baker", "Baker")]
    same_name_records = [
        {"seq": -seq, "name": "Sam Twin", "profile_link": link, "occupation": headline}
        for seq, (link, headline) in enumerate(profiles, 1)
    ]
    reactions_df = sample["engagements"].union(
        dataset(engagements=same_name_records)["engagements"]
    )
    result_df = linkless.match_unlinked_reactions(
        reactions_df, sample["stored_contacts"], str(tmp_path)
    ).rows.filter("seq < 0")
    assert rows(result_df, "seq", "profile_link") == [
        (-6, None),
        (-5, None),
        (-4, None),
        (-3, "in/pilot"),
    ]
    assert len(set(values(result_df, "engager"))) == 3


def test_shared_blocking_key_selects_most_frequent_person_as_candidate(spark):
    records = [
        (1, 7, "known"),
        (2, 7, "known"),
        (3, 7, "known"),
        (4, 8, "known"),
        (5, None, "open"),
    ]
    reactions_df = spark.createDataFrame(
        records, "seq long, person long, role string"
    ).withColumn("clues", F.array(F.lit(1)))
    assert rows(
        linkless._build_candidates(reactions_df),
        "seq",
        "candidate",
        "by_name_share",
        "by_name_rarity",
    ) == [(5, 7, 0.75, 0.5)]


@pytest.mark.parametrize(
    "name",
    [name for name, query in named_queries().items() if ".models." in query.__module__],
)
def test_models_handle_empty_tables(spark, empty_dir, name):
    assert named_queries()[name](spark, empty_dir).isEmpty()
