"""Entry points that run the models on a dataset folder. Each writes artifacts and metrics to shared scratch storage."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from leadflow.models import linkless, qualification, recommendations, revenue, segments
from leadflow.scratch import new_scratch_path
from leadflow.sources.dataset import Dataset

# Rows at or after these cutoffs are held out for testing.
QUALIFICATION_CUTOFF = datetime(2025, 3, 10, tzinfo=timezone.utc)
REVENUE_CUTOFF = datetime(2025, 6, 9, tzinfo=timezone.utc)


def lead_qualification_model(
    spark: SparkSession, data_dir: str, train_before: datetime = QUALIFICATION_CUTOFF
) -> DataFrame:
    """Train a lead qualification model on the sales team's decisions and score every CRM contact."""
    data = Dataset(spark, data_dir)
    folder = new_scratch_path(spark, "qualification")
    return qualification.train_and_score(
        data["crm_contacts"], data["engagements"], train_before, folder
    ).rows


def revenue_estimates(
    spark: SparkSession, data_dir: str, train_before: datetime = REVENUE_CUTOFF
) -> DataFrame:
    """Estimate each known organization's annual revenue from its other attributes."""
    responses = Dataset(spark, data_dir)["org_responses"]
    return revenue.estimate_revenue(
        responses, train_before, new_scratch_path(spark, "revenue")
    ).rows


def occupation_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored leads' headlines into twelve segments for tailored outreach."""
    contacts = Dataset(spark, data_dir)["stored_contacts"]
    return segments.segment_occupations(
        contacts, new_scratch_path(spark, "segments")
    ).rows


def post_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten posts to each person using collaborative filtering on reactions."""
    reactions = Dataset(spark, data_dir)["engagements"]
    return recommendations.recommend_posts(
        reactions, new_scratch_path(spark, "recommendations")
    ).rows


def identify_linkless_engagers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reactions without a profile link to known people by name, headline and posts."""
    data = Dataset(spark, data_dir)
    return linkless.match_unlinked_reactions(
        data["engagements"],
        data["stored_contacts"],
        new_scratch_path(spark, "linkless"),
    ).rows
