"""Entry points that run the reports on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.reports import histories, posts, sales
from leadflow.scratch import new_scratch_path
from leadflow.sinks.table import Table
from leadflow.sources.dataset import Dataset


def post_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each post's reach, first-time engager count and most common reaction."""
    dataset = Dataset(spark, data_dir)
    return posts.performance(dataset["engagements"], dataset["post_links"])


def post_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each post's leads at every funnel stage, from the warehouse through the CRM to qualified and won."""
    dataset = Dataset(spark, data_dir)
    return posts.funnel(
        dataset["stored_contacts"], dataset["stored_posts"], dataset["crm_contacts"]
    )


def lead_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute qualified leads to posts using first-touch, last-touch and linear models."""
    dataset = Dataset(spark, data_dir)
    return posts.attribution(dataset["engagements"], dataset["crm_contacts"])


def account_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize contacts, reactions and funding per organization, for account-based selling."""
    dataset = Dataset(spark, data_dir)
    return sales.account_rollup(
        dataset["crm_contacts"], dataset["org_responses"], dataset["engagements"]
    )


def outreach_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 uncontacted people per scraping account, ranked by recent engagement."""
    dataset = Dataset(spark, data_dir)
    return sales.outreach_shortlist(dataset["engagements"], dataset["crm_contacts"])


def reactions_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly reactions by the sales stage that each person was in when they reacted."""
    dataset = Dataset(spark, data_dir)
    return sales.reactions_by_stage(
        dataset["engagements"], dataset["crm_contacts"], dataset["crm_changes"]
    )


def approx_sync_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly percentiles of the latency from first reaction to lead creation."""
    dataset = Dataset(spark, data_dir)
    return sales.sync_latency(dataset["engagements"], dataset["delivery_log"])


def crm_stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each lead stayed in each sales stage."""
    return histories.stage_history(Dataset(spark, data_dir)["crm_changes"])


def occupation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each person's headline over time to detect job changes."""
    return histories.occupation_history(Dataset(spark, data_dir)["engagements"])


def funding_round_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find organizations whose funding stage changed between lookups, and count their CRM contacts."""
    dataset = Dataset(spark, data_dir)
    return histories.funding_changes(dataset["org_responses"], dataset["crm_contacts"])


def company_follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse follower count strings and compute each company page's follower growth."""
    return histories.follower_growth(Dataset(spark, data_dir)["engagements"])
