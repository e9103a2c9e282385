"""Entity resolution queries that run on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.identity import companies, employers, people
from leadflow.operators import bloom
from leadflow.scratch import new_scratch_path
from leadflow.sinks.table import Table
from leadflow.sources.dataset import Dataset


def crm_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate CRM contacts by shared emails and profile links."""
    return people.find_duplicate_contacts(Dataset(spark, data_dir)["crm_contacts"])


def crm_merge_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the surviving contact and merged values for each cluster of duplicate CRM contacts."""
    return people.build_merge_plan(Dataset(spark, data_dir)["crm_contacts"])


def match_unlinked_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest warehouse profiles for manually entered CRM contacts, allowing one typo in the name."""
    dataset = Dataset(spark, data_dir)
    return people.suggest_profile_matches(
        dataset["crm_contacts"], dataset["stored_contacts"]
    )


def match_headline_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link stored leads to organizations and their funding by the employer named in their headline."""
    dataset = Dataset(spark, data_dir)
    return employers.match_employers_by_headline(
        dataset["stored_contacts"], dataset["org_responses"]
    )


def company_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster company pages across name and URL changes."""
    dataset = Dataset(spark, data_dir)
    return companies.cluster_company_urls(
        dataset["engagements"], dataset["stored_companies"]
    )


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company ids that are likely spelling variants of the same name."""
    dataset = Dataset(spark, data_dir)
    return companies.find_similar_ids(
        dataset["engagements"], dataset["stored_companies"]
    )


def approx_seen_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of the warehouse's links and probe it to flag scraped links that are definitely new."""
    dataset = Dataset(spark, data_dir)
    filter_table = Table(spark, new_scratch_path(spark, "seen_links"), bloom.SCHEMA)
    bloom_filter = filter_table.replace(
        bloom.build_bloom_filter(dataset["stored_contacts"], "profile_link")
    )
    scraped_links = dataset["engagements"].select("profile_link").na.drop().distinct()
    return bloom.probe_bloom_filter(
        scraped_links, "profile_link", bloom_filter, "maybe_stored"
    )
