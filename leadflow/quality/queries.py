"""Entry points that run the data quality checks on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.quality import inputs, stores
from leadflow.sources.dataset import Dataset


def export_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each daily export's null keys, duplicates, late rows and unlisted posts."""
    dataset = Dataset(spark, data_dir)
    return inputs.export_quality_by_day(dataset["engagements"], dataset["post_links"])


def post_sheet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List data quality issues in the manually maintained post sheet."""
    dataset = Dataset(spark, data_dir)
    return inputs.audit_sheet(dataset["post_links"], dataset["engagements"])


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the warehouse's duplicate keys, ambiguous ids, orphaned post ids and company pages stored as contacts."""
    dataset = Dataset(spark, data_dir)
    return stores.audit_warehouse(
        dataset["stored_contacts"], dataset["stored_companies"], dataset["stored_posts"]
    )


def warehouse_crm_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile warehouse and CRM contacts, flagging leads whose links differ only in formatting."""
    dataset = Dataset(spark, data_dir)
    return stores.reconcile(dataset["stored_contacts"], dataset["crm_contacts"])


def crm_list_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the contacts that were added, went missing or changed between snapshots of each CRM list."""
    return stores.diff_list_snapshots(Dataset(spark, data_dir)["crm_pages"])


def crm_create_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the leads that were created in the CRM more than once, or created but never added to the lead list."""
    dataset = Dataset(spark, data_dir)
    return stores.audit_contact_creation(dataset["delivery_log"], dataset["crm_pages"])


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many CRM contacts can be enriched per sales stage, and why the rest cannot."""
    dataset = Dataset(spark, data_dir)
    return stores.enrichment_coverage(dataset["crm_contacts"], dataset["org_responses"])
