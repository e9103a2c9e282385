"""Queries that run the source readers against a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow import schemas
from leadflow.functions.rules import LEAD_LIST
from leadflow.scratch import new_scratch_path
from leadflow.sinks.table import Table
from leadflow.sources import (
    crm_pages,
    downloads,
    flatten,
    landing,
    organizations,
    sheet,
)
from leadflow.sources.dataset import Dataset


def scan_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scraper's CSV files into typed rows in file order, quarantining invalid input."""
    landing_dir = new_scratch_path(spark, "landing")
    landing.restore_downloads(Dataset(spark, data_dir)["export_files"], landing_dir)
    quarantine = Table(spark, new_scratch_path(spark, "quarantine"), schemas.QUARANTINE)
    return downloads.scan_downloads(
        landing.read_download_folder(spark, landing_dir), quarantine
    ).drop("seq")


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each download for header drift and ragged records before it is loaded."""
    return downloads.audit_downloads(Dataset(spark, data_dir)["export_files"])


def scan_post_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the post sheet from CSV and return the id and name from the first row for each link."""
    csv_path = new_scratch_path(spark, "sheet")
    sheet.write_sheet_grid(Dataset(spark, data_dir)["post_links"], csv_path)
    return sheet.listed_posts(sheet.read_sheet_grid(spark, csv_path))


def scan_crm_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts from the lead list's pages, with profile link and email."""
    pages = Dataset(spark, data_dir)["crm_pages"]
    entries = crm_pages.read_entries(
        pages, LEAD_LIST, ["hs_linkedin_url", "email"], allow_partial=True
    )
    link = crm_pages.entry_link().alias("hs_linkedin_url")
    return entries.select(
        *crm_pages.ENTRY_KEY, "vid", link, crm_pages.entry_property("email")
    )


def crm_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each paginated fetch of a CRM list is complete, with the reason if it is not."""
    return crm_pages.audit_fetches(Dataset(spark, data_dir)["crm_pages"])


def flatten_fixed_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the contacts of all CRM lists into the vid and the thirteen standard properties."""
    pages = Dataset(spark, data_dir)["crm_pages"]
    entries = crm_pages.read_entries(
        pages, properties=flatten.STANDARD_PROPERTIES, allow_partial=True
    )
    return flatten.flatten(entries, flatten.STANDARD_PROPERTIES)


def flatten_all_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a wide table with one column per observed CRM property and unpivot its non-null values."""
    entries = crm_pages.read_entries(
        Dataset(spark, data_dir)["crm_pages"], allow_partial=True
    )
    return flatten.unpivot_non_null(
        *flatten.write_wide(entries, new_scratch_path(spark, "crm_wide"))
    )


def parse_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each enrichment response and parse its funding details into typed columns."""
    responses = organizations.parse_responses(Dataset(spark, data_dir)["org_responses"])
    return responses.select(
        "response_id", "domain", "outcome", *organizations.FUNDING_DETAILS
    )
