"""Business rules shared across jobs, expressed as predicates on the standard column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.functions.dates import utc_date
from leadflow.functions.text import strip

# Defaults for the scraped platform and the CRM lead list. Jobs can override both.
DEFAULT_PLATFORM = "LinkedIn"
LEAD_LIST = "246"

COMPANY_FIELDS = ["company_name", "company_url", "followers_count"]
QUALIFIED_STAGES = ["Qualified", "Won"]

# CRM request types, and the HTTP status for rate limiting.
CREATE = "create"
UPDATE = "update"
THROTTLED = 429


def is_person() -> Column:
    """Match reactions with a profile link and no company name or URL."""
    return (
        F.isnotnull("profile_link") & F.isnull("company_name") & F.isnull("company_url")
    )


def is_person_on_post() -> Column:
    """Match reactions that come from a person and have a post URL."""
    return is_person() & F.isnotnull("post_url")


def is_complete_company() -> Column:
    """Match reactions where all ``COMPANY_FIELDS`` are non-null."""
    return (
        F.isnotnull("company_name")
        & F.isnotnull("company_url")
        & F.isnotnull("followers_count")
    )


def is_late() -> Column:
    """Match reactions exported more than one day after they were scraped."""
    return F.datediff("export_date", utc_date("scraped_at")) > 1


def is_qualified() -> Column:
    """Match CRM contacts that the sales team has qualified or won."""
    return F.col("social_stage").isin(QUALIFIED_STAGES)


def is_stage_edit() -> Column:
    """Match edits in the CRM change feed that set or clear the sales stage."""
    return F.col("property_name") == "social_stage"


def crm_profile_link() -> Column:
    """Return a CRM contact's link as ``profile_link``. Only the CRM side is stripped, as it is entered manually."""
    return strip("hs_linkedin_url").alias("profile_link")


def is_contact_request() -> Column:
    """Match logged requests that create or update a contact."""
    return F.col("op").isin(CREATE, UPDATE)


def succeeded() -> Column:
    """Match creates with status 201 and updates with a status below 400; never null."""
    status = F.col("status")
    return F.coalesce(
        F.when(F.col("op") == CREATE, status == 201).otherwise(status < 400),
        F.lit(False),
    )


def is_creation() -> Column:
    """Match logged requests that successfully created a contact for a profile link."""
    return (F.col("op") == CREATE) & succeeded() & F.isnotnull("record_key")
