"""Enrichment of CRM contacts with organization funding data, matched by email domain."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.functions.documents import property_map, drop_null_entries
from leadflow.functions.rules import LEAD_LIST
from leadflow.functions.text import amount_text, blank_to_null, email_domain
from leadflow.operators.dedupe import last_per_key
from leadflow.operators.joins import lookup, match
from leadflow.operators.sequences import with_global_row_number
from leadflow.plans.lookups import Lookup, fetch_organizations, find_due_lookups
from leadflow.scratch import materialize
from leadflow.sinks.outbox import Outbox, update_request
from leadflow.sinks.table import Table, read_current
from leadflow.sources.crm_pages import ENTRY_KEY, Listing, entry_property, read_listing
from leadflow.sources.organizations import get_latest_organizations

log = logging.getLogger(__name__)

# The CRM properties that enrichment sets.
PATCH_PROPERTIES = [
    "company",
    "crunchbase_url",
    "total_funding",
    "latest_funding_stage",
    "annualrevenue",
    "state",
]

# Default values requested by the sales team for fields that the enrichment service omits.
FALLBACK_TEXTS = {
    "crunchbase_url": "In Crunchbase (URL not listed)",
    "latest_funding_stage": "Venture backed (funding stage not listed)",
    "annual_revenue": "Venture Backed (annual rev not listed)",
    "state": "",
}

# Quotas up to this size use a top-N instead of a full sort, and number the rows in a single task.
_SMALL_QUOTA = 1000


@dataclass(frozen=True)
class EnrichmentResult:
    """Enrichment output: ``patches`` by ``vid`` and ``domain``, and the ``updates_queued`` count."""

    patches: DataFrame
    counts: dict[str, int]


def enrich(
    spark: SparkSession,
    pages: Listing | str,
    responses: str,
    outbox: Outbox | str,
    list_id: str = LEAD_LIST,
    *,
    allow_partial: bool = False,
    quota: int | None = None,
    service: Lookup | None = None,
    fallbacks: Mapping[str, str] | None = None,
) -> EnrichmentResult:
    """Enqueue a partial update for each contact on a CRM list that matches a known organization.

    ``pages`` is either the path to the landed pages or a parsed listing that includes ``email``.

    Contacts fetched more than once are deduplicated to their latest entry. ``quota`` limits the run
    to the first N entries with an email. If ``service`` is given, contact domains without a fresh
    response in ``responses`` are fetched first. See ``build_domain_patches`` for ``fallbacks``.
    """
    outbox = Outbox.at(spark, outbox)
    if isinstance(pages, str):
        pages = read_listing(
            read_current(spark, pages), list_id, ["email"], allow_partial=allow_partial
        )
    contacts = _with_domain(pages)
    if quota is not None:
        contacts = limit_to_quota(contacts, quota)
    if service is not None:
        responses_table = Table(spark, responses, schemas.ORG_RESPONSES)
        fetch_organizations(
            service, find_due_lookups(contacts, responses_table.read()), responses_table
        )
    contacts_with_id = contacts.filter(F.isnotnull("vid")).select(
        "vid", "domain", *ENTRY_KEY
    )
    latest_contacts = last_per_key(
        contacts_with_id, ["vid"], F.struct(*ENTRY_KEY)
    ).select("vid", "domain")
    patches = materialize(
        with_patch(
            latest_contacts,
            build_domain_patches(read_current(spark, responses), fallbacks),
        )
    )
    queued_count = outbox.enqueue(
        patches.select(*update_request("vid", patch_properties()))
    )
    log.info("queued %d updates", queued_count)
    return EnrichmentResult(patches, {"updates_queued": queued_count})


def read_list_contacts(
    pages: DataFrame, list_id: str = LEAD_LIST, *, allow_partial: bool = False
) -> DataFrame:
    """Read the entries of a CRM list with their ``vid``, ``email`` and email ``domain``."""
    return _with_domain(
        read_listing(pages, list_id, ["email"], allow_partial=allow_partial)
    )


def _with_domain(listing: Listing) -> DataFrame:
    contacts = listing.entries.select(*ENTRY_KEY, "vid", entry_property("email"))
    return contacts.withColumn("domain", email_domain("email"))


def limit_to_quota(contacts: DataFrame, quota: int) -> DataFrame:
    """Return the first ``quota`` contacts with an email, in fetch order, with a row number in ``place``."""
    eligible = contacts.filter(F.isnotnull("email"))
    if quota > _SMALL_QUOTA:
        return with_global_row_number(eligible, *ENTRY_KEY).filter(
            F.col("place") <= quota
        )
    top_contacts = eligible.orderBy(*ENTRY_KEY).limit(quota)
    return top_contacts.withColumn(
        "place", F.row_number().over(Window.orderBy(*ENTRY_KEY))
    )


def with_organization(contacts: DataFrame, responses: DataFrame) -> DataFrame:
    """Left join contacts to typed organization funding fields on ``domain``."""
    return lookup(contacts, get_latest_organizations(responses), "domain")


def build_domain_patches(
    responses: DataFrame, fallbacks: Mapping[str, str] | None = None
) -> DataFrame:
    """Build ``PATCH_PROPERTIES`` as strings for each domain with an organization. Null means no change.

    ``fallbacks``, such as ``FALLBACK_TEXTS``, provide defaults for fields missing from a response.
    They do not apply to fields that are explicitly null.
    """
    orgs = get_latest_organizations(
        responses, also=["absent"] if fallbacks else []
    ).withColumns(
        {
            "company_name": blank_to_null("company_name"),
            "total_funding": amount_text("total_funding"),
            "annual_revenue": amount_text("annual_revenue"),
        }
    )
    for field, fallback in (fallbacks or {}).items():
        orgs = orgs.withColumn(
            field,
            F.when(F.array_contains("absent", field), fallback).otherwise(F.col(field)),
        )
    properties = orgs.withColumnsRenamed(
        {"company_name": "company", "annual_revenue": "annualrevenue"}
    )
    return properties.select("domain", *PATCH_PROPERTIES)


def with_patch(contacts: DataFrame, patches: DataFrame) -> DataFrame:
    """Inner join contacts to non-empty patches on ``domain``."""
    return match(contacts, patches.na.drop("all", subset=PATCH_PROPERTIES), "domain")


def patch_properties() -> Column:
    """Return a map of each row's non-null patch properties."""
    return drop_null_entries(property_map({name: name for name in PATCH_PROPERTIES}))


def merge_into_crm_copy(crm_copy: Table, responses: DataFrame) -> DataFrame:
    """Merge enrichment data into the CRM replica, keeping existing values where the patch is null.

    Returns the new snapshot with a ``changed`` flag marking modified rows.
    """
    patches = build_domain_patches(responses).select(
        "domain", F.struct(*PATCH_PROPERTIES).alias("patch")
    )
    contacts = lookup(
        crm_copy.read().withColumn("domain", email_domain("email")), patches, "domain"
    )
    merged_cols = {
        name: F.coalesce(F.col("patch")[name], name) for name in PATCH_PROPERTIES
    }
    has_changed = F.array(*merged_cols.values()) != F.array(*PATCH_PROPERTIES)
    return crm_copy.replace(
        contacts.withColumns({**merged_cols, "changed": has_changed}), notes=["changed"]
    )
