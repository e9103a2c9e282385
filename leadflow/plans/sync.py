"""Find warehouse leads that are missing from the CRM and enqueue a create request for each."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.functions.documents import property_map
from leadflow.functions.rules import (
    CREATE,
    DEFAULT_PLATFORM,
    LEAD_LIST,
    crm_profile_link,
)
from leadflow.functions.text import first_name, last_name, null_to_blank
from leadflow.operators.dedupe import first_per_key, nulls_last
from leadflow.operators.joins import absent_from, lookup
from leadflow.plans.delivery import summarize_attempts
from leadflow.plans.ingest import ingest
from leadflow.scratch import materialize_with_metrics
from leadflow.sinks.outbox import Outbox, create_request
from leadflow.sinks.table import read_current
from leadflow.sinks.warehouse import Warehouse
from leadflow.sources.crm_pages import Listing, entry_link, read_listing

log = logging.getLogger(__name__)

_TIE_BREAK = ["post_name", *schemas.CONTACTS.names]

# SQL equivalent of ``build_warehouse_leads``, for use with ``Warehouse.sql``. The null-safe join
# condition forces a separate shuffle on each side, so that Spark can split a skewed post id.
LEADS_QUERY = f"""
    SELECT lead.*
    FROM (
        SELECT min_by(
            struct(contacts.*, post_name),
            struct({", ".join(f"{name} IS NULL, {name}" for name in _TIE_BREAK)})
        ) AS lead
        FROM contacts
        LEFT JOIN (
            SELECT post_id AS named_id, min(post_name) AS post_name
            FROM posts WHERE post_id IS NOT NULL GROUP BY post_id
        ) ON post_id <=> named_id
        GROUP BY profile_link
    )
"""


@dataclass(frozen=True)
class SyncResult:
    """The new ``leads``, and the counts ``contacts_retrieved``, ``leads_to_push`` and ``creates_queued``."""

    leads: DataFrame
    counts: dict[str, int]


def sync(
    spark: SparkSession,
    warehouse: Warehouse | str,
    pages: Listing | str,
    outbox: Outbox | str,
    list_id: str = LEAD_LIST,
    *,
    allow_partial: bool = False,
    delivery_log: str | None = None,
) -> SyncResult:
    """Enqueue a create request for each warehouse lead missing from the landed pages of a CRM list.

    ``pages`` is either the path to those pages or a ``Listing`` that includes ``hs_linkedin_url``.

    Pass ``delivery_log``, a table of previously sent requests, to resume a sync. Leads already created
    are skipped even if they are not on the list yet, and the rest are returned with their attempt history.
    """
    if isinstance(pages, str):
        pages = read_listing(
            read_current(spark, pages),
            list_id,
            ["hs_linkedin_url"],
            allow_partial=allow_partial,
        )
    crm_links = pages.entries.select(entry_link().alias("profile_link"))
    leads = leads_not_in_crm(Warehouse.at(spark, warehouse), crm_links)
    if delivery_log is not None:
        leads = filter_uncreated_leads(leads, read_current(spark, delivery_log))
    return _enqueue_creates(leads, pages.count(), Outbox.at(spark, outbox))


def load_and_sync(
    spark: SparkSession,
    export: str,
    sheet: str,
    crm_contacts: str,
    warehouse: Warehouse | str,
    outbox: Outbox | str,
    platform: str = DEFAULT_PLATFORM,
) -> SyncResult:
    """Ingest an export, then sync the updated warehouse against a snapshot table of CRM contacts."""
    warehouse = Warehouse.at(spark, warehouse)
    ingest(spark, export, sheet, warehouse, platform)
    crm_links = get_crm_links(read_current(spark, crm_contacts))
    return _enqueue_creates(
        leads_not_in_crm(warehouse, crm_links),
        crm_links.count(),
        Outbox.at(spark, outbox),
    )


def get_crm_links(crm_contacts: DataFrame) -> DataFrame:
    """Return each CRM contact's trimmed ``profile_link``, or ``''`` if it is null."""
    return crm_contacts.select(null_to_blank(crm_profile_link()).alias("profile_link"))


def get_post_names(posts: DataFrame) -> DataFrame:
    """Return the minimum name per post id, to avoid join fan-out when several URLs share an id."""
    return posts.groupBy("post_id").agg(F.min("post_name").alias("post_name"))


def build_warehouse_leads(contacts: DataFrame, posts: DataFrame) -> DataFrame:
    """Join contacts to their post names and deduplicate by profile link.

    Keeps the first row ordered by post name, then by the contact columns, with nulls last.
    """
    joined = lookup(contacts, get_post_names(posts), "post_id")
    return first_per_key(joined, ["profile_link"], nulls_last(*_TIE_BREAK)).select(
        *joined.columns
    )


def leads_not_in_crm(warehouse: Warehouse, crm_links: DataFrame) -> DataFrame:
    """Return the leads whose link is not in ``crm_links``. A lead with a null link always counts as new."""
    unmatched_contacts = absent_from(
        warehouse["contacts"].read(), crm_links, "profile_link"
    )
    return build_warehouse_leads(unmatched_contacts, warehouse["posts"].read())


def filter_uncreated_leads(leads: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Return the leads with no successful create, adding ``earlier_attempts`` and the last attempt's outcome."""
    history = summarize_attempts(delivery_log.filter(F.col("op") == CREATE))
    joined = lookup(
        leads,
        history.withColumnRenamed("record_key", "profile_link"),
        "profile_link",
        null_is_key=True,
    )
    return joined.filter(F.isnull("last_success")).select(
        *leads.columns,
        F.coalesce("attempts", F.lit(0)).alias("earlier_attempts"),
        "last_status",
        "last_sent_at",
    )


def create_properties(leads: DataFrame) -> dict[str, Column]:
    """Build the twelve CRM properties of a new contact. Nulls are preserved; missing columns default to ``''``."""

    def string_col(name: str) -> Column:
        return F.col(name).cast("string") if name in leads.columns else F.lit("")

    # Keys are the CRM's property names.
    return {
        "post_id": string_col("post_id"),
        "reaction_type": string_col("reaction_type"),
        "platform": string_col("platform"),
        "company_id": string_col("company_id"),
        "post_name": string_col("post_name"),
        "firstname": first_name(string_col("name")),
        "lastname": last_name(string_col("name")),
        "jobtitle": string_col("occupation"),
        "linkedin_profile_url": string_col("profile_link"),
        "hs_linkedin_url": string_col("profile_link"),
        "pb_linkedin_profile_url": string_col("profile_link"),
        "phantombuster_source_user_id": string_col("source_user_id"),
    }


def with_create_request(leads: DataFrame) -> DataFrame:
    """Add the outbox columns for each lead's create request."""
    return leads.select(
        "*", *create_request("profile_link", property_map(create_properties(leads)))
    )


def _enqueue_creates(
    leads: DataFrame, contacts_retrieved: int, outbox: Outbox
) -> SyncResult:
    leads, metrics = materialize_with_metrics(leads, leads_to_push=F.count("*"))
    counts = {"contacts_retrieved": contacts_retrieved, **metrics}
    log.info(
        "retrieved %(contacts_retrieved)d contacts; %(leads_to_push)d leads to push",
        counts,
    )
    return SyncResult(
        leads, {**counts, "creates_queued": outbox.enqueue(with_create_request(leads))}
    )
