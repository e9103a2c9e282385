"""Queue CRM requests in response to streaming events.

The streams journal their events and append to the outbox the same way batch jobs do, so they can
share an outbox with the sync and enrichment jobs, provided only one writer runs at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadflow import schemas
from leadflow.functions.rules import DEFAULT_PLATFORM, is_person
from leadflow.functions.text import email_domain
from leadflow.operators.dedupe import first_per_key
from leadflow.operators.joins import absent_from
from leadflow.plans.enrich import (
    PATCH_PROPERTIES,
    build_domain_patches,
    patch_properties,
    with_patch,
)
from leadflow.plans.normalize import CONTACT_FIELDS, with_stored_columns
from leadflow.plans.sync import get_crm_links, with_create_request
from leadflow.scratch import materialize
from leadflow.sinks.outbox import Outbox, request_version, update_request
from leadflow.sinks.table import Table
from leadflow.sinks.warehouse import Warehouse
from leadflow.streaming.journal import CommitMarker, update_journal

_LEADS_SCHEMA = StructType(
    [*schemas.struct(key=schemas.STRING, seq=schemas.LONG), *schemas.CONTACTS]
)
_PATCHES_SCHEMA = schemas.struct(
    change_id=schemas.LONG,
    vid=schemas.LONG,
    domain=schemas.STRING,
    **dict.fromkeys(PATCH_PROPERTIES, schemas.STRING),
)


def get_lead_table(spark: SparkSession, folder: str) -> Table:
    """Return the lead table that ``queue_new_leads`` maintains in ``folder``. Pass it in ``others`` for erasure."""
    return Table(spark, f"{folder}/leads", _LEADS_SCHEMA)


def queue_new_leads(
    reactions: DataFrame,
    crm_contacts: DataFrame,
    sheet: DataFrame,
    warehouse: Warehouse,
    outbox: Outbox,
    folder: str,
    platform: str = DEFAULT_PLATFORM,
) -> DataFrame:
    """Queue a single create request for each person not in the CRM, on their first reaction.

    Returns all leads that this stream has found so far, each with its request's ``key``. People who
    were erased from ``warehouse`` are neither queued nor returned, regardless of link formatting.
    """
    commit_marker = CommitMarker(outbox.spark, folder)
    leads = get_lead_table(outbox.spark, folder)
    journal = update_journal(
        reactions.filter(is_person()).select("seq", *CONTACT_FIELDS),
        folder,
        commit_marker,
    )
    if journal.any():
        first_reactions = warehouse.without_erased(
            first_per_key(journal.new, ["profile_link"], "seq")
        )
        existing_links = get_crm_links(crm_contacts).union(
            leads.read().select("profile_link")
        )
        new_leads = with_stored_columns(
            absent_from(first_reactions, existing_links, "profile_link"),
            sheet,
            platform,
        )
        create_requests = materialize(with_create_request(new_leads))
        outbox.enqueue(create_requests)
        leads.append(create_requests)
        commit_marker.advance()
    return warehouse.without_erased(leads.read())


def queue_email_enrichments(
    changes: DataFrame, responses: DataFrame, outbox: Outbox, folder: str
) -> DataFrame:
    """Queue an update request for each email change whose domain matches a known organization.

    Each request is versioned by its change, so a late-arriving change cannot supersede a newer one.
    Returns all patches so far, each with its ``change_id``, ``vid`` and ``domain``.
    """
    email_changes = changes.filter(F.col("property_name") == "email").select(
        "change_id", "vid", "changed_at", email_domain("new_value").alias("domain")
    )
    commit_marker = CommitMarker(outbox.spark, folder)
    patches = Table(outbox.spark, f"{folder}/patches", _PATCHES_SCHEMA)
    journal = update_journal(email_changes, folder, commit_marker)
    if journal.any():
        new_changes = absent_from(journal.new.distinct(), patches.read(), "change_id")
        request_cols = update_request(
            "vid", patch_properties(), request_version("changed_at", "change_id")
        )
        patch_requests = materialize(
            with_patch(new_changes, build_domain_patches(responses)).select(
                "*", *request_cols
            )
        )
        outbox.requests.append_new(patch_requests, ["op", "key", "version"])
        patches.append(patch_requests)
        commit_marker.advance()
    return patches.read()
