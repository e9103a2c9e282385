"""Integrity and reconciliation checks for the warehouse and the CRM."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.dates import utc_date
from leadflow.functions.rules import LEAD_LIST, crm_profile_link, is_creation
from leadflow.functions.text import blank_to_null, canonical_link, email_domain
from leadflow.operators.joins import (
    absent_from,
    lookup,
    union_by_name,
    union_with_source,
)
from leadflow.scratch import materialize
from leadflow.sources.crm_pages import ENTRY_KEY, entry_link, read_listing
from leadflow.sources.organizations import parse_responses


def audit_warehouse(
    contacts: DataFrame, companies: DataFrame, posts: DataFrame
) -> DataFrame:
    """Report duplicate keys, ambiguous ids, orphaned post ids and company pages stored as contacts.

    Returns the columns ``issue``, ``subject`` and ``n``.
    """

    def count_rows_by(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(F.col(key).alias("subject")).agg(F.count("*").alias("n"))

    def count_distinct_urls_by(df: DataFrame, key: str, url_col: str) -> DataFrame:
        return count_rows_by(df.select(key, url_col).na.drop().distinct(), key)

    post_ids = posts.select(F.col("post_id").alias("subject"))
    issues = {
        "repeated_contact": count_rows_by(contacts, "profile_link").filter("n > 1"),
        "repeated_company": count_rows_by(companies, "company_url").filter("n > 1"),
        "repeated_post": count_rows_by(posts, "post_url").filter("n > 1"),
        "shared_company_id": count_distinct_urls_by(
            companies, "company_id", "company_url"
        ).filter("n > 1"),
        "shared_post_id": count_distinct_urls_by(posts, "post_id", "post_url").filter(
            "n > 1"
        ),
        "orphan_post_id": absent_from(
            count_rows_by(contacts, "post_id").na.drop(), post_ids, "subject"
        ),
        "company_as_contact": count_rows_by(contacts, "company_url").na.drop(),
    }
    return union_with_source("issue", issues)


def reconcile(contacts: DataFrame, crm_contacts: DataFrame) -> DataFrame:
    """Reconcile warehouse and CRM contacts by canonical link.

    ``respelled`` marks a contact that exists in both systems but that the sync would create again,
    because at least one variant of its link in the warehouse has no exact match in the CRM.
    """
    combined = union_by_name(
        contacts.select("profile_link"), crm_contacts.select(crm_profile_link(), "vid")
    )
    link_variants = combined.groupBy("profile_link").agg(
        F.count_if(F.isnull("vid")).alias("stored"),
        F.count("vid").alias("in_crm"),
        F.min("vid").alias("vid"),
    )
    status = (
        F.when(F.sum("in_crm") == 0, "warehouse_only")
        .when(F.sum("stored") == 0, "crm_only")
        .when(F.min("in_crm") > 0, "matched")
        .otherwise("respelled")
    )
    return (
        link_variants.groupBy(canonical_link("profile_link").alias("canonical_link"))
        .agg(
            F.sum("stored").alias("stored_rows"),
            F.sum("in_crm").alias("crm_rows"),
            F.min("vid").alias("first_vid"),
            status.alias("status"),
        )
        .filter(F.isnotnull("canonical_link"))
    )


def diff_list_snapshots(pages: DataFrame) -> DataFrame:
    """Return the contacts ``added``, ``missing`` or ``changed`` between consecutive daily snapshots of each list."""
    listing = read_listing(pages, allow_partial=True)
    day = utc_date("fetched_at").alias("day")
    # Window partitions stay small: one row per day for each list.
    window = Window.partitionBy("list_id").orderBy("day")
    comparison_dates = materialize(
        listing.pages.select("list_id", day)
        .distinct()
        .select(
            "list_id",
            "day",
            F.array(
                F.lead("day").over(window),
                F.when(F.row_number().over(window) > 1, F.col("day")),
            ).alias("dates"),
        )
    )
    # Each entry is the old side (0) of the next snapshot's diff and the new side (1) of its own snapshot's diff.
    diff_entries = (
        lookup(
            listing.entries.filter(F.isnotnull("vid")).select("*", day),
            comparison_dates,
            ["list_id", "day"],
        )
        .select("*", F.posexplode("dates").alias("side", "snapshot_date"))
        .filter(F.isnotnull("snapshot_date"))
    )
    properties = F.coalesce("properties", F.create_map())
    old, new = (
        F.max_by(properties, F.when(F.col("side") == side, F.struct(*ENTRY_KEY)))
        for side in (0, 1)
    )
    snapshot_pairs = diff_entries.groupBy("vid", "list_id", "snapshot_date").agg(
        old.alias("old"), new.alias("new")
    )
    equal_by_key = F.map_zip_with(
        "old", "new", lambda _, old_value, new_value: old_value.eqNullSafe(new_value)
    )
    diff_keys = F.sort_array(
        F.map_keys(F.map_filter(equal_by_key, lambda _, is_equal: ~is_equal))
    )
    change = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "missing")
        .when(F.size(diff_keys) > 0, "changed")
    )
    return snapshot_pairs.select(
        "list_id",
        "snapshot_date",
        "vid",
        change.alias("change"),
        F.array_join(diff_keys, ",").alias("changed_properties"),
    ).filter(F.isnotnull("change"))


def audit_contact_creation(
    delivery_log: DataFrame, pages: DataFrame, list_id: str = LEAD_LIST
) -> DataFrame:
    """Report the profile links that were ``created_twice``, or were created but are ``not_listed``.

    Create requests do not specify a list, but the sync checks only one. A sync run without a delivery
    log would recreate any contact that the CRM had not added to that list as of the latest fetch.
    """
    created = (
        delivery_log.filter(is_creation())
        .groupBy(F.col("record_key").alias("profile_link"))
        .agg(
            F.count_distinct("attempt_id").alias("creations"),
            F.min("sent_at").alias("first_created_at"),
        )
    )
    listing = read_listing(pages, list_id, ["hs_linkedin_url"], allow_partial=True)
    expected_on_list = created.filter(
        F.col("first_created_at") < listing.pages.select(F.max("fetched_at")).scalar()
    )
    unlisted = absent_from(
        expected_on_list,
        listing.entries.select(entry_link().alias("profile_link")),
        "profile_link",
    )
    return union_with_source(
        "issue",
        {"created_twice": created.filter("creations > 1"), "not_listed": unlisted},
    )


def enrichment_coverage(crm_contacts: DataFrame, responses: DataFrame) -> DataFrame:
    """Report how many contacts and domains can be enriched per sales stage, and why the rest cannot."""
    queried_domains = (
        parse_responses(responses, details=[])
        .groupBy("domain")
        .agg(F.bool_or(F.col("outcome") == "found").alias("found"))
    )
    contact_counts = crm_contacts.groupBy(
        "social_stage",
        F.isnull("email").alias("no_email"),
        blank_to_null(email_domain("email")).alias("domain"),
    ).count()
    outcome = (
        F.when(F.col("no_email"), "no_email")
        .when(F.isnull("domain"), "no_domain")
        .when(F.isnull("found"), "never_asked")
        .when(~F.col("found"), "no_organization")
        .otherwise("enrichable")
    )
    return (
        lookup(contact_counts, queried_domains, "domain")
        .groupBy("social_stage", outcome.alias("outcome"))
        .agg(F.sum("count").alias("contacts"), F.count("domain").alias("domains"))
    )
