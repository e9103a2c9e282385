"""Sales reports: account rollups, outreach shortlists, reactions by stage and sync latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.dates import seconds_between, utc_week
from leadflow.functions.rules import (
    crm_profile_link,
    is_creation,
    is_person_on_post,
    is_qualified,
)
from leadflow.functions.text import email_domain
from leadflow.operators.dedupe import top_per_key
from leadflow.operators.joins import absent_from, lookup, match, union_by_name
from leadflow.operators.keys import compact_key
from leadflow.operators.sequences import fill_forward
from leadflow.reports.histories import deduplicate_stage_edits
from leadflow.sources.organizations import get_latest_organizations


def account_rollup(
    crm_contacts: DataFrame, org_responses: DataFrame, reactions: DataFrame
) -> DataFrame:
    """Summarize funding, contacts and reactions for each known organization that has CRM contacts."""
    contact_counts = (
        crm_contacts.groupBy(email_domain("email").alias("domain"), crm_profile_link())
        .agg(
            F.count("*").alias("contacts"),
            F.count_if(is_qualified()).alias("qualified"),
        )
        .filter(F.col("domain") != "")
    )
    post_key = compact_key(reactions, "post_url")
    activity = (
        reactions.na.drop(subset=["profile_link", "post_url"])
        .groupBy("profile_link")
        .agg(
            F.count_distinct(post_key).alias("posts"),
            F.max("scraped_at").alias("scraped_at"),
        )
    )
    accounts = (
        lookup(contact_counts, activity, "profile_link")
        .groupBy("domain")
        .agg(
            F.sum("contacts").alias("contacts"),
            F.sum("qualified").alias("qualified"),
            F.coalesce(F.sum("posts"), F.lit(0)).alias("reactions"),
            F.max("scraped_at").alias("last_reaction_at"),
        )
    )
    organizations = get_latest_organizations(
        org_responses, ["company_name", "latest_funding_stage", "total_funding"]
    )
    return organizations.withColumnRenamed("company_name", "company").join(
        accounts, "domain"
    )


def outreach_shortlist(
    reactions: DataFrame, crm_contacts: DataFrame, top_n: int = 100, days: int = 28
) -> DataFrame:
    """Return the ``top_n`` uncontacted people per scraping account, ranked by engagement in the last ``days`` days."""
    max_date = reactions.select(F.max("export_date")).scalar()
    recent_reactions = reactions.filter(
        is_person_on_post()
        & F.isnotnull("source_user_id")
        & (F.col("export_date") > F.date_sub(max_date, days))
    )
    activity = recent_reactions.groupBy("source_user_id", "profile_link").agg(
        F.count_distinct("post_url").alias("posts"),
        F.max("export_date").alias("last_export"),
    )
    contacted = crm_contacts.filter(
        (F.col("social_outreached") == "true") | (F.col("social_stage") != "New")
    )
    uncontacted = absent_from(
        activity, contacted.select(crm_profile_link()), "profile_link"
    )
    ranked = top_per_key(
        uncontacted,
        ["source_user_id"],
        [F.desc("posts"), F.desc("last_export"), "profile_link"],
        top_n,
    )
    return ranked.select(
        "source_user_id", "place", "profile_link", "posts", "last_export"
    )


def reactions_by_stage(
    reactions: DataFrame, crm_contacts: DataFrame, changes: DataFrame
) -> DataFrame:
    """Count weekly reactions of CRM contacts by their sales stage at the time of the reaction.

    Stage edits and reactions are unioned into one timeline per contact and forward-filled, which
    avoids joining each reaction to every edit.
    """
    first_seen = (
        reactions.na.drop(subset=["profile_link", "post_url", "scraped_at"])
        .groupBy("profile_link", "post_url")
        .agg(F.min("scraped_at").alias("at"))
    )
    contacts = crm_contacts.groupBy(crm_profile_link()).agg(F.min("vid").alias("vid"))
    timeline = union_by_name(
        match(first_seen, contacts, "profile_link")
        .groupBy("vid", "at")
        .agg(F.count("*").alias("reactions")),
        deduplicate_stage_edits(changes).select(
            "vid", F.col("changed_at").alias("at"), F.struct("stage").alias("edit")
        ),
    )
    # Edits have a null reaction count, so they sort before reactions with the same timestamp.
    return (
        fill_forward(timeline, ["vid"], ["at", "reactions"], "edit")
        .filter(F.isnotnull("reactions"))
        .groupBy(utc_week("at").alias("week"), "edit.stage")
        .agg(
            F.sum("reactions").alias("reactions"),
            F.count_distinct("vid").alias("contacts"),
        )
    )


def sync_latency(reactions: DataFrame, delivery_log: DataFrame) -> DataFrame:
    """Estimate weekly latency percentiles, in seconds, from a lead's first scraped reaction to its CRM creation.

    Each percentile is an observed latency with a relative rank error of at most 1/10,000.
    """
    creations = delivery_log.filter(is_creation()).select(
        F.col("record_key").alias("profile_link"), "sent_at"
    )
    leads = (
        union_by_name(reactions.select("profile_link", "scraped_at"), creations)
        .groupBy("profile_link")
        .agg(F.min("scraped_at").alias("scraped_at"), F.min("sent_at").alias("sent_at"))
        .filter(F.col("sent_at") >= F.col("scraped_at"))
    )
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    percentiles = F.percentile_approx(
        seconds_between("scraped_at", "sent_at"), list(quantiles.values()), 10_000
    )
    return leads.groupBy(utc_week("sent_at").alias("week")).agg(
        F.count("*").alias("leads"),
        *[percentiles[index].alias(name) for index, name in enumerate(quantiles)],
    )
