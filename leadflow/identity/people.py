"""Match records of the same person within the CRM, or between the CRM and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import (
    blank_to_null,
    canonical_link,
    email_key,
    name_key,
    null_to_blank,
    strip,
)
from leadflow.operators.components import cluster_by_shared_keys
from leadflow.operators.dedupe import last_non_null
from leadflow.operators.joins import match, many_to_many_join
from leadflow.operators.similarity import join_within_one_edit
from leadflow.scratch import materialize

# Sales stages from lowest to highest precedence when merging contacts. An opt-out must never be lost.
STAGE_PRECEDENCE = [
    "New",
    "Contacted",
    "Replied",
    "Unqualified",
    "Qualified",
    "Won",
    "Opted out",
]

_MERGED_PROPERTIES = ["firstname", "lastname", "email", "hs_linkedin_url", "jobtitle"]


def find_duplicate_contacts(
    crm_contacts: DataFrame, max_contacts_per_key: int = 20
) -> DataFrame:
    """Cluster duplicate contacts that are connected, directly or transitively, by email or profile link.

    An email or link shared by more than ``max_contacts_per_key`` contacts is treated as a placeholder and ignored.
    """
    match_keys = F.array(email_key("email"), canonical_link("hs_linkedin_url"))
    contact_keys = crm_contacts.select(
        "vid", F.posexplode(match_keys).alias("kind", "key")
    ).filter(F.isnotnull("key"))
    clustered = cluster_by_shared_keys(
        crm_contacts.select("vid"),
        contact_keys,
        "vid",
        ["kind", "key"],
        max_contacts_per_key,
    )
    return clustered.select(
        "vid", F.col("cluster").alias("cluster_vid"), "cluster_size"
    )


def build_merge_plan(crm_contacts: DataFrame) -> DataFrame:
    """Select the surviving values for merging each cluster of duplicates into its lowest vid.

    Each property takes its most recently modified non-blank value. The stage is the highest in
    ``STAGE_PRECEDENCE``, the outreach flag is true if it is true for any of the contacts, and the post
    comes from the earliest created contact that has one.
    """
    duplicates = find_duplicate_contacts(crm_contacts).filter("cluster_size > 1")
    members = crm_contacts.join(duplicates, "vid").withColumns(
        {name: blank_to_null(strip(name)) for name in [*_MERGED_PROPERTIES, "post_id"]}
    )
    recency_order = F.struct("modified_at", "vid")
    stage_order = F.struct(
        F.array_position(F.lit(STAGE_PRECEDENCE), F.col("social_stage")), recency_order
    )
    outreach_order = F.struct(F.col("social_outreached") == "true", recency_order)
    return members.groupBy(F.col("cluster_vid").alias("kept_vid")).agg(
        F.count("*").alias("contacts"),
        *[
            last_non_null(name, recency_order).alias(name)
            for name in _MERGED_PROPERTIES
        ],
        last_non_null("social_stage", stage_order).alias("social_stage"),
        last_non_null("social_outreached", outreach_order).alias("social_outreached"),
        F.min_by(
            "post_id", F.when(F.isnotnull("post_id"), F.struct("created_at", "vid"))
        ).alias("post_id"),
    )


def suggest_profile_matches(
    crm_contacts: DataFrame, contacts: DataFrame, min_letters: int = 6
) -> DataFrame:
    """Suggest warehouse profiles for CRM contacts without a link, matching names within an edit distance of one."""
    unlinked = crm_contacts.filter(null_to_blank(strip("hs_linkedin_url")) == "")
    crm_names = unlinked.select(
        "vid", name_key(F.concat_ws("", "firstname", "lastname")).alias("text")
    )
    crm_names = crm_names.filter(F.length("text") >= min_letters)
    profile_names = contacts.filter(F.isnotnull("profile_link")).select(
        "profile_link", name_key("name").alias("other")
    )
    profile_names = profile_names.filter(F.length("other") >= min_letters).distinct()
    name_matches = join_within_one_edit(
        crm_names.select("text"), profile_names.select("other")
    )
    profiles = (
        match(profile_names, name_matches, "other")
        .groupBy("text", "profile_link")
        .agg(F.min("distance").alias("distance"))
    )
    return many_to_many_join(crm_names, materialize(profiles), "text").select(
        "vid", "profile_link", "distance"
    )
