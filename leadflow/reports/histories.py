"""Change history reports for sales stages, headlines, funding and follower counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions import with_optimizer_barrier
from leadflow.functions.dates import seconds_between
from leadflow.functions.rules import is_person, is_stage_edit
from leadflow.functions.text import follower_count, strip
from leadflow.operators.dedupe import aggregate_by
from leadflow.operators.joins import lookup
from leadflow.operators.sequences import collapse_runs, with_neighbours
from leadflow.plans.lookups import contacts_per_domain
from leadflow.scratch import materialize
from leadflow.sources.organizations import parse_responses


def deduplicate_stage_edits(changes: DataFrame) -> DataFrame:
    """Return one ``stage`` per contact and ``changed_at``, keeping the edit with the highest ``change_id``."""
    edits = changes.filter(is_stage_edit())
    return edits.groupBy("vid", "changed_at").agg(
        F.max_by("new_value", "change_id").alias("stage")
    )


def stage_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period that a lead spent in a sales stage.

    A cleared stage is treated as a separate stage.
    """
    periods = collapse_runs(
        deduplicate_stage_edits(changes),
        ["vid"],
        ["changed_at"],
        "stage",
        ["stage", "changed_at"],
    )
    return periods.select(
        "vid",
        F.col("run_no").cast("int").alias("spell_no"),
        "stage",
        F.col("previous.stage").alias("previous_stage"),
        F.col("changed_at").alias("valid_from"),
        F.col("following.changed_at").alias("valid_to"),
        seconds_between("changed_at", "following.changed_at").alias("seconds"),
    )


def occupation_history(reactions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each person's headline, ignoring changes in case or surrounding whitespace."""
    observations = (
        reactions.filter(is_person() & F.isnotnull("scraped_at"))
        .select(
            "profile_link", "scraped_at", "seq", strip("occupation").alias("occupation")
        )
        .filter(F.col("occupation") != "")
        .withColumn("wording", F.lower("occupation"))
    )
    versions = collapse_runs(
        observations, ["profile_link"], ["scraped_at", "seq"], "wording", ["scraped_at"]
    )
    return versions.select(
        "profile_link",
        F.col("run_no").cast("int").alias("version"),
        "occupation",
        F.col("scraped_at").alias("valid_from"),
        F.col("following.scraped_at").alias("valid_to"),
        F.col("run_length").alias("sightings"),
    )


def funding_changes(responses: DataFrame, crm_contacts: DataFrame) -> DataFrame:
    """Return funding stage changes between consecutive responses for each domain, with its CRM contact count."""
    parsed = parse_responses(
        responses.filter(F.isnotnull("domain")),
        ["latest_funding_stage", "total_funding"],
    )
    funding_stages = parsed.select(
        "response_id",
        "domain",
        "fetched_at",
        F.col("latest_funding_stage").alias("stage"),
        "total_funding",
    ).filter(F.isnotnull("stage"))
    ordered = with_neighbours(
        materialize(funding_stages),
        ["domain"],
        ["response_id"],
        ["stage", "total_funding"],
    )
    stage_changes = ordered.filter(F.col("stage") != F.col("previous.stage"))
    return lookup(stage_changes, contacts_per_domain(crm_contacts), "domain").select(
        "response_id",
        "domain",
        "fetched_at",
        F.col("previous.stage").alias("old_stage"),
        F.col("stage").alias("new_stage"),
        F.try_subtract("total_funding", "previous.total_funding").alias(
            "funding_added"
        ),
        F.coalesce("contacts", F.lit(0)).alias("contacts"),
    )


def follower_growth(reactions: DataFrame) -> DataFrame:
    """Return each company page's first and last parseable follower counts, and the growth rate between them."""
    observations = (
        reactions.filter(F.isnotnull("company_url") & F.isnotnull("scraped_at"))
        .withColumn(
            "followers", with_optimizer_barrier(follower_count("followers_count"))
        )
        .filter(F.isnotnull("followers"))
    )
    sort_key = F.struct("scraped_at", "seq")
    first_count = F.min_by("followers", sort_key)
    last_count = F.max_by("followers", sort_key)
    return aggregate_by(
        observations,
        ["company_url"],
        readings=F.count("*"),
        first_followers=first_count,
        last_followers=last_count,
        growth=F.try_divide(last_count - first_count, first_count),
    )
