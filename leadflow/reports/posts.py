"""Post performance reports: reach, lead funnel and attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.rules import crm_profile_link, is_person, is_qualified
from leadflow.operators.dedupe import aggregate_by
from leadflow.operators.joins import lookup, present_in, union_by_name
from leadflow.plans.sync import get_post_names
from leadflow.sources.sheet import listed_posts


def performance(reactions: DataFrame, post_links: DataFrame) -> DataFrame:
    """Return each post's distinct people and company counts, first-time engager count and most common reaction."""
    post_reactions = reactions.filter(F.isnotnull("post_url"))
    person_reactions = post_reactions.filter(is_person())
    reach = (
        post_reactions.select(
            "post_url",
            F.when(is_person(), F.col("profile_link")).alias("person"),
            "company_url",
        )
        .distinct()
        .groupBy("post_url")
        .agg(
            F.count("person").alias("people"), F.count("company_url").alias("companies")
        )
    )
    new_people_counts = (
        aggregate_by(
            person_reactions, ["profile_link"], post_url=F.min_by("post_url", "seq")
        )
        .groupBy("post_url")
        .agg(F.count("*").alias("new_people"))
    )
    top_reactions = (
        person_reactions.filter(F.isnotnull("reaction_type"))
        .groupBy("post_url", F.lower("reaction_type").alias("reaction"))
        .agg(F.count_distinct("profile_link").alias("givers"))
        .groupBy("post_url")
        .agg(
            F.min_by("reaction", F.struct(-F.col("givers"), "reaction")).alias(
                "top_reaction"
            )
        )
    )
    return (
        reach.join(new_people_counts, "post_url", "left")
        .join(top_reactions, "post_url", "left")
        .join(listed_posts(post_links), "post_url", "left")
        .na.fill(0, ["new_people"])
        .select(
            "post_url", "post_name", "people", "new_people", "companies", "top_reaction"
        )
    )


def funnel(contacts: DataFrame, posts: DataFrame, crm_contacts: DataFrame) -> DataFrame:
    """Count leads per post id at each funnel stage: total, in the CRM, contacted, qualified and won."""
    stage_conditions = {
        "in_crm": F.lit(True),
        "outreached": F.col("social_outreached") == "true",
        "qualified": is_qualified(),
        "won": F.col("social_stage") == "Won",
    }
    stage_flags = union_by_name(
        contacts.select("profile_link", "post_id", F.lit(True).alias("leads")),
        crm_contacts.select(
            crm_profile_link(),
            *[cond.alias(stage) for stage, cond in stage_conditions.items()],
        ),
    ).filter(F.isnotnull("profile_link"))
    stages = ["leads", *stage_conditions]
    people = aggregate_by(
        stage_flags,
        ["profile_link"],
        post_id=F.min("post_id"),
        **{stage: F.bool_or(stage) for stage in stages},
    )
    totals = (
        people.filter("leads")
        .groupBy("post_id")
        .agg(*[F.count_if(stage).alias(stage) for stage in stages])
    )
    return totals.join(get_post_names(posts), "post_id", "left").select(
        "post_id",
        "post_name",
        *stages,
        (F.col("qualified") / F.col("leads")).alias("qualified_share"),
    )


def attribution(reactions: DataFrame, crm_contacts: DataFrame) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution of qualified leads to the posts they reacted to."""
    qualified_leads = crm_contacts.filter(is_qualified()).select(crm_profile_link())
    touches = (
        present_in(
            reactions.filter(F.isnotnull("post_url")), qualified_leads, "profile_link"
        )
        .groupBy("profile_link", "post_url")
        .agg(F.min("seq").alias("seq"))
    )
    touch_stats = touches.groupBy("profile_link").agg(
        F.count("*").alias("touches"),
        F.min("seq").alias("first"),
        F.max("seq").alias("last"),
    )
    return (
        lookup(touches, touch_stats, "profile_link")
        .groupBy("post_url")
        .agg(
            F.count("*").alias("leads"),
            F.count_if(F.col("seq") == F.col("first")).alias("first_touch"),
            F.count_if(F.col("seq") == F.col("last")).alias("last_touch"),
            F.sum(1 / F.col("touches")).alias("shared_credit"),
        )
    )
