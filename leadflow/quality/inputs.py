"""Data quality checks for the ingestion inputs: the export and the post sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.rules import COMPANY_FIELDS, is_complete_company, is_late
from leadflow.operators.joins import lookup, union_with_source


def export_quality_by_day(reactions: DataFrame, sheet: DataFrame) -> DataFrame:
    """Count null keys, unlisted posts, incomplete companies, late rows and duplicates per daily export.

    A row is a duplicate if it matches an earlier row, from any day, on all columns except ``seq`` and ``export_date``.
    """
    post_metrics = reactions.groupBy("export_date", "post_url").agg(
        F.count("*").alias("rows"),
        F.count_if(F.isnull("profile_link")).alias("null_links"),
        F.count_if(
            F.coalesce(*COMPANY_FIELDS).isNotNull() & ~is_complete_company()
        ).alias("partial_companies"),
        F.count_if(is_late()).alias("late_rows"),
    )
    listed_posts = sheet.select(
        F.col("link").alias("post_url"), F.lit(True).alias("listed")
    ).distinct()
    has_post = F.isnotnull("post_url")
    daily = (
        lookup(post_metrics, listed_posts, "post_url")
        .groupBy("export_date")
        .agg(
            F.sum("rows").alias("rows_read"),
            F.sum("null_links").alias("null_links"),
            F.sum(F.when(~has_post, F.col("rows")).otherwise(0)).alias("null_posts"),
            F.sum(
                F.when(has_post & F.isnull("listed"), F.col("rows")).otherwise(0)
            ).alias("unlisted_posts"),
            F.sum("partial_companies").alias("partial_companies"),
            F.sum("late_rows").alias("late_rows"),
        )
    )
    dedupe_cols = [
        name for name in reactions.columns if name not in ("seq", "export_date")
    ]
    first_seen = reactions.groupBy(*dedupe_cols).agg(
        F.min_by("export_date", "seq").alias("export_date")
    )
    unique_counts = first_seen.groupBy("export_date").agg(
        F.count("*").alias("originals")
    )
    num_duplicates = F.col("rows_read") - F.coalesce("originals", F.lit(0))
    return daily.join(unique_counts, "export_date", "left").select(
        *daily.columns, num_duplicates.alias("repeated_rows")
    )


def audit_sheet(sheet: DataFrame, reactions: DataFrame) -> DataFrame:
    """Report post sheet issues that cause join fan-out or leave leads without a post.

    Returns the columns ``issue``, ``subject`` and ``n``.
    """
    valid_rows = sheet.filter(~F.col("link").isin("", "link"))
    sheet_counts = valid_rows.groupBy(F.col("link").alias("subject")).agg(
        F.count("*").alias("rows"), F.count_if(F.col("id") == "").alias("blank_ids")
    )
    reaction_counts = (
        reactions.na.drop(subset="post_url")
        .groupBy(F.col("post_url").alias("subject"))
        .count()
    )
    link_issues = sheet_counts.join(reaction_counts, "subject", "full").select(
        "subject",
        F.when(F.col("rows") > 1, F.col("rows")).alias("repeated_link"),
        F.when(F.col("blank_ids") > 0, F.col("blank_ids")).alias("blank_id"),
        F.when(F.isnull("count"), F.col("rows")).alias("unused_link"),
        F.when(F.isnull("rows"), F.col("count")).alias("unlisted_post"),
    )
    by_id = valid_rows.filter(F.col("id") != "").groupBy(F.col("id").alias("subject"))
    id_issues = union_with_source(
        "issue",
        {"shared_id": by_id.agg(F.count_distinct("link").alias("n")).filter("n > 1")},
    )
    return id_issues.unionByName(
        link_issues.unpivot("subject", None, "issue", "n").na.drop(subset="n")
    )
