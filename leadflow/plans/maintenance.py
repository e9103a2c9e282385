"""Maintenance operations not covered by the append-only load. Each rewrites warehouse tables as new snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.functions.rules import DEFAULT_PLATFORM, is_person, is_person_on_post
from leadflow.operators.dedupe import (
    aggregate_by,
    first_per_key,
    last_non_null,
    nulls_last,
)
from leadflow.operators.joins import (
    absent_from,
    lookup,
    match,
    present_in,
    union_by_name,
)
from leadflow.plans.normalize import (
    build_companies,
    build_contacts,
    build_posts,
    with_stored_columns,
)
from leadflow.sinks.warehouse import Warehouse
from leadflow.sources.sheet import listed_posts

_PERSON_DETAILS = ["name", "occupation", "degree"]


def rebuild_companies(warehouse: Warehouse, reactions: DataFrame) -> DataFrame:
    """Rebuild ``companies`` from the full export and return the new table."""
    return warehouse["companies"].replace(build_companies(reactions))


def rebuild_contacts(
    warehouse: Warehouse,
    reactions: DataFrame,
    sheet: DataFrame,
    platform: str = DEFAULT_PLATFORM,
) -> DataFrame:
    """Rebuild ``contacts`` from the full export and return the new table."""
    contacts = warehouse.without_erased(build_contacts(reactions))
    return warehouse["contacts"].replace(with_stored_columns(contacts, sheet, platform))


def rebuild_posts(
    warehouse: Warehouse,
    reactions: DataFrame,
    sheet: DataFrame,
    platform: str = DEFAULT_PLATFORM,
) -> DataFrame:
    """Rebuild ``posts`` from the full export and return the new table."""
    return warehouse["posts"].replace(
        with_stored_columns(build_posts(reactions), sheet, platform)
    )


def rebuild_reactions(
    warehouse: Warehouse, reactions: DataFrame, sheet: DataFrame
) -> DataFrame:
    """Rebuild ``reactions`` with one row per person and post (``contacts`` keeps only the first post)."""
    facts = aggregate_by(
        reactions.filter(is_person_on_post()),
        ["profile_link", "post_url"],
        reaction_type=F.lower(last_non_null("reaction_type", "seq")),
        sightings=F.count("*"),
        first_scraped_at=F.min("scraped_at"),
        last_scraped_at=F.max("scraped_at"),
    )
    return warehouse["reactions"].replace(
        lookup(warehouse.without_erased(facts), listed_posts(sheet), "post_url")
    )


def compact_contacts(warehouse: Warehouse) -> DataFrame:
    """Drop company pages from ``contacts`` and deduplicate by profile link.

    The row with the fewest nulls is kept; values are never merged across rows. Returns the new table
    with ``copies``, the number of rows per link before deduplication.
    """
    columns = schemas.CONTACTS.names
    null_count = sum(F.isnull(name).cast("int") for name in columns)
    people = warehouse["contacts"].read().filter(F.isnull("company_url"))
    deduplicated = first_per_key(
        people, ["profile_link"], nulls_last(null_count, *columns), copies=F.count("*")
    )
    return warehouse["contacts"].replace(deduplicated, notes=["copies"])


def backfill_post_ids(
    warehouse: Warehouse, reactions: DataFrame, sheet: DataFrame
) -> DataFrame:
    """Backfill post ids for posts and contacts that were loaded before the sheet listed their post.

    Contacts do not store the post URL, so it is taken from each contact's first reaction. Returns one
    row per backfilled key, with the updated row count in ``rows_fixed``.
    """
    sheet_posts = listed_posts(sheet.filter(F.col("id") != ""))
    posts_by_url = sheet_posts.select(
        "post_url", F.struct("post_id", "post_name").alias("found")
    )
    contacts = warehouse["contacts"].read()
    unattributed_reactions = present_in(
        reactions.select("profile_link", "post_url", "seq"),
        contacts.filter(F.isnull("post_id")),
        "profile_link",
    )
    posts_by_profile = match(
        first_per_key(unattributed_reactions, ["profile_link"], "seq"),
        posts_by_url,
        "post_url",
    )
    return union_by_name(
        _backfill(
            warehouse, "posts", posts_by_url, "post_url", ["post_id", "post_name"]
        ),
        _backfill(warehouse, "contacts", posts_by_profile, "profile_link", ["post_id"]),
    )


def _backfill(
    warehouse: Warehouse,
    table_name: str,
    post_lookup: DataFrame,
    key: str,
    columns: list[str],
) -> DataFrame:
    rows = lookup(warehouse[table_name].read(), post_lookup.select(key, "found"), key)
    patch = F.when(F.isnull("post_id"), F.col("found"))
    filled_cols = {
        column: F.when(patch.isNotNull(), patch[column]).otherwise(F.col(column))
        for column in columns
    }
    snapshot = warehouse[table_name].replace(
        rows.withColumns({**filled_cols, "fix": patch}), notes=["fix"]
    )
    return (
        snapshot.filter(F.isnotnull("fix"))
        .groupBy(
            F.lit(table_name).alias("table_name"),
            F.col(key).alias("row_key"),
            "fix.post_id",
            "fix.post_name",
        )
        .agg(F.count("*").alias("rows_fixed"))
    )


def upsert_people(warehouse: Warehouse, reactions: DataFrame) -> DataFrame:
    """Upsert each person's latest scraped name, headline and degree into ``people``, keyed by profile link.

    Links missing from ``people`` are seeded from ``contacts``. Nulls never overwrite existing values.
    Returns the new table with each row's ``action``: ``insert``, ``update`` or ``keep``.
    """
    columns = ["profile_link", *_PERSON_DETAILS]
    people = warehouse["people"].read()
    stored = union_by_name(
        people,
        absent_from(
            warehouse["contacts"].read().select(*columns), people, "profile_link"
        ),
    )
    is_stored = F.isnull("seq")
    versions = aggregate_by(
        union_by_name(
            stored.filter(F.isnotnull("profile_link")),
            reactions.filter(is_person()).select(*columns, "seq"),
        ),
        ["profile_link"],
        was_stored=F.bool_or(is_stored),
        old=F.array(
            *[F.min(F.when(is_stored, F.col(name))) for name in _PERSON_DETAILS]
        ),
        new=F.array(*[last_non_null(name, "seq") for name in _PERSON_DETAILS]),
    )
    merged_cols = {
        name: F.coalesce(F.col("new")[i], F.col("old")[i])
        for i, name in enumerate(_PERSON_DETAILS)
    }
    action = (
        F.when(~F.col("was_stored"), "insert")
        .when(F.array(*merged_cols.values()) != F.col("old"), "update")
        .otherwise("keep")
    )
    people = warehouse.without_erased(versions).withColumns(
        {**merged_cols, "action": action}
    )
    return warehouse["people"].replace(people, notes=["action"])
