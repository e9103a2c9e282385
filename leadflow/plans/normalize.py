"""Normalize a flat export of reactions into contacts, companies and posts.

Each table is deduplicated to the first reaction per key, ordered by ``seq``. The builders return
those reactions with their ``seq``; ``with_stored_columns`` then adds the remaining warehouse columns.
The sheet is joined last, so a popular post is looked up once per deduplicated row rather than once
per reaction. ``within`` lists grouping columns, such as the platform; each group is built separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.functions.rules import (
    COMPANY_FIELDS,
    DEFAULT_PLATFORM,
    is_complete_company,
)
from leadflow.functions.text import company_key
from leadflow.operators.dedupe import first_per_key
from leadflow.operators.joins import lookup, union_by_name
from leadflow.sources.sheet import listed_posts

CONTACT_FIELDS = [
    "source_user_id",
    "name",
    "occupation",
    "profile_link",
    "degree",
    "company_url",
    "post_url",
    "reaction_type",
]


def attach_posts(
    reactions: DataFrame, sheet: DataFrame, platform: str = DEFAULT_PLATFORM
) -> DataFrame:
    """Left-join reactions to every sheet row that lists their post, and add the platform."""
    sheet_posts = sheet.withColumnsRenamed(
        {"link": "post_url", "id": "post_id", "post": "post_name"}
    )
    return lookup(reactions, sheet_posts, "post_url").select(
        "seq",
        "link_seq",
        *schemas.SCRAPED_FIELDS,
        "post_id",
        "post_name",
        F.lit(platform).alias("platform"),
    )


def build_companies(reactions: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the first complete reaction per company page. Pages with the same name share a ``company_id``."""
    complete_rows = reactions.filter(is_complete_company()).select(
        *within, "seq", "profile_link", *COMPANY_FIELDS
    )
    first_rows = first_per_key(complete_rows, [*within, "company_url"], "seq")
    return first_rows.withColumn("company_id", company_key("company_name"))


def build_contacts(
    reactions: DataFrame,
    within: Sequence[str] = (),
    stored: DataFrame | None = None,
    companies: DataFrame | None = None,
) -> DataFrame:
    """Return the first reaction per profile link, unless that same reaction became a company row.

    A company's duplicate or incomplete reaction can therefore become a contact. Links already in
    ``stored`` are excluded. Pass ``companies`` to reuse a precomputed ``build_companies`` result.
    """
    keys = [*within, "profile_link"]
    # Rank the exclusion rows together with the reactions to avoid two joins. Nulls sort first, so
    # a company row ranks ahead of its source reaction, and a stored link ranks ahead of all other rows.
    candidates = [
        reactions.select(
            *within, "seq", *CONTACT_FIELDS, F.lit(True).alias("eligible")
        ),
        (build_companies(reactions, within) if companies is None else companies).select(
            *keys, "seq"
        ),
    ]
    if stored is not None:
        candidates.append(stored.select(*keys))
    return (
        first_per_key(union_by_name(*candidates), keys, F.struct("seq", "eligible"))
        .filter("eligible")
        .drop("eligible")
    )


def build_posts(
    reactions: DataFrame, within: Sequence[str] = (), order: str = "seq"
) -> DataFrame:
    """Return each post with the minimum ``order`` value of its reactions. Posts without reactions are omitted."""
    return reactions.groupBy(*within, "post_url").agg(F.min(order).alias(order))


def with_stored_columns(
    df: DataFrame, sheet: DataFrame, platform: str = DEFAULT_PLATFORM
) -> DataFrame:
    """Add the sheet's post id and name, plus ``platform`` and a null ``company_id`` if those columns are missing."""
    defaults = {"company_id": F.lit(None).cast("string"), "platform": F.lit(platform)}
    missing_cols = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    return lookup(df, listed_posts(sheet), "post_url").withColumns(missing_cols)
