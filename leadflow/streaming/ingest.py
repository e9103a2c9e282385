"""Incrementally load the warehouse from a stream of reactions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadflow import schemas
from leadflow.functions.rules import DEFAULT_PLATFORM
from leadflow.plans.ingest import LoadResult, append_rows, find_new_rows
from leadflow.plans.normalize import (
    build_companies,
    build_contacts,
    build_posts,
    with_stored_columns,
)
from leadflow.sinks.table import Table
from leadflow.sinks.warehouse import Warehouse
from leadflow.streaming.journal import CommitMarker, update_journal

# A batch load skips companies whose id already exists. Here that would make the result depend on
# batch boundaries, so companies are keyed by URL.
_TABLE_KEYS = {
    "contacts": "profile_link",
    "companies": "company_url",
    "posts": "post_url",
}

# Reactions loaded as companies, tracked so that later runs also exclude their links from contacts.
_COMPANY_PAGES_SCHEMA = schemas.struct(
    company_url=schemas.STRING, seq=schemas.LONG, profile_link=schemas.STRING
)


def ingest_stream(
    reactions: DataFrame,
    sheet: DataFrame,
    warehouse: Warehouse,
    folder: str,
    platform: str = DEFAULT_PLATFORM,
) -> LoadResult:
    """Append the contacts, companies and posts in newly arrived reactions to the warehouse.

    The stream only writes reactions to the journal. The regular batch load then appends the new rows,
    so batch jobs can share the warehouse. If reactions arrive in ``seq`` order, the resulting tables
    are independent of batch boundaries.
    """
    commit_marker = CommitMarker(warehouse.spark, folder)
    company_pages = Table(warehouse.spark, f"{folder}/pages", _COMPANY_PAGES_SCHEMA)
    journal = update_journal(
        reactions.select("seq", *schemas.SCRAPED_FIELDS), folder, commit_marker
    )
    companies = build_companies(journal.new)

    def build_new_rows() -> DataFrame:
        contacts = build_contacts(journal.new, companies=company_pages.read())
        return find_new_rows(
            {
                "contacts": contacts,
                "companies": companies,
                "posts": build_posts(journal.new),
            },
            warehouse,
            _TABLE_KEYS,
        )

    if not journal.any():
        return LoadResult(
            with_stored_columns(build_new_rows(), sheet, platform).limit(0),
            dict.fromkeys(_TABLE_KEYS, 0),
        )
    company_pages.append_new(companies, "company_url")
    load_result = append_rows(build_new_rows(), sheet, warehouse, platform)
    commit_marker.advance()
    return load_result
