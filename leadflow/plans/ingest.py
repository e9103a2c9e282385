"""Load reactions into the append-only warehouse.

A load appends only rows whose key is not already in the warehouse. This makes it idempotent, and a
load that was interrupted between tables can be completed by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.functions.rules import DEFAULT_PLATFORM, is_person
from leadflow.operators.dedupe import first_per_key
from leadflow.operators.joins import (
    absent_from,
    present_in,
    union_by_name,
    union_with_source,
)
from leadflow.plans.normalize import (
    CONTACT_FIELDS,
    build_companies,
    build_contacts,
    build_posts,
    with_stored_columns,
)
from leadflow.scratch import materialize
from leadflow.sinks.table import read_current
from leadflow.sinks.warehouse import LOAD_KEYS, Warehouse
from leadflow.sources.downloads import scan_downloads
from leadflow.sources.landing import read_download_folder
from leadflow.sources.sheet import read_sheet

log = logging.getLogger(__name__)

# Called with the table name and appended row count as soon as the rows are committed.
ProgressCallback = Callable[[str, int], None]


@dataclass(frozen=True)
class LoadResult:
    """The ``rows`` appended by a load, tagged with ``table_name``, and the row counts per table."""

    rows: DataFrame
    counts: dict[str, int]


def log_progress(table: str, rows: int) -> None:
    """Log the number of rows loaded into a table. This is the default ``ProgressCallback``."""
    log.info("loaded %d rows into %s", rows, table)


def ingest(
    spark: SparkSession,
    export: str,
    sheet: str,
    warehouse: Warehouse | str,
    platform: str = DEFAULT_PLATFORM,
    progress: ProgressCallback = log_progress,
) -> LoadResult:
    """Load a Parquet export. Raises ``ValueError`` before any write if a scraped field is missing."""
    warehouse = Warehouse.at(spark, warehouse)
    new_rows = compute_delta(read_export(spark, export), warehouse)
    return append_rows(
        new_rows, read_sheet(spark, sheet), warehouse, platform, progress
    )


def ingest_downloads(
    spark: SparkSession,
    folder: str,
    sheet: str,
    warehouse: Warehouse | str,
    platform: str = DEFAULT_PLATFORM,
) -> LoadResult:
    """Load one platform's landed CSV files. Invalid input goes to the warehouse's ``quarantine`` table."""
    warehouse = Warehouse.at(spark, warehouse)
    downloads = read_download_folder(spark, folder, platform, only_platform=True)
    reactions = scan_downloads(downloads, warehouse["quarantine"])
    return append_rows(
        compute_delta(reactions, warehouse),
        read_sheet(spark, sheet),
        warehouse,
        platform,
    )


def ingest_all_platforms(
    spark: SparkSession,
    folder: str,
    sheet: str,
    warehouse: Warehouse | str,
    platform: str = DEFAULT_PLATFORM,
) -> LoadResult:
    """Load landed CSV files for all platforms. ``platform`` is the default for files outside a platform folder.

    Each platform's tables are built from its own files, so a key that is new on two platforms is
    loaded for both, while a key already in the warehouse is loaded for neither.
    """
    warehouse = Warehouse.at(spark, warehouse)
    group_cols = ["platform"]
    reactions = scan_downloads(
        read_download_folder(spark, folder, platform), warehouse["quarantine"]
    )
    companies = materialize(build_companies(reactions, group_cols))
    tables = {
        "contacts": build_contacts(reactions, group_cols, companies=companies),
        "companies": companies,
        "posts": build_posts(reactions, group_cols),
    }
    return append_rows(
        find_new_rows(tables, warehouse), read_sheet(spark, sheet), warehouse, platform
    )


def replay_daily_loads(
    spark: SparkSession,
    export: str,
    sheet: str,
    warehouse: Warehouse | str,
    platform: str = DEFAULT_PLATFORM,
) -> DataFrame:
    """Backfill the warehouse as if one load had run per ``export_date``, and return daily row counts.

    All dates are processed in one batch: a key is loaded on the first date that yields a row for it.
    """
    warehouse = Warehouse.at(spark, warehouse)
    reactions = read_export(spark, export, "export_date")
    group_cols = ["export_date"]
    companies = materialize(build_companies(reactions, group_cols))
    person_contacts, remaining_reactions = _split_person_only_links(reactions)
    contacts = build_contacts(remaining_reactions, group_cols, companies=companies)
    # Several pages may share a company id on the date it first appears; all of them are loaded.
    first_seen_dates = companies.groupBy("company_id").agg(
        F.min("export_date").alias("export_date")
    )
    tables = {
        "contacts": union_by_name(
            person_contacts, first_per_key(contacts, ["profile_link"], "export_date")
        ),
        "companies": present_in(
            companies, first_seen_dates, ["company_id", "export_date"]
        ),
        "posts": build_posts(reactions, order="export_date"),
    }
    result = append_rows(
        find_new_rows(tables, warehouse), read_sheet(spark, sheet), warehouse, platform
    )
    return (
        union_by_name(
            reactions.select("export_date"),
            result.rows.select("export_date", "table_name"),
        )
        .groupBy("export_date")
        .agg(
            F.count_if(F.isnull("table_name")).alias("rows_read"),
            *[
                F.count_if(F.col("table_name") == name).alias(f"{name}_loaded")
                for name in LOAD_KEYS
            ],
        )
    )


def _split_person_only_links(reactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return contacts for links that only have person reactions, and the reactions of all other links.

    A daily load skips a link only if its first reaction that day became a company row. That never
    happens for a person, so their contact is their earliest reaction and needs no per-day processing.
    """
    columns = ["export_date", "seq", *CONTACT_FIELDS]
    rows = reactions.select(*columns, is_person().alias("person"))
    sort_key = F.when(F.isnotnull("export_date"), F.struct("export_date", "seq"))
    first_rows = first_per_key(
        rows,
        ["profile_link"],
        sort_key,
        ever=F.bool_or("person"),
        always=F.bool_and("person"),
    )
    people = materialize(first_rows.filter("ever"))
    # Few links belong to both a person and a company page. Materialize them separately so that Spark
    # knows how small this side is when it plans the join.
    shared_links = materialize(people.filter("NOT always").select("profile_link"))
    remaining = union_by_name(
        rows.filter("NOT person"),
        present_in(rows.filter("person"), shared_links, "profile_link"),
    )
    return people.filter("always").select(*columns), remaining


def read_export(spark: SparkSession, path: str, *also: str) -> DataFrame:
    """Read a Parquet export. Raises ``ValueError`` if ``seq``, a scraped field or a column in ``also`` is missing."""
    reactions = read_current(spark, path)
    schemas.require_columns(
        reactions, ["seq", *schemas.SCRAPED_FIELDS, *also], f"the export {path}"
    )
    return reactions


def compute_delta(reactions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the rows a load would append, tagged with ``table_name``, without modifying the warehouse."""
    companies = materialize(build_companies(reactions))
    contacts = build_contacts(
        reactions, stored=warehouse["contacts"].read(), companies=companies
    )
    other_tables = {"companies": companies, "posts": build_posts(reactions)}
    return union_by_name(
        contacts.withColumn("table_name", F.lit("contacts")),
        find_new_rows(other_tables, warehouse),
    )


def find_new_rows(
    tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    keys: Mapping[str, str] = LOAD_KEYS,
) -> DataFrame:
    """Anti-join each table against the warehouse on its key and union the results, tagged with ``table_name``."""
    return union_with_source(
        "table_name",
        {
            name: absent_from(
                tables[name], warehouse[name].read(), keys[name], null_is_key=True
            )
            for name in tables
        },
    )


def append_rows(
    new: DataFrame,
    sheet: DataFrame,
    warehouse: Warehouse,
    platform: str,
    progress: ProgressCallback = log_progress,
) -> LoadResult:
    """Materialize the new rows for all three tables, then append them one table at a time.

    People who were erased from the warehouse are not reloaded.
    """
    allowed_rows = warehouse.without_erased(new, by_table(contacts="profile_link"))
    rows = materialize(with_stored_columns(allowed_rows, sheet, platform))
    counts = {}
    for name in LOAD_KEYS:
        counts[name] = warehouse[name].append(rows.filter(F.col("table_name") == name))
        progress(name, counts[name])
    return LoadResult(rows, counts)


def by_table(**columns: str) -> Column:
    """Select the column mapped to each ``LoadResult`` row's ``table_name``, or null for unmapped tables."""
    return F.coalesce(
        *[
            F.when(F.col("table_name") == table, F.col(name))
            for table, name in columns.items()
        ]
    )


def row_url() -> Column:
    """Return the URL of the person, company page or post in each ``LoadResult`` row."""
    return by_table(
        contacts="profile_link", companies="company_url", posts="post_url"
    ).alias("url")


def row_label() -> Column:
    """Return the name of the person, company page or post in each ``LoadResult`` row."""
    return by_table(contacts="name", companies="company_name", posts="post_name").alias(
        "label"
    )


def row_ref_id() -> Column:
    """Return the company id for company rows in a ``LoadResult``, and the post id for all other rows."""
    return by_table(contacts="post_id", companies="company_id", posts="post_id").alias(
        "ref_id"
    )
