"""Batch jobs that run on a dataset folder and write to working copies in the shared folder."""

from __future__ import annotations

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.functions.rules import DEFAULT_PLATFORM
from leadflow.operators.joins import union_by_name, union_with_source
from leadflow.plans import (
    crm_copy,
    daily,
    delivery,
    enrich,
    erasure,
    ingest,
    lookups,
    maintenance,
    normalize,
    sync,
)
from leadflow.quality.columns import profile_columns
from leadflow.scratch import materialize, new_scratch_path
from leadflow.sinks.outbox import Outbox
from leadflow.sinks.table import Table
from leadflow.sinks.warehouse import LOAD_KEYS, TableFolder, query_datasets
from leadflow.sources import downloads
from leadflow.sources.dataset import Dataset
from leadflow.sources.landing import restore_downloads
from leadflow.sources.organizations import FUNDING_DETAILS
from leadflow.sources.sheet import write_sheet_grid


def attach_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the sheet's post name and id, and the platform, to every scraped reaction."""
    data = Dataset(spark, data_dir)
    return normalize.attach_posts(data["engagements"], data["post_links"])


def incremental_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load: return the contacts, companies and posts it would append, without modifying any table."""
    data = Dataset(spark, data_dir)
    new_rows = ingest.compute_delta(data["engagements"], data.working_warehouse())
    rows = normalize.with_stored_columns(new_rows, data["post_links"])
    return rows.select(
        "table_name", ingest.row_url(), ingest.row_label(), ingest.row_ref_id()
    )


def ingest_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into the existing warehouse and return the appended rows."""
    data = Dataset(spark, data_dir)
    result = ingest.ingest(
        spark,
        data.path("engagements"),
        data.path("post_links"),
        data.working_warehouse(),
    )
    row_key = ingest.by_table(**LOAD_KEYS).alias("row_key")
    return result.rows.select(
        "table_name", "seq", row_key, ingest.row_label(), "post_id"
    )


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a new warehouse from the raw CSV downloads and the sheet's text grid, and return its rows."""
    data = Dataset(spark, data_dir)
    landing_dir = new_scratch_path(spark, "landing")
    sheet_path = new_scratch_path(spark, "sheet") + ".csv"
    restore_downloads(
        data["export_files"].filter(F.col("platform") == DEFAULT_PLATFORM), landing_dir
    )
    write_sheet_grid(data["post_links"], sheet_path)
    result = ingest.ingest_downloads(
        spark, landing_dir, sheet_path, data.empty_warehouse()
    )
    return result.rows.select(
        "table_name",
        ingest.row_url(),
        ingest.row_label(),
        ingest.row_ref_id(),
        "seq.file_id",
    )


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash: interrupt a load after its first table, rerun it, and return row counts per table."""
    data = Dataset(spark, data_dir)
    warehouse = data.working_warehouse()
    ingest_args = (spark, data.path("engagements"), data.path("post_links"), warehouse)
    first_run_counts = dict.fromkeys(LOAD_KEYS, 0)

    def interrupt_load(table: str, row_count: int) -> None:
        first_run_counts[table] = row_count
        raise InterruptedError(f"stopped after {table}")

    with suppress(InterruptedError):
        ingest.ingest(*ingest_args, progress=interrupt_load)
    second_run_counts = ingest.ingest(*ingest_args).counts

    def summarize_table(name: str, key: str) -> DataFrame:
        return (
            warehouse[name]
            .read()
            .select(
                F.lit(name).alias("table_name"),
                data[f"stored_{name}"]
                .select(F.count("*"))
                .scalar()
                .alias("rows_before"),
                F.lit(first_run_counts[name]).cast("bigint").alias("loaded_first"),
                F.lit(second_run_counts[name]).cast("bigint").alias("loaded_second"),
                F.count("*").alias("rows_after"),
                F.count_distinct(F.struct(key)).alias("keys_after"),
            )
        )

    return union_by_name(
        *[summarize_table(name, key) for name, key in LOAD_KEYS.items()]
    )


def ingest_daily_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new warehouse by replaying the daily loads, and return daily row counts."""
    data = Dataset(spark, data_dir)
    return ingest.replay_daily_loads(
        spark, data.path("engagements"), data.path("post_links"), data.empty_warehouse()
    )


def stack_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each platform's contacts from its own downloads and write them to a single table."""
    parsed = downloads.parse_downloads(Dataset(spark, data_dir)["export_files"])
    contacts = normalize.build_contacts(
        materialize(downloads.accepted_records(parsed)), within=["platform"]
    )
    combined = contacts.select(
        "platform",
        "profile_link",
        "seq.file_id",
        "name",
        "occupation",
        "degree",
        "post_url",
        "reaction_type",
    )
    return Table(
        spark, new_scratch_path(spark, "platform_contacts"), combined.schema
    ).replace(combined)


def warehouse_sql_leads(
    spark: SparkSession, data_dir: str, query: str = sync.LEADS_QUERY
) -> DataFrame:
    """Run SQL on the existing warehouse. The default query returns one lead per profile link with its post name."""
    return Dataset(spark, data_dir).working_warehouse().sql(query)


def sync_new_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue a create request for each stored lead missing from the CRM's lead list, and return their properties."""
    data = Dataset(spark, data_dir)
    outbox_path = new_scratch_path(spark, "outbox")
    leads = sync.sync(
        spark,
        data.working_warehouse(),
        data.path("crm_pages"),
        outbox_path,
        allow_partial=True,
    ).leads
    return leads.withColumns(sync.create_properties(leads)).select(
        "hs_linkedin_url",
        "firstname",
        "lastname",
        "jobtitle",
        "post_id",
        "post_name",
        "reaction_type",
        "platform",
        "company_id",
        F.col("source_user_id").cast("string"),
    )


def create_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sync and return the create requests exactly as they would be sent."""
    data = Dataset(spark, data_dir)
    outbox = Outbox(spark, new_scratch_path(spark, "outbox"))
    sync.sync(
        spark,
        data.working_warehouse(),
        data.path("crm_pages"),
        outbox,
        allow_partial=True,
    )
    return outbox.pending().drop("version")


def sync_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted sync, queueing only the create requests that have not yet succeeded."""
    data = Dataset(spark, data_dir)
    result = sync.sync(
        spark,
        data.working_warehouse(),
        data.path("crm_pages"),
        new_scratch_path(spark, "outbox"),
        allow_partial=True,
        delivery_log=data.path("delivery_log"),
    )
    return result.leads.select(
        "profile_link", "earlier_attempts", "last_status", "last_sent_at"
    )


def reactions_to_new_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and sync end to end, and return the leads not yet in the CRM with the post each is attributed to."""
    data = Dataset(spark, data_dir)
    input_paths = [
        data.path(name) for name in ("engagements", "post_links", "crm_contacts")
    ]
    leads = sync.load_and_sync(
        spark, *input_paths, data.empty_warehouse(), new_scratch_path(spark, "outbox")
    ).leads
    with_properties = leads.withColumns(sync.create_properties(leads))
    return with_properties.select(
        "profile_link", "firstname", "lastname", "post_id", "post_name"
    )


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load, sync and enrich pipeline, and return the read and write counts of each step."""
    warehouse = Dataset(spark, data_dir).working_warehouse()
    counts = daily.run_daily(
        spark,
        data_dir,
        warehouse,
        new_scratch_path(spark, "outbox"),
        allow_partial=True,
    )
    return spark.createDataFrame(counts.items(), "metric string, n bigint")


def daily_run_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on every platform's raw CSV files, and return the appended rows and queued leads."""
    data = Dataset(spark, data_dir)
    landing_dir = new_scratch_path(spark, "landing")
    outbox = Outbox(spark, new_scratch_path(spark, "outbox"))
    restore_downloads(data["export_files"], landing_dir)
    inputs = (
        landing_dir,
        data.path("post_links"),
        data.working_warehouse(),
        data.path("crm_pages"),
    )
    loaded_rows = daily.run_from_files(
        spark, *inputs, outbox, allow_partial=True
    ).load.rows
    return union_by_name(
        loaded_rows.select(
            F.col("table_name").alias("target"),
            ingest.row_url(),
            "platform",
            "seq.file_id",
        ),
        outbox.requests.read().select(
            F.lit("outbox").alias("target"), F.col("key").alias("url")
        ),
    )


def load_named_tables(
    spark: SparkSession, data_dir: str, second_load_from: date = date(2025, 4, 7)
) -> DataFrame:
    """Append four tables to two datasets in two loads, with inferred schemas, and profile them through SQL."""
    data = Dataset(spark, data_dir)
    datasets = {
        name: TableFolder(spark, new_scratch_path(spark, name))
        for name in ("leads", "crm")
    }
    reactions = data["engagements"]
    in_first_load = F.col("export_date") < second_load_from
    loads = {
        "loaded_first": {
            "leads": {
                "contacts": data["stored_contacts"],
                "reactions": reactions.filter(in_first_load),
            },
            "crm": {"contacts": data["crm_contacts"]},
        },
        "loaded_second": {
            "leads": {
                "reactions": reactions.filter(~in_first_load).select(
                    reactions.columns[::-1]
                )
            },
            "crm": {"requests": data["delivery_log"]},
        },
    }
    counts: dict[str, dict[str, int]] = {}
    for load_name, batch in loads.items():
        for dataset, tables in batch.items():
            for name, row_count in datasets[dataset].append(tables).items():
                counts.setdefault(f"{dataset}.{name}", dict.fromkeys(loads, 0))[
                    load_name
                ] = row_count

    def profile_table(table: str) -> DataFrame:
        count_cols = [
            F.lit(row_count).cast("bigint").alias(load_name)
            for load_name, row_count in counts[table].items()
        ]
        column_stats = profile_columns(
            query_datasets(spark, f"SELECT * FROM {table};", datasets)
        )
        return column_stats.select(
            "column_name",
            "position",
            "data_type",
            *count_cols,
            "filled",
            "distinct_values",
        )

    return union_with_source(
        "table_name", {table: profile_table(table) for table in counts}
    )


def delivery_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CRM requests that are still failing and whether each should be retried."""
    return delivery.build_retry_queue(Dataset(spark, data_dir)["delivery_log"])


def enrich_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue an update with funding details for each contact on the lead list, and return the patches."""
    data = Dataset(spark, data_dir)
    input_paths = data.path("crm_pages"), data.path("org_responses")
    return enrich.enrich(
        spark, *input_paths, new_scratch_path(spark, "outbox"), allow_partial=True
    ).patches


def update_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment and return the update requests exactly as they would be sent."""
    data = Dataset(spark, data_dir)
    outbox = Outbox(spark, new_scratch_path(spark, "outbox"))
    enrich.enrich(
        spark,
        data.path("crm_pages"),
        data.path("org_responses"),
        outbox,
        allow_partial=True,
    )
    return outbox.pending().drop("version")


def update_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the enrichment's update requests to the CRM replica table to preview their effect."""
    replica = Dataset(spark, data_dir).working_copy("crm_contacts")
    return crm_copy.apply_updates(replica, update_payload(spark, data_dir))


def enrich_first_contacts(
    spark: SparkSession, data_dir: str, quota: int = 20
) -> DataFrame:
    """Add organization details to the first listed contacts that have an email, up to ``quota``."""
    data = Dataset(spark, data_dir)
    contacts = enrich.limit_to_quota(
        enrich.read_list_contacts(data["crm_pages"], allow_partial=True), quota
    )
    enriched = enrich.with_organization(contacts, data["org_responses"])
    return enriched.select("place", "vid", "email", "domain", *FUNDING_DETAILS)


def enrich_merge_crm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge organization details into the CRM replica table and flag the contacts that changed."""
    data = Dataset(spark, data_dir)
    merged = enrich.merge_into_crm_copy(
        data.working_copy("crm_contacts"), data["org_responses"]
    )
    return merged.select("vid", *enrich.PATCH_PROPERTIES, "changed")


def patches_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each domain's update properties, with fallback text for missing details."""
    return enrich.build_domain_patches(
        Dataset(spark, data_dir)["org_responses"], enrich.FALLBACK_TEXTS
    )


def org_lookup_queue(
    spark: SparkSession, data_dir: str, lookup: lookups.Lookup | None = None
) -> DataFrame:
    """Queue the distinct email domains that are due for an enrichment lookup."""
    data = Dataset(spark, data_dir)
    queue = Table(spark, new_scratch_path(spark, "lookup_queue"), schemas.LOOKUP_QUEUE)
    responses = data.working_copy("org_responses")
    return lookups.refresh_organizations(
        data["crm_contacts"], responses, queue, lookup
    ).drop("path")


def rebuild_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse's company pages from the full export."""
    data = Dataset(spark, data_dir)
    return maintenance.rebuild_companies(data.working_warehouse(), data["engagements"])


def rebuild_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse's contacts from the full export, attributing each to the first post they reacted to."""
    data = Dataset(spark, data_dir)
    return maintenance.rebuild_contacts(
        data.working_warehouse(), data["engagements"], data["post_links"]
    )


def rebuild_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse's posts from the full export and the current sheet."""
    data = Dataset(spark, data_dir)
    return maintenance.rebuild_posts(
        data.working_warehouse(), data["engagements"], data["post_links"]
    )


def reaction_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse's reactions fact table, with one row per person and post."""
    data = Dataset(spark, data_dir)
    return maintenance.rebuild_reactions(
        data.empty_warehouse(), data["engagements"], data["post_links"]
    )


def compact_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored contacts and drop company pages."""
    return maintenance.compact_contacts(Dataset(spark, data_dir).working_warehouse())


def backfill_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the post ids that were missing from the sheet when posts and contacts were loaded."""
    data = Dataset(spark, data_dir)
    return maintenance.backfill_post_ids(
        data.working_warehouse(), data["engagements"], data["post_links"]
    )


def upsert_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest scraped name, headline and degree into the warehouse's ``people`` table."""
    data = Dataset(spark, data_dir)
    return maintenance.upsert_people(data.working_warehouse(), data["engagements"])


def crm_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the CRM's change feed to the CRM replica table."""
    data = Dataset(spark, data_dir)
    merged = crm_copy.apply_changes(
        data.working_copy("crm_contacts"), data["crm_changes"]
    )
    return merged.select("vid", *crm_copy.EDITED_PROPERTIES, "modified_at", "action")


def crm_placeholder_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue updates that fix nulls and floats written to the CRM as strings, and return the repairs."""
    outbox = Outbox(spark, new_scratch_path(spark, "outbox"))
    return crm_copy.repair_placeholders(
        Dataset(spark, data_dir)["crm_contacts"], outbox
    )


def erase_opted_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase opted-out people from the export, the stored contacts and the delivery log."""
    data = Dataset(spark, data_dir)
    export = data.working_copy("engagements")
    delivery_log = data.working_copy("delivery_log")
    return erasure.erase_opted_out(
        data["crm_contacts"], export, data.working_warehouse(), delivery_log
    )
