"""Queries that run the streaming jobs against a dataset directory.

Each table is replayed in several batches. The job stops after each batch and resumes from its
checkpoint for the next. The result after the final batch is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators.joins import union_with_source
from leadflow.plans.enrich import PATCH_PROPERTIES
from leadflow.plans.ingest import row_label, row_ref_id, row_url
from leadflow.scratch import new_scratch_path
from leadflow.sinks.outbox import Outbox
from leadflow.sinks.warehouse import LOAD_KEYS
from leadflow.sources.dataset import Dataset
from leadflow.streaming import counters, ingest, requests, signals
from leadflow.streaming.feeds import replay_table


def ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a stream of reactions into an empty warehouse and return its rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.empty_warehouse()
    folder = new_scratch_path(spark, "ingest_stream")
    for reactions in replay_table(dataset["engagements"], "seq", deliveries=3):
        ingest.ingest_stream(reactions, dataset["post_links"], warehouse, folder)
    warehouse_rows = union_with_source(
        "table_name", {name: warehouse[name].read() for name in LOAD_KEYS}
    )
    return warehouse_rows.select("table_name", row_url(), row_label(), row_ref_id())


def stream_new_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue a create request when a person not in the CRM first reacts, and return the queued leads."""
    dataset = Dataset(spark, data_dir)
    folder = new_scratch_path(spark, "new_leads")
    crm_contacts = dataset["crm_contacts"]
    sheet = dataset["post_links"]
    warehouse = dataset.empty_warehouse()
    outbox = Outbox(spark, f"{folder}/outbox")
    for reactions in replay_table(dataset["engagements"], "seq"):
        queued = requests.queue_new_leads(
            reactions, crm_contacts, sheet, warehouse, outbox, folder
        )
    return queued.select(
        "profile_link", "seq", "name", queued["occupation"].alias("jobtitle"), "post_id"
    )


def stream_enrich_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue an enrichment update whenever a contact's email is set, and return the patches."""
    dataset = Dataset(spark, data_dir)
    folder = new_scratch_path(spark, "enrich_emails")
    outbox = Outbox(spark, f"{folder}/outbox")
    for changes in replay_table(dataset["crm_changes"], "received_at"):
        queued = requests.queue_email_enrichments(
            changes, dataset["org_responses"], outbox, folder
        )
    return queued.select("change_id", "vid", "domain", *PATCH_PROPERTIES)


def stream_post_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily reaction counts per post, updating past days as late exports arrive."""
    folder = new_scratch_path(spark, "post_daily_counts")
    for reactions in replay_table(Dataset(spark, data_dir)["engagements"], "seq"):
        counts = counters.post_daily_counts(reactions, folder)
    return counts


def stream_crm_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain lead counts per sales stage from the CRM's out-of-order change feed."""
    folder = new_scratch_path(spark, "stage_counts")
    for changes in replay_table(Dataset(spark, data_dir)["crm_changes"], "received_at"):
        counts = counters.stage_counts(changes, folder)
    return counts


def stream_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor failed and throttled CRM requests over sliding 24-hour windows."""
    folder = new_scratch_path(spark, "delivery_health")
    for attempts in replay_table(Dataset(spark, data_dir)["delivery_log"], "sent_at"):
        window_metrics = counters.delivery_health(attempts, folder)
    return window_metrics


def stream_engager_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect people who react to several posts in quick succession."""
    folder = new_scratch_path(spark, "engager_bursts")
    for reactions in replay_table(Dataset(spark, data_dir)["engagements"], "seq"):
        bursts = signals.engager_bursts(reactions, folder)
    return bursts


def stream_reactions_after_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time a lead reacts within a week of being created in the CRM."""
    dataset = Dataset(spark, data_dir)
    folder = new_scratch_path(spark, "reactions_after_create")
    for attempts, reactions in zip(
        replay_table(dataset["delivery_log"], "sent_at"),
        replay_table(dataset["engagements"], "seq"),
    ):
        alerts = signals.reactions_after_create(attempts, reactions, folder)
    return alerts
