"""Maintenance jobs for the CRM replica table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.functions.documents import payload_properties
from leadflow.functions.rules import UPDATE
from leadflow.operators.joins import lookup
from leadflow.plans.enrich import PATCH_PROPERTIES
from leadflow.sinks.outbox import Outbox, update_request
from leadflow.sinks.table import Table

# Properties covered by the CRM change feed.
EDITED_PROPERTIES = ["email", "jobtitle", "social_stage", "social_outreached"]

# Missing values as they appear after being serialized to the CRM as strings.
PLACEHOLDERS = ["None", "nan"]
_AMOUNTS = ["total_funding", "annualrevenue"]


def apply_changes(crm_copy: Table, changes: DataFrame) -> DataFrame:
    """Upsert a change feed into the replica as a new snapshot, handling late and duplicate events.

    For each contact and property, the latest change is applied if it is newer than the contact's row.
    Returns the snapshot with each row's ``action``: ``insert``, ``update`` or ``keep``.
    """
    change = F.struct("changed_at", "change_id", "new_value")
    latest_changes = [
        F.max(F.when(F.col("property_name") == name, change)).alias(name)
        for name in EDITED_PROPERTIES
    ]
    updates = (
        changes.filter(F.col("property_name").isin(EDITED_PROPERTIES))
        .groupBy("vid")
        .agg(
            F.struct(*latest_changes).alias("last"),
            F.min("changed_at").alias("first_edit_at"),
            F.max("changed_at").alias("last_edit_at"),
        )
    )
    is_new = F.isnull("modified_at")
    merged_cols = {
        "created_at": F.coalesce("created_at", "first_edit_at"),
        "modified_at": F.greatest("modified_at", "last_edit_at"),
        "action": F.when(is_new, "insert")
        .when(F.col("last_edit_at") > F.col("modified_at"), "update")
        .otherwise("keep"),
    }
    for name in EDITED_PROPERTIES:
        latest_change = F.col("last")[name]
        should_apply = is_new | (latest_change["changed_at"] > F.col("modified_at"))
        merged_cols[name] = F.when(should_apply, latest_change["new_value"]).otherwise(
            F.col(name)
        )
    return crm_copy.replace(
        crm_copy.read().join(updates, "vid", "full").withColumns(merged_cols),
        notes=["action"],
    )


def apply_updates(crm_copy: Table, requests: DataFrame) -> DataFrame:
    """Apply CRM update requests to the replica and return the new snapshot.

    ``requests`` must have at most one update per contact, as returned by ``Outbox.pending``. Omitted
    properties keep their values, and properties explicitly set to null are cleared.
    """
    patches = requests.filter(F.col("op") == UPDATE).select(
        F.col("key").cast("bigint").alias("vid"),
        payload_properties("payload").alias("patch"),
    )
    properties = [
        field.name for field in crm_copy.schema if field.dataType == schemas.STRING
    ]
    patched_cols = {
        name: F.when(F.map_contains_key("patch", name), F.col("patch")[name]).otherwise(
            F.col(name)
        )
        for name in properties
    }
    return crm_copy.replace(
        lookup(crm_copy.read(), patches, "vid").withColumns(patched_cols)
    )


def repair_placeholders(crm_contacts: DataFrame, outbox: Outbox) -> DataFrame:
    """Enqueue one update per affected contact to clear ``PLACEHOLDERS`` and normalize amounts.

    An amount such as ``125000.0`` becomes ``125000``. Properties are cleared by setting them to JSON
    null. Returns one row per changed value.
    """
    repairs = []
    for name in PATCH_PROPERTIES:
        old = F.col(name)
        normalized = (
            F.regexp_replace(old, r"\A([0-9]+)\.0\z", "$1") if name in _AMOUNTS else old
        )
        new = F.when(~old.isin(PLACEHOLDERS), normalized)
        repair = F.struct(
            F.lit(name).alias("property_name"),
            old.alias("old_value"),
            new.alias("new_value"),
        )
        repairs.append(F.when(~old.eqNullSafe(new), repair))
    contact_repairs = crm_contacts.select(
        "vid", F.array_compact(F.array(*repairs)).alias("repairs")
    )
    properties = F.map_from_arrays("repairs.property_name", "repairs.new_value")
    outbox.enqueue(
        contact_repairs.filter(F.size("repairs") > 0).select(
            *update_request("vid", properties)
        )
    )
    return contact_repairs.select("vid", F.inline("repairs"))
