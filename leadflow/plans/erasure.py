"""Erase the scraped data of people who opted out.

Their profile links are recorded in the warehouse's ``erased`` table, which excludes them from future
loads. Superseded snapshots and stream journals still contain the erased rows, so an erasure is only
final once their owner has expired them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow import files
from leadflow.functions import ColumnOrName, as_column, with_optimizer_barrier
from leadflow.functions.rules import CREATE
from leadflow.functions.text import canonical_link
from leadflow.operators.joins import absent_from, present_in, union_by_name
from leadflow.scratch import materialize
from leadflow.sinks.outbox import Outbox
from leadflow.sinks.table import Table
from leadflow.sinks.warehouse import Warehouse


def erase_opted_out(
    crm_contacts: DataFrame,
    engagements: Table,
    warehouse: Warehouse,
    delivery_log: Table,
    outbox: Outbox | None = None,
    others: Sequence[Table] = (),
) -> DataFrame:
    """Delete opted-out people from the tables and return deleted row counts per canonical link.

    The counts cover ``engagements``, ``contacts`` and ``delivery_log``. Rows are also deleted from the
    warehouse's ``people`` and ``reactions``, and from ``outbox``, whose pending create requests would
    otherwise add a person back to the CRM. ``others`` lists additional tables to purge by
    ``profile_link``, such as those of the lead stream.
    """
    links = opted_out_links(crm_contacts)
    warehouse["erased"].append_new(links, "canonical_link")
    deleted_counts = {
        "engagements_deleted": erase(engagements, "profile_link", links),
        "contacts_deleted": erase(warehouse["contacts"], "profile_link", links),
        "attempts_deleted": erase(delivery_log, _created_link("record_key"), links),
    }
    derived_tables = [
        (table, "profile_link")
        for table in (warehouse["people"], warehouse["reactions"], *others)
    ]
    if outbox is not None:
        derived_tables += [
            (outbox.requests, _created_link("key")),
            (outbox.results, _created_link("record_key")),
        ]
    for table, link_col in derived_tables:
        if table.is_written or files.is_file(table.spark, table.path):
            erase(table, link_col, links)
    return (
        union_by_name(
            links,
            *[
                counts.withColumnRenamed("count", name)
                for name, counts in deleted_counts.items()
            ],
        )
        .groupBy("canonical_link")
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in deleted_counts])
    )


def opted_out_links(crm_contacts: DataFrame) -> DataFrame:
    """Return the distinct ``canonical_link`` values of CRM contacts who opted out."""
    opted_out = crm_contacts.filter(F.col("social_stage") == "Opted out")
    return materialize(
        opted_out.select(canonical_link("hs_linkedin_url").alias("canonical_link"))
        .na.drop()
        .distinct()
    )


def erase(table: Table, link_col: ColumnOrName, links: DataFrame) -> DataFrame:
    """Rewrite ``table`` without the rows whose canonicalized ``link_col`` is in ``links``.

    Returns the ``canonical_link`` and the ``count`` of deleted rows for each distinct raw link value.
    """
    rows = table.read().select(
        F.struct("*").alias("row"), as_column(link_col).alias("spelling")
    )
    canonical = with_optimizer_barrier(canonical_link("spelling")).alias(
        "canonical_link"
    )
    table.replace(
        absent_from(rows.select("*", canonical), links, "canonical_link").select(
            "row.*"
        )
    )
    return present_in(
        rows.groupBy("spelling").count().select(canonical, "count"),
        links,
        "canonical_link",
    )


def _created_link(key_col: str) -> Column:
    return F.when(F.col("op") == CREATE, F.col(key_col))
