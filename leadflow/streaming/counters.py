"""Incrementally maintained streaming counts.

Each job stores its current values in a ``PartitionedTable`` at ``<folder>/current`` and rewrites
only the date partitions or hash buckets that received new rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.dates import time_bucket, utc_date
from leadflow.functions.rules import (
    THROTTLED,
    is_contact_request,
    is_late,
    is_stage_edit,
    succeeded,
)
from leadflow.operators.dedupe import last_per_key
from leadflow.operators.joins import union_by_name
from leadflow.schemas import DATE, LONG, STRING, TIMESTAMP, struct
from leadflow.sinks.partitioned import PartitionedTable, hash_bucket
from leadflow.streaming.dedupe import deduplicate_stream
from leadflow.streaming.journal import update_journal

POST_DAILY_COUNTS_SCHEMA = struct(
    post_url=STRING, day=DATE, sightings=LONG, reactors=LONG, late_rows=LONG
)
LEAD_STAGES_SCHEMA = struct(
    vid=LONG, stage=STRING, changed_at=TIMESTAMP, change_id=LONG
)
DELIVERY_WINDOWS_SCHEMA = struct(
    op=STRING, period_start=TIMESTAMP, attempts=LONG, failures=LONG, throttled=LONG
)


def post_daily_counts(reactions: DataFrame, folder: str) -> DataFrame:
    """Count reaction rows, distinct reactors and late rows per post and day. Late exports update past days."""
    keys = ["post_url", "day"]
    valid_reactions = reactions.na.drop(subset=["post_url", "scraped_at"]).withColumn(
        "day", utc_date("scraped_at")
    )
    new_reactors = deduplicate_stream(
        valid_reactions.filter(F.isnotnull("profile_link")).select(
            *keys, "profile_link"
        )
    )
    increments = union_by_name(
        valid_reactions.select(
            *keys, F.lit(1).alias("sightings"), is_late().cast("int").alias("late_rows")
        ),
        new_reactors.select(*keys, F.lit(1).alias("reactors")),
    )
    table = PartitionedTable(
        reactions.sparkSession,
        f"{folder}/current",
        POST_DAILY_COUNTS_SCHEMA,
        F.unix_date("day"),
    )
    return _merge_new_rows(increments, folder, table, partial(_sum_by_keys, keys=keys))


def stage_counts(changes: DataFrame, folder: str, buckets: int = 32) -> DataFrame:
    """Count leads per sales stage using each lead's latest stage change, regardless of arrival order.

    The latest changes are stored in ``buckets`` hash buckets. This number must not change for a given ``folder``.
    """
    stage_changes = (
        changes.filter(is_stage_edit())
        .withColumnRenamed("new_value", "stage")
        .select(*LEAD_STAGES_SCHEMA.names)
    )
    table = PartitionedTable(
        changes.sparkSession,
        f"{folder}/current",
        LEAD_STAGES_SCHEMA,
        hash_bucket("vid", buckets),
    )
    get_latest_changes = partial(
        last_per_key, keys=["vid"], order=F.struct("changed_at", "change_id")
    )
    stages = _merge_new_rows(stage_changes, folder, table, get_latest_changes)
    return stages.groupBy("stage").agg(
        F.count("*").alias("leads"), F.max("changed_at").alias("last_changed_at")
    )


def delivery_health(
    delivery_log: DataFrame,
    folder: str,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataFrame:
    """Count attempts, failures and throttled requests per op over sliding windows, including open windows."""
    attempts = deduplicate_stream(
        delivery_log.filter(is_contact_request()).select(
            "attempt_id", "op", "sent_at", "status"
        )
    )
    increments = attempts.select(
        "op",
        F.window("sent_at", window_duration, slide_duration)["start"].alias(
            "period_start"
        ),
        F.lit(1).alias("attempts"),
        (~succeeded()).cast("int").alias("failures"),
        (F.col("status") == THROTTLED).cast("int").alias("throttled"),
    )
    table = PartitionedTable(
        delivery_log.sparkSession,
        f"{folder}/current",
        DELIVERY_WINDOWS_SCHEMA,
        time_bucket("period_start", 7 * 24),
    )
    window_counts = _merge_new_rows(
        increments, folder, table, partial(_sum_by_keys, keys=["op", "period_start"])
    )
    return window_counts.withColumn(
        "failure_share", F.col("failures") / F.col("attempts")
    )


def _merge_new_rows(
    stream: DataFrame,
    folder: str,
    table: PartitionedTable,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge the stream's new rows into the affected partitions using ``merge_fn`` and return the full table."""
    new_rows = update_journal(stream, folder, table).new
    partitions = table.parts_of(new_rows)
    return (
        table.update(
            partitions, lambda existing: merge_fn(union_by_name(existing, new_rows))
        )
        if partitions
        else table.read()
    )


def _sum_by_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in rows.drop(*keys).columns]
    )
