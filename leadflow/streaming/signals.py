"""Detect engagement signals for sales follow-up.

Each job maintains a ``PartitionedTable`` at ``<folder>/current``. Its journal uses the same
partitioning, so a run reads and rewrites only the partitions affected by new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.dates import MICROS_PER_HOUR, micros_between, time_bucket
from leadflow.functions.rules import is_creation, is_person_on_post
from leadflow.operators.joins import (
    absent_from,
    lookup,
    many_to_many_join,
    present_in,
    union_by_name,
)
from leadflow.schemas import LONG, STRING, TIMESTAMP, struct
from leadflow.sinks.partitioned import PartitionedTable, hash_bucket
from leadflow.streaming.dedupe import deduplicate_stream
from leadflow.streaming.journal import update_journal

BURSTS_SCHEMA = struct(
    profile_link=STRING, started_at=TIMESTAMP, ended_at=TIMESTAMP, posts=LONG
)
ALERTS_SCHEMA = struct(
    attempt_id=LONG,
    seq=LONG,
    profile_link=STRING,
    post_url=STRING,
    sent_at=TIMESTAMP,
    scraped_at=TIMESTAMP,
)

_HOURS_PER_WEEK = 7 * 24


def engager_bursts(
    reactions: DataFrame,
    folder: str,
    gap_hours: int = 72,
    min_posts: int = 3,
    buckets: int = 32,
) -> DataFrame:
    """Detect bursts: sessions in which a person reacts to at least ``min_posts`` distinct posts.

    A gap of ``gap_hours`` or more starts a new session. A late reaction can extend a burst or merge
    two, so bursts are recomputed from the journal for everyone with a new reaction. Profiles are
    hashed into ``buckets`` buckets. This number must not change for a given ``folder``.
    """
    valid_reactions = reactions.filter(is_person_on_post() & F.isnotnull("scraped_at"))
    table = PartitionedTable(
        reactions.sparkSession,
        f"{folder}/current",
        BURSTS_SCHEMA,
        hash_bucket("profile_link", buckets),
    )
    bucketed_reactions = valid_reactions.select(
        "profile_link", "post_url", "scraped_at", table.part.alias("bucket")
    )
    journal = update_journal(bucketed_reactions, folder, table, "bucket")
    if not (partitions := table.parts_of(journal.new)):
        return table.read()
    history = present_in(
        journal.earlier.filter(F.col("bucket").isin(partitions)),
        journal.new,
        "profile_link",
    )
    recomputed_bursts = _sessionize_reactions(
        union_by_name(journal.new, history), gap_hours
    ).filter(F.col("posts") >= min_posts)
    return table.update(
        partitions,
        lambda existing: union_by_name(
            absent_from(existing, journal.new, "profile_link"), recomputed_bursts
        ),
    )


def _sessionize_reactions(reactions: DataFrame, gap_hours: int) -> DataFrame:
    # A session gap cannot fall within a time slot of gap_hours, so only slots need sorting. Their
    # count is bounded by the time range, regardless of how active a person is.
    spans = reactions.groupBy(
        "profile_link", time_bucket("scraped_at", gap_hours).alias("slot"), "post_url"
    ).agg(F.min("scraped_at").alias("first_at"), F.max("scraped_at").alias("last_at"))
    profile_window = Window.partitionBy("profile_link").orderBy("slot")
    gap_micros = micros_between(F.lag("last_at").over(profile_window), "first_at")
    numbered_slots = (
        spans.groupBy("profile_link", "slot")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn("after_gap", gap_micros >= gap_hours * MICROS_PER_HOUR)
        .select(
            "profile_link",
            "slot",
            F.count_if("after_gap").over(profile_window).alias("burst_no"),
        )
    )
    return (
        lookup(spans, numbered_slots, ["profile_link", "slot"])
        .groupBy("profile_link", "burst_no")
        .agg(
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            F.count_distinct("post_url").alias("posts"),
        )
    )


def reactions_after_create(
    log: DataFrame, reactions: DataFrame, folder: str, within_days: int = 7
) -> DataFrame:
    """Join each CRM creation to that lead's reactions in the next ``within_days`` 24-hour periods.

    Either side may arrive first and be arbitrarily late. A stream-stream join would keep every reaction
    in the state store indefinitely, so both sides are journaled and only new pairs are computed.
    """
    creation_events = log.filter(is_creation()).select(
        "attempt_id", F.col("record_key").alias("profile_link"), "sent_at"
    )
    reaction_events = reactions.na.drop(subset=["profile_link", "scraped_at"]).select(
        "seq", "profile_link", "post_url", "scraped_at"
    )
    events = union_by_name(deduplicate_stream(creation_events), reaction_events)
    alerts = PartitionedTable(
        log.sparkSession,
        f"{folder}/current",
        ALERTS_SCHEMA,
        time_bucket("scraped_at", _HOURS_PER_WEEK),
    )
    week = time_bucket(F.coalesce("sent_at", "scraped_at"), _HOURS_PER_WEEK)
    journal = update_journal(events.withColumn("week", week), folder, alerts, "week")
    if not (
        weeks := [row.week for row in journal.new.select("week").distinct().collect()]
    ):
        return alerts.read()

    week_offsets = range(-(-within_days // 7) + 1)
    lookback_weeks, lookahead_weeks = (
        sorted({week + direction * offset for week in weeks for offset in week_offsets})
        for direction in (-1, 1)
    )
    creation_candidates = union_by_name(
        journal.new, journal.earlier.filter(F.col("week").isin(lookback_weeks))
    )
    new_alerts = union_by_name(
        _join_reactions_to_creations(journal.new, creation_candidates, within_days),
        _join_reactions_to_creations(
            journal.earlier.filter(F.col("week").isin(lookahead_weeks)),
            journal.new,
            within_days,
        ),
    )
    return alerts.update(
        lookahead_weeks, lambda existing: existing.unionByName(new_alerts).distinct()
    )


def _join_reactions_to_creations(
    reaction_candidates: DataFrame, creation_candidates: DataFrame, within_days: int
) -> DataFrame:
    """Join two journal subsets on profile link and day, splitting keys that are skewed on both sides into blocks."""
    first_day = time_bucket("sent_at", 24)
    join_key = F.struct("profile_link", "day").alias("key")
    days = F.explode(F.sequence(first_day, first_day + within_days))
    creations = creation_candidates.filter(F.isnotnull("attempt_id")).withColumn(
        "day", days
    )
    reactions = reaction_candidates.filter(F.isnotnull("scraped_at")).withColumn(
        "day", time_bucket("scraped_at", 24)
    )
    within_window = micros_between("sent_at", "scraped_at").between(
        1, within_days * 24 * MICROS_PER_HOUR
    )
    reactions = reactions.select(
        join_key, "seq", "profile_link", "post_url", "scraped_at"
    )
    joined = many_to_many_join(
        reactions, creations.select(join_key, "attempt_id", "sent_at"), "key"
    )
    return joined.filter(within_window).select(*ALERTS_SCHEMA.names)
