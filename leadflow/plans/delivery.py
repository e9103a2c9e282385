"""Per-key attempt summaries and the retry queue, derived from the CRM delivery log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.rules import THROTTLED, UPDATE, is_contact_request, succeeded
from leadflow.operators.joins import lookup

_KEY = ["op", "record_key"]


def summarize_attempts(delivery_log: DataFrame) -> DataFrame:
    """Return the ``attempts`` count, latest attempt time and outcome, and ``last_success`` per op and key."""
    last_attempt = F.struct(
        F.col("sent_at").alias("last_sent_at"),
        F.col("status").alias("last_status"),
        succeeded().alias("last_ok"),
    )
    return (
        _distinct_attempts(delivery_log)
        .groupBy(*_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.max_by(last_attempt, _attempt_order()).alias("last"),
            F.max(F.when(succeeded(), _attempt_order())).alias("last_success"),
        )
        .select(*_KEY, "attempts", "last.*", "last_success")
    )


def build_retry_queue(delivery_log: DataFrame) -> DataFrame:
    """Return the keys that are still failing: creates that never succeeded and updates whose last attempt failed.

    ``failures`` counts the attempts since the last success. A failure is ``retryable`` if there was no
    response, the request was throttled or a server error occurred.
    """
    is_failing = ~F.col("last_ok") & (
        F.isnull("last_success") | (F.col("op") == UPDATE)
    )
    failed_keys = summarize_attempts(delivery_log).filter(is_failing)
    failures = lookup(
        _distinct_attempts(delivery_log).filter(~succeeded()),
        failed_keys,
        _KEY,
        null_is_key=True,
    ).filter(
        F.isnotnull("attempts")
        & (F.isnull("last_success") | (_attempt_order() > F.col("last_success")))
    )
    status = F.col("last_status")
    return (
        failures.groupBy(*_KEY, "last_sent_at", "last_status")
        .agg(F.count("*").alias("failures"), F.min("sent_at").alias("first_failed_at"))
        .select(*_KEY, "failures", "first_failed_at", "last_sent_at", "last_status")
        .withColumn(
            "retryable", status.isNull() | (status == THROTTLED) | (status >= 500)
        )
    )


def _distinct_attempts(delivery_log: DataFrame) -> DataFrame:
    return (
        delivery_log.filter(is_contact_request())
        .select(*_KEY, "attempt_id", "sent_at", "status")
        .distinct()
    )


def _attempt_order() -> Column:
    return F.struct("sent_at", "attempt_id")
