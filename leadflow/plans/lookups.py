"""Find the email domains that are due for a lookup and call the enrichment service once per domain."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.dates import MICROS_PER_HOUR, micros_between
from leadflow.functions.text import email_domain
from leadflow.sinks.table import Table
from leadflow.sources.organizations import parse_responses

# Enrichment service endpoint; the URL-encoded domain is appended.
LOOKUP_PATH = "/api/v1/organizations/enrich?domain="

# Looks up one domain: (domain, path) -> raw response body. Runs on the executors.
Lookup = Callable[[str, str], str | None]


def contacts_per_domain(contacts: DataFrame) -> DataFrame:
    """Count ``contacts`` per email ``domain``."""
    return contacts.groupBy(email_domain("email").alias("domain")).agg(
        F.count("*").alias("contacts")
    )


def find_due_lookups(
    contacts: DataFrame, responses: DataFrame, max_age_days: int = 90
) -> DataFrame:
    """Return the contact domains that are ``never_asked``, ``failed`` or ``stale``, with their request paths.

    Any parseable response without an error counts as a success, even if it contains no organization.
    Age is measured from the latest row in ``responses``, so the result is independent of the current time.
    """
    is_success = (F.col("outcome") != "unreadable") & ~F.col("has_error")
    response_stats = (
        parse_responses(responses, details=[])
        .groupBy("domain")
        .agg(
            F.count("*").alias("replies"),
            F.max(F.when(is_success, F.col("fetched_at"))).alias("last_answer_at"),
        )
    )
    age_micros = micros_between(
        "last_answer_at", responses.select(F.max("fetched_at")).scalar()
    )
    reason = (
        F.when(F.isnull("replies"), "never_asked")
        .when(F.isnull("last_answer_at"), "failed")
        .when(age_micros > max_age_days * 24 * MICROS_PER_HOUR, "stale")
    )
    return (
        contacts_per_domain(contacts)
        .filter(F.col("domain") != "")
        .join(response_stats, "domain", "left")
        .select("domain", reason.alias("reason"), "contacts", "last_answer_at")
        .filter(F.isnotnull("reason"))
        .withColumn("path", F.concat(F.lit(LOOKUP_PATH), F.url_encode("domain")))
    )


def refresh_organizations(
    contacts: DataFrame,
    responses: Table,
    queue: Table,
    service: Lookup | None = None,
    parallelism: int | None = None,
) -> DataFrame:
    """Write the due lookups to ``queue`` and return them. If ``service`` is given, also fetch their responses."""
    queued = queue.replace(find_due_lookups(contacts, responses.read()))
    if service is not None:
        fetch_organizations(service, queued, responses, parallelism)
    return queued


def fetch_organizations(
    service: Lookup,
    due_lookups: DataFrame,
    responses: Table,
    parallelism: int | None = None,
) -> int:
    """Call ``service`` once per due lookup, append the raw responses, and return the number appended.

    ``parallelism`` is the number of tasks making requests, by default one per core. A call that
    raises is stored as an error response, so its domain remains due for a retry.
    """
    num_tasks = parallelism or responses.spark.sparkContext.defaultParallelism
    fetched = due_lookups.repartition(num_tasks, "domain").mapInArrow(
        _make_batch_fetcher(service), "domain string, body string"
    )
    next_id = responses.read().select(F.zeroifnull(F.max("response_id") + 1)).scalar()
    with_ids = fetched.withColumn(
        "response_id", next_id + F.monotonically_increasing_id()
    )
    return responses.append(with_ids.withColumn("fetched_at", F.current_timestamp()))


def _make_batch_fetcher(
    service: Lookup,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def fetch_response(domain: str, path: str) -> str | None:
        try:
            return service(domain, path)
        except Exception as error:
            return json.dumps({"error": f"{type(error).__name__}: {error}"})

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = list(
                map(
                    fetch_response,
                    batch["domain"].to_pylist(),
                    batch["path"].to_pylist(),
                )
            )
            yield batch.select(["domain"]).append_column(
                "body", pa.array(bodies, pa.string())
            )

    return fetch_batches
