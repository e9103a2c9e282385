"""Outbox that persists CRM requests for later delivery and records the result of every attempt."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.functions import ColumnOrName, as_column
from leadflow.functions.dates import integer_divide
from leadflow.functions.documents import payload, payload_properties
from leadflow.functions.rules import CREATE, UPDATE, succeeded
from leadflow.functions.text import blank_to_null
from leadflow.operators.dedupe import last_per_key
from leadflow.operators.joins import lookup
from leadflow.operators.sequences import with_global_row_number
from leadflow.scratch import materialize_with_metrics, materialize_partitions
from leadflow.session import apply_defaults
from leadflow.sinks.table import Table

log = logging.getLogger(__name__)

# CRM endpoint for creating contacts; updates append the contact id to this path.
CONTACTS_PATH = "/crm/v3/objects/contacts"

# Sends one request: (op, key, path, payload) -> (HTTP status, response body). Runs on the executors.
Transport = Callable[[str, str | None, str, str], tuple[int, str | None]]

_RESPONSE_SCHEMA = schemas.struct(
    op=schemas.STRING,
    key=schemas.STRING,
    version=schemas.REQUEST_VERSION,
    status=schemas.INT,
    reply=schemas.STRING,
)


def create_request(profile_link: ColumnOrName, properties: Column) -> list[Column]:
    """Build the outbox columns for a request that creates a contact from a map of properties."""
    return _request_columns(
        CREATE, as_column(profile_link), F.lit(CONTACTS_PATH), properties, None
    )


def update_request(
    vid: ColumnOrName, properties: Column, version: Column | None = None
) -> list[Column]:
    """Build the outbox columns for a partial update that sets only the given properties.

    ``version`` is a ``request_version`` and defaults to the enqueue time.
    """
    key = as_column(vid).cast("string")
    return _request_columns(
        UPDATE, key, F.concat(F.lit(f"{CONTACTS_PATH}/"), key), properties, version
    )


def request_version(timestamp: ColumnOrName, serial: ColumnOrName) -> Column:
    """Build a version struct that orders a contact's updates by timestamp, then by serial number."""
    return F.struct(
        as_column(timestamp).alias("at"),
        as_column(serial).cast("bigint").alias("serial"),
    )


def _request_columns(
    op: str, key: Column, path: Column, properties: Column, version: Column | None
) -> list[Column]:
    if version is None:
        version = request_version(F.current_timestamp(), F.lit(0))
    columns = [F.lit(op), key, path, payload(properties), version]
    return [column.alias(name) for column, name in zip(columns, schemas.REQUESTS.names)]


class Outbox:
    """A queue backed by ``requests`` and ``results`` tables under ``path``. The results can serve as a delivery log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = apply_defaults(spark)
        self.requests = Table(spark, f"{path}/requests", schemas.REQUESTS)
        self.results = Table(spark, f"{path}/results", schemas.RESULTS)

    @classmethod
    def at(cls, spark: SparkSession, outbox_or_path: Outbox | str) -> Outbox:
        """Open the outbox at a path, or return an existing ``Outbox`` unchanged."""
        return (
            outbox_or_path
            if isinstance(outbox_or_path, cls)
            else cls(spark, outbox_or_path)
        )

    def enqueue(self, requests: DataFrame) -> int:
        """Append new requests and return the number added. Expects at most one request per op and key.

        A create is enqueued only once per key. An update is skipped if it duplicates the key's latest payload.
        """
        queued = self.requests.read().select(
            "op",
            "key",
            F.when(F.col("op") == UPDATE, F.col("payload")).alias("queued"),
            "version",
        )
        latest = last_per_key(queued, ["op", "key"], "version").withColumnRenamed(
            "version", "since"
        )
        is_new = F.isnull("since") | (F.col("queued") != F.col("payload"))
        return self.requests.append(
            lookup(requests, latest, ["op", "key"], null_is_key=True).filter(is_new)
        )

    def pending(self) -> DataFrame:
        """Return the undelivered requests, one per op and key.

        A contact's pending updates are merged, keeping the latest value of each property, so that a
        stale update is never applied after a newer one.
        """
        delivered = (
            self.results.read()
            .filter("ok")
            .select("op", "record_key", "version")
            .toDF("op", "key", "sent")
        )
        latest_delivered = last_per_key(delivered, ["op", "key"], "sent")
        undelivered = (
            lookup(
                self.requests.read(), latest_delivered, ["op", "key"], null_is_key=True
            )
            .filter(F.isnull("sent") | (F.col("version") > F.col("sent")))
            .drop("sent")
        )
        updates = _merge_updates(undelivered.filter(F.col("op") == UPDATE))
        return undelivered.filter(F.col("op") == CREATE).unionByName(updates)

    def deliver(
        self,
        transport: Transport,
        parallelism: int | None = None,
        batch_size: int = 100_000,
    ) -> int:
        """Send the pending requests, store their results, and return the number sent.

        Error responses and exceptions are recorded without stopping delivery. ``parallelism`` is the
        number of sender tasks, by default one per core. Results are committed after each batch of
        at most ``batch_size`` requests. If an executor is lost or the run is interrupted, requests in
        the current batch are resent, so the transport should be idempotent.
        """
        pending, metrics = materialize_with_metrics(
            self.pending(), requests=F.count("*")
        )
        num_batches = math.ceil(metrics["requests"] / batch_size)
        batches = [pending] * num_batches
        if num_batches > 1:
            batch_id = integer_divide(F.col("place") - 1, batch_size)
            batches = materialize_partitions(
                with_global_row_number(pending, "op", "key").withColumn(
                    "wave", batch_id
                ),
                "wave",
                num_batches,
            )
        parallelism = parallelism or self.spark.sparkContext.defaultParallelism
        for batch_no, batch in enumerate(batches, 1):
            responses = batch.repartition(parallelism, "op", "key").mapInArrow(
                _make_batch_sender(transport), _RESPONSE_SCHEMA
            )
            num_sent = self.results.append(_build_delivery_results(responses))
            log.info(
                "sent %d requests in wave %d of %d", num_sent, batch_no, num_batches
            )
        return metrics["requests"]


def _merge_updates(updates: DataFrame) -> DataFrame:
    properties = updates.select(
        "key",
        "version",
        F.explode(payload_properties("payload")).alias("name", "value"),
    )
    merged = (
        last_per_key(properties, ["key", "name"], "version")
        .groupBy("key")
        .agg(
            F.map_from_entries(
                F.sort_array(F.collect_list(F.struct("name", "value")))
            ).alias("properties"),
            F.max("version").alias("version"),
        )
    )
    return merged.select(*update_request("key", F.col("properties"), F.col("version")))


def _build_delivery_results(responses: DataFrame) -> DataFrame:
    error_message = F.coalesce(
        blank_to_null("reply"), F.concat(F.lit("status "), F.col("status"))
    )
    return responses.withColumnRenamed("key", "record_key").withColumns(
        {
            "attempt_id": F.xxhash64("op", "record_key", F.current_timestamp()),
            "sent_at": F.current_timestamp(),
            "ok": succeeded(),
            "error": F.when(~succeeded(), error_message),
        }
    )


def _make_batch_sender(
    transport: Transport,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def send_request(*request: str | None) -> tuple[int | None, str | None]:
        try:
            status, body = transport(*request)
            return int(status), None if body is None else str(body)
        except Exception as error:
            return None, f"{type(error).__name__}: {error}"

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [
                batch[name].to_pylist() for name in ("op", "key", "path", "payload")
            ]
            responses = [send_request(*request) for request in zip(*columns)]
            yield (
                batch.select(["op", "key", "version"])
                .append_column(
                    "status", pa.array([status for status, _ in responses], pa.int32())
                )
                .append_column(
                    "reply", pa.array([body for _, body in responses], pa.string())
                )
            )

    return send_batches
