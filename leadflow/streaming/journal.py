"""Exactly-once streaming output and incremental table updates.

A file sink commits each micro-batch exactly once, but is append-only. A job that must update rows
appends to a journal, and then merges the journal's new rows into a new snapshot of its table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow import files, schemas
from leadflow.session import apply_defaults
from leadflow.sinks.partitioned import PartitionedTable
from leadflow.sinks.table import Table


def append_available_rows(
    stream: DataFrame,
    folder: str,
    output_path: str,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Append all available rows to ``output_path``, checkpointing in ``folder``, and return the full output."""
    spark = apply_defaults(stream.sparkSession)
    if not files.is_stream_output(spark, output_path) and files.list_matching_names(
        spark, output_path, "*.parquet"
    ):
        raise ValueError(
            f"{output_path} already holds rows, which a stream writing there would hide"
        )
    writer = stream.writeStream.format("parquet").option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    query = writer.trigger(availableNow=True).start(
        output_path, partitionBy=partition_by
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return spark.read.schema(stream.schema).parquet(output_path)


@dataclass(frozen=True)
class JournalRows:
    """Journal rows, split into ``new`` (not yet applied to the table) and ``earlier`` (already applied)."""

    new: DataFrame
    earlier: DataFrame

    def any(self) -> bool:
        """Return whether there are any new rows."""
        return not self.new.isEmpty()


def update_journal(
    stream: DataFrame, folder: str, table: Table | PartitionedTable, *partition_by: str
) -> JournalRows:
    """Append available rows to the journal, partitioned by the given columns.

    Rows are tagged with the current snapshot number of ``table`` and stay new until it is next written.
    Writing the next snapshot therefore atomically commits the results and marks their input as
    processed, so a run can be interrupted at any point.
    """
    snapshot = table.snapshot
    tagged_stream = stream.withColumn("after_snapshot", F.lit(snapshot))
    journal = append_available_rows(
        tagged_stream, folder, f"{folder}/journal", ["after_snapshot", *partition_by]
    )
    is_new = F.col("after_snapshot") == snapshot
    return JournalRows(
        *(
            journal.filter(condition).drop("after_snapshot")
            for condition in (is_new, ~is_new)
        )
    )


class CommitMarker(Table):
    """Record when a job last finished. Jobs that append elsewhere pass this to ``update_journal`` as ``table``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, f"{folder}/bookmark", schemas.struct(finished_at=schemas.TIMESTAMP)
        )

    def advance(self) -> None:
        """Mark the new rows as processed. A failure before this call replays them, so appends must be idempotent."""
        self.replace(
            self.spark.range(1, numPartitions=1).select(
                F.current_timestamp().alias("finished_at")
            )
        )
