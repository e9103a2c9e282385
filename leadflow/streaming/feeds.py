"""Streaming sources backed by Parquet files."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadflow import files
from leadflow.scratch import new_scratch_path
from leadflow.session import apply_defaults


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files in ``input_dir``, oldest first. ``files_per_batch`` limits the micro-batch size."""
    reader = apply_defaults(spark).readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def replay_table(df: DataFrame, order: str, deliveries: int = 2) -> Iterator[DataFrame]:
    """Replay a stored table as a stream, for example to run a backfill.

    Rows are split into ``deliveries`` batches of roughly equal size, ordered by the ``order`` column,
    which must be non-null. Yields the stream after writing each batch so that the job can process it.
    """
    spark = df.sparkSession
    input_dir = new_scratch_path(spark, "inbox")
    files.make_temporary_folder(spark, input_dir)
    stream = read_file_stream(spark, input_dir, df.schema)
    quantiles = F.lit([i / deliveries for i in range(1, deliveries)]).cast(
        "array<double>"
    )
    upper_bounds = (
        df.select(F.percentile_approx(order, quantiles, 100)).first()[0] or []
    )
    remaining = df
    for batch_index in range(deliveries):
        in_batch = (
            F.col(order) <= upper_bounds[batch_index]
            if batch_index < len(upper_bounds)
            else F.lit(True)
        )
        remaining.filter(in_batch).write.mode("append").parquet(input_dir)
        remaining = remaining.filter(~in_batch)
        yield stream
