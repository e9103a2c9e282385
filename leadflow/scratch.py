"""Working space in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from leadflow import files
from leadflow.session import is_local


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    Only a local session may leave it unset. It then falls back to the ``LEADFLOW_SCRATCH_DIR``
    environment variable, and finally to a subdirectory of ``spark.sql.warehouse.dir``.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return (
        os.environ.get("LEADFLOW_SCRATCH_DIR")
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/leadflow-scratch"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table that lasts until the application ends.

    This truncates the lineage and survives executor loss. Downstream queries benefit from column
    pruning, and Spark plans their joins using the table's actual size.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    files.make_temporary_folder(spark, path)
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_partitions(
    rows: DataFrame, partition_col: str, num_partitions: int
) -> Iterator[DataFrame]:
    """Write ``rows`` once, partitioned by ``partition_col``, and yield one DataFrame per partition, in order.

    Every value from 0 to ``num_partitions - 1`` must occur. Each DataFrame scans only its own partition.
    """
    spark = rows.sparkSession
    schema = rows.drop(partition_col).schema
    path = new_scratch_path(spark, "parts")
    files.make_temporary_folder(spark, path)
    rows.write.mode("append").partitionBy(partition_col).parquet(path)
    return (
        spark.read.schema(schema).parquet(f"{path}/{partition_col}={index}")
        for index in range(num_partitions)
    )


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the result with the aggregate metrics observed during the write."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    )
    return materialized, observation.get
