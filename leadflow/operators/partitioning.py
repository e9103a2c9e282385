"""Repartitioning for inputs that Spark would otherwise process with low parallelism."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadflow import files

_ROW_GROUP_BYTES = 128 << 20


def repartition_for_parsing(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before expensive parsing if the scan would leave cores idle.

    Each Parquet row group is read by a single task, regardless of how much compressed text it holds.
    Inputs with at least one file or one full row group per core are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        0 < files.count_input_files(df) < cores
        and files.estimate_input_bytes(df) < cores * _ROW_GROUP_BYTES
    )
    return df.repartition(cores, *keys) if is_small else df
