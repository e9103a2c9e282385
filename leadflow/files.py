"""File system utilities. Paths are resolved through Hadoop for consistency with ``spark.read``."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` is a single file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def get_local_path(spark: SparkSession, path: str) -> str | None:
    """Resolve ``path`` to a local path, or return None if it is not on the local file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def is_stream_output(spark: SparkSession, folder: str) -> bool:
    """Check whether the folder is a streaming file sink's output. If so, readers see only files the sink wrote."""
    return exists(spark, f"{folder}/_spark_metadata")


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in ``folder`` that match a glob pattern."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{escaped_folder}/{pattern}"
    )
    return sorted(
        status.getPath().getName()
        for status in file_system.globStatus(hadoop_path) or []
    )


def count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df`` without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


def estimate_input_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df`` in bytes, based on its input file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the URL of each input file of ``df`` in a ``path`` column. Unlike a scan, this includes empty files."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    paths = jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toList()
    java_dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("path")


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is removed when the application ends."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)


def write_texts(df: DataFrame, folder: str) -> None:
    """Write each row's ``text`` plus a newline to its ``path`` under a new ``folder`` mounted on all executors.

    Rows with the same path go to one file and must be in the same partition. Each file is written under
    a hidden temporary name and atomically renamed when complete, so task retries are safe.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_name = f".draft-{uuid.uuid4().hex}"
        rows = (row for batch in batches for row in batch.to_pylist())
        for path, file_rows in groupby(rows, itemgetter("path")):
            parent, name = os.path.split(f"{folder}/{path}")
            os.makedirs(parent, exist_ok=True)
            with open(f"{parent}/{temp_name}", "wb") as temp_file:
                for file_row in file_rows:
                    temp_file.writelines([file_row["text"] or b"", b"\n"])
            os.replace(temp_file.name, f"{parent}/{name}")
        yield from ()

    os.makedirs(folder)
    sorted_df = df.select("path", df["text"].cast("binary")).sortWithinPartitions(
        "path"
    )
    sorted_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()
