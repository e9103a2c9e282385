"""Read and restore the landing folder for the scraper's CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow import files
from leadflow.functions.rules import DEFAULT_PLATFORM
from leadflow.functions.text import blank_to_null
from leadflow.operators.joins import absent_from, union_by_name
from leadflow.session import apply_defaults, get_shuffle_partitions
from leadflow.sources.csv_files import scan_lines, split_records

# Spark's folder name placeholder for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_download_folder(
    spark: SparkSession,
    folder: str,
    platform: str = DEFAULT_PLATFORM,
    *,
    only_platform: bool = False,
) -> DataFrame:
    """Read landed files as splits (see ``split_records``) with their ``file_id`` and ``platform``.

    File IDs define arrival order. The ID comes from the ``file_id=<n>`` partition folder, falling back
    to the digits in the file name, as in ``export-2025-01-06.csv``. A ``platform=<name>`` folder overrides
    ``platform``; with ``only_platform``, other platforms' files are not read. A file with no records,
    including a zero-byte file, produces one split with empty ``records``.
    """
    lines = scan_lines(apply_defaults(spark), folder)
    path_columns = _parse_path_columns(platform)
    input_files = files.list_input_files(lines).withColumns(path_columns)
    file_id_counts = input_files.groupBy("file_id").agg(
        F.min("path").alias("path"), F.count("*").alias("files")
    )
    for row in file_id_counts.filter("file_id IS NULL OR files > 1").take(1):
        raise ValueError(f"{row.path} has no number of its own to order it by")
    if only_platform:
        lines, input_files = (
            df.filter(path_columns["platform"] == platform)
            for df in (lines, input_files)
        )

    split_result = split_records(lines)
    empty_files = absent_from(
        input_files, split_result.paths.withColumns(path_columns), "file_id"
    )
    return union_by_name(
        split_result.pieces.withColumns(path_columns),
        empty_files.withColumn("records", F.array()),
    ).drop("path")


def restore_downloads(downloads: DataFrame, folder: str) -> None:
    """Restore a table of archived downloads to a new landing folder, one file per download.

    Spark's writer cannot set file names, so it needs a subfolder per file and commits them sequentially.
    On a mounted file system it also adds a checksum file and, without Hadoop's native library, spawns a
    process to set permissions on each folder, file and checksum. On such mounts, tasks write files directly instead.
    """
    spark = downloads.sparkSession
    archived_df = downloads.select("platform", "file_id", "content").repartition(
        get_shuffle_partitions(spark), "file_id"
    )
    if local_path := files.get_local_path(spark, folder):
        files.write_texts(
            archived_df.select(
                _landing_path().alias("path"), F.col("content").alias("text")
            ),
            local_path,
        )
    else:
        archived_df.write.partitionBy("platform", "file_id").text(folder)


def _landing_path() -> Column:
    """Build a download's relative landing path, as ``_parse_path_columns`` expects it. Each task gets its own subfolders."""
    encoded_platform = F.replace(F.url_encode("platform"), F.lit("+"), F.lit("%20"))
    platform = F.coalesce(
        blank_to_null(encoded_platform), F.lit(_HIVE_DEFAULT_PARTITION)
    )
    # File name digits cannot represent a negative or null ID, so those use a partition folder.
    name_template = F.when(F.col("file_id") >= 0, "export-%s.csv").otherwise(
        "file_id=%s/export.csv"
    )
    return F.format_string(
        "platform=%s/part-%s/%s",
        platform,
        F.spark_partition_id(),
        F.printf(name_template, "file_id"),
    )


def _parse_path_columns(platform: str) -> dict[str, Column]:
    """Parse ``file_id`` and ``platform`` from ``path``. Spark's partition type inference would read platform 007 as 7."""
    path = _url_decode(F.col("path"))

    def extract_partition_value(name: str) -> Column:
        return _url_decode(
            blank_to_null(F.regexp_extract(path, f"(?s)\\A.*/{name}=([^/]+)/", 1))
        )

    filename_digits = F.regexp_replace(F.substring_index(path, "/", -1), "[^0-9]", "")
    return {
        "file_id": F.coalesce(
            extract_partition_value("file_id"), filename_digits
        ).try_cast("bigint"),
        "platform": F.coalesce(
            F.replace(
                extract_partition_value("platform"), F.lit(_HIVE_DEFAULT_PARTITION)
            ),
            F.lit(platform),
        ),
    }


def _url_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
