"""Read and write the manually maintained sheet that maps each post URL to a name and an id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.functions import with_optimizer_barrier, csv
from leadflow.functions.text import null_to_blank
from leadflow.operators.dedupe import first_per_key
from leadflow.sinks.table import read_current
from leadflow.sources.csv_files import scan_lines, split_records

_GRID_COLUMNS = ["link", "post", "id"]


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the sheet as CSV if ``path`` ends in ``.csv``, otherwise as a Parquet table."""
    if path.rstrip("/").endswith(".csv"):
        return read_sheet_grid(spark, path)
    sheet = read_current(spark, path)
    schemas.require_columns(sheet, schemas.POST_LINKS.names, f"the sheet {path}")
    return sheet


def read_sheet_grid(spark: SparkSession, path: str) -> DataFrame:
    """Read three CSV columns as ``link``, ``post`` and ``id``.

    A header row is treated as data, and blank cells become ``''``. ``link_seq`` orders the rows by
    file name, then by position within the file.
    """
    records = split_records(scan_lines(spark, path)).pieces.select(
        "*", F.posexplode("records").alias("at", "text")
    )
    return records.withColumn(
        "cells", with_optimizer_barrier(csv.cells("text"))
    ).select(
        F.struct("path", (F.col("records_before") + F.col("at")).alias("row")).alias(
            "link_seq"
        ),
        *[
            null_to_blank(F.get("cells", index)).alias(name)
            for index, name in enumerate(_GRID_COLUMNS)
        ],
    )


def write_sheet_grid(sheet: DataFrame, path: str) -> None:
    """Export the sheet to a new directory of headerless CSV files whose names sort in row order."""
    sheet.orderBy("link_seq").select(*_GRID_COLUMNS).write.csv(
        path,
        escape='"',
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def listed_posts(sheet: DataFrame) -> DataFrame:
    """Return ``post_url``, ``post_id`` and ``post_name`` from the first sheet row for each link."""
    return first_per_key(sheet, ["link"], "link_seq").select(
        F.col("link").alias("post_url"),
        F.col("id").alias("post_id"),
        F.col("post").alias("post_name"),
    )
