"""Parse and validate the scraper's raw CSV downloads.

Each file has its own header. File and record order determine which reaction counts as the first.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.functions import with_optimizer_barrier, csv
from leadflow.operators.partitioning import repartition_for_parsing
from leadflow.scratch import materialize
from leadflow.sinks.table import Table

log = logging.getLogger(__name__)

# Tokens treated as null when they match an entire cell.
NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]


def parse_downloads(downloads: DataFrame) -> DataFrame:
    """Parse downloads into one row per record, plus one row with a null ``record_no`` per rejected file.

    ``downloads`` contains whole files or the splits from ``read_download_folder``. Accepted
    records have the ten scraped fields. Rejected input has its raw ``text`` and a ``reason``:
    ``empty_file``, ``missing_fields``, ``broken_quoting`` or ``too_many_cells``.
    """
    reject_reason = (
        F.when(F.isnotnull("file_fault"), F.col("file_fault"))
        .when(csv.has_broken_quoting("text"), "broken_quoting")
        .when(F.size("cells") > F.col("width"), "too_many_cells")
    )
    records = (
        _records(downloads)
        .withColumn("cells", with_optimizer_barrier(csv.cells("text")))
        .withColumn("reason", reject_reason)
    )
    fields = {}
    for index, name in enumerate(schemas.SCRAPED_FIELDS):
        cell = F.get("cells", F.col("places")[index])
        fields[name] = F.when(F.isnull("reason") & ~cell.isin(NULL_TOKENS), cell)
    fields["source_user_id"] = fields["source_user_id"].try_cast("bigint")
    return records.select(
        "file_id",
        "record_no",
        "platform",
        *[value.alias(name) for name, value in fields.items()],
        "reason",
        F.when(F.isnotnull("reason"), F.col("text")).alias("text"),
    )


def accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records from ``parse_downloads``, with a ``seq`` sort key of file ID and record number."""
    valid_df = parsed_df.filter(F.isnull("reason")).drop("reason", "text")
    return valid_df.withColumn("seq", F.struct("file_id", "record_no"))


def scan_downloads(downloads: DataFrame, quarantine: Table) -> DataFrame:
    """Parse downloads once, append rejected input to ``quarantine`` and return the accepted records."""
    parsed_df = materialize(parse_downloads(downloads))
    quarantined_count = quarantine.append_new(
        parsed_df.filter(F.isnotnull("reason")), ["file_id", "record_no"]
    )
    if quarantined_count:
        log.warning(
            "set %d files or records aside in %s", quarantined_count, quarantine.path
        )
    return accepted_records(parsed_df)


def audit_downloads(downloads: DataFrame) -> DataFrame:
    """Report each download's schema drift from the ten expected fields, ragged record counts and verdict."""
    width_diffs = F.transform(
        _records_after_header(),
        lambda record: csv.cell_count(record) - F.size("header"),
    )
    width_diffs_df = _split_files(downloads).select(
        "file_id", "header", with_optimizer_barrier(width_diffs).alias("surplus")
    )
    file_stats = width_diffs_df.select(
        "file_id",
        (F.size("header") == 0).alias("is_empty"),
        F.array_join(F.sort_array(_missing_fields()), ",").alias("missing_fields"),
        F.array_join(
            F.sort_array(F.array_except("header", _field_headers())), ","
        ).alias("extra_fields"),
        F.size("surplus").cast("bigint").alias("records"),
        F.size(F.filter("surplus", lambda diff: diff < 0))
        .cast("bigint")
        .alias("short_records"),
        F.size(F.filter("surplus", lambda diff: diff > 0))
        .cast("bigint")
        .alias("long_records"),
    )
    verdict = (
        F.when(F.col("is_empty"), "empty")
        .when(F.col("missing_fields") != "", "missing_fields")
        .when(F.col("records") == 0, "header_only")
        .when(F.col("short_records") + F.col("long_records") > 0, "ragged")
        .otherwise("ok")
    )
    return file_stats.select(
        "file_id", verdict.alias("verdict"), *file_stats.columns[2:]
    )


def _records(downloads: DataFrame) -> DataFrame:
    """Return each record's ``text``, with its header's ``width`` and the ten fields' column indexes (``places``).

    A file with a ``file_fault`` produces a single row containing its header.
    """
    file_error = F.when(F.size("header") == 0, "empty_file").when(
        F.size(_missing_fields()) > 0, "missing_fields"
    )
    splits = _split_files(downloads).withColumns(
        {
            "file_fault": file_error,
            "width": F.size("header"),
            "places": F.transform(
                _field_headers(),
                lambda name: F.array_position("header", name).cast("int") - 1,
            ),
        }
    )
    is_valid_file = F.isnull("file_fault")
    record_offset = F.col("records_before")
    raw_records = F.when(is_valid_file, _records_after_header()).otherwise(
        F.array(F.get("records", 0))
    )
    return (
        splits.filter(is_valid_file | (record_offset == 0))
        .select("*", F.posexplode(raw_records).alias("at", "text"))
        .withColumn(
            "record_no",
            F.when(
                is_valid_file, F.greatest(record_offset, F.lit(1)) + F.col("at")
            ).cast("bigint"),
        )
    )


def _split_files(downloads: DataFrame) -> DataFrame:
    """Return splits with their file's parsed ``header``. A whole file in ``content`` is treated as one split."""
    if "content" in downloads.columns:
        repartitioned_df = repartition_for_parsing(
            downloads, *downloads.drop("content").columns
        )
        splits = repartitioned_df.withColumn(
            "records", with_optimizer_barrier(csv.records("content"))
        )
        downloads = splits.withColumns(
            {"first_record": F.get("records", 0), "records_before": F.lit(0)}
        )
    header = with_optimizer_barrier(F.coalesce(csv.cells("first_record"), F.array()))
    return downloads.na.fill(0, ["records_before"]).withColumn("header", header)


def _records_after_header() -> Column:
    return F.when(
        F.col("records_before") == 0, F.slice("records", 2, F.size("records"))
    ).otherwise(F.col("records"))


def _field_headers() -> Column:
    return F.lit(list(schemas.SCRAPED_FIELDS.values()))


def _missing_fields() -> Column:
    return F.array_except(_field_headers(), "header")
