"""Read CSV files in parallel, with the same parsing rules regardless of file size.

Quoted cells can contain line breaks, so a file cannot be split at arbitrary lines. Lines are
grouped into chunks, and the parser's grammar determines whether each chunk ends inside a quoted
cell for both possible start states (inside or outside a cell). Composing these state transitions
gives each chunk's actual start state. If a chunk starts inside a cell, the remainder of that record
is moved to the chunk where the record started. A split is therefore never larger than one chunk
plus one record, and only chunks that share a record are shuffled a second time.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions import with_optimizer_barrier, csv
from leadflow.functions.dates import integer_divide
from leadflow.operators.dedupe import aggregate_by
from leadflow.operators.joins import lookup, union_by_name
from leadflow.operators.sequences import (
    fill_forward,
    with_neighbours,
    with_running_total,
)
from leadflow.scratch import materialize, materialize_with_metrics
from leadflow.session import get_shuffle_partitions

LINES_PER_CHUNK = 2000

_CHUNK = ["path", "chunk"]


class SplitResult(NamedTuple):
    """Record-aligned file splits (``pieces``) and a small DataFrame of the ``paths`` with at least one split."""

    pieces: DataFrame
    paths: DataFrame


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a UTF-8 file, or all files under a folder, with their file ``path`` and ``block`` offset."""
    raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return raw_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("text"),
    )


def split_records(lines: DataFrame) -> SplitResult:
    """Group ``scan_lines`` output into splits with a ``path``, raw ``records`` and a ``records_before`` offset.

    Together, a file's splits match the result of ``csv.records`` on the whole file. Each split also
    carries the file's ``first_record``. Files with no records produce no splits.
    """
    splits = _pieces(*_build_chunks(lines)).withColumn(
        "records", with_optimizer_barrier(csv.split_chunk_records("text"))
    )
    splits = splits.filter(F.size("records") > 0).drop("text")
    record_counts = materialize(
        splits.select(
            *_CHUNK, F.size("records").alias("n"), F.get("records", 0).alias("first")
        )
    )
    running_totals = with_running_total(
        record_counts.drop("first"), ["path"], ["chunk"], "n"
    )
    first_records = aggregate_by(
        record_counts, ["path"], first_record=F.min_by("first", "chunk")
    )
    offsets = lookup(running_totals, first_records, "path").withColumn(
        "records_before", F.col("running_total") - F.col("n")
    )
    offsets = materialize(offsets.drop("n", "running_total"))
    return SplitResult(
        lookup(splits, offsets, _CHUNK).drop("chunk"),
        offsets.filter("records_before = 0").select("path"),
    )


def _build_chunks(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return chunks of lines with quote-state flags, and how many would end inside a cell if they started outside one."""
    # Cap the task count; Spark would otherwise start a task for every few dozen files, however small.
    num_partitions = max(
        get_shuffle_partitions(lines.sparkSession),
        lines.sparkSession.sparkContext.defaultParallelism,
    )
    # A task reads each block sequentially, so these IDs preserve line order within a block.
    numbered_lines = lines.withColumn("line", F.monotonically_increasing_id()).coalesce(
        num_partitions
    )
    chunk_key = F.struct(
        "block", integer_divide(F.col("line"), LINES_PER_CHUNK).alias("number")
    )
    quote_flags = {
        "open_from_outside": csv.ends_inside_quoted_cell("text"),
        "open_from_inside": csv.ends_inside_quoted_cell(F.concat(F.lit('"'), "text")),
        "closes": csv.has_closing_quote("text"),
        "ends_record": csv.rest_of_record_length("text") < F.length("text"),
    }
    chunks = _concat_parts(
        numbered_lines.withColumn("chunk", chunk_key), "line"
    ).withColumns(quote_flags)
    chunks, metrics = materialize_with_metrics(
        chunks, open=F.count_if("open_from_outside")
    )
    return chunks, metrics["open"]


def _pieces(chunks: DataFrame, open_chunk_count: int) -> DataFrame:
    """Realign each chunk's ``text`` so that every record is fully contained in the chunk where it starts."""
    chunk_texts = chunks.select(*_CHUNK, "text")
    if not open_chunk_count:
        return chunk_texts
    flagged_chunks = lookup(
        chunk_texts, _resolve_chunk_boundaries(chunks.drop("text")), _CHUNK
    )
    continuation_length = F.when(
        F.col("begins_inside"), csv.rest_of_record_length("text")
    ).otherwise(0)
    continuation = F.when(F.col("begins_inside"), F.left("text", "cut"))
    parts = (
        flagged_chunks.filter(F.isnotnull("begins_inside"))
        .withColumn("cut", continuation_length)
        .select(
            "path",
            F.col("chunk").alias("order"),
            F.stack(
                F.lit(2),
                "owner",
                continuation,
                "chunk",
                F.substr("text", F.col("cut") + 1),
            ).alias("chunk", "text"),
        )
    )
    realigned_chunks = _concat_parts(parts.filter(F.isnotnull("text")), "order")
    return union_by_name(
        flagged_chunks.filter(F.isnull("begins_inside")).select(*_CHUNK, "text"),
        realigned_chunks,
    )


def _resolve_chunk_boundaries(summaries: DataFrame) -> DataFrame:
    """Return chunks that start or end inside a cell, with ``begins_inside`` and the continued record's ``owner`` chunk."""
    window_keys = ["path"], ["chunk"]
    open_from_outside = F.col("open_from_outside")
    open_from_inside = F.col("open_from_inside")
    # Each chunk resets, preserves or toggles the quote state. The current state is therefore the
    # state after the last reset, inverted once for each toggle since.
    toggle_counts = with_running_total(
        summaries.withColumn(
            "flip", (open_from_outside & ~open_from_inside).cast("int")
        ),
        *window_keys,
        "flip",
    )
    is_odd = F.col("running_total") % 2 == 1
    base_states = fill_forward(
        toggle_counts.withColumn(
            "base",
            F.when(open_from_outside == open_from_inside, open_from_outside != is_odd),
        ),
        *window_keys,
        "base",
    )
    end_states = materialize(
        base_states.withColumn(
            "ends_inside", F.coalesce("base", F.lit(False)) != is_odd
        )
    )

    # An unterminated quote corrupts only its own line, so nothing after the last closing quote is inside a cell.
    last_closing = aggregate_by(
        end_states.filter("closes"), ["path"], last_closing=F.max("chunk")
    )
    begins_inside = (
        F.col("previous.ends_inside") & (F.col("chunk") <= F.col("last_closing"))
    ).eqNullSafe(True)
    chunk_states = lookup(
        with_neighbours(end_states, *window_keys, ["ends_inside"]), last_closing, "path"
    )
    begins_record = (~begins_inside | F.col("ends_record")).alias("begins_record")
    boundary_chunks = chunk_states.filter(begins_inside | F.col("ends_inside")).select(
        *_CHUNK, begins_inside.alias("begins_inside"), begins_record
    )

    # A continued record belongs to the nearest preceding chunk in which a record starts.
    lagged_chunks = with_neighbours(
        materialize(boundary_chunks), *window_keys, ["chunk", "begins_record"]
    )
    owners = lagged_chunks.withColumn(
        "owner", F.when(F.col("previous.begins_record"), F.col("previous.chunk"))
    )
    return materialize(
        fill_forward(owners, *window_keys, "owner").select(
            *_CHUNK, "begins_inside", "owner"
        )
    )


def _concat_parts(parts: DataFrame, order: str) -> DataFrame:
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct(order, "text")))["text"], "\n"
    )
    return parts.groupBy(*_CHUNK).agg(text.alias("text"))
