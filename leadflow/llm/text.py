"""Shared text utilities for the corpus operators: word splitting, null handling and Arrow UDF helpers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from leadflow.functions import ColumnOrName, as_column
from leadflow.session import apply_defaults

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

_SPACE_BYTE = re.compile(SPACE.encode())
_STRETCH_BYTES = 1 << 18


def text_or_empty(text: ColumnOrName) -> Column:
    """Cast the column to string, replacing null with the empty string."""
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """Return ``text_or_empty`` as binary. Unlike strings, bytes can be passed to Python even if not valid UTF-8."""
    return text_or_empty(text).cast("binary")


def words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(NOT_SPACE + "+"), 0)


def map_texts(
    func: Callable[[list[bytes]], pa.Array], return_type: str, text: ColumnOrName
) -> Column:
    """Apply ``func`` to batches of ``to_utf8_bytes(text)`` and return a column of type ``return_type``.

    The UDF is marked nondeterministic only to stop Spark from evaluating it a second time for a filter.
    """
    apply_defaults(SparkSession.active())

    def process_batch(texts: pa.Array) -> pa.Array:
        return func(texts.to_pylist())

    return F.arrow_udf(process_batch, return_type).asNondeterministic()(
        to_utf8_bytes(text)
    )


def iter_chunks(
    data: bytes, boundary: re.Pattern[bytes] = _SPACE_BYTE
) -> Iterator[bytes]:
    """Yield ``data`` in chunks of about 256 KiB, splitting before a ``boundary`` match, to limit memory use."""
    start = 0
    while start < len(data):
        boundary_match = boundary.search(data, start + _STRETCH_BYTES)
        end = boundary_match.start() if boundary_match else len(data)
        yield data[start:end]
        start = end
