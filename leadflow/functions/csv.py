"""CSV parsing expressions that handle commas, double-quoted cells, doubled quotes and quoted line breaks.

Spark's CSV reader applies one header to all files, rewrites line breaks inside cells, and exposes
neither record numbers nor cell counts. These expressions preserve that information and run in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.functions import ColumnOrName, as_column
from leadflow.functions.text import null_to_blank

_BYTE_ORDER_MARK = "\ufeff"

# All quantifiers are possessive, so matching takes linear time and long cells cannot overflow the stack.
_QUOTED = r'"(?:[^"]++|"")*+"'
_CELL = rf"(?:{_QUOTED})?+[^,\r\n]*+"
_RECORD = rf"(?=[^\r\n]){_CELL}(?:,{_CELL})*+"
# Cell pattern for file chunks: an opening quote must be closed within the same chunk.
_CLOSED_CELL = rf'(?:{_QUOTED}|(?!"))[^,\r\n]*+'
_VALID_CELL = rf'(?:{_QUOTED}|(?!")[^,]*+)'
_VALID_RECORD = rf"\A{_VALID_CELL}(?:,{_VALID_CELL})*+\z"


def records(content: ColumnOrName) -> Column:
    """Split file content into raw records, ignoring a leading byte-order mark and empty lines."""
    text = null_to_blank(content)
    without_bom = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return split_chunk_records(without_bom)


def split_chunk_records(chunk: ColumnOrName) -> Column:
    """Split a file chunk into raw records. The chunk must start and end on record boundaries."""
    return F.regexp_extract_all(chunk, F.lit(_RECORD), 0)


def ends_inside_quoted_cell(chunk: ColumnOrName) -> Column:
    """Check whether a chunk that starts on a record boundary ends inside a quoted cell."""
    return as_column(chunk).contains('"') & ~as_column(chunk).rlike(
        rf"\A{_CLOSED_CELL}(?:[,\r\n]{_CLOSED_CELL})*+\z"
    )


def has_closing_quote(chunk: ColumnOrName) -> Column:
    """Check whether a chunk that starts inside a quoted cell contains that cell's closing quote."""
    return F.concat(F.lit('"'), chunk).rlike(rf"\A{_QUOTED}")


def rest_of_record_length(chunk: ColumnOrName) -> Column:
    """Count the characters that belong to the current record in a chunk that starts inside a quoted cell."""
    remainder = F.regexp_substr(
        F.concat(F.lit('"'), chunk),
        F.lit(rf"\A{_CLOSED_CELL}(?:,{_CLOSED_CELL})*+(?=[\r\n])"),
    )
    return F.coalesce(F.length(remainder) - 1, F.length(chunk))


def cells(record: ColumnOrName) -> Column:
    """Split a record into unquoted cell values."""

    def unquote(cell: Column) -> Column:
        unquoted = F.replace(
            cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.startswith('"'), unquoted).otherwise(cell)

    has_quotes = as_column(record).contains('"')
    return F.when(
        has_quotes, F.transform(_extract_raw_cells(record), unquote)
    ).otherwise(F.split(record, ","))


def cell_count(record: ColumnOrName) -> Column:
    """Count the cells in a record."""
    return F.size(_extract_raw_cells(record))


def has_broken_quoting(record: ColumnOrName) -> Column:
    """Check whether a quoted cell is unterminated or has characters after its closing quote."""
    return as_column(record).contains('"') & ~as_column(record).rlike(_VALID_RECORD)


def _extract_raw_cells(record: ColumnOrName) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_CELL})"), 1)
