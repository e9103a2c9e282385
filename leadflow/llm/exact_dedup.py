"""Exact deduplication using progressive candidate filtering.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space. The
first scan computes each text's length and prefix hash. Documents with a unique length are ruled out,
then those with a unique length and prefix. A second scan computes the SHA-256 of the remaining
candidates to determine the duplicate groups. Only ids, lengths and hashes are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions import ColumnOrName
from leadflow.llm.selection import (
    select_representatives,
    filter_representatives,
    split_by_ids,
)
from leadflow.llm.text import SPACE, text_or_empty
from leadflow.operators.joins import present_in, union_by_name
from leadflow.scratch import materialize
from leadflow.session import apply_defaults

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE = rf"{SPACE}(?:{SPACE}++|(?<!\x20))"


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of ASCII whitespace to one space, without trimming. Null becomes an empty string."""
    return F.regexp_replace(text_or_empty(text), _IRREGULAR_WHITESPACE, " ")


def text_digest(text: ColumnOrName) -> Column:
    """Return the hex SHA-256 digest of the text after ``normalize_whitespace``."""
    return F.sha2(normalize_whitespace(text), 256)


def find_exact_duplicates(
    df: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    prefix_chars: int = 64,
    digest_all: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``df``.

    The row with the smallest id in each duplicate group is kept. Unless ``digest_all`` is set,
    ``text_sha256`` may be null for texts already shown to be unique by length or prefix.
    ``prefix_chars`` affects performance only.

    Null text is treated as empty, and null ids sort last. Identical rows count as duplicates, and
    exactly one is kept. Other columns are ignored. Empty input gives empty output.
    """
    apply_defaults(df.sparkSession)
    docs_df = df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    signature_cols = F.octet_length("text").alias("length"), F.xxhash64(
        F.left("text", F.lit(prefix_chars))
    ).alias("prefix")
    signatures_df = materialize(
        docs_df.withColumn("text", normalize_whitespace("text")).select(
            "doc_id", *signature_cols
        )
    )
    for keys in (["length"], ["length", "prefix"]):
        signatures_df = present_in(
            signatures_df, signatures_df.groupBy(keys).count().filter("count > 1"), keys
        )

    unique_df, candidates_df = split_by_ids(docs_df, signatures_df)
    digest = text_digest("text").alias("text_sha256")
    grouped_df = select_representatives(
        candidates_df.select("doc_id", digest), "text_sha256"
    )
    singletons_df = unique_df.select(
        "doc_id", *([digest] if digest_all else [])
    ).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1), "kept": F.lit(True)}
    )
    return union_by_name(grouped_df, singletons_df).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    df: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, preserving all input columns regardless of name."""
    decisions_df = find_exact_duplicates(df, id_col=id_col, text_col=text_col)
    return filter_representatives(
        df, decisions_df, id_col, "text_sha256", lambda row: text_digest(row[text_col])
    )
