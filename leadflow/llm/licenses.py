"""Licence detection by hashing canonicalized text.

Canonicalization removes differences with no legal significance: case, punctuation, layout, list markers,
copyright lines, owner names and spelling variants. The SHA-256 of the result is joined against the
digests of known licence texts. A full-document match takes priority. Because a licence is usually
embedded in a larger document, each complete paragraph and line is also looked up. Matching is
exact: a reworded licence, or one mentioned inside a sentence, is not reported.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions import ColumnOrName
from leadflow.llm.license_texts import (
    CATEGORIES,
    RESERVED_ID,
    known_digests,
    known_licenses,
    notice_patterns,
)
from leadflow.llm.text import text_or_empty
from leadflow.operators.joins import lookup, union_by_name
from leadflow.scratch import materialize_with_metrics
from leadflow.session import apply_defaults

# Spelling variants that do not change a licence's meaning, mapped to their canonical form.
SPELLINGS = {
    "licenc": "licens",
    "&": "and",
    "https": "http",
    "holder": "owner",
    "acknowledgement": "acknowledgment",
    "judgement": "judgment",
    "authoris": "authoriz",
    "organis": "organiz",
    "recognis": "recogniz",
    "favour": "favor",
    "programme": "program",
    "whilst": "while",
}

_COPYRIGHT = r"(?:copyright:?\h*+(?:©|\(c\)|\d{4}|[<\[{])|©|c\)\h*+\d{4})"
_GRANT_START = r"all rights reserved|licen[sc]ed |released |distributed |permission |redistribution |this |$"
# The start of a line, including any comment markers.
_LINE_START = r"\n[^\p{L}\p{N}\n©]*+"
_COPYRIGHT_LINE = rf"{_LINE_START}{_COPYRIGHT}.*?(?={_GRANT_START})"
_SEPARATOR = r"[^\p{L}\p{N}]*+"
_LIST_MARKER = r"(?:\d\d?|[a-z])(?=[.)](?!\S))"
# Detect list markers by the preceding clause boundary, because rewrapping changes where lines start.
_LIST_ITEM = rf"((?:[.:;](?<!\bv\.)|{_LINE_START}\n){_SEPARATOR}(?:(?:and|or)\b{_SEPARATOR})?)(?<!\.){_LIST_MARKER}"
# The canonical text before and after the owner name in the BSD, MIT and ISC licences.
_OWNER_NAME_DELIMITERS = [
    ("neitherthename", "maybeusedtoendorse"),
    ("softwareisprovidedby", "asisandany"),
    ("innoeventshall", "beliableforany"),
]
_OWNER_NAME = "|".join(
    f"(?<={prefix}).{{1,120}}?(?={suffix})" for prefix, suffix in _OWNER_NAME_DELIMITERS
)
_MAX_BROADCAST_DIGESTS = 500_000


def canonicalize_lines(text: ColumnOrName) -> Column:
    """Reduce text to letters, digits and line breaks, with canonical spelling. Null is treated as empty.

    A number that starts a line mid-clause is ambiguous: it may be a list marker or the end of "see section 2."
    It is moved to its own line, so it affects the full-text digest but not the digest of its original line.
    The same applies to a copyright statement that continues a sentence after a comma.
    """
    lines = F.regexp_replace(
        F.concat(F.lit("\n\n"), F.lower(text_or_empty(text))), "\r\n?", "\n"
    )
    lines = F.regexp_replace(
        lines, f"(?m)(,{_COPYRIGHT_LINE})|{_COPYRIGHT_LINE}", "$1\n"
    )
    lines = F.regexp_replace(
        F.regexp_replace(lines, _LIST_ITEM, "$1"),
        _LINE_START + _LIST_MARKER + r"(?=.\h++\S)",
        "$0\n",
    )
    for variant, canonical in SPELLINGS.items():
        lines = F.replace(lines, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(F.replace(lines, F.lit(" ")), r"[^\p{L}\p{N}\n]++", "")


def builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Return common open licences and their notices as rows of ``license``, ``category`` and ``text`` or ``digest``."""
    licenses = _entries_to_df(
        spark, known_licenses(), "names: array<string>, texts: array<string>"
    )
    templates = F.split(F.lit("\n".join(notice_patterns())), "\n")
    notices = F.transform(
        "names",
        lambda name: F.transform(
            templates, lambda tmpl: F.replace(tmpl, F.lit("{}"), name)
        ),
    )
    texts = licenses.select(
        "license",
        "category",
        F.explode(F.concat("texts", F.flatten(notices))).alias("text"),
    )
    return union_by_name(
        texts, _entries_to_df(spark, known_digests(), "digest: string")
    )


def scan_licenses(
    docs: DataFrame,
    catalogue: DataFrame | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Detect the licences in each document, returning one row per row of ``docs``.

    ``license`` is the most restrictive match, with ties going to the name that sorts last. ``category``
    and ``scope`` (``text``, ``paragraph`` or ``line``) describe that match. All three are null if nothing
    matches. ``licenses`` is a comma-separated list of all matches. A full-text match suppresses paragraph
    and line matches. Many open licences start with "All rights reserved", so it is not chosen as ``license``
    when a paragraph of another licence matches. ``canonical_sha256`` is the digest of the full text.

    ``catalogue`` defaults to ``builtin_catalogue`` and uses the same schema. Each entry provides either
    ``text`` or that text's ``canonical_sha256`` as ``digest``; an unused column may be omitted.
    Categories not in ``CATEGORIES`` are treated as the most restrictive.

    Null and empty texts have no matches. Each row is scanned independently and in full, so ids may be
    null or duplicated. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    spark = apply_defaults(docs.sparkSession)
    digest_lookup = _build_digest_lookup(
        builtin_catalogue(spark) if catalogue is None else catalogue
    )
    canonical = docs.select(
        F.col(id_col).alias("doc_id"), canonicalize_lines(text_col).alias("lines")
    )
    hashed = canonical.select(
        "doc_id",
        F.xxhash64("lines").alias("layout"),
        _text_digest(F.col("lines")).alias("canonical_sha256"),
        _line_and_paragraph_digests(F.col("lines")).alias("parts"),
    )
    key_cols = ["doc_id", "layout", "canonical_sha256"]
    digests = hashed.select(
        *key_cols,
        F.inline(
            F.array_prepend("parts", _scoped_digest("text", F.col("canonical_sha256")))
        ),
    )

    is_full_text = F.col("scope") == "text"
    is_match = F.isnotnull("license")
    candidate = F.when(
        is_match,
        F.struct(
            is_full_text.alias("whole"), "strictness", "license", "category", "scope"
        ),
    )
    by_doc = (
        lookup(digests, digest_lookup, "digest")
        .filter(is_full_text | is_match)
        .groupBy(key_cols)
    )
    is_grant = F.col("license") != RESERVED_ID
    has_grant_paragraph = F.bool_or(is_grant & (F.col("scope") == "paragraph"))
    best = F.when(has_grant_paragraph, F.max(F.when(is_grant, candidate))).otherwise(
        F.max(candidate)
    )
    by_doc = by_doc.agg(
        F.count_if(is_full_text).alias("rows"),
        best.alias("best"),
        F.collect_set("license").alias("all"),
    )
    licenses = F.when(F.col("best.whole"), F.col("best.license")).otherwise(
        F.array_join(F.sort_array("all"), ",")
    )
    return by_doc.withColumn("copy", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "doc_id",
        "best.license",
        "best.category",
        "best.scope",
        licenses.alias("licenses"),
        "canonical_sha256",
    )


def _entries_to_df(
    spark: SparkSession, entries: Iterable[dict], extra_fields: str
) -> DataFrame:
    schema = f"array<struct<license: string, category: string, {extra_fields}>>"
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(json.dumps(list(entries))), schema))
    )


def _text_digest(lines: Column) -> Column:
    return _line_digest(F.replace(lines, F.lit("\n")))


def _line_digest(line: Column) -> Column:
    """Return the SHA-256 of a canonical line minus owner names. A substring check skips the regex for most lines."""
    has_owner_prefix = reduce(
        or_, [line.contains(prefix) for prefix, _ in _OWNER_NAME_DELIMITERS]
    )
    return F.sha2(
        F.when(has_owner_prefix, F.regexp_replace(line, _OWNER_NAME, "")).otherwise(
            line
        ),
        256,
    )


def _scoped_digest(scope: str, digest: Column) -> Column:
    return F.struct(F.lit(scope).alias("scope"), digest.alias("digest"))


def _line_and_paragraph_digests(lines: Column) -> Column:
    """Return an array with a ``_scoped_digest`` for each multi-line paragraph and each distinct line."""
    paragraphs = F.filter(
        F.split(F.btrim(lines, F.lit("\n")), "\n\n+"),
        lambda paragraph: paragraph.contains("\n"),
    )
    distinct_lines = F.array_remove(F.array_distinct(F.split(lines, "\n")), "")
    return F.concat(
        F.transform(
            paragraphs,
            lambda paragraph: _scoped_digest("paragraph", _text_digest(paragraph)),
        ),
        F.transform(
            distinct_lines, lambda line: _scoped_digest("line", _line_digest(line))
        ),
    )


def _build_digest_lookup(catalogue: DataFrame) -> DataFrame:
    """Build a catalogue lookup table keyed by ``digest``, with a broadcast hint if its row count is small enough."""
    rank = F.array_position(F.lit(CATEGORIES), F.col("category"))
    missing_cols = {
        name: F.lit(None).cast("string")
        for name in ("text", "digest")
        if name not in catalogue.columns
    }
    digest = F.coalesce(F.lower("digest"), _text_digest(canonicalize_lines("text")))
    entries = (
        catalogue.withColumns(missing_cols)
        .select("license", "category", digest.alias("digest"))
        .distinct()
    )
    entries = entries.withColumn(
        "strictness", F.when(rank > 0, rank).otherwise(len(CATEGORIES) + 1)
    )
    entries, metrics = materialize_with_metrics(entries, rows=F.count("*"))
    entries = entries.filter(F.col("digest") != _text_digest(F.lit("")))
    return (
        F.broadcast(entries) if metrics["rows"] <= _MAX_BROADCAST_DIGESTS else entries
    )
