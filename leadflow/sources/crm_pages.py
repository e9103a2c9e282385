"""Parse and validate landed pages of the CRM's contact lists.

A fetch reads a list using cursor pagination. Its usable pages are the contiguous range from page 0
with status 200 and a JSON object body. A partially fetched list makes existing contacts look new,
so incomplete fetches are rejected unless the caller allows them.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions import quoted
from leadflow.functions.documents import json_is_true, parse_object, property_map
from leadflow.functions.text import null_to_blank, strip
from leadflow.operators.joins import lookup, present_in, union_by_name
from leadflow.operators.partitioning import repartition_for_parsing
from leadflow.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

# Composite key that identifies an entry and sorts entries in fetch order.
ENTRY_KEY = ["fetch_id", "page_no", "position"]


class IncompleteFetchError(RuntimeError):
    """Raised when a CRM list has no landed pages or one of its fetches is incomplete."""


@dataclass(frozen=True)
class Listing:
    """A CRM list's usable ``pages``, each with a ``contacts`` array. Parsed once and reusable across jobs."""

    pages: DataFrame
    counted_entries: int | None

    @property
    def entries(self) -> DataFrame:
        """The pages exploded to one row per entry. See ``read_entries`` for the columns."""
        entries = self.pages.select(
            "*", F.posexplode("contacts").alias("position", "entry")
        )
        return entries.select(
            *ENTRY_KEY, "list_id", "fetched_at", "entry.vid", "entry.properties"
        )

    def count(self) -> int:
        """Return the number of entries, reusing the count from parsing unless a fetch was incomplete."""
        if self.counted_entries is not None:
            return self.counted_entries
        return self.pages.select(F.zeroifnull(F.sum("n_entries"))).first()[0]


def read_entries(
    pages: DataFrame,
    list_id: str | None = None,
    properties: Sequence[str] | None = None,
    *,
    allow_partial: bool = False,
) -> DataFrame:
    """Return one row per contact on each usable page, including duplicates.

    The columns are ``ENTRY_KEY``, ``list_id``, ``fetched_at``, ``vid`` and ``properties``, a map
    from name to value. ``list_id`` and ``properties`` narrow the scan; by default everything is
    read. Raises ``IncompleteFetchError`` unless every fetch is complete or ``allow_partial`` is set.
    """
    return read_listing(pages, list_id, properties, allow_partial=allow_partial).entries


def read_listing(
    pages: DataFrame,
    list_id: str | None = None,
    properties: Sequence[str] | None = None,
    *,
    allow_partial: bool = False,
) -> Listing:
    """Parse and validate the pages of a list. See ``read_entries``.

    A fetch may have pages recorded under another list, which still count toward its page sequence.
    These are detected from ID columns only, so other lists' bodies are read only if such pages exist.
    """
    in_list = F.lit(True) if list_id is None else F.col("list_id") == str(list_id)
    list_pages = pages.filter(in_list)
    other_pages = pages.filter(~in_list)
    cross_list_ids = present_in(
        other_pages.select("fetch_id", "list_id"), list_pages, "fetch_id"
    )
    parsed_pages, page_metrics = materialize_with_metrics(
        union_by_name(_parse_pages(list_pages, properties), cross_list_ids).withColumn(
            "n_entries", F.array_size("contacts")
        ),
        pages=F.count("*"),
        strays=F.count_if(~in_list),
        entries=F.zeroifnull(F.sum("n_entries")),
    )
    if page_metrics["strays"]:
        cross_list_pages = present_in(
            other_pages,
            materialize(parsed_pages.filter(~in_list).select("fetch_id")),
            "fetch_id",
        )
        parsed_pages = union_by_name(
            parsed_pages.filter(in_list),
            _parse_pages(cross_list_pages, []).drop("contacts"),
        )
    incomplete_fetches, incomplete_metrics = materialize_with_metrics(
        _compute_fetch_verdicts(parsed_pages).filter(F.col("verdict") != "complete"),
        fetches=F.count("*"),
        example=F.min(F.concat_ws(": ", "fetch_id", "verdict")),
    )
    if not page_metrics["pages"]:
        _handle_partial_fetch("no page of the CRM list has landed", allow_partial)
    if not incomplete_metrics["fetches"]:
        return Listing(parsed_pages.filter(in_list), page_metrics["entries"])
    _handle_partial_fetch(
        f"{incomplete_metrics['fetches']} CRM fetches are incomplete, such as {incomplete_metrics['example']}",
        allow_partial,
    )
    return Listing(
        _filter_usable_pages(parsed_pages.filter(in_list), incomplete_fetches), None
    )


def audit_fetches(pages: DataFrame) -> DataFrame:
    """Return each fetch's landed and usable page counts, usable entry count and verdict.

    ``missing_page``, ``bad_status`` and ``bad_body`` explain why later pages are unusable. If all pages
    are usable, the last one determines the verdict: ``complete``, ``no_cursor`` or ``unfinished``.
    """
    parsed_pages = materialize(
        _parse_pages(pages, []).withColumn("contacts", F.array_size("contacts"))
    )
    fetches = _compute_fetch_verdicts(parsed_pages)
    entry_counts = (
        _filter_usable_pages(parsed_pages, fetches)
        .groupBy("fetch_id")
        .agg(F.sum("contacts").alias("entries"))
    )
    audit_df = fetches.join(entry_counts, "fetch_id", "left").na.fill(0, ["entries"])
    return audit_df.select(
        "fetch_id", "list_id", "landed_pages", "usable_pages", "entries", "verdict"
    )


def entry_property(name: str) -> Column:
    """Return an entry's property value aliased to ``name``, or null if it is missing."""
    return F.try_element_at("properties", F.lit(name)).alias(name)


def entry_link() -> Column:
    """Return an entry's trimmed profile link, or ``''`` if it is missing."""
    return null_to_blank(strip(entry_property("hs_linkedin_url")))


def _handle_partial_fetch(message: str, allow_partial: bool) -> None:
    if not allow_partial:
        raise IncompleteFetchError(message)
    log.warning(message)


def _body_fields(properties: Sequence[str] | None) -> str:
    # Parsing only the requested properties as a struct takes less than half the time of parsing them all.
    if properties is None:
        properties_type = "map<string, struct<value: string>>"
    else:
        properties_type = (
            "struct<"
            + ", ".join(f"{quoted(name)}: struct<value: string>" for name in properties)
            + ">"
        )
    return f"contacts: array<struct<vid: string, properties: {properties_type}>>, `has-more`: variant, `vid-offset`: string"


def _parse_pages(pages: DataFrame, properties: Sequence[str] | None) -> DataFrame:
    """Parse each page into ``contacts``, ``fault`` (its error, if any) and ``ending`` (the fetch verdict if it is last)."""

    def normalize_entry(entry: Column) -> Column:
        raw_properties = entry["properties"]
        if properties is None:
            values = F.transform_values(raw_properties, lambda _, prop: prop["value"])
        else:
            values = property_map(
                {name: raw_properties[name]["value"] for name in properties}
            ).cast("map<string, string>")
        return F.struct(
            entry["vid"].try_cast("bigint").alias("vid"), values.alias("properties")
        )

    parsed_pages = repartition_for_parsing(pages, "fetch_id", "page_no").withColumn(
        "page", parse_object("body", _body_fields(properties))
    )
    page = F.col("page")
    page_error = F.when(F.col("status") != 200, "bad_status").when(
        page.isNull(), "bad_body"
    )
    pagination_status = (
        F.when(~json_is_true(page["has-more"]), "complete")
        .when(page["vid-offset"].isNull(), "no_cursor")
        .otherwise("unfinished")
    )
    return parsed_pages.select(
        "fetch_id",
        "page_no",
        "list_id",
        "fetched_at",
        page_error.alias("fault"),
        pagination_status.alias("ending"),
        F.transform(page["contacts"], normalize_entry).alias("contacts"),
    )


def _compute_fetch_verdicts(parsed_pages: DataFrame) -> DataFrame:
    """Compute each fetch's usable page range and verdict, using aggregations to avoid sorting a whole fetch.

    Each page is exploded to its own page number, the next number and 0. The usable range ends at
    the lowest number whose page is missing or invalid.
    """
    page_no = F.col("page_no")
    candidate_no = F.col("number")
    is_same_page = candidate_no == page_no
    page_stats = (
        parsed_pages.withColumn(
            "number",
            F.explode(F.array_distinct(F.array(F.lit(0), page_no, page_no + 1))),
        )
        .groupBy("fetch_id", "number")
        .agg(
            F.min("list_id").alias("list_id"),
            F.count_if(is_same_page).alias("landed"),
            F.min(F.when(is_same_page, F.col("fault"))).alias("fault"),
            F.min(F.when(candidate_no == page_no + 1, F.col("ending"))).alias("ending"),
        )
        .withColumn(
            "fault",
            F.when(F.col("landed") == 0, "missing_page").otherwise(F.col("fault")),
        )
    )
    stop_candidate = F.when(
        (candidate_no >= 0) & F.isnotnull("fault"),
        F.struct("number", "fault", "ending"),
    )
    fetches = page_stats.groupBy("fetch_id").agg(
        F.min("list_id").alias("list_id"),
        F.sum("landed").alias("landed_pages"),
        F.min(stop_candidate).alias("stop"),
    )
    has_unusable_pages = F.col("landed_pages") > F.col("stop.number")
    return fetches.select(
        "fetch_id",
        "list_id",
        "landed_pages",
        F.col("stop.number").alias("usable_pages"),
        F.when(has_unusable_pages, F.col("stop.fault"))
        .otherwise(F.col("stop.ending"))
        .alias("verdict"),
    )


def _filter_usable_pages(parsed_pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Keep pages within their fetch's usable range. Fetches absent from ``fetches`` keep all their pages."""
    is_usable = F.isnull("usable_pages") | F.col("page_no").between(
        0, F.col("usable_pages") - 1
    )
    return lookup(
        parsed_pages, fetches.select("fetch_id", "usable_pages"), "fetch_id"
    ).filter(is_usable)
