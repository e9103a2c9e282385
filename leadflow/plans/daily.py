"""The daily pipeline: ingest, sync and enrich, in that order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from leadflow.functions.rules import DEFAULT_PLATFORM, LEAD_LIST
from leadflow.plans.enrich import enrich
from leadflow.plans.ingest import LoadResult, ingest, ingest_all_platforms
from leadflow.plans.sync import sync
from leadflow.sinks.outbox import Outbox
from leadflow.sinks.table import read_current
from leadflow.sinks.warehouse import Warehouse
from leadflow.sources.crm_pages import read_listing
from leadflow.sources.dataset import Dataset


@dataclass(frozen=True)
class RunResult:
    """The load result and combined job counts of a pipeline run."""

    load: LoadResult
    counts: dict[str, int]


def run_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | str,
    outbox: Outbox | str,
    list_id: str = LEAD_LIST,
    *,
    allow_partial: bool = False,
) -> dict[str, int]:
    """Run ingest, sync and enrich on the landing tables in ``data_dir`` and return their combined counts."""
    dataset = Dataset(spark, data_dir)
    load_result = ingest(
        spark, dataset.path("engagements"), dataset.path("post_links"), warehouse
    )
    pages = dataset.path("crm_pages")
    responses = dataset.path("org_responses")
    return _sync_and_enrich(
        spark, load_result, warehouse, pages, responses, outbox, list_id, allow_partial
    ).counts


def run_from_files(
    spark: SparkSession,
    downloads: str,
    sheet: str,
    warehouse: Warehouse | str,
    pages: str,
    outbox: Outbox | str,
    list_id: str = LEAD_LIST,
    *,
    allow_partial: bool = False,
    responses: str | None = None,
    platform: str = DEFAULT_PLATFORM,
) -> RunResult:
    """Ingest raw CSV ``downloads`` for all platforms, sync the warehouse, and enrich if ``responses`` is given.

    The run is idempotent: rerunning on the same input appends no rows and enqueues no requests.
    """
    load_result = ingest_all_platforms(spark, downloads, sheet, warehouse, platform)
    return _sync_and_enrich(
        spark, load_result, warehouse, pages, responses, outbox, list_id, allow_partial
    )


def _sync_and_enrich(
    spark: SparkSession,
    load_result: LoadResult,
    warehouse: Warehouse | str,
    pages: str,
    responses: str | None,
    outbox: Outbox | str,
    list_id: str,
    allow_partial: bool,
) -> RunResult:
    """Run sync and optional enrichment, parsing the CRM pages only once."""
    properties = ["hs_linkedin_url", "email"] if responses else ["hs_linkedin_url"]
    listing = read_listing(
        read_current(spark, pages), list_id, properties, allow_partial=allow_partial
    )
    counts = {
        f"{table}_loaded": row_count for table, row_count in load_result.counts.items()
    }
    counts |= sync(spark, warehouse, listing, outbox).counts
    if responses:
        counts |= enrich(spark, listing, responses, outbox).counts
    return RunResult(load_result, counts)
