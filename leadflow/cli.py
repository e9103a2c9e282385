"""Command-line interface. Jobs print their counts as a single line of JSON."""

from __future__ import annotations

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pkgutil import resolve_name

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.catalog import named_queries
from leadflow.functions.rules import DEFAULT_PLATFORM, LEAD_LIST
from leadflow.plans import daily, enrich, erasure, ingest, lookups, sync
from leadflow.session import get_or_create_session
from leadflow.sinks.outbox import Outbox
from leadflow.sinks.table import Table, read_current
from leadflow.sinks.warehouse import TableFolder, Warehouse
from leadflow.sources.crm_pages import IncompleteFetchError
from leadflow.sources.sheet import read_sheet
from leadflow.streaming.feeds import read_file_stream
from leadflow.streaming.ingest import ingest_stream

_OPTIONS = {
    "--export": {"required": True, "help": "Parquet table of scraped reactions"},
    "--downloads": {"required": True, "help": "folder of the scraper's CSV files"},
    "--sheet": {
        "required": True,
        "help": "post sheet: a Parquet table, or a text grid named *.csv",
    },
    "--warehouse": {"required": True, "help": "warehouse folder"},
    "--pages": {"required": True, "help": "Parquet table of landed CRM pages"},
    "--crm-contacts": {"required": True, "help": "table copy of the CRM"},
    "--responses": {"required": True, "help": "Parquet table of enrichment replies"},
    "--outbox": {"required": True, "help": "outbox folder"},
    "--queue": {"required": True, "help": "table to write the due lookups to"},
    "--state": {
        "required": True,
        "help": "folder for the stream's checkpoint and journal",
    },
    "--data": {
        "required": True,
        "help": "folder that holds the tables as <name>.parquet",
    },
    "--transport": {
        "required": True,
        "type": resolve_name,
        "help": "module:function that sends one request",
    },
    "--lookup": {
        "type": resolve_name,
        "help": "module:function that asks the enrichment service for one domain",
    },
    "--platform": {
        "default": DEFAULT_PLATFORM,
        "help": "social platform of the reactions (default: %(default)s)",
    },
    "--list-id": {"default": LEAD_LIST, "help": "CRM list (default: %(default)s)"},
    "--allow-partial": {
        "action": "store_true",
        "help": "go on although a CRM fetch is incomplete",
    },
    "--delivery-log": {
        "help": "Parquet log of earlier requests; leads that it shows as created are skipped"
    },
    "--others": {
        "nargs": "+",
        "default": [],
        "metavar": "path",
        "help": "further tables with a profile_link",
    },
    "--quota": {"type": int, "help": "enrich only the first so many contacts"},
    "--fallbacks": {
        "action": "store_true",
        "help": "send fallback texts for details that are not listed",
    },
    "--tasks": {
        "type": int,
        "help": "tasks that call the service at once (default: one per core)",
    },
    "--files-per-batch": {"type": int, "help": "most files in one micro-batch"},
    "--output": {
        "help": "new folder to write the result to; without it, the first rows are shown"
    },
    "--enrich-from": {
        "help": "Parquet table of enrichment replies; without it, nothing is enriched"
    },
    "--dataset": {
        "help": "a name by which the text may also address the tables, as <dataset>.<table>"
    },
    "tables": {
        "nargs": "+",
        "metavar": "name=path",
        "help": "a table's name and the Parquet rows to append to it",
    },
    "text": {"help": "Spark SQL statement that names the warehouse's tables"},
    "name": {"help": "one of the names that the command 'queries' lists"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("leadflow").setLevel(logging.INFO)
    try:
        counts = options.run(options)
    except (ValueError, IncompleteFetchError) as error:
        print(f"leadflow: {error}", file=sys.stderr)
        return 1
    if counts is not None:
        print(json.dumps(counts))
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="leadflow",
        description="Turn scraped reactions to social posts into sales leads.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], dict | None], options: str = ""
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])

    add_command("ingest", _ingest, "--export --sheet --warehouse --platform")
    add_command("ingest-csv", _ingest_csv, "--downloads --sheet --warehouse --platform")
    add_command(
        "ingest-stream",
        _ingest_stream,
        "--export --sheet --warehouse --state --platform --files-per-batch",
    )
    add_command(
        "sync",
        _sync,
        "--warehouse --pages --outbox --list-id --allow-partial --delivery-log",
    )
    add_command(
        "lookup", _lookup, "--crm-contacts --responses --queue --lookup --tasks"
    )
    add_command(
        "enrich",
        _enrich,
        "--pages --responses --outbox --list-id --allow-partial --quota --lookup --fallbacks",
    )
    add_command(
        "daily", _daily, "--data --warehouse --outbox --list-id --allow-partial"
    )
    add_command(
        "daily-csv",
        _daily_csv,
        "--downloads --sheet --warehouse --pages --outbox --platform --list-id --allow-partial --enrich-from",
    )
    add_command("deliver", _deliver, "--outbox --transport --tasks")
    add_command(
        "erase",
        _erase,
        "--crm-contacts --export --warehouse --outbox --delivery-log --others",
    )
    add_command("load", _load, "tables --warehouse")
    add_command("sql", _sql, "text --warehouse --dataset --output")
    add_command("query", _query, "name --data --output")
    add_command("queries", _queries)
    return parser


def _ingest(options: Namespace) -> dict:
    """Append the new contacts, companies and posts of a Parquet export to the warehouse."""
    spark = get_or_create_session()
    return ingest.ingest(
        spark, options.export, options.sheet, options.warehouse, options.platform
    ).counts


def _ingest_csv(options: Namespace) -> dict:
    """Load a folder of raw CSV downloads, quarantining invalid files and records."""
    spark = get_or_create_session()
    return ingest.ingest_downloads(
        spark, options.downloads, options.sheet, options.warehouse, options.platform
    ).counts


def _ingest_stream(options: Namespace) -> dict:
    """Load the export files that have arrived since the last run."""
    spark = get_or_create_session()
    reactions = read_file_stream(
        spark, options.export, schemas.ENGAGEMENTS, options.files_per_batch
    )
    sheet = read_sheet(spark, options.sheet)
    warehouse = Warehouse(spark, options.warehouse)
    return ingest_stream(
        reactions, sheet, warehouse, options.state, options.platform
    ).counts


def _sync(options: Namespace) -> dict:
    """Queue a create request for each warehouse lead missing from the CRM list."""
    result = sync.sync(
        get_or_create_session(),
        options.warehouse,
        options.pages,
        options.outbox,
        options.list_id,
        allow_partial=options.allow_partial,
        delivery_log=options.delivery_log,
    )
    return result.counts


def _lookup(options: Namespace) -> dict:
    """Queue the email domains that are due for a lookup and query the enrichment service for them."""
    spark = get_or_create_session()
    queued = lookups.refresh_organizations(
        Table(spark, options.crm_contacts, schemas.CRM_CONTACTS).read(),
        Table(spark, options.responses, schemas.ORG_RESPONSES),
        Table(spark, options.queue, schemas.LOOKUP_QUEUE),
        options.lookup,
        options.tasks,
    )
    return {"domains_queued": queued.count()}


def _enrich(options: Namespace) -> dict:
    """Queue an update with funding details for each contact on the CRM list."""
    result = enrich.enrich(
        get_or_create_session(),
        options.pages,
        options.responses,
        options.outbox,
        options.list_id,
        allow_partial=options.allow_partial,
        quota=options.quota,
        service=options.lookup,
        fallbacks=enrich.FALLBACK_TEXTS if options.fallbacks else None,
    )
    return result.counts


def _daily(options: Namespace) -> dict:
    """Load, sync and enrich from the landed tables of a dataset folder."""
    job_args = (
        get_or_create_session(),
        options.data,
        options.warehouse,
        options.outbox,
        options.list_id,
    )
    return daily.run_daily(*job_args, allow_partial=options.allow_partial)


def _daily_csv(options: Namespace) -> dict:
    """Load every platform's raw CSV downloads, then sync and optionally enrich."""
    paths = (
        options.downloads,
        options.sheet,
        options.warehouse,
        options.pages,
        options.outbox,
    )
    settings = {
        "allow_partial": options.allow_partial,
        "responses": options.enrich_from,
        "platform": options.platform,
    }
    return daily.run_from_files(
        get_or_create_session(), *paths, options.list_id, **settings
    ).counts


def _deliver(options: Namespace) -> dict:
    """Send the outbox's pending requests and store every outcome."""
    outbox = Outbox(get_or_create_session(), options.outbox)
    return {
        "sent": outbox.deliver(options.transport, options.tasks),
        "pending": outbox.pending().count(),
    }


def _erase(options: Namespace) -> dict:
    """Permanently erase people who opted out from the export, warehouse, outbox and any additional tables."""
    spark = get_or_create_session()
    outbox = Outbox(spark, options.outbox)
    paths = [options.export, *options.others]
    export, *other_tables = (
        Table(spark, path, read_current(spark, path).schema) for path in paths
    )
    delivery_log = (
        Table(spark, options.delivery_log, schemas.DELIVERY_LOG)
        if options.delivery_log
        else outbox.results
    )
    crm_contacts = read_current(spark, options.crm_contacts)
    warehouse = Warehouse(spark, options.warehouse)
    deleted = erasure.erase_opted_out(
        crm_contacts, export, warehouse, delivery_log, outbox, other_tables
    ).drop("canonical_link")
    return (
        deleted.select(
            *[F.zeroifnull(F.sum(name)).alias(name) for name in deleted.columns]
        )
        .first()
        .asDict()
    )


def _load(options: Namespace) -> dict:
    """Append Parquet data to the named tables, creating missing tables with the source schema."""
    spark = get_or_create_session()
    table_specs = [spec.partition("=") for spec in options.tables]
    if not all(path for _, _, path in table_specs):
        raise ValueError("give each table as name=path")
    return TableFolder(spark, options.warehouse).append(
        {name: read_current(spark, path) for name, _, path in table_specs}
    )


def _sql(options: Namespace) -> None:
    """Run SQL on the warehouse's tables."""
    _write_or_show(
        Warehouse(get_or_create_session(), options.warehouse).sql(
            options.text, options.dataset
        ),
        options.output,
    )


def _query(options: Namespace) -> None:
    """Run a named query on a dataset folder without modifying the folder."""
    query = named_queries().get(options.name)
    if query is None:
        raise ValueError(f"there is no query named {options.name}")
    _write_or_show(query(get_or_create_session(), options.data), options.output)


def _queries(options: Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:31}{inspect.getdoc(query).splitlines()[0]}")


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)
