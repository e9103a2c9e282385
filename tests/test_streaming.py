"""Tests for streaming restarts, replays and late data. Full-table results are compared with SQL elsewhere."""

import json
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.plans.erasure import erase_opted_out
from leadflow.plans.ingest import ingest
from leadflow.plans.sync import sync
from leadflow.sinks.outbox import Outbox
from leadflow.sinks.table import Table
from leadflow.sinks.warehouse import LOAD_KEYS, Warehouse
from leadflow.streaming import counters, requests, signals
from leadflow.streaming.feeds import read_file_stream
from leadflow.streaming.ingest import ingest_stream
from leadflow.streaming.journal import append_available_rows
from tests import scenario
from tests.helpers import make_df, rows, settings, parse_utc, values

START = parse_utc("2025-03-01")


def hours_after_start(hours: float):
    return START + timedelta(hours=hours)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that writes each batch to a file and returns a stream reading one file per micro-batch."""

    def make_stream(schema, *batches):
        input_dir = tmp_path / f"inbox-{schema.names[0]}"
        input_dir.mkdir(exist_ok=True)
        for batch in batches:
            make_df(spark, schema, batch).coalesce(1).write.mode("append").parquet(
                str(input_dir)
            )
        return read_file_stream(spark, str(input_dir), schema, files_per_batch=1)

    return make_stream


def crash(*arguments, **options):
    raise InterruptedError


def reaction(seq, profile_link, post_url="p/1", at=0.0):
    return {
        "seq": seq,
        "profile_link": profile_link,
        "post_url": post_url,
        "scraped_at": hours_after_start(at),
        "export_date": START.date(),
    }


def edit(change_id, property_name, new_value, at, vid=1):
    return {
        "change_id": change_id,
        "vid": vid,
        "property_name": property_name,
        "new_value": new_value,
        "changed_at": hours_after_start(at),
    }


def test_stream_matches_batch_load_after_crash_and_replay(
    spark, dataset, feed, folder, monkeypatch
):
    data = dataset(**scenario.TABLES)
    reactions = scenario.ENGAGEMENTS
    expected = data.empty_warehouse()
    warehouse = data.empty_warehouse()
    ingest(spark, data.path("engagements"), data.path("post_links"), expected)

    def run(*batches):
        return ingest_stream(
            feed(schemas.ENGAGEMENTS, *batches), data["post_links"], warehouse, folder
        ).counts

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse["companies"], "append", crash)
        run(reactions[2::-1], reactions[3:4])
    assert run(reactions[4:]) == {"contacts": 4, "companies": 2, "posts": 4}
    assert run(reactions[4:]) == {"contacts": 0, "companies": 0, "posts": 0}
    for name in LOAD_KEYS:
        assert rows(warehouse[name].read()) == rows(expected[name].read())


def test_lead_is_queued_once_and_request_is_deliverable(spark, dataset, feed, folder):
    data = dataset(
        post_links=scenario.POST_LINKS,
        crm_contacts=[{"vid": 1, "hs_linkedin_url": " known "}],
    )
    warehouse = data.empty_warehouse()
    outbox = Outbox(spark, f"{folder}/outbox")

    def run(*batch):
        stream = feed(schemas.ENGAGEMENTS, batch)
        queued_df = requests.queue_new_leads(
            stream, data["crm_contacts"], data["post_links"], warehouse, outbox, folder
        )
        return rows(queued_df, "key", "seq", "post_id")

    assert run(
        reaction(3, "a", "p/1"), reaction(2, "a", "p/2"), reaction(1, "known")
    ) == [("a", 2, "102")]
    assert outbox.deliver(lambda *request: (201, None)) == 1
    assert run(reaction(4, "a", at=24 * 900), reaction(5, "b")) == [
        ("a", 2, "102"),
        ("b", 5, "101"),
    ]
    assert values(outbox.pending(), "key") == ["b"]


def test_erased_person_is_not_requeued_under_url_variant(spark, dataset, feed, folder):
    opted_out = {"vid": 1, "hs_linkedin_url": "IN/cy/", "social_stage": "Opted out"}
    data = dataset(
        post_links=scenario.POST_LINKS, crm_contacts=[opted_out], engagements=[]
    )
    crm_contacts_df = data["crm_contacts"]
    post_links_df = data["post_links"]
    warehouse = data.empty_warehouse()
    outbox = Outbox(spark, f"{folder}/outbox")

    def run(*batch):
        stream = feed(schemas.ENGAGEMENTS, batch)
        return values(
            requests.queue_new_leads(
                stream, crm_contacts_df, post_links_df, warehouse, outbox, folder
            ),
            "key",
        )

    assert run(reaction(1, "in/cy")) == ["in/cy"]
    lead_table = requests.get_lead_table(spark, folder)
    erase_opted_out(
        crm_contacts_df,
        data.working_copy("engagements"),
        warehouse,
        outbox.results,
        outbox,
        [lead_table],
    )
    assert lead_table.read().isEmpty()
    assert run(
        reaction(2, "in/Cy?x=1"), reaction(3, "in/cy"), reaction(4, "in/flo")
    ) == ["in/flo"]
    assert values(outbox.requests.read(), "key") == ["in/flo"]


def test_rejects_mixing_streaming_and_batch_appends_in_one_table(
    spark, feed, folder, tmp_path
):
    schema = schemas.struct(id=schemas.LONG)
    stream_table, batch_table = (
        Table(spark, f"{tmp_path}/{name}", schema) for name in ("streamed", "appended")
    )
    append_available_rows(feed(schema, [{"id": 1}]), folder, stream_table.path)
    batch_table.append(spark.range(1))
    with pytest.raises(ValueError, match="belongs to a stream"):
        stream_table.append(spark.range(1))
    with pytest.raises(ValueError, match="already holds rows"):
        append_available_rows(feed(schema), f"{tmp_path}/other job", batch_table.path)


def test_no_data_loss_with_clock_rollback_and_no_data_batches_disabled(
    spark, dataset, feed, folder, monkeypatch
):
    data = dataset(**scenario.TABLES)
    outbox = Outbox(spark, f"{folder}/outbox")
    warehouse = data.empty_warehouse()
    post_links_df = data["post_links"]
    with settings(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
        for seq, hours in enumerate([6, 1]):
            monkeypatch.setattr(
                F, "current_timestamp", lambda: F.lit(hours_after_start(hours))
            )
            stream = feed(schemas.ENGAGEMENTS, [reaction(seq, f"in/{seq}", at=hours)])
            ingest_stream(stream, post_links_df, warehouse, f"{folder}/ingest")
            requests.queue_new_leads(
                stream,
                data["crm_contacts"],
                post_links_df,
                warehouse,
                outbox,
                f"{folder}/leads",
            )
    assert (
        values(warehouse["contacts"].read(), "profile_link")
        == values(outbox.pending(), "key")
        == ["in/0", "in/1"]
    )


def test_stream_and_sync_share_outbox_without_duplicate_leads(
    spark, dataset, feed, folder
):
    data = dataset(
        **scenario.TABLES, stored_contacts=[{"profile_link": link} for link in "ab"]
    )
    warehouse = data.working_warehouse()
    outbox = Outbox(spark, f"{folder}/outbox")

    def run_stream(*batch):
        requests.queue_new_leads(
            feed(schemas.ENGAGEMENTS, batch),
            data["crm_contacts"],
            data["post_links"],
            warehouse,
            outbox,
            folder,
        )

    run_stream(reaction(1, "a"))
    assert (
        sync(spark, warehouse, data.path("crm_pages"), outbox).counts["creates_queued"]
        == 1
    )
    run_stream(reaction(2, "b"), reaction(3, "c"))
    assert values(outbox.requests.read(), "key") == ["a", "b", "c"]


def list_parquet_files(directory) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def test_new_batch_rewrites_only_affected_day_partitions(feed, folder):
    counters.post_daily_counts(
        feed(
            schemas.ENGAGEMENTS, [reaction(day, "a", at=24 * day) for day in range(5)]
        ),
        folder,
    )
    files_before = list_parquet_files(f"{folder}/current")
    counts_df = counters.post_daily_counts(
        feed(schemas.ENGAGEMENTS, [reaction(9, "b", at=25)]), folder
    )
    rewritten_partitions = {
        file.parent.name
        for file in list_parquet_files(f"{folder}/current") - files_before
        if "manifest" not in file.parts
    }
    assert len(rewritten_partitions) == 1 and [
        n for _, n in rows(counts_df, "day", "reactors")
    ] == [1, 2, 1, 1, 1]


@pytest.mark.parametrize("job", ["counts", "stages", "bursts", "alerts", "ingest"])
def test_run_without_new_data_writes_no_tables(spark, dataset, feed, folder, job):
    reaction_stream = feed(schemas.ENGAGEMENTS, [reaction(1, "a")])
    post_links_df = dataset()["post_links"]
    warehouse = Warehouse(spark, f"{folder}/warehouse")
    run = {
        "counts": partial(counters.post_daily_counts, reaction_stream),
        "stages": partial(
            counters.stage_counts,
            feed(schemas.CRM_CHANGES, [edit(1, "social_stage", "New", at=1)]),
        ),
        "bursts": partial(signals.engager_bursts, reaction_stream),
        "alerts": partial(
            signals.reactions_after_create, feed(schemas.DELIVERY_LOG), reaction_stream
        ),
        "ingest": partial(ingest_stream, reaction_stream, post_links_df, warehouse),
    }[job]
    run(folder)
    files_before = list_parquet_files(folder)
    run(folder)
    assert files_before and list_parquet_files(folder) == files_before


def test_late_email_change_does_not_override_newer_change(spark, dataset, feed, folder):
    responses_df = dataset(**scenario.TABLES)["org_responses"]
    outbox = Outbox(spark, f"{folder}/outbox")
    newer = edit(1, "email", "a@beta.example", at=5)
    older = edit(2, "email", "a@acme.example", at=1)
    for batch in ([newer, newer], [older, newer]):
        queued_df = requests.queue_email_enrichments(
            feed(schemas.CRM_CHANGES, batch), responses_df, outbox, folder
        )
    assert values(queued_df, "change_id") == [1, 2]
    [payload] = values(outbox.pending(), "payload")
    assert json.loads(payload)["properties"]["total_funding"] == "0"


def test_counts_are_preserved_after_failed_write_and_idle_run(
    feed, folder, monkeypatch
):
    def run(*batches):
        return rows(
            counters.post_daily_counts(feed(schemas.ENGAGEMENTS, *batches), folder),
            "sightings",
            "reactors",
        )

    assert run([reaction(1, "a"), reaction(2, "a"), reaction(3, None)]) == [(3, 1)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace", crash)
        run([reaction(4, "a"), reaction(5, "b")])
    assert run() == run() == [(5, 2)]


def test_failed_batch_is_counted_once_on_retry(feed, folder, tmp_path):
    def make_attempt(attempt_id, status):
        return {
            "attempt_id": attempt_id,
            "op": "create",
            "status": status,
            "sent_at": START,
        }

    feed(schemas.DELIVERY_LOG, [make_attempt(1, 201)])
    files_before = set(tmp_path.glob("inbox-*/*.parquet"))
    stream = feed(schemas.DELIVERY_LOG, [make_attempt(1, 201), make_attempt(2, 429)])
    [latest_file] = set(tmp_path.glob("inbox-*/*.parquet")) - files_before
    original_bytes = latest_file.read_bytes()
    # Corrupt the file so that its micro-batch fails after it has been planned.
    latest_file.write_bytes(bytes(len(original_bytes)))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        counters.delivery_health(stream, folder)
    latest_file.write_bytes(original_bytes)
    periods_df = counters.delivery_health(stream, folder)
    assert rows(periods_df, "period_start", "attempts", "throttled") == [
        (hours_after_start(hours), 2, 1) for hours in (-18, -12, -6, 0)
    ]


def test_stage_counts_apply_transitions_and_ignore_stale_changes(feed, folder):
    def run(*batch):
        return rows(
            counters.stage_counts(feed(schemas.CRM_CHANGES, batch), folder),
            "stage",
            "leads",
        )

    assert run(
        edit(1, "social_stage", "New", at=1),
        edit(2, "social_stage", "New", at=1, vid=2),
    ) == [("New", 2)]
    transitions = edit(3, "social_stage", "Won", at=9), edit(
        4, "social_stage", None, at=1, vid=2
    )
    assert run(*transitions) == [(None, 1), ("Won", 1)]
    assert run(edit(5, "social_stage", "Replied", at=5)) == [(None, 1), ("Won", 1)]


def test_late_reaction_merges_two_bursts(feed, folder):
    def run(*batch):
        return rows(signals.engager_bursts(feed(schemas.ENGAGEMENTS, batch), folder))

    initial_reactions = [
        reaction(seq, link, f"p/{seq}", hours)
        for link in "ab"
        for seq, hours in enumerate([0, 1, 2, 74, 75, 76])
    ]
    unaffected_bursts = [
        ("b", hours_after_start(0), hours_after_start(2), 3),
        ("b", hours_after_start(74), hours_after_start(76), 3),
    ]
    assert run(*initial_reactions) == [
        ("a", hours_after_start(0), hours_after_start(2), 3),
        ("a", hours_after_start(74), hours_after_start(76), 3),
        *unaffected_bursts,
    ]
    assert run(reaction(9, "a", "p/0", at=2.5)) == [
        ("a", hours_after_start(0), hours_after_start(76), 6),
        *unaffected_bursts,
    ]


def test_creates_and_reactions_join_regardless_of_arrival_order(feed, folder):
    create_attempt = {
        "attempt_id": 1,
        "op": "create",
        "record_key": "a",
        "status": 201,
        "sent_at": START,
    }

    def run(attempts, reactions):
        streams = feed(schemas.DELIVERY_LOG, attempts), feed(
            schemas.ENGAGEMENTS, reactions
        )
        return values(signals.reactions_after_create(*streams, folder), "seq")

    assert (
        run(
            [],
            [
                reaction(1, "a", at=168),
                reaction(2, "a", at=168.001),
                reaction(3, "a", at=24 * 900),
            ],
        )
        == []
    )
    assert run([create_attempt], []) == [1]
    assert run(
        [create_attempt], [reaction(4, "a", at=0), reaction(5, "a", at=0.001)]
    ) == [1, 5]
