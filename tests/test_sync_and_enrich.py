import json

import pytest

from leadflow import schemas
from leadflow.plans import enrich, ingest, lookups, sync
from leadflow.sinks.outbox import Outbox
from leadflow.sinks.table import Table
from leadflow.sources.crm_pages import IncompleteFetchError
from tests import scenario
from tests.helpers import CallRecorder, make_df, rows, parse_utc, values
from tests.scenario import make_response


@pytest.fixture
def outbox(spark, tmp_path):
    return Outbox(spark, f"{tmp_path}/outbox")


def loaded(data):
    warehouse = data.empty_warehouse()
    ingest.ingest(
        data.spark, data.path("engagements"), data.path("post_links"), warehouse
    )
    return warehouse


def get_queued_properties(outbox) -> dict:
    return {
        key: json.loads(payload)["properties"]
        for key, payload in rows(outbox.requests.read(), "key", "payload")
    }


def test_sync_queues_each_missing_lead_once_with_twelve_properties(
    spark, dataset, outbox
):
    data = dataset(**scenario.TABLES)
    job_args = (spark, loaded(data), data.path("crm_pages"), outbox)
    assert sync.sync(*job_args).counts == {
        "contacts_retrieved": 4,
        "leads_to_push": 4,
        "creates_queued": 4,
    }
    assert sync.sync(*job_args).counts["creates_queued"] == 0

    queued = get_queued_properties(outbox)
    assert {key: properties["post_name"] for key, properties in queued.items()} == {
        "co/acme/x": "Launch",
        "co/beta": "Launch",
        "in/bo": "Summit",
        "in/cy": None,
    }
    assert queued["in/bo"] == {
        "post_id": "102",
        "reaction_type": "like",
        "platform": "LinkedIn",
        "company_id": None,
        "post_name": "Summit",
        "firstname": "Bo",
        "lastname": "van Rook, CPA",
        "jobtitle": "Analyst",
        "linkedin_profile_url": "in/bo",
        "hs_linkedin_url": "in/bo",
        "pb_linkedin_profile_url": "in/bo",
        "phantombuster_source_user_id": "1000",
    }
    assert set(rows(outbox.requests.read(), "op", "path")) == {
        ("create", "/crm/v3/objects/contacts")
    }


def test_create_request_uses_empty_string_for_missing_columns_and_preserves_nulls(
    spark,
):
    leads_df = make_df(
        spark,
        schemas.struct(profile_link=schemas.STRING, occupation=schemas.STRING),
        [{"profile_link": "in/a"}],
    )
    [payload] = values(sync.with_create_request(leads_df), "payload")
    properties = json.loads(payload)["properties"]
    assert len(properties) == 12
    assert (properties["jobtitle"], properties["post_id"], properties["firstname"]) == (
        None,
        "",
        "",
    )


def test_incomplete_fetch_fails_sync_and_enrich_before_queuing(spark, dataset, outbox):
    data = dataset(**scenario.TABLES | {"crm_pages": scenario.CRM_PAGES[:1]})
    with pytest.raises(IncompleteFetchError):
        sync.sync(spark, loaded(data), data.path("crm_pages"), outbox)
    with pytest.raises(IncompleteFetchError):
        enrich.enrich(spark, data.path("crm_pages"), data.path("org_responses"), outbox)
    assert outbox.requests.read().isEmpty()


def test_noop_run_writes_empty_outbox(spark, dataset, outbox):
    data = dataset(
        crm_pages=scenario.CRM_PAGES, stored_contacts=[{"profile_link": "in/ada"}]
    )
    assert (
        sync.sync(
            spark, data.working_warehouse(), data.path("crm_pages"), outbox
        ).counts["leads_to_push"]
        == 0
    )
    result = enrich.enrich(
        spark, data.path("crm_pages"), data.path("org_responses"), outbox
    )
    assert result.counts == {"updates_queued": 0}
    requests_df = spark.read.parquet(outbox.requests.path)
    assert requests_df.columns == schemas.REQUESTS.names and requests_df.isEmpty()


def test_resumed_sync_skips_already_created_leads(spark, dataset, outbox):
    outcomes = [("in/done", 201), ("in/done", 409), ("in/failed", 500), (None, 201)]
    attempts = [
        {
            "attempt_id": attempt_id,
            "op": "create",
            "record_key": key,
            "status": status,
            "sent_at": parse_utc("2025-03-01"),
        }
        for attempt_id, (key, status) in enumerate(outcomes)
    ]
    contacts = [
        {"profile_link": link}
        for link in ("in/ada", "in/done", "in/failed", "in/new", None)
    ]
    data = dataset(
        crm_pages=scenario.CRM_PAGES,
        stored_contacts=contacts,
        delivery_log=attempts * 2,
    )
    job_args = (spark, data.working_warehouse(), data.path("crm_pages"), outbox)
    for _ in range(2):
        leads_df = sync.sync(*job_args, delivery_log=data.path("delivery_log")).leads
    history = rows(leads_df, "profile_link", "earlier_attempts", "last_status")
    assert history == [("in/failed", 1, 500), ("in/new", 0, None)]
    assert values(outbox.requests.read(), "key") == ["in/failed", "in/new"]


def test_enrich_queues_only_populated_properties(spark, dataset, outbox):
    data = dataset(**scenario.TABLES)
    job_args = (spark, data.path("crm_pages"), data.path("org_responses"), outbox)
    assert [enrich.enrich(*job_args).counts["updates_queued"] for _ in range(2)] == [
        2,
        0,
    ]
    assert get_queued_properties(outbox) == {
        "1": {
            "company": "Acme",
            "crunchbase_url": "cb/acme",
            "total_funding": "25000000",
            "latest_funding_stage": "Series B",
            "annualrevenue": "1200000.50",
            "state": "Ohio",
        },
        "4": {"total_funding": "0"},
    }
    assert values(outbox.requests.read(), "path") == [
        "/crm/v3/objects/contacts/1",
        "/crm/v3/objects/contacts/4",
    ]


def test_fallbacks_apply_to_missing_fields_but_not_nulls(spark, dataset, outbox):
    data = dataset(**scenario.TABLES)
    enrich.enrich(
        spark,
        data.path("crm_pages"),
        data.path("org_responses"),
        outbox,
        fallbacks=enrich.FALLBACK_TEXTS,
    )
    assert get_queued_properties(outbox)["4"] == {
        "crunchbase_url": "In Crunchbase (URL not listed)",
        "total_funding": "0",
        "latest_funding_stage": "Venture backed (funding stage not listed)",
        "annualrevenue": "Venture Backed (annual rev not listed)",
    }


@pytest.mark.parametrize("quota, patched", [(2, [1]), (3, [1, 4]), (5000, [1, 4])])
def test_quota_counts_only_contacts_with_email(spark, dataset, outbox, quota, patched):
    data = dataset(**scenario.TABLES)
    result = enrich.enrich(
        spark, data.path("crm_pages"), data.path("org_responses"), outbox, quota=quota
    )
    assert values(result.patches, "vid") == patched


def test_enrich_looks_up_only_uncached_domains_within_quota(
    spark, dataset, outbox, tmp_path
):
    recorder = CallRecorder(tmp_path / "calls")
    service = recorder.around(
        lambda domain, path: json.dumps({"organization": {"name": domain.upper()}})
    )
    job_args = (
        spark,
        dataset(**scenario.TABLES).path("crm_pages"),
        f"{tmp_path}/responses",
        outbox,
    )
    enrich.enrich(*job_args, quota=1, service=service)
    assert get_queued_properties(outbox) == {"1": {"company": "ACME.EXAMPLE"}}
    assert enrich.enrich(*job_args, service=service).counts == {"updates_queued": 2}
    assert sorted(domain for domain, _ in recorder.calls()) == [
        "acme.example",
        "beta.example",
        "none.example",
    ]


def test_refresh_looks_up_each_due_domain_once_and_stores_response(
    spark, dataset, tmp_path
):
    emails = [
        "a@fresh",
        "a@stale",
        "b@stale",
        "a@failed",
        "a@new & odd",
        "a@down",
        "a@",
        "a",
        None,
    ]
    data = dataset(
        crm_contacts=[{"vid": vid, "email": email} for vid, email in enumerate(emails)],
        org_responses=[
            make_response(1, "stale", {}, "2100-01-01"),
            make_response(2, "fresh", {}, "2100-01-01 00:00:01"),
            make_response(3, "failed", {"error": "slow down"}, "2100-04-01 00:00:01"),
        ],
    )

    def fake_service(domain, path):
        if domain == "down":
            raise TimeoutError("no answer")
        return f"<{domain}>"

    responses = data.working_copy("org_responses")
    recorder = CallRecorder(tmp_path / "calls")
    queue = Table(spark, f"{tmp_path}/queue", schemas.LOOKUP_QUEUE)
    lookups.refresh_organizations(
        data["crm_contacts"], responses, queue, recorder.around(fake_service)
    )

    expected_queue = [
        ("down", "never_asked", 1),
        ("failed", "failed", 1),
        ("new & odd", "never_asked", 1),
        ("stale", "stale", 2),
    ]
    assert rows(queue.read(), "domain", "reason", "contacts") == expected_queue
    new_responses_df = responses.read().filter("response_id > 3")
    assert rows(new_responses_df, "domain", "body") == [
        ("down", '{"error": "TimeoutError: no answer"}'),
        *[(domain, f"<{domain}>") for domain, *_ in expected_queue[1:]],
    ]
    assert (
        len(set(values(new_responses_df, "response_id"))) == len(recorder.calls()) == 4
    )
    assert [
        "new & odd",
        "/api/v1/organizations/enrich?domain=new+%26+odd",
    ] in recorder.calls()


def test_large_quota_selects_first_contacts_with_email(spark):
    contacts_df = spark.range(5000).selectExpr(
        "-id AS fetch_id", "0 AS page_no", "0 AS position", "nullif(id % 2, 0) AS email"
    )
    limited_df = enrich.limit_to_quota(contacts_df, 1500)
    assert rows(limited_df, "place", "fetch_id") == [
        (rank, 2 * rank - 5001) for rank in range(1, 1501)
    ]
