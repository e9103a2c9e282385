"""Tests for the output and idempotency of jobs that rewrite tables."""

import pytest
from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.plans import crm_copy, enrich, erasure, ingest, maintenance, sync
from leadflow.sinks.outbox import Outbox
from leadflow.sinks.table import Table
from leadflow.sinks.warehouse import Warehouse
from leadflow.sources.dataset import TABLES, Dataset
from tests import scenario
from tests.helpers import make_df, rows, values


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def test_rebuilds_replace_stored_rows(data):
    warehouse = data.working_warehouse()
    reactions_df = data["engagements"]
    post_links_df = data["post_links"]
    rebuilt_dfs = {
        "companies": maintenance.rebuild_companies(warehouse, reactions_df),
        "contacts": maintenance.rebuild_contacts(
            warehouse, reactions_df, post_links_df
        ),
        "posts": maintenance.rebuild_posts(warehouse, reactions_df, post_links_df),
        "reactions": maintenance.rebuild_reactions(
            warehouse, reactions_df, post_links_df
        ),
    }
    for name, rebuilt_df in rebuilt_dfs.items():
        assert rows(warehouse[name].read()) == rows(rebuilt_df)


def test_compact_contacts_is_idempotent(data):
    warehouse = data.working_warehouse()
    first_run_df = maintenance.compact_contacts(warehouse)
    second_run_df = maintenance.compact_contacts(warehouse)
    assert rows(first_run_df.drop("copies")) == rows(warehouse["contacts"].read())
    assert (
        max(values(first_run_df, "copies")) > 1 == max(values(second_run_df, "copies"))
    )


def test_backfill_changes_only_reported_rows(data):
    warehouse = data.working_warehouse()
    job_args = (warehouse, data["engagements"], data["post_links"])
    fixed_counts = dict(
        rows(
            maintenance.backfill_post_ids(*job_args)
            .groupBy("table_name")
            .sum("rows_fixed")
        )
    )
    assert maintenance.backfill_post_ids(*job_args).isEmpty()
    for name in ("posts", "contacts"):
        before_df = data[f"stored_{name}"]
        after_df = warehouse[name].read()
        assert rows(after_df.drop("post_id", "post_name")) == rows(
            before_df.drop("post_id", "post_name")
        )
        assert (
            values(before_df.exceptAll(after_df), "post_id")
            == [None] * fixed_counts[name]
        )


def test_successive_upserts_preserve_earlier_updates(spark, dataset):
    warehouse = dataset(
        stored_contacts=[{"profile_link": "a", "name": "Old", "degree": "3rd"}]
    ).working_warehouse()

    def upsert(**fields):
        reactions_df = make_df(
            spark, schemas.ENGAGEMENTS, [{"seq": 1, "profile_link": "a", **fields}]
        )
        return rows(maintenance.upsert_people(warehouse, reactions_df))

    assert upsert(name="Zoe") == [("a", "Zoe", None, "3rd", "update")]
    assert upsert(name="Zoe") == [("a", "Zoe", None, "3rd", "keep")]
    assert upsert(occupation="Chef") == [("a", "Zoe", "Chef", "3rd", "update")]
    assert rows(warehouse["people"].read()) == [("a", "Zoe", "Chef", "3rd")]


def test_enrichment_merge_is_idempotent(data):
    crm_table = data.working_copy("crm_contacts")
    first_run_df, second_run_df = (
        enrich.merge_into_crm_copy(crm_table, data["org_responses"]) for _ in range(2)
    )
    assert any(values(first_run_df, "changed")) and not any(
        values(second_run_df, "changed")
    )
    assert rows(crm_table.read()) == rows(first_run_df.drop("changed"))
    assert rows(crm_table.read().drop(*enrich.PATCH_PROPERTIES)) == rows(
        data["crm_contacts"].drop(*enrich.PATCH_PROPERTIES)
    )


def test_applying_change_feed_is_idempotent(data):
    crm_table = data.working_copy("crm_contacts")
    first_run_df, second_run_df = (
        crm_copy.apply_changes(crm_table, data["crm_changes"]) for _ in range(2)
    )
    assert set(values(first_run_df, "action")) == {"insert", "update", "keep"} and set(
        values(second_run_df, "action")
    ) == {"keep"}
    assert rows(crm_table.read()) == rows(first_run_df.drop("action"))
    unchanged_columns = ["vid", "created_at", "firstname", "hs_linkedin_url", "company"]
    assert rows(first_run_df.filter("action != 'insert'"), *unchanged_columns) == rows(
        data["crm_contacts"], *unchanged_columns
    )
    assert None not in values(first_run_df, "created_at")


def test_repair_requests_fix_all_placeholders(spark, data, tmp_path):
    crm_table = data.working_copy("crm_contacts")
    outbox = Outbox(spark, str(tmp_path))
    repairs_df = crm_copy.repair_placeholders(crm_table.read(), outbox)
    assert values(outbox.requests.read(), "key") == sorted(
        {str(vid) for vid in values(repairs_df, "vid")}
    )
    crm_copy.apply_updates(crm_table, outbox.pending())
    assert crm_copy.repair_placeholders(crm_table.read(), outbox).isEmpty()
    assert rows(crm_table.read().drop(*enrich.PATCH_PROPERTIES)) == rows(
        data["crm_contacts"].drop(*enrich.PATCH_PROPERTIES)
    )


def test_erasure_removes_all_url_variants_and_preserves_other_rows(dataset):
    links = ["in/ada", " IN/Ada/?x=1", "in/adam", None, ""]
    data = dataset(
        crm_contacts=[
            {"vid": 1, "hs_linkedin_url": "in/Ada/\n", "social_stage": "Opted out"},
            {"vid": 2, "hs_linkedin_url": "/", "social_stage": "Opted out"},
            {"vid": 3, "hs_linkedin_url": "in/adam", "social_stage": "Won"},
        ],
        engagements=[{"profile_link": link} for link in links],
        stored_contacts=[{"profile_link": link} for link in links * 2],
        delivery_log=[
            {"op": op, "record_key": "in/ada"} for op in ("create", "update")
        ],
    )
    tables = [
        data.working_copy("engagements"),
        data.working_warehouse(),
        data.working_copy("delivery_log"),
    ]
    assert rows(erasure.erase_opted_out(data["crm_contacts"], *tables)) == [
        ("in/ada", 2, 4, 1)
    ]
    assert rows(erasure.erase_opted_out(data["crm_contacts"], *tables)) == [
        ("in/ada", 0, 0, 0)
    ]
    assert values(tables[0].read(), "profile_link") == [None, "", "in/adam"]
    assert values(tables[1]["contacts"].read(), "profile_link") == [
        None,
        None,
        "",
        "",
        "in/adam",
        "in/adam",
    ]
    assert values(tables[2].read(), "op") == ["update"]


def test_erasure_covers_additional_tables_regardless_of_column_names(spark, dataset):
    opted_out = {"vid": 1, "hs_linkedin_url": "in/ada", "social_stage": "Opted out"}
    data = dataset(crm_contacts=[opted_out])
    warehouse = data.empty_warehouse()
    columns = ["profile_link", "spelling", "canonical_link", "row"]
    warehouse["visits"].append(
        spark.createDataFrame(
            [(link, "a", "b", "c") for link in ("IN/Ada/", "in/bo")], columns
        )
    )
    tables = [
        data.working_copy("engagements"),
        warehouse,
        data.working_copy("delivery_log"),
    ]
    erasure.erase_opted_out(
        data["crm_contacts"],
        *tables,
        others=[warehouse["visits"], warehouse["unwritten"]],
    )
    assert rows(warehouse["visits"].read()) == [("in/bo", "a", "b", "c")]


def make_writable_dataset(spark, base_dir, **crm_contact) -> Dataset:
    """Create the scenario dataset with a single CRM contact, writing each table to its own directory."""
    data = Dataset(spark, f"{base_dir}/data")
    for name, records in {
        **scenario.TABLES,
        "crm_contacts": [crm_contact],
        "delivery_log": [],
    }.items():
        make_df(spark, TABLES[name], records).coalesce(1).write.parquet(data.path(name))
    return data


def test_erased_person_is_not_restored_by_reload_or_new_scrape(spark, tmp_path):
    data = make_writable_dataset(
        spark, tmp_path, hs_linkedin_url="IN/cy/", social_stage="Opted out"
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    outbox = Outbox(spark, f"{tmp_path}/outbox")
    engagements_table, delivery_log = (
        Table(spark, data.path(name), data[name].schema)
        for name in ("engagements", "delivery_log")
    )

    def reload_and_count_tables_with_person() -> int:
        ingest.ingest(
            spark, engagements_table.path, data.path("post_links"), warehouse.path
        )
        sync.sync(spark, warehouse.path, data.path("crm_pages"), outbox)
        maintenance.upsert_people(warehouse, data["engagements"])
        link_dfs = [
            warehouse[name].read().select("profile_link")
            for name in ("contacts", "people")
        ]
        return sum(
            "cy" in str(rows(df)).lower()
            for df in [*link_dfs, outbox.requests.read().select("key")]
        )

    assert reload_and_count_tables_with_person() == 3
    erasure.erase_opted_out(
        data["crm_contacts"], engagements_table, warehouse, delivery_log, outbox
    )
    assert "in/cy" not in values(data["engagements"], "profile_link")
    assert reload_and_count_tables_with_person() == 0
    new_engagements = [
        {"seq": 90 + i, "profile_link": link}
        for i, link in enumerate(["in/cy", "in/Cy?x=1", "in/flo"])
    ]
    engagements_table.append(make_df(spark, schemas.ENGAGEMENTS, new_engagements))
    assert reload_and_count_tables_with_person() == 0 and "in/flo" in values(
        outbox.pending(), "key"
    )
    rebuilt_df = maintenance.rebuild_contacts(
        warehouse, data["engagements"], data["post_links"]
    )
    assert "cy" not in str(values(rebuilt_df, "profile_link")).lower()


def test_sync_reads_rewritten_crm_copy(spark, tmp_path):
    data = make_writable_dataset(spark, tmp_path, hs_linkedin_url="in/ada")
    crm_table = Table(spark, data.path("crm_contacts"), schemas.CRM_CONTACTS)
    crm_table.replace(crm_table.read().withColumn("hs_linkedin_url", F.lit("in/bo")))
    input_paths = data.path("engagements"), data.path("post_links"), crm_table.path
    leads = values(
        sync.load_and_sync(
            spark, *input_paths, f"{tmp_path}/warehouse", f"{tmp_path}/outbox"
        ).leads,
        "profile_link",
    )
    assert "in/ada" in leads and "in/bo" not in leads
