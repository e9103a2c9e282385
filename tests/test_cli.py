import json

import pytest

from leadflow import schemas
from leadflow.catalog import named_queries
from leadflow.cli import main
from tests import scenario
from tests.helpers import make_df, rows


@pytest.fixture
def run(spark, capsys, dataset, tmp_path):
    """Return a CLI runner that expands ``{out}`` to a temp directory and ``{<table>}`` to that table's path."""
    data = dataset(
        **scenario.TABLES, crm_contacts=[{"vid": 1, "email": "a@new.example"}]
    )
    paths = {name: data.path(name) for name in [*scenario.TABLES, "crm_contacts"]}

    def run_command(command: str, *extra_args: str, status: int = 0) -> str:
        assert (
            main(
                [
                    *command.format(data=data.folder, out=tmp_path, **paths).split(),
                    *extra_args,
                ]
            )
            == status
        )
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_runs_each_job_in_sequence(spark, run, tmp_path, monkeypatch):
    def run_and_get_counts(command):
        return list(json.loads(run(command)).values())

    monkeypatch.setattr(
        scenario,
        "send",
        lambda op, key, *_: (409 if key == "in/bo" else 201, None),
        raising=False,
    )
    assert run_and_get_counts(
        "ingest --export {engagements} --sheet {post_links} --warehouse {out}/w"
    ) == [6, 2, 4]
    assert run_and_get_counts(
        "sync --warehouse {out}/w --pages {crm_pages} --outbox {out}/o"
    ) == [4, 4, 4]
    assert run_and_get_counts(
        "lookup --crm-contacts {crm_contacts} --responses {org_responses} --queue {out}/q"
    ) == [1]
    assert run_and_get_counts(
        "enrich --pages {crm_pages} --responses {org_responses} --outbox {out}/o --quota 1"
    ) == [1]
    assert run_and_get_counts(
        "deliver --outbox {out}/o --transport tests.scenario:send"
    ) == [5, 1]
    assert run_and_get_counts(
        "daily --data {data} --warehouse {out}/w --outbox {out}/o"
    ) == [0, 0, 0, 4, 4, 0, 1]
    run(
        "sql --warehouse {out}/w --output {out}/result",
        "SELECT count(*) AS n FROM contacts",
    )
    assert rows(spark.read.parquet(f"{tmp_path}/result")) == [(6,)]


def test_csv_and_streaming_ingestion_load_into_same_warehouse(spark, run, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/1.csv").write_text(
        ",".join(schemas.SCRAPED_FIELDS.values()) + "\n1,Ada,,in/ada,,,,,p/1,like"
    )
    make_df(spark, schemas.ENGAGEMENTS, scenario.ENGAGEMENTS).write.parquet(
        f"{tmp_path}/feed"
    )
    common_args = "--sheet {post_links} --warehouse {out}/w"
    csv_output = run("ingest-csv --downloads {out}/landing " + common_args)
    stream_output = run(
        "ingest-stream --export {out}/feed --state {out}/state " + common_args
    )
    assert json.loads(csv_output) == {"contacts": 1, "companies": 0, "posts": 1}
    assert json.loads(stream_output) == {"contacts": 5, "companies": 2, "posts": 3}


def test_daily_csv_loads_all_platforms_and_is_idempotent(run, tmp_path):
    for i, platform in enumerate(["Here", "There"]):
        (tmp_path / f"landing/platform={platform}").mkdir(parents=True)
        lines = [
            ",".join(schemas.SCRAPED_FIELDS.values()),
            "1,Flo,,in/flo,,,,,p/1,like",
            "1,,,co/a,,A,co/a,Follow,p/1,like",
        ]
        (tmp_path / f"landing/platform={platform}/{i}.csv").write_text("\n".join(lines))
    command = (
        "daily-csv --downloads {out}/landing --sheet {post_links} --warehouse {out}/w"
    )
    command += " --pages {crm_pages} --outbox {out}/o"
    assert list(
        json.loads(run(command + " --enrich-from {org_responses}")).values()
    ) == [2, 2, 2, 4, 1, 1, 2]
    assert list(json.loads(run(command)).values()) == [0, 0, 0, 4, 1, 0]


def test_loads_and_queries_named_tables_and_erases_nothing_without_opt_out(run):
    assert json.loads(
        run("load --warehouse {out}/w sheet={post_links} raw={engagements}")
    ) == {"sheet": 6, "raw": 10}
    assert "Launch" in run(
        "sql --warehouse {out}/w --dataset mine", "SELECT post FROM mine.sheet"
    )
    erase_command = "erase --crm-contacts {crm_contacts} --warehouse {out}/w --outbox {out}/o --export "
    assert set(json.loads(run(erase_command + "{out}/w/raw")).values()) == {0}
    assert "must be a folder" in run(erase_command + "{engagements}", status=1)
    assert "must be a folder" in run(
        erase_command + "{out}/w/raw --others {engagements}", status=1
    )


def test_lists_and_runs_named_queries(run):
    assert [line.split()[0] for line in run("queries").splitlines()] == list(
        named_queries()
    )
    assert "acmeinc" in run("query rebuild_companies --data {data}")


def test_invalid_input_exits_with_error_message(run):
    assert "no query named nothing" in run("query nothing --data {data}", status=1)
    assert "lacks the columns" in run(
        "ingest --export {crm_pages} --sheet {post_links} --warehouse {out}/w", status=1
    )
