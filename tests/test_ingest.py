import csv
from datetime import date
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadflow import schemas
from leadflow.functions.rules import COMPANY_FIELDS
from leadflow.plans import ingest, normalize
from leadflow.sinks.warehouse import LOAD_KEYS
from leadflow.sources.dataset import Dataset
from tests import scenario
from tests.helpers import make_df, rows, values

ZERO_COUNTS = {"contacts": 0, "companies": 0, "posts": 0}


def load(data, warehouse, **options):
    return ingest.ingest(
        data.spark,
        data.path("engagements"),
        data.path("post_links"),
        warehouse,
        **options,
    )


def run_daily_loads(data, warehouse):
    return ingest.replay_daily_loads(
        data.spark, data.path("engagements"), data.path("post_links"), warehouse
    )


def contents(warehouse):
    return {name: rows(warehouse[name].read()) for name in LOAD_KEYS}


def test_a_link_listed_twice_doubles_its_reactions(dataset):
    data = dataset(**scenario.TABLES)
    assert values(
        normalize.attach_posts(data["engagements"], data["post_links"]), "seq"
    ) == sorted([*range(10), 1, 2])


REACTION_STRATEGY = st.fixed_dictionaries(
    {
        "profile_link": st.sampled_from([None, "", *"abcdefg"]),
        "company_name": st.sampled_from(["Acme", "Beta", None]),
        "company_url": st.sampled_from(["co/a", "co/b", "co/c", None]),
        "followers_count": st.sampled_from(["1 follower", "Follow", None]),
    }
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(REACTION_STRATEGY, min_size=8),
    st.sets(st.sampled_from([None, "", "a"])),
    st.integers(1, 5),
)
def test_contacts_equal_reading_the_export_from_top_to_bottom(
    spark, reactions, stored_links, partitions
):
    seen_links = set(stored_links)
    seen_pages = set()
    expected = []
    for seq, reaction in enumerate(reactions):
        link, *company = (reaction[name] for name in ["profile_link", *COMPANY_FIELDS])
        if None not in company and reaction["company_url"] not in seen_pages:
            seen_pages.add(reaction["company_url"])
        elif link not in seen_links:
            expected.append(seq)
        seen_links.add(link)

    export = make_df(
        spark,
        schemas.ENGAGEMENTS,
        [{"seq": seq, **reaction} for seq, reaction in enumerate(reactions)],
    )
    stored = make_df(
        spark, schemas.CONTACTS, [{"profile_link": link} for link in stored_links]
    )
    assert (
        values(
            normalize.build_contacts(export.repartition(partitions), stored=stored),
            "seq",
        )
        == expected
    )


def test_a_first_load_fills_the_three_tables_and_a_second_adds_nothing(dataset):
    data = dataset(**scenario.TABLES)
    warehouse = data.empty_warehouse()
    assert load(data, warehouse).counts == {"contacts": 6, "companies": 2, "posts": 4}
    assert load(data, warehouse).counts == ZERO_COUNTS
    assert rows(
        warehouse["contacts"].read(),
        "profile_link",
        "post_id",
        "company_url",
        "platform",
        "company_id",
    ) == [
        ("co/acme/x", "101", "co/acme", "LinkedIn", None),
        ("co/beta", "101", "co/beta", "LinkedIn", None),
        ("in/ada", "101", None, "LinkedIn", None),
        ("in/bo", "102", None, "LinkedIn", None),
        ("in/cy", None, None, "LinkedIn", None),
        ("in/ed", "101", None, "LinkedIn", None),
    ]
    assert rows(warehouse["companies"].read()) == [
        ("acmeinc", " Acme, Inc. ", "co/acme", "2,400 followers"),
        ("acmeinc", "ACME Inc", "co/acme-2", "7 followers"),
    ]
    assert rows(warehouse["posts"].read()) == [
        ("p/1", "LinkedIn", "101", "Launch"),
        ("p/2", "LinkedIn", "102", "Summit"),
        ("p/4", "LinkedIn", "101", "Repost"),
        ("p/9", "LinkedIn", None, None),
    ]


def test_stored_keys_are_skipped_and_stored_rows_stay(dataset):
    data = dataset(
        **scenario.TABLES,
        stored_contacts=[{"profile_link": "in/ada", "name": "as stored"}] * 2,
        stored_companies=[{"company_id": "acmeinc", "company_url": "co/elsewhere"}],
        stored_posts=[{"post_url": "p/1"}],
    )
    warehouse = data.working_warehouse()
    assert load(data, warehouse).counts == {"contacts": 5, "companies": 0, "posts": 3}
    assert (
        values(warehouse["contacts"].read().filter("profile_link = 'in/ada'"), "name")
        == ["as stored"] * 2
    )


def test_an_export_without_a_field_is_refused_before_any_write(
    spark, dataset, tmp_path
):
    data = dataset(**scenario.TABLES)
    data["engagements"].drop("degree").write.parquet(f"{tmp_path}/export")
    with pytest.raises(ValueError, match="lacks the columns degree"):
        ingest.ingest(
            spark,
            f"{tmp_path}/export",
            data.path("post_links"),
            f"{tmp_path}/warehouse",
        )
    assert not (tmp_path / "warehouse").exists()


@pytest.mark.parametrize("last_table", ["contacts", "companies"])
def test_a_stopped_load_is_finished_by_the_next(spark, awkward_dir, last_table):
    def stop(table, count):
        if table == last_table:
            raise InterruptedError

    data = Dataset(spark, awkward_dir)
    unbroken = data.working_warehouse()
    broken = data.working_warehouse()
    load(data, unbroken)
    with pytest.raises(InterruptedError):
        load(data, broken, progress=stop)
    assert rows(broken["posts"].read()) == rows(data["stored_posts"])
    assert load(data, broken).counts["contacts"] == 0
    assert contents(broken) == contents(unbroken)


def test_a_replay_equals_loading_day_by_day(spark, dataset, awkward_tables):
    def month(row):
        return row["export_date"].replace(day=1, month=min(row["export_date"].month, 5))

    reactions = sorted(
        ({**row, "export_date": month(row)} for row in awkward_tables["engagements"]),
        key=month,
    )
    data = dataset(engagements=reactions, post_links=awkward_tables["post_links"])
    stepwise = data.empty_warehouse()
    replayed = data.empty_warehouse()
    days = []
    for day, batch in groupby(reactions, key=month):
        batch = list(batch)
        counts = load(
            dataset(engagements=batch, post_links=awkward_tables["post_links"]),
            stepwise,
        ).counts
        days.append((day, len(batch), *counts.values()))

    job = (spark, data.path("engagements"), data.path("post_links"), replayed)
    assert rows(ingest.replay_daily_loads(*job)) == days
    assert rows(ingest.replay_daily_loads(*job)) == [
        (day, read, 0, 0, 0) for day, read, *_ in days
    ]
    assert contents(replayed) == contents(stepwise)


def test_a_replay_does_not_build_people_and_posts_for_every_day(dataset, monkeypatch):
    built = {}

    def counting(builder):
        def counted(*arguments, **options):
            table = builder(*arguments, **options)
            built[builder.__name__] = table.count()
            return table

        monkeypatch.setattr(ingest, builder.__name__, counted)

    counting(normalize.build_contacts)
    counting(normalize.build_posts)
    days = [date(2025, 3, day) for day in range(1, 11)]
    seen = [
        {"export_date": day, "profile_link": link, "post_url": "p"}
        for day in days
        for link in "abc"
    ]
    data = dataset(
        engagements=[{"seq": seq, **reaction} for seq, reaction in enumerate(seen)]
    )
    assert rows(run_daily_loads(data, data.empty_warehouse())) == [
        (days[0], 3, 3, 0, 1),
        *[(d, 3, 0, 0, 0) for d in days[1:]],
    ]
    assert built == {"build_contacts": 0, "build_posts": 1}


def test_a_replay_of_shared_links_missing_values_and_repeated_rows(dataset):
    def person(link, day, seq):
        return {
            "profile_link": link,
            "export_date": day and date(2025, 3, day),
            "seq": seq,
            "name": f"{day}/{seq}",
        }

    def page(link, day, seq, followers="1 follower"):
        return person(link, day, seq) | dict(
            zip(COMPANY_FIELDS, ["Acme", f"co/{link}", followers])
        )

    # Made up for the test: links that people and pages share, and rows that no sound export has.
    reactions = [
        *[
            person("late", 2, 1),
            person("late", 1, 3),
            person("late", 1, 2),
            person("late", 1, 2),
        ],
        *[
            page("behind", 1, 4),
            person("behind", 1, 5),
            page("behind", 2, 6),
            person("behind", 3, 7),
        ],
        *[person("ahead", 1, 8), page("ahead", 1, 9)],
        *[person("tied", 1, 10), page("tied", 1, 10), person("tied", 2, 11)],
        *[page("never", 1, 12), person("never", 1, 13)],
        *[page("slipped", 1, 14), page("slipped", 2, 15, followers=None)],
        *[page(None, 1, 16), person(None, 1, 17), person(None, 2, 18)],
        *[person("", None, 19), person("", 3, 20), person("", 3, None)],
        person("undated", None, 21),
    ]
    data = dataset(engagements=reactions)
    warehouse = data.empty_warehouse()
    assert rows(run_daily_loads(data, warehouse)) == [
        (None, 2, 1, 0, 0),
        (date(2025, 3, 1), 14, 2, 6, 1),
        (date(2025, 3, 2), 5, 3, 0, 0),
        (date(2025, 3, 3), 3, 2, 0, 0),
    ]
    assert rows(warehouse["contacts"].read(), "profile_link", "name") == [
        (None, "2/18"),
        ("", "3/None"),
        ("ahead", "1/8"),
        ("behind", "3/7"),
        ("late", "1/2"),
        ("slipped", "2/15"),
        ("tied", "2/11"),
        ("undated", None),
    ]


def test_a_replay_of_an_empty_export_loads_nothing(dataset):
    data = dataset()
    warehouse = data.empty_warehouse()
    assert rows(run_daily_loads(data, warehouse)) == []
    assert contents(warehouse) == dict.fromkeys(LOAD_KEYS, [])


def test_csv_downloads_load_like_the_parsed_export(spark, dataset, tmp_path):
    fields = list(schemas.SCRAPED_FIELDS)
    files = {
        9: (fields, scenario.ENGAGEMENTS[:2]),
        10: (fields[::-1], scenario.ENGAGEMENTS[2:]),
    }
    for number, (order, reactions) in files.items():
        with open(tmp_path / f"export-{number}.csv", "w", newline="") as file:
            titles = [schemas.SCRAPED_FIELDS[field] for field in order]
            csv.writer(file).writerows(
                [titles, *[[row[field] for field in order] for row in reactions]]
            )
    (tmp_path / "export-11.csv").write_text("profileUrl\nin/zed\n")

    data = dataset(**scenario.TABLES)
    from_table = data.empty_warehouse()
    from_files = data.empty_warehouse()
    load(data, from_table)
    ingest.ingest_downloads(spark, str(tmp_path), data.path("post_links"), from_files)
    assert (
        ingest.ingest_downloads(
            spark, str(tmp_path), data.path("post_links"), from_files
        ).counts
        == ZERO_COUNTS
    )
    assert contents(from_files) == contents(from_table)
    assert rows(from_files["quarantine"].read(), "file_id", "reason") == [
        (11, "missing_fields")
    ]
