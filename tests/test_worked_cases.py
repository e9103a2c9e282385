"""Tests for data quality checks, reports and matching, using small synthetic inputs and hand-computed results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from leadflow import schemas
from leadflow.catalog import named_queries
from tests.helpers import HASH_COLLISION_LINKS, rows, parse_utc
from tests.scenario import entry, page, make_response

MONDAY = parse_utc("2025-03-03")
WEEKS = [date(2025, 3, 3), date(2025, 3, 10), date(2025, 3, 17)]


def at(hours: float):
    return MONDAY + timedelta(hours=hours)


def day(offset: int) -> date:
    return MONDAY.date() + timedelta(days=offset)


def table(columns: str, *records, numbered: str | None = None) -> list[dict]:
    """Build row dicts from tuples, which may omit trailing values. ``numbered`` names a 1-based row number column."""
    row_dicts = [dict(zip(columns.split(), record)) for record in records]
    return [
        {numbered: row_number, **row} if numbered else row
        for row_number, row in enumerate(row_dicts, 1)
    ]


def reactions(columns: str, *records):
    return table(columns, *records, numbered="seq")


def crm(columns: str, *records):
    return table(columns, *records, numbered="vid")


def sheet(*records):
    return table("link post id", *records, numbered="link_seq")


def make_stage_changes(*records):
    changes = table("vid new_value changed_at", *records, numbered="change_id")
    return [{**change, "property_name": "social_stage"} for change in changes]


def organization(response_id: int, domain: str | None, **fields):
    return make_response(response_id, domain, {"organization": fields})


@pytest.fixture
def run(spark, dataset):
    return lambda name, **tables: rows(
        named_queries()[name](spark, dataset(**tables).folder)
    )


def test_export_file_audit(run):
    header = ",".join(schemas.SCRAPED_FIELDS.values())
    all_missing = ",".join(sorted(schemas.SCRAPED_FIELDS.values()))
    contents = [
        "\n",
        header.replace("name", "Name,x,x") + "\n1",
        header,
        f"{header}\n1\n{',' * 10}",
        f'{header}\n"a\nb"{"," * 9}\n\n',
    ]
    assert run(
        "export_file_audit",
        export_files=table("content", *zip(contents), numbered="file_id"),
    ) == [
        (1, "empty", all_missing, "", 0, 0, 0),
        (2, "missing_fields", "name", "Name,x", 1, 1, 0),
        (3, "header_only", "", "", 0, 0, 0),
        (4, "ragged", "", "", 2, 1, 1),
        (5, "ok", "", "", 1, 0, 0),
    ]


def test_export_quality_by_day(run):
    engagements = reactions(
        "export_date scraped_at profile_link post_url company_name",
        (day(1), at(0), None, "p"),  # Exported one day after scraping, so not late
        (day(1), None, "a", None, "Acme"),
        (day(2), at(0), None, "p"),  # Late, and a duplicate of the first row
        (day(2), at(24), "a", "P"),
    )
    assert run(
        "export_quality_by_day",
        engagements=engagements,
        post_links=sheet(("p", "", ""), ("p", "", "")),
    ) == [
        (day(1), 2, 1, 1, 0, 1, 0, 0),
        (day(2), 2, 1, 0, 1, 0, 1, 1),
    ]


def test_post_sheet_audit(run):
    links = sheet(
        ("link", "post", "id"),
        ("", "", "1"),
        ("p", "", "1"),
        ("p", "", ""),
        ("q", "", "1"),
        ("q", "", "1"),
    )
    engagements = reactions("post_url", ("p",), ("link",), ("link",), (None,))
    assert run("post_sheet_audit", post_links=links, engagements=engagements) == [
        ("blank_id", "p", 1),
        ("repeated_link", "p", 2),
        ("repeated_link", "q", 2),
        ("shared_id", "1", 2),
        ("unlisted_post", "link", 2),
        ("unused_link", "q", 2),
    ]


def test_warehouse_integrity(run):
    assert run(
        "warehouse_integrity",
        stored_contacts=table(
            "profile_link post_id company_url",
            (None, "9"),
            (None, "9"),
            ("a", None, "co"),
            ("b", "1"),
        ),
        stored_companies=table(
            "company_id company_url", ("x", "u"), ("x", "u"), ("x", "v")
        ),
        stored_posts=table(
            "post_url post_id",
            ("p", "1"),
            ("q", "1"),
            ("q", "2"),
            (None, "2"),
            ("r", None),
            ("s", None),
        ),
    ) == [
        ("company_as_contact", "co", 1),
        ("orphan_post_id", "9", 2),
        ("repeated_company", "u", 2),
        ("repeated_contact", None, 2),
        ("repeated_post", "q", 2),
        ("shared_company_id", "x", 2),
        ("shared_post_id", "1", 2),
    ]


def test_warehouse_crm_reconcile(run):
    stored_contacts = table("profile_link", *zip(["a", "a", "b", "B/", "c", "/", None]))
    crm_contacts = crm("hs_linkedin_url", *zip(["A?x", " a ", "b", "d", ""]))
    assert run(
        "warehouse_crm_reconcile",
        stored_contacts=stored_contacts,
        crm_contacts=crm_contacts,
    ) == [
        ("a", 2, 2, 1, "matched"),
        ("b", 2, 1, 3, "respelled"),
        ("c", 1, 0, None, "warehouse_only"),
        ("d", 0, 1, 4, "crm_only"),
    ]


def test_crm_list_diff(run):
    older = page(
        0,
        entry(1, a="x"),
        entry(2),
        entry(3, a=None),
        entry(5, a="old"),
        entry(5, a="same"),
        entry(None),
    )
    newer = page(
        0,
        entry(1, a="y", B=""),
        entry(3),
        entry(4),
        entry(5, a="same"),
        fetch_id=2,
        fetched_at=MONDAY,
    )
    assert run(
        "crm_list_diff",
        crm_pages=[older, newer, page(0, entry(9), fetch_id=3, list_id="57")],
    ) == [
        ("246", day(0), 1, "changed", "B,a"),
        ("246", day(0), 2, "missing", None),
        ("246", day(0), 4, "added", None),
    ]


def test_crm_create_audit(run):
    attempts = table(
        "attempt_id record_key status sent_at",
        (1, "listed", 201, at(-9)),
        (1, "listed", 201, at(-9)),  # Duplicate log row, not a second create
        (2, "twice", 201, at(-8)),
        (3, "twice", 201, at(-7)),
        (4, "lost", 201, at(-1)),
        (5, "too recent", 201, at(0)),
        (6, "refused", 200, at(-5)),
    )
    crm_page = page(
        0,
        entry(1, hs_linkedin_url=" listed"),
        entry(2, hs_linkedin_url="twice"),
        fetched_at=MONDAY,
    )
    assert run(
        "crm_create_audit",
        delivery_log=[{**row, "op": "create"} for row in attempts],
        crm_pages=[crm_page],
    ) == [
        ("created_twice", "twice", 2, at(-8)),
        ("not_listed", "lost", 1, at(-1)),
    ]


def test_enrichment_coverage(run):
    emails = [None, "a", "a@", "a@X", "a@x", "b@x@y", "a@y"]
    contacts = crm("email social_stage", *zip(emails), ("c@x", "Won"))
    responses = [
        organization(1, "x"),
        make_response(2, "x", {}),
        make_response(3, "y", {"organization": None}),
    ]
    assert run(
        "enrichment_coverage", crm_contacts=contacts, org_responses=responses
    ) == [
        (None, "enrichable", 2, 1),
        (None, "never_asked", 1, 1),
        (None, "no_domain", 2, 0),
        (None, "no_email", 1, 0),
        (None, "no_organization", 1, 1),
        ("Won", "enrichable", 1, 1),
    ]


def test_post_performance(run):
    engagements = reactions(
        "profile_link post_url reaction_type company_url",
        ("b", None, "like"),
        ("a", "p", "praise"),
        ("a", "p", "praise"),  # A duplicate from the same person does not break the tie
        ("b", "p", "LIKE"),
        ("a", "q", None),
        ("c", "q", "like", "co"),
    )
    links = sheet(("p", "First", "1"), ("p", "Again", "2"))
    assert run("post_performance", engagements=engagements, post_links=links) == [
        ("p", "First", 2, 2, 0, "like"),
        ("q", None, 1, 0, 1, None),
    ]


def test_post_funnel(run):
    assert run(
        "post_funnel",
        stored_contacts=table(
            "profile_link post_id",
            ("a", "2"),
            ("a", "10"),
            ("b", "10"),
            ("c", None),
            (None, "3"),
        ),
        stored_posts=table(
            "post_id post_name", ("10", "Z"), ("10", "A"), ("10", None), (None, "No id")
        ),
        crm_contacts=crm(
            "hs_linkedin_url social_stage social_outreached",
            (" a", "Won"),
            ("a", "New", "true"),
            ("B", "Won"),
            ("c",),
        ),
    ) == [(None, None, 1, 1, 0, 0, 0, 0.0), ("10", "A", 2, 1, 1, 1, 1, 0.5)]


def test_lead_attribution(run):
    engagements = reactions(
        "profile_link post_url", "ap", "aq", "ap", ("a", None), "bq", "cp"
    )
    contacts = crm(
        "hs_linkedin_url social_stage",
        ("a ", "Won"),
        ("a", "Qualified"),
        ("b", "Qualified"),
        ("c", "Replied"),
    )
    assert run("lead_attribution", engagements=engagements, crm_contacts=contacts) == [
        ("p", 1, 1, 0, 0.5),
        ("q", 2, 1, 2, 1.5),
    ]


def test_account_rollup(run):
    assert run(
        "account_rollup",
        crm_contacts=crm(
            "email hs_linkedin_url social_stage",
            ("1@x", "a", "Won"),
            ("2@x", " a"),
            ("3@y",),
            ("4@X", "a"),
        ),
        engagements=reactions(
            "profile_link post_url scraped_at",
            ("a", "p", at(1)),
            ("a", "p", at(2)),
            ("a", None, at(9)),
        ),
        org_responses=[
            organization(1, "x", name="Old"),
            organization(2, "x", name="New", total_funding=0.125),
            organization(3, "y", total_funding="lots"),
            organization(4, "z", name="No contact"),
        ],
    ) == [
        ("x", "New", None, Decimal("0.13"), 2, 1, 1, at(2)),
        ("y", None, None, None, 1, 0, 0, None),
    ]


@pytest.mark.parametrize("one, other", [("p", ""), HASH_COLLISION_LINKS])
def test_account_rollup_with_missing_values_and_duplicate_rows(run, one, other):
    contacts = crm(
        "email hs_linkedin_url",
        ("1@x", "a"),
        ("2@x", None),
        ("3@y", "a"),
        ("4@y", " "),
        (None, "a"),
    )
    records = [
        ("a", one, at(1)),
        ("a", other, None),
        ("a", None, at(8)),
        (None, one, at(9)),
        ("", one, at(2)),
    ]
    tables = {
        "crm_contacts": contacts * 2,
        "org_responses": [organization(1, "x"), organization(2, "y")] * 2,
    }
    assert run(
        "account_rollup",
        engagements=reactions("profile_link post_url scraped_at", *records) * 2,
        **tables,
    ) == [
        ("x", None, None, None, 4, 0, 2, at(1)),
        ("y", None, None, None, 4, 0, 3, at(2)),
    ]


def test_account_rollup_without_reactions(run):
    tables = {
        "crm_contacts": crm("email hs_linkedin_url", ("1@x", "a")),
        "org_responses": [organization(1, "x")],
    }
    assert run("account_rollup", **tables) == [("x", None, None, None, 1, 0, 0, None)]


def test_outreach_shortlist(run):
    records = [
        ("old", "p", 0),
        ("two", "p", 1),
        ("two", "q", 1),
        ("b", "p", 28),
        ("a", "p", 28),
        ("c", "p", 2),
        ("c", "p", 3),
    ]
    records += [("approached", "p", 28), ("replied", "p", 28)]
    over_limit_records = [(2, f"{i:03d}", "p", day(5)) for i in range(101)]
    engagements = reactions(
        "source_user_id profile_link post_url export_date",
        *[(1, link, post_url, day(offset)) for link, post_url, offset in records],
        *over_limit_records,
    )
    contacts = crm(
        "hs_linkedin_url social_stage social_outreached",
        ("a", "New"),
        ("approached ", None, "true"),
        ("replied", "Replied"),
    )
    shortlist = run(
        "outreach_shortlist", engagements=engagements, crm_contacts=contacts
    )
    assert shortlist[:4] == [
        (1, 1, "two", 2, day(1)),
        (1, 2, "a", 1, day(28)),
        (1, 3, "b", 1, day(28)),
        (1, 4, "c", 1, day(3)),
    ]
    assert len(shortlist) == 104 and shortlist[-1] == (2, 100, "099", 1, day(5))


def test_reactions_by_stage(run):
    engagements = reactions(
        "profile_link post_url scraped_at",
        ("a", "before", at(0)),
        ("a", "at the edit", at(5)),
        (
            "a",
            "at the edit",
            at(200),
        ),  # Scraped again; does not count as a new reaction
        ("a", "sunday night", at(167.9)),
        ("a", "cleared", at(168)),
        ("stranger", "p", at(1)),
    )
    changes = make_stage_changes(
        (1, "New", at(5)), (1, "Won", at(5)), (1, None, at(168)), (2, "Replied", at(-1))
    )
    assert run(
        "reactions_by_stage",
        engagements=engagements,
        crm_changes=changes,
        crm_contacts=crm("hs_linkedin_url", "a", "a"),
    ) == [
        (WEEKS[0], None, 1, 1),
        (WEEKS[0], "Won", 2, 1),
        (WEEKS[1], None, 1, 1),
    ]


def test_crm_stage_history(run):
    changes = make_stage_changes(
        (1, None, at(2)),
        (1, "Won", at(0)),
        (1, "New", at(0)),
        (1, "New", at(1)),
        (1, "New", at(3)),
    )
    assert run("crm_stage_history", crm_changes=changes * 2) == [
        (1, 1, "New", None, at(0), at(2), 7200),
        (1, 2, None, "New", at(2), at(3), 3600),
        (1, 3, "New", None, at(3), None, None),
    ]


def test_occupation_history(run):
    records = [
        ("Chef", at(3)),
        (" CHEF ", at(0)),
        ("chef", at(1)),
        ("Pilot", at(1)),
        (" ", at(2)),
        ("Baker", None),
    ]
    assert run(
        "occupation_history",
        engagements=reactions(
            "profile_link occupation scraped_at", *[("a", *row) for row in records]
        ),
    ) == [
        ("a", 1, "CHEF", at(0), at(1), 2),
        ("a", 2, "Pilot", at(1), at(3), 1),
        ("a", 3, "Chef", at(3), None, 1),
    ]


def test_funding_round_changes(run):
    stages = [("Seed", 1), ("Seed", 2.005), (None, 9), ("A", 5), ("a", "much")]
    responses = [
        organization(i, "x", latest_funding_stage=stage, total_funding=amount)
        for i, (stage, amount) in enumerate(stages)
    ]
    assert run(
        "funding_round_changes",
        org_responses=responses,
        crm_contacts=crm("email", ("a@x",), ("a@X",)),
    ) == [
        (3, "x", parse_utc("2025-03-01"), "Seed", "A", Decimal("2.99"), 1),
        (4, "x", parse_utc("2025-03-01"), "A", "a", None, 1),
    ]


def test_company_follower_growth(run):
    engagements = reactions(
        "company_url followers_count scraped_at",
        ("u", "9 followers", at(1)),
        ("u", "3.0009K followers", at(1)),
        ("u", " 2,000 followers", at(0)),
        ("u", "Follow", at(2)),
        ("u", "5 Followers", at(2)),
        ("v", "0 followers", at(0)),
        ("v", "1 follower", at(1)),
    )
    assert run("company_follower_growth", engagements=engagements) == [
        ("u", 3, 2000, 3000, 0.5),
        ("v", 2, 0, 1, None),
    ]


def test_crm_identity_clusters(run):
    identifiers = [
        (" A@x", None),
        ("a@X", "in/a/"),
        ("b@x", "IN/a?y"),
        ("no at", "/"),
        ("no at", "/"),
    ]
    contacts = crm(
        "email hs_linkedin_url", *identifiers, *[("team@x",)] * 20, *[("info@x",)] * 21
    )
    assert run("crm_identity_clusters", crm_contacts=contacts) == [
        *[(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)],
        *[(vid, 6, 20) for vid in range(6, 26)],
        *[(vid, vid, 1) for vid in range(26, 47)],
    ]


def test_merge_preserves_opt_out_and_outreach_flag(run):
    contacts = crm(
        "email created_at modified_at firstname lastname social_stage social_outreached post_id",
        ("a@x", at(1), at(9), "Ada", " ", "Won", "false", "late"),
        ("A@x", at(0), at(2), "A.", "Quill", "Opted out", "true", "early"),
        ("single@x", at(0), at(0)),
    )
    assert run("crm_merge_plan", crm_contacts=contacts) == [
        (1, 2, "Ada", "Quill", "a@x", None, None, "Opted out", "true", "early")
    ]


def test_match_unlinked_contacts(run):
    crm_contacts = crm(
        "firstname lastname hs_linkedin_url",
        ("Ada", "Quill", " "),
        ("Ada", "Quill", "in/x"),
        (None, "Bo Lee"),
    )
    names = [
        ("same", "ADA quill, MBA"),
        ("same", "Ada Quil"),
        ("accent", "Adá Quill"),
        ("swap", "Ada Qiull"),
        ("short", "Bo Lee"),
    ]
    stored_contacts = table("profile_link name", *names)
    assert run(
        "match_unlinked_contacts",
        crm_contacts=crm_contacts,
        stored_contacts=stored_contacts,
    ) == [
        (1, "accent", 1),
        (1, "same", 0),
    ]


def test_company_identity_clusters(run):
    stored_companies = table(
        "company_id company_url", ("acmeinc", "u2"), ("beta", "u3")
    )
    engagements = reactions(
        "company_name company_url",
        ("Acme, Inc.", "u1"),
        ("Beta", "u2"),
        (" . ", "u4"),
        (",", "u5"),
        (None, "u6"),
    )
    assert run(
        "company_identity_clusters",
        stored_companies=stored_companies,
        engagements=engagements,
    ) == [
        *[(url, "u1", 3, 2) for url in ("u1", "u2", "u3")],
        *[(url, url, 1, 0) for url in ("u4", "u5", "u6")],
    ]


def test_similar_company_names(run):
    stored_companies = table("company_id", ("abcde",), ("abcdefghi",), ("ab",))
    engagements = reactions("company_name", ("ABC defg",), ("A.b",))
    assert run(
        "similar_company_names",
        stored_companies=stored_companies,
        engagements=engagements,
    ) == [
        ("abcde", "abcdefg", 3 / 5),
        ("abcdefg", "abcdefghi", 5 / 7),
    ]


def test_match_headline_employers(run):
    responses = [
        organization(1, "a.example", name="Former"),
        organization(2, "A.example", name="Acme Labs, Inc.", total_funding=1.005),
        organization(3, "b.example", name="Acme S.à r.l."),
        organization(4, "c.example", name="ACME", latest_funding_stage="Seed"),
        organization(5, "d.example", name="Co"),
    ]
    stored_contacts = table(
        "profile_link occupation company_url",
        ("longest", "CTO@acme-labs | once at Acme"),
        ("newest", "Cook at Acme"),
        ("newest", None),
        ("none", "Acme fan at Acmé, at Former, at Co, combat Acme, at"),
        ("page", "at Acme", "co/x"),
    )
    assert run(
        "match_headline_employers",
        stored_contacts=stored_contacts,
        org_responses=responses,
    ) == [
        ("longest", 3, "a.example", "Acme Labs, Inc.", None, Decimal("1.01")),
        ("newest", 2, "c.example", "ACME", "Seed", None),
        ("none", 0, None, None, None, None),
    ]
