"""A small test dataset with hand-computed expected results. All data is fictional."""

import json

from tests.helpers import parse_utc

_REACTIONS = [
    ("Ada Quill", "in/ada", None, None, None, "p/1"),
    (
        "Bo van Rook, CPA",
        "in/bo",
        None,
        None,
        None,
        "p/2",
    ),  # post appears twice in POST_LINKS
    (
        "Ada Quill",
        "in/ada",
        None,
        None,
        None,
        "p/2",
    ),  # second reaction from the same person
    (
        None,
        None,
        " Acme, Inc. ",
        "co/acme",
        "2,400 followers",
        "p/4",
    ),  # company page; first null profile_link
    (
        None,
        "co/acme/x",
        "Acme, Inc.",
        "co/acme",
        "2,401 followers",
        "p/1",
    ),  # duplicate company page
    (
        None,
        "co/acme-2",
        "ACME Inc",
        "co/acme-2",
        "7 followers",
        "p/9",
    ),  # different page with the same company ID
    (None, "co/beta", "Beta-Co", "co/beta", None, "p/1"),  # incomplete company page
    ("Cy", "in/cy", None, None, None, "p/9"),  # post is missing from POST_LINKS
    ("Di Vale", None, None, None, None, "p/1"),  # second null profile_link
    (" Ed Moss", "in/ed", None, None, None, "p/1"),
]
_VARYING = [
    "name",
    "profile_link",
    "company_name",
    "company_url",
    "followers_count",
    "post_url",
]
_CONSTANT = {
    "source_user_id": 1000,
    "occupation": "Analyst",
    "degree": "2nd",
    "reaction_type": "like",
}

ENGAGEMENTS = [
    {"seq": seq, **dict(zip(_VARYING, row)), **_CONSTANT}
    for seq, row in enumerate(_REACTIONS)
]

POST_LINKS = [
    {"link_seq": link_seq, "link": link, "post": post, "id": post_id}
    for link_seq, (link, post, post_id) in enumerate(
        [
            ("link", "post", "id"),
            ("p/1", "Launch", "101"),
            ("p/2", "Summit", "102"),
            ("p/2", "Recap", "103"),
            ("p/3", "Quiet", "104"),
            ("p/4", "Repost", "101"),
        ]
    )
]


def entry(vid, **properties) -> dict:
    return {
        "vid": vid,
        "properties": {name: {"value": value} for name, value in properties.items()},
    }


def page(page_no, *entries, more=False, **overrides) -> dict:
    body = json.dumps({"contacts": entries, "has-more": more, "vid-offset": page_no})
    metadata = {
        "fetch_id": 1,
        "page_no": page_no,
        "list_id": "246",
        "fetched_at": parse_utc("2025-03-01"),
        "status": 200,
    }
    return {**metadata, "body": body, **overrides}


def make_response(response_id, domain, reply, fetched_at="2025-03-01") -> dict:
    return {
        "response_id": response_id,
        "domain": domain,
        "fetched_at": parse_utc(fetched_at),
        "body": json.dumps(reply),
    }


CRM_PAGES = [
    page(
        0,
        entry(1, hs_linkedin_url=" in/ada\t", email="ada@acme.example"),
        entry(2, email="zed@none.example"),
        more=True,
    ),
    page(
        1,
        entry(3, hs_linkedin_url="in/BO"),
        entry(4, hs_linkedin_url="in/ed", email="ed@beta.example@x"),
    ),
]

ACME = {
    "name": "Acme",
    "crunchbase_url": "cb/acme",
    "total_funding": 25000000,
    "latest_funding_stage": "Series B",
    "annual_revenue": 1200000.5,
    "latest_funding_round_date": "2024-05-01",
    "state": "Ohio",
}

ORG_RESPONSES = [
    make_response(1, "acme.example", {"organization": ACME}),
    make_response(2, "none.example", {}),
    make_response(
        3,
        "beta.example",
        {"organization": {"name": "", "total_funding": 0, "state": None}},
    ),
]

TABLES = {
    "engagements": ENGAGEMENTS,
    "post_links": POST_LINKS,
    "crm_pages": CRM_PAGES,
    "org_responses": ORG_RESPONSES,
}
