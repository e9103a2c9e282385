"""A small edge-case dataset that satisfies only the tables' data contracts.

All names, addresses and malformed responses are synthetic. Values are sampled from short lists of
edge cases, so keys collide frequently, and timestamps fall on and around every boundary.
"""

import csv
import io
import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from leadflow.schemas import SCRAPED_FIELDS
from leadflow.sources.dataset import TABLES
from tests.helpers import make_arrow_table, parse_utc

ABSENT = object()

LINKS = [
    None,
    "",
    " ",
    "/",
    "in/A",
    "in/a",
    "in/a/",
    " in/a\n",
    "in/a?x=1",
    "in/\U0001f600",
    "in/ａ",
    "p/1",
]
LINKS += [f"in/{n}" for n in range(60)]
POSTS = [
    None,
    "",
    "link",
    "p/1/",
    "P/1",
    "p/\U0001f600",
    "p/ａ",
    *[f"p/{n}" for n in range(14)],
]
POST_IDS = [None, "", "1", "2", "10", "id"]
NAMES = [
    None,
    "",
    " Ed Moss",
    "Di  Vale",
    "Cy",
    "Ada Quill",
    "Ada Quil",
    "Ada Qüill, MBA",
    "Aad Quill",
    "NA",
]
NAMES += ["Adam Quill"]
HEADLINES = [
    None,
    "",
    "\u3000",
    "Analyst",
    " analyst\t",
    'Head of "Data", EU\r\nand US',
    "Chef",
    "1234",
    "x" * 9000,
]
COMPANY_NAMES = [
    None,
    "...",
    "aaa",
    "A.aaa",
    " Acme, Inc. ",
    "ACME Inc",
    "Acme Inc s",
    "Beta\xa0Co",
    "Éta",
    "ab",
]
COMPANY_URLS = [None, "", *[f"co/{n}" for n in range(25)]]
FOLLOWERS = [
    None,
    "Follow",
    "0 followers",
    "1 follower",
    " 2,417 followers ",
    "3.2K followers",
    "1.0000019M followers",
]
FOLLOWERS += [
    "4.9 followers",
    "1234567890123 followers",
    ",1 followers",
    "1k followers",
]
DOMAINS = [None, "", "A.example", *[f"{letter}.example" for letter in "abcdefghijkl"]]
EMAILS = [
    None,
    "",
    "nobody",
    "x@",
    "@a.example",
    "x@a.example@b",
    " X@B.example ",
    "x@b.example",
    "x@new.example",
]
EMAILS += [f"u{n}@{domain}" for n in range(4) for domain in DOMAINS[2:]]
STAGES = [
    None,
    "",
    "New",
    "New",
    "Contacted",
    "Qualified",
    "Won",
    "Unqualified",
    "Opted out",
    "won",
]
CLEANUP_VALUES = [
    None,
    "",
    "None",
    "nan",
    " None",
    "NaN",
    "125000.0",
    "125000.0\n",
    "1.50",
    ".0",
    "Acme",
]
AMOUNTS = [
    ABSENT,
    None,
    0,
    25000000,
    1200000.5,
    1.005,
    -3,
    "undisclosed",
    "12",
    True,
    [1],
]
STATUSES = [None, 200, 201, 201, 302, 400, 409, 429, 500]
MALFORMED_BODIES = [
    None,
    "",
    "<html>oops</html>",
    "null",
    "[{}]",
    '"text"',
    '{"contacts":[{"vid":1',
    "{} x",
    "{'a':1}",
]


def write_dataset(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write a dataset directory of Parquet files; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


class EdgeCaseGenerator(random.Random):
    """Generate random edge-case tables, deterministically for a given seed."""

    def tables(self) -> dict[str, list[dict]]:
        tables = {
            "engagements": [self.engagement(seq) for seq in self.ids(500)],
            "export_files": [self.export_file(file_id) for file_id in self.ids(24)],
            "post_links": [self.post_link(link_seq) for link_seq in self.ids(22)],
            "stored_contacts": self.with_copies(
                [self.stored_contact() for _ in range(60)]
            ),
            "stored_companies": self.with_copies(
                [self.stored_company() for _ in range(4)]
            ),
            "stored_posts": self.with_copies([self.stored_post() for _ in range(14)]),
            "crm_pages": [
                page for fetch_id in self.ids(30) for page in self.fetch(fetch_id)
            ],
            "crm_contacts": [self.crm_contact(vid) for vid in range(-3, 45)],
            "crm_changes": self.with_copies(
                [self.crm_change(change_id) for change_id in self.ids(300)]
            ),
            "org_responses": [
                self.org_response(response_id) for response_id in self.ids(60)
            ],
            "delivery_log": self.with_copies(
                [self.attempt(attempt_id) for attempt_id in self.ids(200)]
            ),
        }
        for rows in tables.values():
            self.shuffle(rows)
        return tables

    def ids(self, count):
        return self.sample(range(-(2**40), 2**40), count)

    def with_copies(self, rows):
        return rows + self.choices(rows, k=len(rows) // 3)

    def hot(self, values):
        """Simulate a hot key: return the last value a third of the time, otherwise sample uniformly."""
        return values[-1] if self.random() < 1 / 3 else self.choice(values)

    def instant(self):
        offset = timedelta(hours=self.choice([6, 24, 72]) * self.randrange(35))
        return (
            parse_utc("2025-02-24")
            + offset
            + timedelta(microseconds=self.choice([0, 0, 0, 1, -1]))
        )

    def pick(self, **options):
        sampled = {name: self.choice(values) for name, values in options.items()}
        return {name: value for name, value in sampled.items() if value is not ABSENT}

    def scraped(self):
        row = self.pick(
            source_user_id=[None, 9, 10],
            name=NAMES,
            occupation=HEADLINES,
            degree=[None, "1st", "2nd"],
            reaction_type=[None, "like", "LIKE", "praise"],
        )
        if self.random() < 0.15:
            row |= self.pick(
                company_name=COMPANY_NAMES,
                company_url=COMPANY_URLS,
                followers_count=FOLLOWERS,
            )
        return row | {"profile_link": self.hot(LINKS), "post_url": self.hot(POSTS)}

    def engagement(self, seq):
        scraped_at = self.instant()
        export_date = scraped_at.date() + timedelta(days=self.choice([-1, 1, 1, 2, 20]))
        has_time = self.random() < 0.9
        return self.scraped() | {
            "seq": seq,
            "export_date": export_date,
            "scraped_at": scraped_at if has_time else None,
        }

    def export_file(self, file_id):
        fields = list(SCRAPED_FIELDS) + self.sample(
            ["name", "Name", "", "a,b", "extra", "extra"], self.randrange(4)
        )
        self.shuffle(fields)
        fields = fields[self.random() < 0.2 :]
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer,
            lineterminator=self.choice(["\n", "\r\n", "\r\n\n"]),
            quoting=quoting,
        )
        writer.writerow([SCRAPED_FIELDS.get(field, field) for field in fields])
        for _ in range(self.choice([0, 3, 12, 12])):
            row = self.scraped() | self.pick(
                source_user_id=["7", "-7", "unknown", "1.0", "N/A", str(2**63)]
            )
            cells = [row.get(field) for field in fields]
            writer.writerow(
                self.choice([cells] * 8 + [cells[:1], cells[:6], [*cells, ""]])
            )
        csv_text = buffer.getvalue()
        content = self.choice(
            [csv_text] * 5 + [csv_text.rstrip("\r\n"), "\n" + csv_text, "", "\n"]
        )
        return {
            "file_id": file_id,
            "platform": self.choice(["LinkedIn", "LinkedIn", "Other / net", "007"]),
            "landed_at": self.instant(),
            "content": self.choice(["", "\ufeff"]) + content,
        }

    def post_link(self, link_seq):
        return self.pick(
            link_seq=[link_seq],
            link=POSTS[1:],
            post=["", "Launch", "Recap"],
            id=POST_IDS[1:],
        )

    def stored_contact(self):
        return self.scraped() | self.pick(
            post_id=[*POST_IDS, "99"], platform=["LinkedIn"], company_id=[None, "acme"]
        )

    def stored_company(self):
        return self.pick(
            company_id=["", "acmeinc", "acmeincs"],
            company_name=["Acme"],
            company_url=COMPANY_URLS[1:],
            followers_count=[""],
        )

    def stored_post(self):
        names = [None, "", "A", "b"]
        return self.pick(
            post_url=POSTS,
            platform=["LinkedIn"],
            post_id=[None, *POST_IDS],
            post_name=names,
        )

    def fetch(self, fetch_id):
        list_id = self.choice(["246", "246", "57"])
        fetched_at = parse_utc("2025-03-01") + timedelta(hours=self.randrange(90))
        for page_no in range(self.randint(1, 4)):
            if self.random() < 0.9:
                page = self.pick(
                    contacts=[ABSENT, None] + [[self.entry() for _ in range(6)]] * 6,
                    **{
                        "has-more": [ABSENT, True, True, False, "true"],
                        "vid-offset": [ABSENT, None, 0, 5],
                    },
                )
                yield {
                    "fetch_id": fetch_id,
                    "page_no": page_no,
                    "list_id": self.choice([list_id] * 9 + ["310"]),
                    "fetched_at": fetched_at + timedelta(hours=page_no),
                    "status": self.choice([200] * 9 + [502]),
                    "body": self.body(page, damaged=0.1),
                }

    def entry(self):
        values = self.pick(
            email=[ABSENT, *EMAILS], hs_linkedin_url=[ABSENT, *LINKS[:30]]
        )
        values |= dict.fromkeys(
            self.sample(
                ["vid", "VID", "Email", "position", "a.b", "a `b`", "é", "post"], 2
            ),
            "",
        )
        properties = {
            name: self.choice([{"value": value}] * 8 + [{}, None])
            for name, value in values.items()
        }
        return self.pick(
            vid=[ABSENT, None, *range(15)],
            properties=[ABSENT, None, {}] + [properties] * 9,
        )

    def body(self, payload, damaged):
        if self.random() < damaged:
            return self.choice(MALFORMED_BODIES)
        return json.dumps(payload, indent=self.choice([None, 1]))

    def crm_contact(self, vid):
        cleanup_cols = [
            "company",
            "crunchbase_url",
            "total_funding",
            "latest_funding_stage",
            "annualrevenue",
            "state",
        ]
        return {
            "vid": vid,
            "created_at": self.instant(),
            "modified_at": self.instant(),
        } | self.pick(
            firstname=[None, "Ada", "Ada", "Ed"],
            lastname=[None, "Quill", "Quil, CPA", "Moss"],
            email=EMAILS,
            jobtitle=HEADLINES,
            hs_linkedin_url=LINKS[:12] * 3 + LINKS[-30:] + LINKS[-1:] * 4,
            social_stage=STAGES,
            social_outreached=[None, "true", "false"],
            **dict.fromkeys(cleanup_cols, CLEANUP_VALUES),
        )

    def crm_change(self, change_id):
        name = self.choice(
            ["social_stage"] * 4
            + ["email", "email", "jobtitle", "social_outreached", "Email"]
        )
        return {
            "change_id": change_id,
            "vid": self.hot(range(55, 0, -1)),
            "property_name": name,
            "new_value": self.choice(STAGES if name == "social_stage" else EMAILS),
            "changed_at": self.instant(),
            "received_at": self.instant(),
        }

    def org_response(self, response_id):
        text_keys = [
            "name",
            "crunchbase_url",
            "latest_funding_stage",
            "latest_funding_round_date",
            "state",
            "industry",
        ]
        numeric_keys = ["total_funding", "annual_revenue", "estimated_num_employees"]
        fields = dict.fromkeys(
            text_keys, [ABSENT, None, "", "Seed", 'é "x"']
        ) | dict.fromkeys(numeric_keys, AMOUNTS)
        organizations = [ABSENT, None, "none", [], {}] + [self.pick(**fields)] * 8
        payload = self.pick(
            organization=organizations, error=[ABSENT] * 3 + [None, "no", {}]
        )
        body = self.body(payload, damaged=0.2)
        return {
            "response_id": response_id,
            "domain": self.hot(DOMAINS),
            "fetched_at": self.instant(),
            "body": body,
        }

    def attempt(self, attempt_id):
        row = self.pick(op=["create", "create", "update", "delete"], status=STATUSES)
        return row | {
            "attempt_id": attempt_id,
            "record_key": self.hot(LINKS),
            "sent_at": self.instant(),
        }
