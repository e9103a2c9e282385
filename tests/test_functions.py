import json
import sys
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadflow import schemas
from leadflow.functions import dates, documents, text
from tests.helpers import make_df, rows, parse_utc


def apply(spark, function, inputs, data_type=schemas.STRING) -> list:
    records = [{"at": index, "value": value} for index, value in enumerate(inputs)]
    df = make_df(spark, schemas.struct(at=schemas.INT, value=data_type), records)
    return [result for _, result in rows(df.select("at", function("value")))]


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            text.company_key,
            {
                " Acme, Inc. ": "acmeinc",
                "\tBeta-Co & Sons ": "beta-co&sons",
                "...": "",
                None: None,
            },
        ),
        (text.company_key, {"É\xa0TA": "é\xa0ta", "ΟΔΟΣ": "οδος", "İ": "i̇"}),
        (
            text.first_name,
            {"Bo van Rook, CPA": "Bo", "Cy": "Cy", " Ed Moss": "", None: ""},
        ),
        (
            text.last_name,
            {
                "Bo van Rook, CPA": "van Rook, CPA",
                "Cy": "",
                "Di  Vale": " Vale",
                None: "",
            },
        ),
        (text.name_key, {"Zoë O'Neil-2, MBA": "zoëoneil", ", PhD": ""}),
        (
            text.email_domain,
            {"a@B.example": "B.example", "a@b@c": "b", "a@": "", "a": None, None: None},
        ),
        (
            text.email_key,
            {" A@B.example\n": "a@b.example", "a@b@c": None, "a@": None, "@b": None},
        ),
        (
            text.canonical_link,
            {" In/Ada//?x=1/ ": "in/ada", "/?x": None, "": None, None: None},
        ),
        (
            text.words,
            {"VP, Data & data-ops 2.0": ["vp", "data", "ops"], "42": [], None: []},
        ),
        (
            text.trigrams,
            {"aaaa": ["aaa"], "a\nb\U0001f600": ["a\nb", "\nb\U0001f600"], "ab": []},
        ),
        (
            text.follower_count,
            {
                " 2,417 followers": 2417,
                "1 follower": 1,
                "3.2K followers": 3200,
                "Follow": None,
            },
        ),
        (
            text.follower_count,
            {"1.0000019M followers": 1000001, "4.9 followers": 4, "1k followers": None},
        ),
        (
            text.follower_count,
            {
                "999,999,999,999M followers": 999999999999 * 10**6,
                f"{10**12} followers": None,
            },
        ),
        (
            text.amount_text,
            {
                "25000000": "25000000",
                "1200000.5": "1200000.50",
                "0": "0",
                "1.005": "1.01",
                "x": None,
            },
        ),
    ],
)
def test_text_functions(spark, function, cases):
    assert apply(spark, function, cases) == list(cases.values())


def test_white_space_matches_unicode_whitespace():
    assert set(text.WHITE_SPACE) == {
        chr(codepoint)
        for codepoint in range(sys.maxunicode + 1)
        if chr(codepoint).isspace()
    }


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(text.WHITE_SPACE + "   aÉ.,@\U0001f600"), min_size=20))
def test_strip_and_name_split_agree_with_python(spark, texts):
    def strip_and_split(value):
        return F.array(text.strip(value), text.first_name(value), text.last_name(value))

    assert apply(spark, strip_and_split, texts) == [
        [value.strip(), *value.partition(" ")[::2]] for value in texts
    ]


def test_dates_are_utc_in_any_session_timezone(spark):
    timestamps = [
        parse_utc("2025-03-09 23:59:59.999999"),
        parse_utc("2025-03-10"),
        parse_utc("1969-12-31 23:00"),
    ]
    days = [date(2025, 3, 9), date(2025, 3, 10), date(1969, 12, 31)]
    mondays = [date(2025, 3, 3), date(2025, 3, 10), date(1969, 12, 29)]
    assert apply(spark, dates.utc_date, timestamps, schemas.TIMESTAMP) == days
    assert apply(spark, dates.utc_week, timestamps, schemas.TIMESTAMP) == mondays


def test_parse_object_accepts_only_complete_json_objects(spark):
    # The malformed bodies are synthetic.
    invalid = [
        None,
        "",
        "[{}]",
        "null",
        '{"a":1',
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":1}}',
        "{'a':1}",
        '{"a":NaN}',
    ]
    invalid += [
        '{"organization":{"name":"X"}},"k":1',
        '{"organization":{"name":"X"}}}]junk',
        '{"a":1},{}',
        '{"a":1}]',
    ]
    invalid += [
        '{"contacts":[{"vid":1}]},"has-more":true,"vid-offset":1',
        '{"a":1},{}]x',
        '{"a":[1',
    ]
    valid = {
        ' {"a":1}\n': {"a": 1},
        "{}": {"a": None},
        '{"a":[]}': {"a": None},
        '{"a":1,"a":2}': {"a": 2},
    }
    parsed = apply(
        spark, lambda body: documents.parse_object(body, "a: int"), [*invalid, *valid]
    )
    assert parsed == [None] * len(invalid) + list(valid.values())


def test_json_number_accepts_only_numeric_values(spark):
    cases = {
        "1.005": Decimal("1.01"),
        "2.5e7": Decimal(25000000),
        '"12"': None,
        "true": None,
        "1e400": None,
    }
    amounts = apply(
        spark,
        lambda value: documents.json_number(F.parse_json(value), "decimal(38,2)"),
        cases,
    )
    assert amounts == list(cases.values())


def test_payloads_keep_or_omit_nulls(spark):
    def build_payloads(value):
        properties = documents.property_map({"a": value, "b": F.lit('"\n')})
        return F.array(
            documents.payload(properties),
            documents.payload(documents.drop_null_entries(properties)),
        )

    [(dense, sparse)] = apply(spark, build_payloads, [None])
    assert json.loads(dense) == {"properties": {"a": None, "b": '"\n'}}
    assert json.loads(sparse) == {"properties": {"b": '"\n'}}
