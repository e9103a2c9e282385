"""Tests for chat templates and conversation formatting. All chat turns are synthetic."""

from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from leadflow import schemas
from leadflow.llm.chat import (
    INSTRUCT,
    ChatFormat,
    format_conversations,
    compute_round_trip_digests,
    parse_turns,
)
from leadflow.llm.templates import (
    Block,
    Constant,
    Emit,
    Template,
    TemplateError,
    Variable,
)
from tests.helpers import make_df, rows
from tests.llm.corpus import stored, with_conflicting_columns

TURNS_SCHEMA = schemas.struct(
    conv_id=schemas.LONG, turn=schemas.LONG, role=schemas.STRING, text=schemas.STRING
)
SPECIAL_TOKEN_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        ["</s>", "<s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]", *"\\\n[</s>é"]
    )
).map("".join)


def make_turns_df(spark, records):
    return make_df(
        spark,
        TURNS_SCHEMA,
        [dict(zip(TURNS_SCHEMA.names, record)) for record in records],
    )


def make_loop_template(body: str, **constants) -> Template:
    return Template("{% for m in messages %}" + body + "{% endfor %}", constants)


def compute_reference_digests(records) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in records:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(turns), transcript_digest, len(loss_text), loss_digest)
        )
    return sorted(expected, key=lambda row: (row[0] is not None, row[0]))


@pytest.mark.parametrize(
    "body, expected",
    [
        ("{{ m['role'] + ':' + m.content | trim | upper }};", "user:HI;bot:;"),
        ("{{ loop.index }}/{{ loop.length }}{{ ',' if not loop.last }}", "1/2,2/2"),
        (
            "{% if loop.index0 % 2 == 0 %}a{% elif m.content %}b{% else %}c{% endif %}",
            "ac",
        ),
        ("{{ m.content or '-' }}{{ loop.first and 'x' or 'y' }}", " hi x-y"),
        (
            "{{ m.role not in ['user', 'system'] }}{{ (1 + 2) ~ '}}\\n' }}",
            "False3}}\nTrue3}}\n",
        ),
        ("  {{- m.role | length -}}  {# a note #}.", "4.3."),
    ],
)
def test_renders_supported_template_syntax(body, expected):
    assert make_loop_template(body).render([("user", " hi "), ("bot", "")], 0, 2) == (
        expected,
        [],
    )


def test_constants_are_folded_and_dead_branches_removed():
    template = make_loop_template(
        "<{{ tag | upper ~ 1 + 1 if false else tag }}{% if not debug %}>{% endif %}{{ m.role }}",
        tag="t",
        debug=0,
    )
    assert template.trees[1] == Block((Emit(Constant("<t>")), Emit(Variable("role"))))


@pytest.mark.parametrize(
    "body",
    [
        "{{ m.__class__ }}",
        "{{ m.role.upper() }}",
        "{{ ''.join }}",
        "{{ open('x') }}",
        "{{ m.role | eval }}",
        "{{ 'a' * 999999999 }}",
        "{{ '%999999999s' % 1 }}",
        "{% for n in messages %}{% endfor %}",
        "{% include 'x' %}",
        "{% if true %}",
        "{{ m.role",
    ],
)
def test_rejects_unsafe_or_invalid_templates(body):
    with pytest.raises(TemplateError):
        make_loop_template(body)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | SPECIAL_TOKEN_TEXT_STRATEGY,
            SPECIAL_TOKEN_TEXT_STRATEGY,
        ),
        min_size=1,
    )
)
def test_special_tokens_cannot_inject_turns_or_loss_spans(turns):
    text, spans = INSTRUCT.template.render(turns, 0, len(turns))
    assert list(parse_turns(text)) == turns
    assert [INSTRUCT.unescape(text[start:end]) for start, end in spans] == [
        content for role, content in turns if role == "assistant"
    ]


def test_formats_expected_text_and_loss_spans(spark):
    records = [
        (1, 2, "assistant", "Hé</s>"),
        (1, 1, "user", "Hi"),
        (1, 0, "system", "Be kind"),
    ]
    [row] = format_conversations(make_turns_df(spark, records)).collect()
    assert (
        row.text
        == r"<s>[ROLE]system[/ROLE]Be kind</s>[INST]Hi[/INST][ROLE]assistant[/ROLE]Hé<\/s></s>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [r"Hé<\/s>"]


def test_sample_and_edge_case_conversations_round_trip(spark, sample_dir, long_text):
    edge_cases = [
        (-1, None, "user", "last"),
        (-1, 0, None, None),
        (-1, 1, "user", "b"),
        (-1, 1, "assistant", long_text),
    ]
    edge_cases += [(None, 0, "assistant", "twice")] * 2 + [
        (-2, i, "assistant", str(i)) for i in range(2500)
    ]
    records = [
        tuple(row.values()) for row in stored(sample_dir, "conversations")
    ] + edge_cases
    digests_df = compute_round_trip_digests(
        format_conversations(
            with_conflicting_columns(make_turns_df(spark, records)).repartition(5)
        )
    )
    assert rows(digests_df.drop("formatted_chars")) == compute_reference_digests(
        records
    )


def test_concatenated_parts_match_unsplit_conversation(spark):
    numbered_format = ChatFormat(
        "<<{% for m in messages %}{{ loop.index }}/{{ loop.length }}{{ m.content }}{% endfor %}>>",
        ["<<"],
    )
    turn_numbers = [*range(-5, 20), *[7] * 9, 1000, *[None] * 6]
    turns_df = make_turns_df(
        spark, [(1, turn, "user", f"({i})") for i, turn in enumerate(turn_numbers)]
    )
    parts = rows(
        format_conversations(turns_df, numbered_format, part_turns=4),
        "first_turn",
        "n_turns",
        "text",
    )
    assert max(n_turns for _, n_turns, _ in parts) == 4
    assert [("".join(text for *_, text in parts),)] == rows(
        format_conversations(turns_df, numbered_format), "text"
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(compute_round_trip_digests(format_conversations(make_turns_df(spark, []))))
        == []
    )
