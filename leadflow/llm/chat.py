"""Format conversations as training text with a loss mask.

Turns are ordered with a single shuffle and rendered by a compiled template; see ``templates``.
Long conversations are split into parts that separate tasks render. Concatenating the parts in
order gives exactly the text of the full conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.batches import map_partition_rows
from leadflow.llm.templates import Template
from leadflow.llm.text import text_or_empty
from leadflow.operators.sequences import with_neighbours
from leadflow.session import apply_defaults

_PART_SCHEMA = "first_turn long, n_turns long, conv_turns long, text string, loss_spans array<struct<start: long, end: long>>"
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


class ChatFormat:
    """A chat template and its ``controls``, the control tokens (two or more characters) that delimit turns.

    The template's ``escape`` filter inserts a backslash into any control token in the text and
    doubles existing backslashes, so message content cannot inject a turn. ``unescape`` reverses it.
    """

    def __init__(
        self,
        source: str,
        controls: Sequence[str],
        constants: Mapping[str, object] | None = None,
    ):
        if not controls or any(
            len(control) < 2 or "\\" in control for control in controls
        ):
            raise ValueError(
                "controls must be strings of two or more characters, without a backslash"
            )
        control_pattern = "|".join(
            map(re.escape, sorted(controls, key=len, reverse=True))
        )
        self._control = re.compile(f"({control_pattern})")
        self.escape = partial(
            re.compile(rf"\\|(?={control_pattern}).", re.DOTALL).sub, r"\g<0>\\"
        )
        self.template = Template(source, constants, {"escape": self.escape})

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse ``escape`` and return the original text."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def segments(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Split formatted text into pairs of a control token and the unescaped text that follows it."""
        pieces = self._control.split(formatted)
        return zip(pieces[1::2], map(self.unescape, pieces[2::2]))


INSTRUCT = ChatFormat(
    """
    {{- bos }}
    {%- for message in messages %}
        {%- if message.role == 'user' %}
            {{- '[INST]' ~ message.content | escape ~ '[/INST]' }}
        {%- elif message.role == 'assistant' %}
            {{- '[ROLE]assistant[/ROLE]' }}
            {%- generation %}{{ message.content | escape }}{% endgeneration %}{{ eos }}
        {%- else %}
            {{- '[ROLE]' ~ message.role | escape ~ '[/ROLE]' ~ message.content | escape ~ eos }}
        {%- endif %}
    {%- endfor -%}
    """,
    controls=["<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]"],
    constants={"bos": "<s>", "eos": "</s>"},
)


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = INSTRUCT,
    *,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    part_turns: int = 1024,
) -> DataFrame:
    """Render each conversation to ``text`` and ``loss_spans``, the code point ranges to compute the loss on.

    A conversation with up to ``part_turns`` turns produces one row. Longer ones are split across rows
    without truncation, each holding ``n_turns`` of the ``conv_turns`` turns, starting at ``first_turn``.

    Null roles and texts are treated as empty. Turns are ordered by ``turn`` (nulls last), with ties
    broken by role, the first 32 characters of the text, then its hash. Duplicate rows are kept as
    separate turns, and all null ids form one conversation. Other columns are ignored. Empty input
    gives empty output.
    """
    apply_defaults(turns_df.sparkSession)
    cleaned_df = turns_df.select(
        F.col(id_col).alias("conv_id"),
        F.col(turn_col).alias("turn"),
        F.make_valid_utf8(text_or_empty(role_col)).alias("role"),
        F.make_valid_utf8(text_or_empty(text_col)).alias("text"),
    )
    sort_key = F.struct(
        F.isnull("turn"), "turn", "role", F.left("text", F.lit(32)), F.xxhash64("text")
    )
    indexed_df = with_neighbours(
        cleaned_df.withColumn("order", sort_key),
        ["conv_id"],
        ["order"],
        ["turn"],
        hot_rows=part_turns,
    )
    indexed_df = indexed_df.select(
        "conv_id", (F.col("position") - 1).alias("index"), "total", "role", "text"
    )

    def render_partition(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for part in _chunk_turns(sorted_rows, part_turns):
            conv_id, first_turn, conv_turns, *_ = part[0]
            text, spans = chat_format.template.render(
                [(role, content) for *_, role, content in part], first_turn, conv_turns
            )
            yield conv_id, first_turn, len(part), conv_turns, text, spans

    return map_partition_rows(
        indexed_df, render_partition, f"conv_id {_id_type(cleaned_df)}, {_PART_SCHEMA}"
    )


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse ``INSTRUCT``-formatted text into ``(role, text)`` turns."""
    role = ""
    for control, text in INSTRUCT.segments(formatted):
        if control == "[ROLE]":
            role = text
        elif control in ("[INST]", "[/ROLE]"):
            yield "user" if control == "[INST]" else role, text


def compute_round_trip_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute per-conversation digests from the ``INSTRUCT`` output alone, for validation against the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask. Single-part
    conversations are hashed map-side. Only multi-part conversations have their text shuffled and
    then streamed in order, because partial SHA-256 digests cannot be merged.
    """
    id_field = f"conv_id {_id_type(formatted_df)}"
    parts_df = formatted_df.selectExpr(
        "conv_id", "first_turn", "n_turns = conv_turns AS whole", "text", "loss_spans"
    )

    def hash_single_part(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, first_turn, is_complete, *part in rows:
            yield (
                (conv_id, first_turn, None, None, _compute_digests([part]))
                if is_complete
                else (conv_id, first_turn, *part, None)
            )

    def finalize_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, itemgetter(0)):
            first_row = next(group)
            digests = first_row[-1]
            yield conv_id, *(
                digests.values()
                if digests
                else _compute_digests(map(itemgetter(2, 3), chain([first_row], group)))
            )

    spans_type = parts_df.schema["loss_spans"].dataType.simpleString()
    partial_df = map_partition_rows(
        parts_df,
        hash_single_part,
        f"{id_field}, first long, text string, spans {spans_type}, done struct<{_DIGEST_SCHEMA}>",
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first"
    )
    return map_partition_rows(
        sorted_df, finalize_digests, f"{id_field}, {_DIGEST_SCHEMA}"
    )


def _chunk_turns(sorted_rows: Iterator[tuple], max_turns: int) -> Iterator[list[tuple]]:
    """Group ``(conv_id, index, ...)`` rows into parts of up to ``max_turns`` consecutive turns of one conversation."""
    part = []
    for row in sorted_rows:
        if part and (
            len(part) == max_turns or row[:2] != (part[-1][0], part[-1][1] + 1)
        ):
            yield part
            part = []
        part.append(row)
    if part:
        yield part


def _compute_digests(parts: Iterable[Sequence]) -> tuple:
    """Compute the ``_DIGEST_SCHEMA`` values from a conversation's ordered ``(text, loss_spans)`` parts."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for formatted, spans in parts:
        formatted_chars += len(formatted)
        for role, text in parse_turns(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in spans:
            loss_text = INSTRUCT.unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _id_type(df: DataFrame) -> str:
    return df.schema["conv_id"].dataType.simpleString()
