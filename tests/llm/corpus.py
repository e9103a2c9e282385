"""Helpers for building small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from leadflow import schemas
from tests.helpers import make_df

DOCUMENTS_SCHEMA = schemas.struct(
    doc_id=schemas.LONG,
    text=schemas.STRING,
    lang=schemas.STRING,
    source=schemas.STRING,
    n_chars=schemas.LONG,
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "kept",
    "keep_id",
    "size",
    "count",
    "length",
    "prefix",
    "words",
    "lines",
    "fingerprint",
    "root",
    "score",
    "guess",
    "label",
    "tokens",
    "range",
    "index",
    "start",
    "host",
    "wrapper",
    "digest",
    "_row",
    "_word",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n \r\x0b\x0c",
    "one",
    "One two",
    "one two three",
    "one\ttwo  three",
    " one two three",
    "one two three\x1cfour\x85five",
    "ÉCOLE İstanbul ΟΔΟΣ straße ǅ é",
    "日本語のテキスト 😀👩‍👩‍👧 \x00 �",
    "12345 !!! ... #*$%&|<>",
    "a b c a b c\na b c a b c\n\n \na b c a b c\r",
]

_SYLLABLES = {
    "north": "ka ri to mu se na ko yu".split(),
    "south": "bl ogh wex dap fi zul qua ph".split(),
}


def prose(seed: int, n_words: int = 80, language: str = "north") -> str:
    """Generate seeded random sentences in a synthetic language."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." if i % 9 == 8 else word for i, word in enumerate(words))


def documents(spark, records):
    """Create a documents DataFrame from ``(doc_id, text, lang, source)`` tuples; trailing fields are optional."""
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [dict(zip(DOCUMENTS_SCHEMA.names, record)) for record in records],
    )


def with_conflicting_columns(df):
    """Add the ``CONFLICTING_COLUMNS``, each holding its own name as a literal."""
    return df.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def stored(folder, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def write_documents(folder, records: list[dict]) -> str:
    schema = pa.schema(
        {
            "doc_id": "int64",
            "text": "string",
            "lang": "string",
            "source": "string",
            "n_chars": "int64",
        }
    )
    pq.write_table(pa.Table.from_pylist(records, schema), f"{folder}/documents.parquet")
    return str(folder)


def run_sql(sql: str, folder) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')"
        )
        return pa.table(connection.sql(sql))
