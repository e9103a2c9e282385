import re
import zlib
from collections import Counter

import numpy as np
import pytest

from leadflow.llm import queries
from leadflow.llm.language import (
    filter_known_languages,
    train_language_profiles,
    letter_vectors,
    profiles,
)
from tests.helpers import rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    prose,
    stored,
    with_conflicting_columns,
)

EXAMPLES = [
    (i, prose(i, 60, language), language)
    for i, language in enumerate(["north", "south"] * 10)
]


@pytest.fixture(scope="module")
def known(spark):
    invalid_records = [
        (50, None, "north"),
        (51, "123", "digits"),
        (52, prose(1), None),
        (53, prose(1), "und"),
    ]
    return train_language_profiles(
        with_conflicting_columns(documents(spark, EXAMPLES + invalid_records))
    )


def compute_reference_profile(text: str, dimensions: int) -> np.ndarray:
    def encode_letter(letter: str) -> np.ndarray:
        return 1 - 2 * np.unpackbits(
            letter_vectors(np.array([ord(letter)]), dimensions).view(np.uint8)
        ).astype(int)

    letters = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
    profile = np.zeros(dimensions)
    for (a, b, c), count in Counter(zip(letters, letters[1:], letters[2:])).items():
        profile += (
            count.bit_length()
            * np.roll(encode_letter(a), 128)
            * np.roll(encode_letter(b), 64)
            * encode_letter(c)
        )
    return profile


def test_profiles_match_reference_trigram_hypervectors(long_text):
    texts = ["", "a", "Ab, ab... AB 12 abé", "日本語 ΟΔΟ", long_text]
    assert np.array_equal(
        profiles([text.encode() for text in texts], 256),
        [compute_reference_profile(text, 256) for text in texts],
    )


def test_predicts_language_of_held_out_documents(spark, corpus_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in stored(corpus_dir, "documents")}
    actual = rows(queries.document_languages(spark, corpus_dir))
    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in sorted(labels)
    ]
    assert all(0 <= score <= 1 for *_, score in actual)
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, held_out, lang, _ in actual
                if held_out and labels[doc_id]
            ]
        )
        > 0.98
    )


def test_text_without_letters_is_undetermined(spark, known, long_text):
    texts = [None, "", " 12 ?! 😀", "́", long_text, prose(99, 5, "south").upper()]
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", known.predict("text").alias("guess")
    )
    actual = [
        (lang, score > 0)
        for _, lang, score in rows(predictions_df, "doc_id", "guess.*")
    ]
    assert actual == [("und", False)] * 4 + [("north", True), ("south", True)]


def test_prototypes_do_not_depend_on_partitioning_or_invalid_rows(spark, known):
    retrained_model = train_language_profiles(documents(spark, EXAMPLES).repartition(3))
    assert retrained_model.languages == known.languages == ("north", "south")
    assert np.array_equal(retrained_model.prototypes, known.prototypes)


def test_drops_unknown_scripts_and_fills_missing_languages(spark, known):
    south_text = prose(77, 30, "south")
    records = [
        (1, south_text),
        (1, south_text),
        (None, south_text, "given"),
        (2, "Совсем другой язык и другое письмо"),
        (3, None),
    ]
    filtered_df = filter_known_languages(
        with_conflicting_columns(documents(spark, records)), known
    )
    assert rows(filtered_df) == [
        (*row, None, None, *CONFLICTING_COLUMNS)
        for row in [(None, south_text, "given"), *[(1, south_text, "south")] * 2]
    ]


def test_empty_model_drops_only_texts_without_letters(spark):
    empty_model = train_language_profiles(documents(spark, []))
    docs_df = documents(spark, [(1, "word"), (2, "42")])
    assert rows(docs_df.select(empty_model.predict("text")["lang"])) == [("und",)] * 2
    assert rows(filter_known_languages(docs_df, empty_model), "doc_id") == [(1,)]
