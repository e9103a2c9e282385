import json
import os
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from leadflow.llm import bpe, queries
from leadflow.llm.merges import REMOVED_TOKEN, MergeTable
from tests.helpers import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    stored,
    with_conflicting_columns,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
TOKEN_STRATEGY = st.integers(0, 3)
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "́",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|",
    "the",
    "Σ",
    "1",
    ".",
]


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def both(name: str) -> tuple[bpe.Vocabulary, tokenizers.Tokenizer]:
    return bpe.Vocabulary(
        json.loads(Path(get_tokenizer_path(name)).read_bytes())
    ), tokenizers.Tokenizer.from_file(get_tokenizer_path(name))


def assert_same_as_library(name: str, text: str) -> None:
    vocab, reference = both(name)
    encoded = vocab.encode([b"", text.encode()])
    expected_ids = reference.encode(text, add_special_tokens=False).ids
    assert encoded.to_pylist() == [[], expected_ids]
    assert vocab.decode(encoded).to_pylist() == [
        "",
        reference.decode(expected_ids, skip_special_tokens=False),
    ]


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(deadline=None, max_examples=300)
@given(parts=st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6)))
def test_encode_and_decode_match_reference_tokenizer(name, parts):
    assert_same_as_library(name, "".join(parts))


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_very_long_words_are_merged_without_chunking(name, long_text):
    assert_same_as_library(
        name, f"{'a' * 50_001} {long_text[:60_000].replace(' ', '').replace('.', '')}"
    )


def test_character_classification_and_normalization_match_reference_tokenizer():
    assert_same_as_library(
        WORDS,
        " ".join(f"{chr(code)}a" for code in [*range(0xD800), *range(0xE000, 0x20000)]),
    )


@given(
    st.lists(st.lists(TOKEN_STRATEGY, min_size=1), min_size=1),
    st.dictionaries(st.tuples(TOKEN_STRATEGY, TOKEN_STRATEGY), TOKEN_STRATEGY),
)
def test_scan_and_heap_agree_on_any_merge_table(words, merges):
    symbols = np.concatenate(words).astype(np.int32)
    lengths = np.array(list(map(len, words)))
    scan_result, heap_result = (
        MergeTable(merges).apply(symbols, lengths, threshold) for threshold in (1000, 0)
    )
    assert (
        scan_result[scan_result != REMOVED_TOKEN].tolist()
        == heap_result[heap_result != REMOVED_TOKEN].tolist()
    )


def test_cache_eviction_does_not_change_output(monkeypatch, long_text):
    monkeypatch.setattr(bpe, "_REMEMBERED_PIECES", 5)
    assert_same_as_library(WORDS, long_text[:2000].title())


def test_encodes_cached_and_uncached_words_across_batches(monkeypatch, long_text):
    monkeypatch.setattr(bpe, "_PIECES_AT_ONCE", 3)
    for end in (300, 900, 900):
        assert_same_as_library(WORDS, long_text[:end].swapcase())


def test_digests_match_reference_tokenizer_on_sample_edge_case_and_long_texts(
    spark, corpus_dir
):
    reference, expected = both(WORDS)[1], []
    for doc in stored(corpus_dir, "documents"):
        ids = reference.encode(doc["text"] or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                *[sha256(text.encode()).hexdigest() for text in texts],
            )
        )
    assert rows(queries.token_digests(spark, corpus_dir)) == sorted(expected)


def test_byte_level_vocabulary_round_trips_every_row(spark):
    tokenizer = bpe.Tokenizer(spark, get_tokenizer_path(BYTES))
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    encoded_df = docs_df.withColumn("ids", tokenizer.encode("text"))
    assert rows(encoded_df, tokenizer.decode("ids")) == sorted(
        (text or "",) for text in EDGE_CASE_TEXTS * 2
    )
    assert rows(encoded_df.limit(0), "ids") == []
    invalid_ids_df = spark.sql(
        "SELECT explode(array(array(64, -1, null, 999999, 65), null)) AS ids"
    )
    assert rows(invalid_ids_df, tokenizer.decode("ids")) == [("",), ("ab",)]


def test_rejects_unsupported_tokenizer_config():
    spec = json.loads(Path(get_tokenizer_path(BYTES)).read_bytes())
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.Vocabulary(spec)
