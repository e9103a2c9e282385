"""Byte-pair encoding (BPE) and decoding with a pretrained ``tokenizer.json`` vocabulary.

Each batch of texts is split into pieces at whitespace boundaries, which tokens never cross. Only
distinct pieces missing from the worker's cache are pre-tokenized and merged; see ``merges``. The
``tokenizers`` package is not used for merging or decoding, only for steps that depend on its Unicode
tables: normalization, and splitting the rare pieces with unassigned or non-printable characters.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from leadflow.functions import ColumnOrName, as_column
from leadflow.llm.merges import REMOVED_TOKEN, MergeTable
from leadflow.llm.text import map_texts, iter_chunks
from leadflow.session import apply_defaults

_REMEMBERED_PIECES = 500_000
_REMEMBERED_BYTES = 32 << 20
_NOTHING_KNOWN = pa.record_batch(
    {"piece": pa.array([], pa.binary()), "ids": pa.array([], pa.list_(pa.int32()))}
)
# Limits the pieces held as Python objects at once, since they use about ten times as much memory as in Arrow.
_PIECES_AT_ONCE = 8192
_MAX_FILE_BYTES = 64 << 20
_WORD_END = re.compile(rb"(?<=[!-~])(?=\s)")
# Default byte-level pre-tokenization pattern, used when the vocabulary file does not define one.
_DEFAULT_WORD = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Tokenizer:
    """Column functions for the byte-level BPE vocabulary at ``path``.

    The file (at most 64 MiB) is read on the driver and broadcast, so executors do not need access
    to it. Each row is processed independently, with no truncation, padding or added special tokens.
    Row ids, other columns and duplicate rows do not affect the result. Empty input gives empty output.
    """

    def __init__(self, spark: SparkSession, path: str):
        if Path(path).stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to be a vocabulary")
        vocabulary = Vocabulary(json.loads(Path(path).read_bytes()))
        self._vocabulary = apply_defaults(spark).sparkContext.broadcast(vocabulary)

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text to token ids, recognizing special tokens. Null or empty text gives an empty array."""
        broadcast_vocab = self._vocabulary
        return map_texts(
            lambda texts: broadcast_vocab.value.encode(texts), "array<int>", text
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode ids to text, keeping special tokens. Null and unknown ids are skipped; a null array gives ``''``."""
        broadcast_vocab = self._vocabulary

        def decode_batch(rows: pa.Array) -> pa.Array:
            return broadcast_vocab.value.decode(rows)

        return F.arrow_udf(decode_batch, "string")(
            F.coalesce(as_column(ids), F.array()).cast("array<long>")
        )

    def round_trip(self, text: ColumnOrName) -> Column:
        """Encode and decode in a single UDF call, returning a struct of ``ids`` and ``decoded`` text."""
        broadcast_vocab = self._vocabulary

        def round_trip_batch(texts: list[bytes]) -> pa.Array:
            ids = broadcast_vocab.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, broadcast_vocab.value.decode(ids)], ["ids", "decoded"]
            )

        return map_texts(round_trip_batch, "ids array<int>, decoded string", text)


class Vocabulary:
    """Tokens and merges from a parsed ``tokenizer.json``. Unsupported configurations raise ``ValueError``."""

    def __init__(self, spec: dict):
        _check_supported(spec)
        model = spec["model"]
        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        byte_decoder = _build_byte_decoder()
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            {(ids[left], ids[right]): ids[left + right] for left, right in pairs}
        )
        self._inner_ids = np.array([ids[char] for char in byte_decoder], np.int32)
        self._last_ids = np.array(
            [ids[char + suffix] for char in byte_decoder], np.int32
        )
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._normalizer = spec["normalizer"]
        self._word = (
            _get_pretokenizers(spec)[0].get("pattern", {}).get("Regex", _DEFAULT_WORD)
        )
        self._restores_bytes = spec["decoder"] is not None

        def decode_token(token: str) -> bytes:
            is_byte_encoded = self._restores_bytes and token not in self._special
            return (
                bytes(map(byte_decoder.__getitem__, token))
                if is_byte_encoded
                else token.encode()
            )

        tokens = {
            token_id: decode_token(token)
            for token, token_id in (ids | self._special).items()
        }
        self._tokens = pa.array(
            [tokens.get(token_id) for token_id in range(max(tokens) + 1)], pa.binary()
        )
        self._known = _NOTHING_KNOWN

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Encode each UTF-8 text to token ids."""
        pieces = [
            pa.chunked_array(map(self._cut, iter_chunks(data, _WORD_END)), pa.binary())
            for data in texts
        ]
        all_pieces = pa.chunked_array(
            [chunk for text in pieces for chunk in text.chunks], pa.binary()
        )
        all_pieces = all_pieces.combine_chunks().dictionary_encode()
        ids = self._ids_of(all_pieces.dictionary).take(all_pieces.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(_cumulative_offsets(pieces)), ids.values
        )

    def decode(self, rows: pa.ListArray) -> pa.StringArray:
        """Decode each row of ids to text. If the vocabulary has no decoder, join the tokens with spaces."""
        ids = rows.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        valid_offsets = np.cumulative_sum(
            tokens.is_valid().to_numpy(zero_copy_only=False), include_initial=True
        )
        offsets = rows.offsets.to_numpy()
        row_tokens = pa.ListArray.from_arrays(
            valid_offsets[offsets - offsets[0]], tokens.drop_null()
        )
        joined = pc.binary_join(row_tokens, b"" if self._restores_bytes else b" ")
        return pa.array(
            [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
        )

    def _ids_of(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each distinct piece, encoding cache misses. The cache is cleared when full."""
        if (
            len(self._known) > _REMEMBERED_PIECES
            or self._known.nbytes > _REMEMBERED_BYTES
        ):
            self._known = _NOTHING_KNOWN
        indices = pc.index_in(pieces, self._known["piece"])
        misses = pieces.filter(indices.is_null())
        new_indices = np.arange(
            len(self._known), len(self._known) + len(misses), dtype=np.int32
        )
        batches = (
            misses.slice(start, _PIECES_AT_ONCE)
            for start in range(0, len(misses), _PIECES_AT_ONCE)
        )
        new_entries = [
            pa.record_batch([batch, self._encode_pieces(batch)], self._known.schema)
            for batch in batches
        ]
        self._known = pa.concat_batches([self._known, *new_entries])
        return self._known["ids"].take(
            pc.replace_with_mask(indices, indices.is_null(), new_indices)
        )

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        piece_words = [
            self._words(piece.decode(errors="replace")) for piece in pieces.to_pylist()
        ]
        words = list(chain.from_iterable(piece_words))
        # Treat each special token as a single-symbol word.
        special_ids = {i: word for i, word in enumerate(words) if isinstance(word, int)}
        for i in special_ids:
            words[i] = " "
        word_bytes = list(map(str.encode, words))
        data = np.frombuffer(b"".join(word_bytes), np.uint8)
        bounds = _cumulative_offsets(word_bytes)
        symbols = self._inner_ids[data]
        symbols[bounds[1:] - 1] = self._last_ids[data[bounds[1:] - 1]]
        symbols[bounds[list(special_ids)]] = list(special_ids.values())

        tokens = self._merges.apply(symbols, np.diff(bounds))
        offsets = np.cumulative_sum(tokens != REMOVED_TOKEN, include_initial=True)[
            bounds[_cumulative_offsets(piece_words)]
        ]
        return pa.ListArray.from_arrays(offsets, tokens[tokens != REMOVED_TOKEN])

    @cached_property
    def _cut(self) -> Callable[[bytes], list[bytes]]:
        """Function that splits text into pieces, preserving whitespace unless the vocabulary drops it."""
        return (
            bytes.split
            if self._words("a \t\n\v\f\rb") == ("a", "b")
            else _WORD_END.split
        )

    @cached_property
    def _words(self) -> Callable[[str], tuple[str | int, ...]]:
        """Function that pre-tokenizes text into normalized words, interleaved with special token ids."""
        config = {
            "normalizer": self._normalizer,
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        normalizer = tokenizers.Tokenizer.from_str(json.dumps(config)).normalizer
        normalize = str if normalizer is None else normalizer.normalize_str
        fallback_splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(self._word), "removed", invert=True
        )
        find_words = regex.compile(self._word).findall
        special_re = re.compile(
            f"({'|'.join(map(re.escape, sorted(self._special, key=len, reverse=True))) or '(?!)'})"
        )

        def split_words(text: str) -> list[str]:
            if text.isprintable():
                return find_words(normalize(text))
            return [
                word for word, _ in fallback_splitter.pre_tokenize_str(normalize(text))
            ]

        def pre_tokenize(text: str) -> tuple[str | int, ...]:
            if not special_re.search(text):
                return tuple(split_words(text))
            parts = enumerate(special_re.split(text))
            return tuple(
                chain.from_iterable(
                    [self._special[part]] if i % 2 else split_words(part)
                    for i, part in parts
                )
            )

        return pre_tokenize


def _cumulative_offsets(items: Sequence[Sequence]) -> np.ndarray:
    """Return each item's start offset in the concatenated sequence, followed by the total length."""
    return np.cumulative_sum(
        np.fromiter(map(len, items), np.int64, len(items)), include_initial=True
    )


def _build_byte_decoder() -> dict[str, int]:
    """Map token characters to bytes. Visible bytes keep their code point; the rest are numbered from 256."""
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }


def _get_pretokenizers(spec: dict) -> list[dict]:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    return pre_tokenizer.get("pretokenizers", [pre_tokenizer])


def _check_supported(spec: dict) -> None:
    model, (*split_steps, last_step) = spec["model"], _get_pretokenizers(spec)
    split_configs = [
        (step.get("behavior"), step.get("invert"), *step.get("pattern", ()))
        for step in split_steps
    ]
    expected_configs = (
        [] if last_step.get("use_regex") else [("Removed", True, "Regex")]
    )
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    checks = {
        "a model other than BPE": model["type"] != "BPE",
        **{option: model.get(option) for option in model_options},
        "words that are not spelled as bytes": last_step.get("type") != "ByteLevel",
        "an added first space": last_step.get("add_prefix_space"),
        "words that are not the matches of one pattern": split_configs
        != expected_configs,
        "a pattern of its own without word ends": split_steps
        and not model.get("end_of_word_suffix"),
        "a decoder other than ByteLevel": spec["decoder"]
        and spec["decoder"]["type"] != "ByteLevel",
        "added tokens that depend on white space or normalisation": any(
            re.search(r"\s", token["content"]) or any(map(token.get, token_options))
            for token in spec["added_tokens"]
        ),
    }
    if unsupported := [feature for feature, present in checks.items() if present]:
        raise ValueError(
            f"the vocabulary uses what is not supported: {', '.join(unsupported)}"
        )
