"""Language identification with hyperdimensional vectors.

Each letter maps to a random vector of +1 and -1. A trigram is the element-wise product of its
letters' vectors, each rotated by its position in the trigram. A text's profile is the sum of its
trigram vectors, a language's prototype is the sum of its texts' profiles, and the prediction is the
nearest prototype by cosine similarity (Joshi, Halseth and Kanerva, "Language Geometry Using Random
Indexing", 2016). A trigram that occurs ``n`` times in a text has weight ``1 + floor(log2 n)``, so
that repeated trigrams do not dominate the profile.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions import ColumnOrName
from leadflow.llm.hashing import code_points, mix64
from leadflow.llm.text import map_texts, iter_chunks, to_utf8_bytes
from leadflow.session import apply_defaults

UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_WORD_SEPARATOR = ord(" ")
# All Unicode letters have code points below 2 ** 18, so a trigram fits in one integer.
_LETTER_BITS = 18
_MAX_BATCH_TEXTS = 64
_MAX_BATCH_BYTES = 1 << 19
_TRIGRAM_BATCH_SIZE = 512
_PREDICTION_TYPE = pa.struct([("lang", pa.string()), ("score", pa.float64())])


@dataclass(frozen=True)
class LanguageProfiles:
    """Prototype vectors for the trained ``languages``, one row per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """Cosine similarity threshold that unrelated text rarely reaches: three standard deviations of noise."""
        return 3 / self.prototypes.shape[1] ** 0.5

    def predict(self, text: ColumnOrName) -> Column:
        """Return a struct of the full text's nearest ``lang`` and its cosine similarity ``score``, from 0 to 1.

        Returns ``und`` with score 0 if the text is null or has no letters, or if no languages
        were trained. Ties are broken alphabetically by language.
        """

        def predict_batch(texts: list[bytes]) -> pa.Array:
            return pa.array(
                [row for batch in _batch_texts(texts) for row in self._nearest(batch)],
                _PREDICTION_TYPE,
            )

        return map_texts(predict_batch, "lang string, score double", text)

    def _nearest(self, texts: Sequence[bytes]) -> Iterator[tuple[str, float]]:
        similarities = (
            _l2_normalize(profiles(texts, self.prototypes.shape[1]))
            @ _l2_normalize(self.prototypes).T
        )
        for data, scores in zip(texts, similarities.round(12)):
            if self.languages and _LETTER.search(data.decode(errors="replace")):
                yield self.languages[scores.argmax()], min(max(scores.max(), 0.0), 1.0)
            else:
                yield UNDETERMINED, 0.0


def train_language_profiles(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    dimensions: int = 2048,
) -> LanguageProfiles:
    """Train one prototype per language by summing the profiles of its labelled texts.

    Profiles are pre-aggregated per partition, and only one vector per language is collected to the
    driver. The sums are integers, so the result is independent of partitioning. Rows with a null or
    ``und`` language or with no letters are ignored. Duplicate rows are counted each time.
    """
    if dimensions < 256 or dimensions % 64:
        raise ValueError("dimensions must be a multiple of 64, and at least 256")
    apply_defaults(docs.sparkSession)
    examples_df = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        to_utf8_bytes(text_col).alias("text"),
    )
    partial_sums_df = examples_df.filter(F.col("lang") != UNDETERMINED).mapInArrow(
        partial(_sum_partition_prototypes, dimensions=dimensions),
        "lang string, vector array<long>",
    )
    exploded_df = partial_sums_df.select(
        "lang", F.posexplode("vector").alias("place", "value")
    )
    totals_df = exploded_df.groupBy("lang", "place").agg(F.sum("value").alias("value"))
    table = totals_df.toArrow().sort_by([("lang", "ascending"), ("place", "ascending")])
    languages = tuple(table["lang"].unique().to_pylist())
    return LanguageProfiles(
        languages, table["value"].to_numpy().reshape(len(languages), dimensions)
    )


def filter_known_languages(
    docs: DataFrame,
    model: LanguageProfiles,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    min_score: float | None = None,
) -> DataFrame:
    """Keep rows whose text matches a trained language, filling in missing languages with the prediction.

    Rows are dropped if the text is null, has no letters or scores below ``min_score`` (by default the
    model's ``chance_score``). If no languages were trained, only texts without letters are dropped. Rows
    are scored independently, and all other columns are preserved regardless of their names.
    """
    if not model.languages:
        return docs.filter(F.col(text_col).rlike(_LETTER.pattern))
    threshold = model.chance_score if min_score is None else min_score
    scored_df = docs.select(
        F.struct("*").alias("row"), model.predict(text_col).alias("guess")
    )
    filtered_df = scored_df.filter(
        (F.col("guess.lang") != UNDETERMINED) & (F.col("guess.score") >= threshold)
    )
    columns = {name: F.col("row")[name] for name in docs.columns}
    columns[lang_col] = F.coalesce(columns.get(lang_col, F.lit(None)), "guess.lang")
    return filtered_df.select(*[column.alias(name) for name, column in columns.items()])


def profiles(
    texts: Sequence[bytes], dimensions: int, group_ids: Sequence[int] | None = None
) -> np.ndarray:
    """Return weighted sums of trigram vectors, one row per text. If given, ``group_ids`` sets each text's row."""
    group_ids = np.arange(len(texts)) if group_ids is None else np.asarray(group_ids)
    trigrams, counts = zip(*map(_count_trigrams, texts))
    unique_trigrams, trigram_indices = np.unique(
        np.concatenate(trigrams), return_inverse=True
    )
    weights = np.zeros((len(unique_trigrams), group_ids.max() + 1), np.float32)
    flat_indices = trigram_indices * weights.shape[1] + np.repeat(
        group_ids, list(map(len, trigrams))
    )
    np.add.at(
        weights.ravel(),
        flat_indices,
        np.frexp(np.concatenate(counts))[1].astype(np.float32),
    )

    negative_sums = np.zeros((weights.shape[1], dimensions))
    for start in range(0, len(unique_trigrams), _TRIGRAM_BATCH_SIZE):
        batch = slice(start, start + _TRIGRAM_BATCH_SIZE)
        negative_sums += weights[batch].T @ _bind_trigrams(
            unique_trigrams[batch], dimensions
        ).astype(np.float32)
    return weights.sum(axis=0, dtype=np.float64)[:, None] - 2 * negative_sums


def letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each code point's random vector packed into 64-bit words, where a set bit represents -1."""
    return mix64(
        letters.astype(np.uint64)[:, None] << 32
        | np.arange(dimensions // 64, dtype=np.uint64)
    )


def _bind_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the trigram vectors as rows of bits. In this encoding, XOR is equivalent to multiplying signs."""
    packed_vectors = np.zeros((len(trigrams), dimensions // 64), np.uint64)
    for pos in range(3):
        letters, inverse = np.unique(
            trigrams >> pos * _LETTER_BITS & (1 << _LETTER_BITS) - 1,
            return_inverse=True,
        )
        packed_vectors ^= np.roll(letter_vectors(letters, dimensions), pos, axis=1)[
            inverse
        ]
    return np.unpackbits(packed_vectors.view(np.uint8), axis=1)


def _count_trigrams(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct lowercase letter trigrams and their counts, with one separator around each word."""
    trigrams = counts = np.empty(0, np.int64)
    overlap = np.array([_WORD_SEPARATOR])
    for chunk in iter_chunks(data):
        letters = np.concatenate(
            [overlap, _build_lowercase_table()[code_points(chunk + b" ")]]
        )
        is_letter = letters != _WORD_SEPARATOR
        letters = letters[np.append(True, is_letter[1:] | is_letter[:-1])]
        overlap = letters[-2:]
        packed = (
            letters[:-2] << _LETTER_BITS | letters[1:-1]
        ) << _LETTER_BITS | letters[2:]
        new_trigrams, new_counts = np.unique(packed, return_counts=True)
        if len(trigrams):
            new_trigrams, inverse = np.unique(
                np.concatenate([trigrams, new_trigrams]), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.concatenate([counts, new_counts]))
        trigrams, counts = new_trigrams, new_counts
    return trigrams, counts


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table mapping letters and combining marks to lowercase, and other code points to the separator."""
    table = np.full(sys.maxunicode + 1, _WORD_SEPARATOR, np.int32)
    table[: 1 << _LETTER_BITS] = [
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LM"
            else _WORD_SEPARATOR
        )
        for character in map(chr, range(1 << _LETTER_BITS))
    ]
    return table


def _batch_texts(texts: list[bytes]) -> Iterator[list[bytes]]:
    """Split texts into batches by count and byte size to keep the trigram-by-text matrix small."""
    batch, batch_bytes = [], 0
    for data in texts:
        if batch and (
            len(batch) == _MAX_BATCH_TEXTS or batch_bytes + len(data) > _MAX_BATCH_BYTES
        ):
            yield batch
            batch, batch_bytes = [], 0
        batch.append(data)
        batch_bytes += len(data)
    if batch:
        yield batch


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _sum_partition_prototypes(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(lambda: np.zeros(dimensions, np.int64))
    for batch in filter(len, batches):
        encoded_langs = batch["lang"].dictionary_encode()
        vectors = profiles(
            batch["text"].to_pylist(), dimensions, encoded_langs.indices.to_numpy()
        )
        for language, vector in zip(encoded_langs.dictionary.to_pylist(), vectors):
            if vector.any():
                sums[language] += vector.astype(np.int64)
    if sums:
        yield pa.record_batch({"lang": list(sums), "vector": list(sums.values())})
