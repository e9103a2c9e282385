"""A fastText-style quality classifier based on averaged subword embeddings.

Word and character n-grams are hashed into an embedding table. A document is represented by the mean of
its feature embeddings, which a softmax layer converts to label probabilities (Joulin et al., "Bag
of Tricks for Efficient Text Classification", 2016). Each shard of a bounded sample trains its own
embedding dimensions with stochastic gradient descent on an executor, and the shards' logits are
averaged. Scoring takes a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions import ColumnOrName
from leadflow.llm.hashing import GOLDEN_GAMMA, code_points, mix64
from leadflow.llm.text import map_texts, iter_chunks, to_utf8_bytes
from leadflow.scratch import materialize, materialize_with_metrics
from leadflow.session import apply_defaults

_SPACE = ord(" ")
# This feature occurs once per text, so its weight in the mean gives the model a signal for text length.
_END_OF_TEXT = np.zeros(1, np.int64)
# Mean pooling cannot detect repeated phrases, so repeated word trigrams are mapped to this bucket instead.
_REPEAT_MARKER = 1


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for ``train_classifier``.

    Training uses up to ``max_examples`` labelled documents, sampled by lowest id hash and never
    truncated. They are partitioned into shards of about ``shard_examples``. Each shard trains ``dimensions``
    embedding dimensions for ``steps`` gradient steps. The embedding table has ``2 ** bucket_bits`` rows.
    """

    max_examples: int = 8000
    shard_examples: int = 1000
    steps: int = 5000
    learning_rate: float = 0.5
    bucket_bits: int = 17
    dimensions: int = 8
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    """A trained model: one row of ``embeddings`` per hash bucket, and one row of ``output`` per label."""

    embeddings: np.ndarray
    output: np.ndarray

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability of label 1 for the full text. Null is scored as empty text.

        Both layers are linear, so each embedding's contribution to the log-odds of label 1 is precomputed.
        """
        scores_bc = SparkSession.active().sparkContext.broadcast(
            self.embeddings @ (self.output[1] - self.output[0])
        )

        def score_batch(texts: list[bytes]) -> pa.Array:
            margins = np.array(
                [_mean_feature_score(data, scores_bc.value) for data in texts]
            )
            return pa.array((1 + np.tanh(margins / 2)) / 2, pa.float64())

        return map_texts(score_batch, "double", text)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityClassifier:
    """Train a classifier on the documents labelled 0 or 1 in ``labels``, using only text features.

    Null ids and other label values are skipped, labels are deduplicated, and null text is treated as empty.
    Other columns are ignored. With no training examples, every text scores 0.5. The model is
    independent of input partitioning.
    """
    apply_defaults(docs.sparkSession)
    sample_key = F.xxhash64(F.lit(training.seed), "doc_id").alias("draw")
    doc_labels = labels.select(
        F.col(id_col).alias("doc_id"),
        F.col(label_col).try_cast("double").alias("label"),
    )
    sample = (
        doc_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .distinct()
        .select("*", sample_key)
    )
    sample = materialize(sample.orderBy("draw", "label").limit(training.max_examples))
    texts = docs.select(
        F.col(id_col).alias("doc_id"), to_utf8_bytes(text_col).alias("text")
    )
    # Keep one text per id so that duplicate ids cannot push the sample past ``max_examples``.
    examples = (
        texts.join(F.broadcast(sample), "doc_id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
    )
    examples, metrics = materialize_with_metrics(examples, rows=F.count("*"))

    n_shards = max(-(-metrics["rows"] // training.shard_examples), 1)
    sharded = examples.withColumn(
        "shard", F.pmod("draw", F.lit(n_shards)).cast("int")
    ).repartitionById(n_shards, "shard")
    trained = sharded.sortWithinPartitions("draw", "label").mapInArrow(
        partial(_train_shard, training), "parameters binary"
    )
    models = [
        _unflatten_parameters(np.frombuffer(row.parameters, np.float32), training)
        for row in trained.collect()
    ]
    return _ensemble_models(
        models or [_unflatten_parameters(_initial_parameters(training), training)]
    )


def features(data: bytes, bucket_bits: int) -> Iterator[np.ndarray]:
    """Yield the hash buckets of a text's word 1- to 3-grams and character 2- to 4-grams, one chunk at a time.

    Case and punctuation are preserved because they are strong quality signals. Chunking affects only
    the order of the buckets: n-grams span chunk boundaries, and repeats are detected at any distance.
    """
    yield _END_OF_TEXT
    chars = np.array([_SPACE], np.uint64)
    words = new_trigrams = seen = np.empty(0, np.uint64)
    for chunk_index, chunk in enumerate(iter_chunks(data)):
        prev_chars, prev_words = chars[-3:], words[-2:]
        # The space appended to each chunk replaces the leading whitespace character of the next chunk.
        new_chars = code_points((chunk[1:] if chunk_index else chunk) + b" ")
        chars = np.concatenate([prev_chars, np.maximum(new_chars, _SPACE)])
        char_bigrams = (chars[:-1] * GOLDEN_GAMMA + chars[1:]) * GOLDEN_GAMMA
        char_trigrams = (char_bigrams[:-1] + chars[2:]) * GOLDEN_GAMMA
        char_fourgrams = (char_trigrams[:-1] + chars[3:]) * GOLDEN_GAMMA
        # A word's hash is the sum of the hashes of the trigrams centred on its characters.
        start = len(prev_chars) - 1
        prefix_sums = np.cumulative_sum(
            mix64(char_trigrams[start:]), include_initial=True
        )
        word_bounds = np.flatnonzero(np.diff(chars[start:] != _SPACE))
        words = np.concatenate(
            [prev_words, prefix_sums[word_bounds[1::2]] - prefix_sums[word_bounds[::2]]]
        )
        word_bigrams = words[:-1] * GOLDEN_GAMMA + words[1:]
        word_trigrams = np.sort(word_bigrams[:-1] * GOLDEN_GAMMA + words[2:])
        is_repeat = np.zeros(len(word_trigrams), bool)
        is_repeat[:-1] = word_trigrams[1:] == word_trigrams[:-1]
        if len(new_trigrams):
            seen = np.insert(seen, seen.searchsorted(new_trigrams), new_trigrams)
        if len(seen):
            is_repeat |= (
                seen.take(seen.searchsorted(word_trigrams), mode="clip")
                == word_trigrams
            )
        new_trigrams = word_trigrams[~is_repeat]
        # Skip n-grams that end before the chunk boundary; they were counted with the previous chunk.
        ngrams = [
            word_trigrams,
            word_bigrams[max(len(prev_words) - 1, 0) :],
            words[len(prev_words) :],
        ]
        ngrams += [
            hashes[-len(new_chars) :]
            for hashes in (char_bigrams, char_trigrams, char_fourgrams)
        ]
        buckets = (np.concatenate(ngrams) >> 64 - bucket_bits).view(np.int64)
        buckets[np.flatnonzero(is_repeat)] = _REPEAT_MARKER
        yield buckets


def _mean_feature_score(data: bytes, bucket_scores: np.ndarray) -> float:
    total = count = 0
    for buckets in features(data, len(bucket_scores).bit_length() - 1):
        total += bucket_scores.take(buckets).sum(dtype=np.float64)
        count += len(buckets)
    return total / count


def _feature_frequencies(
    data: bytes, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct feature buckets and their relative frequencies."""
    counts = sum(
        np.bincount(buckets, minlength=1 << bucket_bits)
        for buckets in features(data, bucket_bits)
    )
    indices = np.flatnonzero(counts > 0)
    return indices.astype(np.int32), (counts[indices] / counts[indices].sum()).astype(
        np.float32
    )


def _initial_parameters(training: TrainingConfig) -> np.ndarray:
    parameters = np.zeros(
        ((1 << training.bucket_bits) + 2) * training.dimensions, np.float32
    )
    output = _unflatten_parameters(parameters, training).output
    output[:] = np.random.default_rng(training.seed).normal(
        0, training.dimensions**-0.5, output.shape
    )
    return parameters


def _unflatten_parameters(
    parameters: np.ndarray, training: TrainingConfig
) -> QualityClassifier:
    """Build a model whose arrays are views into the flat ``parameters`` vector."""
    rows = parameters.reshape(-1, training.dimensions)
    return QualityClassifier(rows[:-2], rows[-2:])


def _ensemble_models(models: list[QualityClassifier]) -> QualityClassifier:
    """Concatenate the models' embedding dimensions into a single model that averages their logits."""
    return QualityClassifier(
        np.hstack([model.embeddings for model in models]),
        np.hstack([model.output for model in models]) / len(models),
    )


def _train_shard(
    training: TrainingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    examples = [
        (*_feature_frequencies(data, training.bucket_bits), int(label))
        for batch in batches
        for data, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist())
    ]
    if examples:
        parameters = _initial_parameters(training)
        _run_sgd(_unflatten_parameters(parameters, training), examples, training)
        yield pa.record_batch({"parameters": [parameters.tobytes()]})


def _run_sgd(
    model: QualityClassifier, examples: list[tuple], training: TrainingConfig
) -> None:
    """Train ``model`` in place with SGD on the log loss, decaying the learning rate linearly to zero."""
    steps = max(training.steps, len(examples))
    order = np.random.default_rng(training.seed).permutation(steps) % len(examples)
    # Each embedding receives only a small fraction of the gradient, so embeddings need a much higher learning rate.
    lr_scale = 1 / np.median(
        [frequencies @ frequencies for _, frequencies, _ in examples]
    )
    for step, index in enumerate(order):
        buckets, frequencies, label = examples[index]
        vectors = model.embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        logits = model.output @ hidden
        exp_logits = np.exp(logits - logits.max())
        error = -exp_logits / exp_logits.sum()
        error[label] += 1
        error *= training.learning_rate * (1 - step / steps)
        model.embeddings[buckets] = vectors + np.outer(
            frequencies, error @ model.output * lr_scale
        )
        model.output[:] += np.outer(error, hidden / (1 + hidden @ hidden))
